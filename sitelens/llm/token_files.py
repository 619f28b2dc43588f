"""Token ids in bit-packed files.

A file is a Parquet file of blocks.  A block holds the ids of consecutive
documents, each id in the fewest bits that the vocabulary needs, and the
document ids with the offsets where their tokens end.  ``unpack`` turns any
range of a block into numbers with numpy, without reading what lies before.
Parquet keeps blocks readable from any store that Spark reaches, and its
statistics on the first id let a reader skip to a document.

Documents are written in the order of their ids (NULL first; equal ids in the
order of their texts' hashes).  NULL and empty texts hold the end id only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from sitelens.llm.byte_bpe import SPACE
from sitelens.session import materialize

WORD = re.compile(f"[^{SPACE}]+")
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"  # white space for str.split(), but not in Unicode
BLOCK = 1 << 18  # ids after which a block ends, at the next end of a document
TEXTS_AT_ONCE = 500
WORDS_AT_ONCE = 20_000
SCHEMA = "part int, block int, width int, docs array<long>, ends array<long>, bits binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids of ``width`` bits each, lowest bit first, filled up to whole bytes."""
    if width % 8 == 0:
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, : width // 8].tobytes()
    bits = (ids.astype(np.uint32)[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack(bits: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop`` of a packed block."""
    first = start * width // 8
    part = np.frombuffer(bits, np.uint8, (stop * width + 7) // 8 - first, first)
    if width % 8 == 0:
        out = np.zeros((stop - start, 4), np.uint8)
        out[:, : width // 8] = part.reshape(-1, width // 8)
        return out.view("<u4").ravel()
    skip = start * width - first * 8
    wide = np.unpackbits(part, bitorder="little")[skip : skip + (stop - start) * width].reshape(-1, width)
    return (wide.astype(np.uint32) << np.arange(width, dtype=np.uint32)).sum(1, dtype=np.uint32)


def words_of(text: str) -> list[str]:
    """What stands between white space."""
    return WORD.findall(text) if any(c in text for c in SPLIT_ONLY) else text.split()  # the same, and faster


class Words:
    """Ids of texts, through a memory of the ids of words.

    For tokenizers that drop white space and treat the words between it apart.
    New words are encoded together, one a line, since a call for each costs more than its ids.  The line
    break is a token of its own, which no word has.
    A word takes about 250 bytes of memory; beyond ``most`` words, only those of the texts at hand are kept.
    """

    def __init__(self, content: str, most: int = 1_000_000) -> None:
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self.line_break = self.tokenizer.token_to_id("\n")
        self.known: dict[str, bytes] = {}
        self.most = most

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [words_of(x) for x in texts]
        distinct = set().union(*words)
        if len(self.known) > self.most:
            self.known = {w: self.known[w] for w in distinct & self.known.keys()}
        new = list(distinct.difference(self.known))
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at : at + WORDS_AT_ONCE]
            self.known.update(zip(part, self.encode_lines(part)))
        return [b"".join(map(self.known.__getitem__, x)) for x in words]


    def encode_lines(self, words: list[str]) -> list[bytes]:
        """The ids of each word."""
        [found] = self.tokenizer.encode_batch_fast(["\n".join(words)], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        breaks = np.flatnonzero(ids == self.line_break)
        content, starts, ends = ids.tobytes(), [0, *(4 * breaks + 4).tolist()], [*(4 * breaks).tolist(), 4 * len(ids)]
        return [content[a:b] for a, b in zip(starts, ends)]


MEMORIES: dict[str, Words] = {}


def process_words(path: str, content: Broadcast) -> Words:
    """This process's encoder for a tokenizer file, with the words it has met in earlier tasks."""
    if path not in MEMORIES:
        MEMORIES[path] = Words(content.value)
    return MEMORIES[path]


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, label: str = "token-blocks") -> DataFrame:
    """Encode ``docs`` with a tokenizer file, write the blocks to the shared folder and return them as read back.

    Every document ends with ``end_id``.  The driver reads the file ``tokenizer``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = file.read()
    size = max(Tokenizer.from_str(content).get_vocab_size(), end_id + 1)
    width = max(1, (size - 1).bit_length())
    shared = docs.sparkSession.sparkContext.broadcast(content)  # as large as the vocabulary

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = process_words(tokenizer, shared), np.array([end_id], "<u4").tobytes()
        ids, ends, parts, total, number = [], [], [], 0, 0

        def block() -> pd.DataFrame:
            packed = pack(np.frombuffer(b"".join(parts), "<u4"), width)
            return pd.DataFrame({"part": [part], "block": [number], "width": [width], "docs": [ids], "ends": [ends],
                                 "bits": [packed]})

        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[at : at + TEXTS_AT_ONCE]
                part = int(some["part"].iloc[0])
                for doc, found in zip(some["doc_id"], words.encode(some["text"].tolist())):
                    ids.append(None if pd.isna(doc) else int(doc))
                    parts.append(found + end)
                    total += len(found) // 4 + 1
                    ends.append(total)
                    if total >= BLOCK:
                        yield block()
                        ids, ends, parts, total, number = [], [], [], 0, number + 1
        if ids:
            yield block()

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    rows = rows.select(F.spark_partition_id().alias("part"), "doc_id", "text")
    return materialize(rows.mapInPandas(blocks, SCHEMA), label)


def read_documents(blocks: DataFrame) -> DataFrame:
    """One row per document of packed files: doc_id, start (ids before it), ids (little-endian unsigned 32-bit)."""
    sizes = blocks.select("part", "block", F.element_at("ends", -1).alias("size"))
    parts = {r["part"]: r["size"] for r in sizes.groupBy("part").agg(F.sum("size").alias("size")).collect()}
    starts, total = {}, 0
    for part in sorted(parts):  # one entry per partition of the writing job
        starts[part] = total
        total += parts[part]
    before = sizes.select("part", "block", F.expr(
        "coalesce(sum(size) OVER (PARTITION BY part ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)"
    ).alias("before"))

    def unpacked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ends = [0, *row.ends]
                ids = unpack(row.bits, row.width, 0, ends[-1]).tobytes()
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in row.docs], "Int64"),
                    "start": np.array(ends[:-1], np.int64) + row.before + starts[row.part],
                    "ids": [ids[4 * a : 4 * b] for a, b in zip(ends, ends[1:])],
                })

    return blocks.join(before, ["part", "block"]).mapInPandas(unpacked, "doc_id long, start long, ids binary")
