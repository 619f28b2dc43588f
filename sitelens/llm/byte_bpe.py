"""Byte-level BPE encoding and decoding with given merge ranks.

Each partition works in DuckDB.  A recursive query holds the tokens of all
distinct words as (word, position) rows, joins neighbours to the merge table
and contracts each word's leftmost pair of minimum rank until no pair merges.
Decoding joins token ids to their bytes and concatenates them in order.

Texts are cut by the vocabulary's split pattern first, and a process keeps the
ids of the words it has met.  Words of more than ``LONGEST`` bytes, such as long
runs of one letter, are merged by the same rule with a heap instead, since the
query takes one round per merge.

NULL and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = regex.compile(PATTERN)
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space in Unicode
SEGMENT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")  # PATTERN never joins what this parts
LONGEST = 40
KNOWN = 200_000  # segments whose ids a process remembers
TEXTS_AT_ONCE = 700  # they share a recursive query
WORDS_AT_ONCE = 50_000  # segments for one recursive query
DECODED_AT_ONCE = 300_000  # tokens

#: A row has its token, the next one and the token that both merge into, if any.  Contracting a pair moves its second
#: row to the place of the first; only that row and the one before look their merge up anew.
ENCODE = """
WITH RECURSIVE run AS (
    SELECT word, pos, id, next, merged, true AS going
    FROM tokens LEFT JOIN merges ON first = id AND second = next
    UNION ALL
    SELECT word, pos, id, next, merged, going FROM (
        WITH here AS MATERIALIZED (SELECT word, pos, id, next, merged FROM run WHERE going),
        best AS MATERIALIZED (
            SELECT word, min((merged::BIGINT << 32) + pos) AS pair FROM here WHERE merged IS NOT NULL GROUP BY word
        ),
        state AS MATERIALIZED (
            SELECT here.*, (pair >> 32)::INT AS made, (pair & 4294967295)::INT AS place
            FROM here JOIN best ON here.word = best.word
        )
        SELECT word, (pos - (pos > place)::INT)::INT AS pos, id, next, merged, true AS going
        FROM state WHERE pos < place - 1 OR pos > place + 1
        UNION ALL
        SELECT word, pos, id, next, merges.merged, true FROM (
            SELECT word, least(pos, place) AS pos, if(pos > place, made, id) AS id, if(pos < place, made, next) AS next
            FROM state WHERE pos = place - 1 OR pos = place + 1
        ) LEFT JOIN merges ON first = id AND second = next
        UNION ALL
        SELECT word, pos, id, next, merged, false FROM here ANTI JOIN best USING (word)
    )
)
SELECT word, list(id ORDER BY pos) AS ids FROM run WHERE NOT going GROUP BY word ORDER BY word
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS decoded
FROM ids JOIN vocabulary USING (id) GROUP BY text ORDER BY text
"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merge the leftmost pair of minimum rank while there is one."""
    parts = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
    heap: list[tuple[int, int, int]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(parts) and (rank := ranks.get(parts[i] + parts[after[i]])) is not None:
            heapq.heappush(heap, (rank, i, len(parts[i]) + len(parts[after[i]])))

    for i in range(len(parts)):
        offer(i)
    while heap:
        _, i, size = heapq.heappop(heap)
        j = after[i]
        if not parts[i] or j >= len(parts) or len(parts[i]) + len(parts[j]) != size:
            continue  # one of the two has been merged since
        parts[i], parts[j] = parts[i] + parts[j], b""
        after[i] = after[j]
        if after[j] < len(parts):
            before[after[j]] = i
        offer(i)
        offer(before[i])
    return [ranks[p] for p in parts if p]


class Codec:
    """Encodes and decodes lists of texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        merges = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                  if t[:k] in ranks and t[k:] in ranks]
        first, second, merged = np.array(merges, np.int32).reshape(-1, 3).T
        self.db = duckdb.connect()
        self.db.execute("SET threads = 1")
        self.db.execute("SET memory_limit = '250MB'")
        self._table("merges", first=first, second=second, merged=merged)
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32), bytes=[t.decode("latin-1") for t in ranks])

    def _table(self, name: str, **columns) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def encode(self, texts: list[str | None]) -> list[bytes]:
        if len(self.known) > KNOWN:
            self.known.clear()
        found = [SEGMENT.findall(x or "") for x in texts]
        order = sorted(set().union(*found).difference(self.known))  # words that differ in punctuation stand together
        for at in range(0, len(order), WORDS_AT_ONCE):
            self._learn(order[at : at + WORDS_AT_ONCE])
        return [b"".join(map(self.known.__getitem__, x)) for x in found]

    def _learn(self, segments: list[str]) -> None:
        pieces = {s: [p.encode() for p in PIECE.findall(s)] for s in segments}
        ids: dict[bytes, bytes] = {}
        short = []
        for piece in set().union(*pieces.values()):
            if (rank := self.ranks.get(piece)) is not None:
                ids[piece] = rank.to_bytes(4, "little")
            elif len(piece) > LONGEST:
                ids[piece] = np.array(merge_long(piece, self.ranks), "<u4").tobytes()
            else:
                short.append(piece)
        if short:
            ids.update(self._merge(short))
        self.known.update((s, b"".join([ids[p] for p in parts])) for s, parts in pieces.items())

    def _merge(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self.bytes[data]
        after = np.append(ids[1:], -1)
        after[np.cumsum(sizes) - 1] = -1  # nothing follows within the word
        self._table("tokens", word=np.repeat(np.arange(len(words), dtype=np.int32), sizes),
                    pos=(np.arange(len(data)) - starts).astype(np.int32), id=ids, next=after)
        found = self.db.sql(ENCODE).to_arrow_table().column("ids").combine_chunks()
        flat, ends = found.flatten().to_numpy().astype("<u4").tobytes(), found.value_lengths().to_numpy().cumsum() * 4
        return zip(words, (flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())))

    def decode(self, texts: list[bytes | None]) -> list[bytes]:
        out: list[bytes] = []
        sizes = np.array([len(x or b"") // 4 for x in texts], np.int64)
        part = np.cumsum(sizes) // DECODED_AT_ONCE
        for k in np.unique(part):
            rows = np.flatnonzero(part == k)
            ids = np.frombuffer(b"".join(texts[i] or b"" for i in rows), "<u4").astype(np.int32)
            self._table("ids", text=np.repeat(np.arange(len(rows), dtype=np.int32), sizes[rows]),
                        pos=np.arange(len(ids), dtype=np.int32), id=ids)
            got = self.db.sql(DECODE).to_arrow_table()
            found = dict(zip(got.column("text").to_pylist(), got.column("decoded").to_pylist()))
            out += [found.get(i, "").encode("latin-1") for i in range(len(rows))]
        return out


CODECS: dict[str, Codec] = {}


def process_codec(path: str, ranks: Broadcast) -> Codec:
    """This process's codec for a rank file, with the words it has met in earlier tasks."""
    if path not in CODECS:
        CODECS[path] = Codec(ranks.value)
    return CODECS[path]


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """The ids of every row of ``docs`` (doc_id, text), and the text's bytes as decoded from them.

    Columns: doc_id, ids, decoded.  ``path`` names a rank file that the driver
    can read; the tasks get its content.  Ids are binary: four bytes each,
    little-endian.  A task holds one codec and a few hundred texts at a time.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(path))  # one entry per token of the vocabulary

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = process_codec(path, ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(at, TEXTS_AT_ONCE)
                ids = codec.encode(some.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [some.column("doc_id"), pa.array(ids, pa.binary()), pa.array(codec.decode(ids), pa.binary())],
                    ["doc_id", "ids", "decoded"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(coded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary, decoded binary")
