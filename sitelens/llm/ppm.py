"""Language-model scores of documents by prediction by partial matching.

A trie of byte contexts, up to ``order`` bytes back over the running text, is
learned from a corpus.  It predicts each byte from the longest context it
knows; a byte not seen there costs an escape (its estimate: distinct bytes over
occurrences and distinct bytes), and the bytes seen there are excluded from the
shorter contexts.  A text's score is the log10 probability of its words, each
closed by a blank, and of its end.

A byte's cost depends on the ``order`` bytes before it only, so each distinct
sequence of ``order + 1`` bytes is counted and priced once.  The counts are a
Spark table, dealt out by the last ``SHORT`` bytes of the context: all longer
contexts with these bytes meet in one task.  Only counts of sequences of up to
``SHORT`` bytes reach every task.  Frequent sequences and words reach the tasks
as tables of bounded size; documents are joined to the others.

NULL and empty texts consist of their end only.  Repeated rows count and are
scored each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.session import compute_partitions, materialize

FREQUENT = 100_000  # words
FREQUENT_GRAMS = 1_000_000
SHORT = 3
GRAMS_AT_ONCE = 4_000_000  # bytes of text, or distinct sequences that a task holds before it passes them on
GROUP = 200_000  # distinct sequences priced together, about
SYMBOLS = 257  # bytes, and one for what no byte stands for
END = 10  # the byte that stands for a text's end; no word has it


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # of bytes, both know ASCII only


def word_column(texts: pa.Array) -> pa.ListArray:
    """``words_of`` for a column of texts; NULL for those without words."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.cast(pa.list_(pa.binary()))


def pieces(batch: pa.RecordBatch, at_once: int) -> Iterator[pa.RecordBatch]:
    """The rows in smaller batches, of about ``at_once`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes, dtype=np.int64) // at_once
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if start < stop:
            yield batch.slice(start, stop - start)


def byte_places(texts: list[bytes], before: bytes = b" ", after: bytes = b" ") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes between ``before`` and ``after``, the places to predict, and each one's distance from the first byte."""
    data = np.frombuffer(b"".join([before + t + after for t in texts]), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + len(before) + len(after)
    starts = np.cumsum(sizes) - sizes
    predicted = np.ones(len(data), bool)
    predicted[starts[:, None] + np.arange(len(before))] = False
    places = np.flatnonzero(predicted)
    return data, places, places - np.repeat(starts, sizes - len(before))


def word_lists(texts: Iterable[str | None], at_once: int = GRAMS_AT_ONCE) -> Iterator[list[list[bytes]]]:
    """The words of all texts, for about ``at_once`` characters of text at a time."""
    held: list[list[bytes]] = []
    size = 0
    for text in texts:
        held.append(words_of(text))
        size += len(text or "")
        if size > at_once:
            yield held
            held, size = [], 0
    if held:
        yield held


def text_grams(texts: list[list[bytes]], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All sequences of ``order + 1`` bytes of texts given by their words, and the number of them in each text.

    Ends stand before a text's first blank, so every context is whole.
    """
    joined = [b" ".join([*words, b""]) for words in texts]
    data, places, _ = byte_places(joined, bytes([END]) * (order - 1) + b" ", bytes([END]))
    return grams(data, places, order), np.fromiter(map(len, joined), np.int64, len(joined)) + 1


def grams(data: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
    """The byte at each place with ``order`` bytes before it, at most 6, as one number."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    eights = np.ndarray(len(data), ">i8", padded, strides=(1,))  # the eight bytes up to each place
    return eights[places].astype(np.int64) & ((1 << 8 * (order + 1)) - 1)


class PriceTable:
    """Bits of sequences in hash tables; sequences that meet in one slot go on to the next, smaller table."""

    def __init__(self, gram: np.ndarray, bits: np.ndarray) -> None:
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        while len(gram):
            keys = np.full(1 << (2 * len(gram)).bit_length(), -1, np.int64)
            values = np.zeros(len(keys))
            slot = self.slots(gram, len(self.tables), len(keys))
            keys[slot] = gram
            held = keys[slot] == gram
            values[slot[held]] = bits[held]
            self.tables.append((keys, values))
            gram, bits = gram[~held], bits[~held]

    @staticmethod
    def slots(gram: np.ndarray, number: int, size: int) -> np.ndarray:
        """Places in a table of ``size`` slots, a power of two: the highest bits of a product."""
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * number + 1)) % (1 << 64))
        return ((gram.view(np.uint64) * factor) >> np.uint64(65 - size.bit_length())).view(np.int64)

    def bits(self, gram: np.ndarray) -> np.ndarray:
        """The bits of each sequence; NaN for those that aren't in the table."""
        out = np.full(len(gram), np.nan)
        left = np.arange(len(gram))
        for number, (keys, values) in enumerate(self.tables):
            slot = self.slots(gram, number, len(keys))
            found = keys.take(slot) == gram
            out[left] = np.where(found, values.take(slot), np.nan)
            missing = np.flatnonzero(~found)
            left, gram = left[missing], gram[missing]
        return out


class Trie:
    """Counts of bytes after contexts; one sorted table for each context length."""

    def __init__(self, counts: pd.DataFrame, order: int) -> None:
        self.tables = []
        for k in range(order + 1):
            part = counts[counts["k"] == k].sort_values("gram")
            gram, count = part["gram"].to_numpy(np.int64), part["n"].to_numpy(float)
            context, first = np.unique(gram >> 8, return_index=True)
            below = np.zeros(len(gram))
            if k:
                lower, lower_count = self.tables[-1][:2]
                below = lower_count[np.searchsorted(lower, gram & ((1 << 8 * k) - 1))]
            sums = [np.add.reduceat(x, first) if len(first) else x for x in (count, np.ones(len(gram)), below)]
            self.tables.append((gram, count, context, *sums))

    def log10(self, data: np.ndarray, places: np.ndarray, back: np.ndarray) -> np.ndarray:
        """log10 P of the bytes at ``places``, given those up to ``back`` before."""
        out = np.zeros(len(places))
        seen_count, seen = np.zeros(len(places)), np.zeros(len(places))  # of the excluded bytes
        open_ = np.ones(len(places), bool)
        for k in range(len(self.tables) - 1, -1, -1):
            gram, count, context, total, distinct, below = self.tables[k]
            at = np.flatnonzero(open_ & (back >= k))
            if not len(at) or not len(gram):
                continue
            code = grams(data, places[at], k)
            i = np.minimum(np.searchsorted(context, code >> 8), len(context) - 1)
            known = context[i] == code >> 8
            at, code, i = at[known], code[known], i[known]
            j = np.minimum(np.searchsorted(gram, code), len(gram) - 1)
            found = gram[j] == code
            left = distinct[i] - seen[at]
            mass = total[i] - seen_count[at] + left
            part = np.where(found, count[j], left)
            out[at] += np.log10(np.where(mass > 0, part, 1) / np.where(mass > 0, mass, 1))
            open_[at[found]] = False
            seen_count[at], seen[at] = below[i], distinct[i]
        out[open_] -= np.log10(SYMBOLS - seen[open_])
        return out


def count_words(docs: DataFrame, trained: Column) -> DataFrame:
    """All distinct words of ``docs`` with their count ``n`` in the documents where ``trained`` is true."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, 2 * GRAMS_AT_ONCE):
                words = word_column(some.column("text"))
                times = some.column("trained").cast(pa.int64()).take(pc.list_parent_indices(words))
                found = pa.table({"word": words.flatten(), "n": times}).group_by("word", use_threads=False)
                yield from found.aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    rows = docs.select("text", trained.alias("trained")).mapInArrow(counted, "word binary, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def added_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """Sorted sequences with their counts, brought together: each sequence once, with the sum of its counts."""
    gram, n = map(np.concatenate, zip(*parts))
    order = np.argsort(gram, kind="stable")  # merges the sorted parts
    gram, n = gram[order], n[order]
    first = np.flatnonzero(np.diff(gram, prepend=-1))
    return pd.DataFrame({"gram": gram[first], "n": np.add.reduceat(n, first)})


def count_grams(docs: DataFrame, trained: Column, order: int) -> DataFrame:
    """All distinct sequences of ``order + 1`` bytes with their count ``n`` where ``trained`` is true."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for learned in (True, False):
                for texts in word_lists(batch["text"][batch["trained"] == learned]):
                    gram, n = np.unique(text_grams(texts, order)[0], return_counts=True)
                    held.append((gram, n * learned))
                    size += len(gram)
                    if size > GRAMS_AT_ONCE:
                        yield added_up(held)
                        held, size = [], 0
        if held:
            yield added_up(held)

    rows = docs.select("text", trained.alias("trained")).mapInPandas(counted, "gram long, n long")
    return rows.groupBy("gram").agg(F.sum("n").alias("n"))


def shortened(counts: pd.DataFrame, lengths: range) -> pd.DataFrame:
    """Counts of the last ``k + 1`` bytes of counted sequences, for each k of ``lengths``."""
    parts = [counts.assign(k=k, gram=counts["gram"] & ((1 << 8 * (k + 1)) - 1)) for k in lengths]
    return pd.concat(parts).groupby(["k", "gram"], as_index=False)["n"].sum()


def price_grams(found: DataFrame, order: int) -> DataFrame:
    """The rows of ``count_grams`` with ``bits``, the log10 probability of the last byte after the others."""
    spark = found.sparkSession
    low = found.where("n > 0").groupBy(F.col("gram").bitwiseAND((1 << 8 * SHORT) - 1).alias("gram")).agg(F.sum("n").alias("n"))
    short = spark.sparkContext.broadcast(shortened(low.toPandas(), range(SHORT)))
    groups = max(compute_partitions(spark), found.count() // GROUP)

    def priced(group: pd.DataFrame) -> pd.DataFrame:
        learned = group.loc[group["n"] > 0, ["gram", "n"]]
        trie = Trie(pd.concat([short.value, shortened(learned, range(SHORT, order + 1))]), order)
        data = group["gram"].to_numpy(">i8").view(np.uint8)
        places = np.arange(7, len(data), 8)
        return group[["gram", "n"]].assign(bits=trie.log10(data, places, np.full(len(places), order)))

    context = F.shiftright("gram", 8).bitwiseAND((1 << 8 * SHORT) - 1)
    dealt = found.withColumn("part", F.pmod(F.xxhash64(context), F.lit(groups)))
    return dealt.groupBy("part").applyInPandas(priced, "gram long, n long, bits double")


def frequent(costs: DataFrame, most: int) -> DataFrame:
    """The rows of the highest counts ``n``, at most ``most``."""
    sizes = sorted(((r["n"], r["count"]) for r in costs.where("n > 20").groupBy("n").count().collect()), reverse=True)
    least, rows = None, 0
    for n, count in sizes:  # few different counts, though many rows
        if (rows := rows + count) > most:
            break
        least = n
    return costs.where(F.col("n") >= least if least else F.lit(False))


def price_table(top: DataFrame) -> PriceTable:
    """The table of some priced sequences; packed by the tasks, since rows would take the driver many times the memory."""

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"gram": [batch["gram"].to_numpy(np.int64).tobytes()],
                                "bits": [batch["bits"].to_numpy(float).tobytes()]})

    rows = top.select("gram", "bits").mapInPandas(packed, "gram binary, bits binary").collect()
    return PriceTable(np.frombuffer(b"".join(x["gram"] for x in rows), np.int64),
                      np.frombuffer(b"".join(x["bits"] for x in rows), float))


def listed(values: pa.Array, which: np.ndarray, size: int) -> pa.ListArray:
    """``size`` lists of values, which come in the order of the list that each belongs to."""
    ends = np.cumsum(np.bincount(which, minlength=size))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def score(docs: DataFrame, trained: Column, order: int = 6, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Scores of all ``docs``, learned from those where ``trained`` is true.

    Returns the columns ``keep`` with n_tokens (words and the end), n_known
    (those seen in training), train_tokens, base_score (log10 probability by
    word frequencies, a tenth added to each count) and score (by the trie).
    ``order`` is from 3 to 6: a sequence is one 64-bit number.
    """
    spark = docs.sparkSession
    words = materialize(count_words(docs, trained), "ppm-words")
    texts = docs.where(trained).count()
    sums = words.agg(F.sum("n"), F.sum((F.col("n") > 0).cast("long"))).first()
    total, distinct = (sums[0] or 0) + texts, (sums[1] or 0) + int(texts > 0)
    priced = materialize(price_grams(materialize(count_grams(docs, trained, order), "ppm-grams"), order), "ppm-prices")
    prices = spark.sparkContext.broadcast(price_table(frequent(priced, FREQUENT_GRAMS)))

    def base(n: Column) -> Column:
        return F.log10((n + 0.1) / F.lit(total + 0.1 * (distinct + 1)))

    costs = materialize(words.select("word", (F.col("n") > 0).cast("int").alias("known"), base(F.col("n")).alias("base"), "n"),
                        "ppm-costs")
    often = frequent(costs, FREQUENT).toPandas()  # at most FREQUENT words
    table = spark.sparkContext.broadcast((pa.array(often["word"].map(bytes), pa.binary()), np.append(often["base"].astype(float), 0)))

    def word_sums(texts: pa.Array) -> tuple[pa.Array, ...]:
        """For each text: its words, the frequent ones among them, the sum over these, and the others with their number."""
        words = word_column(texts)
        flat, which = words.flatten(), pc.list_parent_indices(words).to_numpy()
        place = pc.index_in(flat, value_set=table.value[0]).fill_null(-1).to_numpy()
        counts = [pa.array(np.bincount(x, minlength=len(texts))) for x in (which, which[place >= 0])]
        base_sum = pa.array(np.bincount(which, table.value[1][place], len(texts)).astype(float))  # without any word, it has whole numbers
        rare = pa.table({"text": which, "word": flat}).filter(pa.array(place < 0))
        rare = rare.group_by(["text", "word"], use_threads=False).aggregate([([], "count_all")]).sort_by("text")
        others = pa.StructArray.from_arrays([rare[c].combine_chunks() for c in ("word", "count_all")], ["word", "times"])
        return *counts, base_sum, listed(others, rare["text"].to_numpy(), len(texts))

    def gram_sums(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
        """For each text, the sum over frequent sequences, and the others."""
        codes, sizes = text_grams(texts, order)
        bits = prices.value.bits(codes)
        rare = np.isnan(bits)
        which = np.repeat(np.arange(len(sizes)), sizes)
        sums = np.bincount(which, np.where(rare, 0, bits), len(sizes))
        return pa.array(sums), listed(pa.array(codes[rare]), which[rare], len(sizes))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in pieces(batch, GRAMS_AT_ONCE // 4):
                texts = some.column("text")
                words, known, base_sum, rare = word_sums(texts)
                bits, left = gram_sums([words_of(x) for x in texts.to_pylist()])
                columns = dict(zip(some.schema.names, some.columns)) | {
                    "words": words, "known": known, "base": base_sum, "bits": bits, "rare": rare, "grams": left}
                del columns["text"]
                yield pa.RecordBatch.from_pydict(columns)

    keyed = docs.select(*keep, "text", F.monotonically_increasing_id().alias("row"))
    shape = keyed.drop("text").schema.simpleString()[7:-1].replace(":", " ")
    parts = materialize(keyed.mapInArrow(summed, shape + ", words long, known long, base double, bits double, "
                                         "rare array<struct<word:binary,times:long>>, grams array<long>"), "ppm-documents")
    rare = parts.select("row", F.inline("rare")).join(costs, "word").groupBy("row").agg(
        *(F.sum(F.col(c) * F.col("times")).alias(f"rare_{c}") for c in ("known", "base")))
    left = parts.select("row", F.explode("grams").alias("gram")).join(priced.select("gram", "bits"), "gram")
    left = left.groupBy("row").agg(F.sum("bits").alias("rare_bits"))
    joined = parts.drop("rare", "grams").join(rare, "row", "left").join(left, "row", "left")
    both = {c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0)) for c in ("known", "base", "bits")}
    return joined.select(
        *keep, (F.col("words") + 1).alias("n_tokens"), (both["known"] + int(texts > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (both["base"] + base(F.lit(texts))).alias("base_score"),
        both["bits"].alias("score"))
