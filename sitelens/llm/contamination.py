"""Benchmark passages in training documents, found with FM-indexes.

The tasks index their documents, shard by shard, and search each benchmark
phrase backwards through the ranks of a wavelet matrix.  Occurrences are
located by walking to the next sampled suffix position, and overlapping ones
merge into spans to remove.  A phrase is any ``width`` consecutive words of a
benchmark item, or the whole item if it is shorter.

Words that no phrase has end every match, so an index holds only runs of
phrase words that are long enough for the shortest phrase.

NULL texts have no words and no matches.  Benchmark rows without words are
ignored, repeated ones count once per item id; a NULL id counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # of a text in UTF-8 with A-Z in lower case
PLACE = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")  # the same words in the text itself
SAMPLED = 8
RESULT = ("n_words long, n_hit long, items array<string>, "
          "spans array<struct<start:int,end:int,first:int,last:int>>")


class WaveletMatrix:
    """Counts of a symbol before a position, for arrays of symbols and positions."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.ones: list[np.ndarray] = []
        self.zeros: list[int] = []
        for k in reversed(range(self.bits)):
            bit = (symbols >> k) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for ones, zeros, k in zip(self.ones, self.zeros, reversed(range(self.bits))):
            one = (symbol >> k) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            place = np.where(one, zeros + ones[place], place - ones[place])
        return place - start


class FmIndex:
    """Finds phrases in a sequence of positive numbers, cut by zeros that no phrase has."""

    def __init__(self, sequence: np.ndarray) -> None:
        n = len(sequence)
        gaps = np.cumsum(sequence == 0)
        order = np.where(sequence == 0, gaps - 1, sequence + gaps[-1])  # gaps differ, so no repeat crosses one
        step = 1
        rank = np.unique(order, return_inverse=True)[1]
        while rank.max() < n - 1:
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1
            rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
            step *= 2
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        self.before = sequence[suffixes - 1]  # the transform; the first suffix follows the last symbol, a gap
        self.tree = WaveletMatrix(self.before)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        known = (suffixes % SAMPLED == 0) | (self.before == 0)
        self.sample = np.where(known, suffixes, -1)

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of phrases and the position of each occurrence.

        ``phrases`` are rows of symbols, aligned at their ends and filled with zeros in front.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        for k in range(1, phrases.shape[1] + 1):
            symbol = phrases[:, -k]
            at = np.flatnonzero((lengths >= k) & (high > low))
            known = symbol[at] < len(self.first) - 1
            high[at[~known]] = low[at[~known]]
            at = at[known]
            base = self.first[symbol[at]]
            low[at], high[at] = (base + self.tree.rank(symbol[at], x[at]) for x in (low, high))
        counts = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), counts)
        row = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]
        steps = np.zeros_like(row)
        while len(open_ := np.flatnonzero(self.sample[row] < 0)):
            symbol = self.before[row[open_]]
            row[open_] = self.first[symbol] + self.tree.rank(symbol, row[open_])
            steps[open_] += 1
        return which, self.sample[row] + steps


class Phrases:
    """The distinct phrases of benchmark items."""

    def __init__(self, items: pd.DataFrame, width: int) -> None:
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for name, text in zip(items["item_id"], items["text"]):
            words = [self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall((text or "").encode().lower())]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + width]), set()).add(name or "")
        self.items = [sorted(x) for x in owners.values()]
        self.lengths = np.array([len(x) for x in owners], np.int64)
        self.symbols = np.array([(0,) * (width - len(x)) + x for x in owners], np.int64).reshape(-1, width)

    def search(self, texts: list[str | None]) -> pd.DataFrame:
        """Words, words in matches, items and spans of each text; the texts are one shard."""
        known, ids, sizes = self.words, [], []
        for x in texts:
            words = WORD.findall((x or "").encode().lower())
            sizes.append(len(words))
            ids += [known.get(w, 0) for w in words]
            ids.append(0)
        sequence, ends = np.array(ids, np.int64), np.cumsum(np.array(sizes, np.int64) + 1)
        out = pd.DataFrame({"n_words": sizes, "n_hit": 0})
        out["items"], out["spans"] = [[] for _ in texts], [[] for _ in texts]
        if not len(self.lengths) or not len(sequence):
            return out
        gaps = np.flatnonzero(sequence == 0)
        runs = np.diff(gaps, prepend=-1) - 1  # phrase words before each gap
        long = runs >= self.lengths.min()
        kept = np.repeat(long, runs + 1)
        places = np.flatnonzero(kept)
        if not len(places):
            return out
        which, found = FmIndex(sequence[places]).find(self.symbols, self.lengths)
        if not len(which):
            return out
        starts = places[found]
        change = np.bincount(starts, minlength=len(sequence) + 1)
        change -= np.bincount(starts + self.lengths[which], minlength=len(sequence) + 1)
        hit = np.flatnonzero(np.cumsum(change) > 0)
        owner = np.searchsorted(ends, hit, "right")
        out["n_hit"] = np.bincount(owner, minlength=len(texts))
        items: dict[int, set[str]] = {}
        for doc, phrase in set(zip(np.searchsorted(ends, starts, "right").tolist(), which.tolist())):
            items.setdefault(doc, set()).update(self.items[phrase])
        for doc, names in items.items():
            out.at[doc, "items"] = sorted(names)
            words = hit[owner == doc] - (ends[doc - 1] if doc else 0)
            marks = [m.span() for m in PLACE.finditer(texts[doc])]
            cuts = np.split(words, np.flatnonzero(np.diff(words) > 1) + 1)
            out.at[doc, "spans"] = [
                {"start": marks[c[0]][0], "end": marks[c[-1]][1], "first": c[0], "last": c[-1]} for c in cuts]
        return out


def mark_contamination(docs: DataFrame, benchmark: DataFrame, name: str, width: int = 13,
                       block_chars: int = 20_000_000) -> DataFrame:
    """``docs`` with a struct column ``name``.

    Its fields are the number of words and of words in benchmark phrases, the
    item ids, and the spans: their characters (end exclusive) and words (last
    included).  The tasks get the phrases of at most about ``block_chars``
    characters of benchmark text; a larger benchmark is searched for in blocks,
    one after another, and spans of different blocks may overlap.
    """
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").dropna()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // block_chars + 1
    columns = {}
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(part.toPandas(), width))
        columns[f"{name}_{k}"] = _searched(phrases)(F.col("text"))
    every = [F.col(c) for c in columns]
    spans = F.array_distinct(F.flatten(F.array(*(c["spans"] for c in every))))
    words = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    merged = F.struct(
        every[0]["n_words"].alias("n_words"),
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*(c["items"] for c in every))))).alias("items"),
        spans.alias("spans"),
    )
    return docs.withColumns(columns).withColumn(name, merged if blocks > 1 else every[0]).drop(*columns)


def _searched(phrases):
    @F.pandas_udf(RESULT)
    def searched(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield phrases.value.search(texts.tolist())

    return searched.asNondeterministic()  # or a filter on the result would run it twice
