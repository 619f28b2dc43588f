"""The best documents for each query, found with the Best Position Algorithm.

A task indexes its documents in blocks.  For every query term a block has an
impact list: the documents that hold the term, by falling contribution to a
score.  A search reads the lists of a query from the top.  Each document met
is looked up in all of the query's lists at once, which completes its score.
The best position of a list is the last one up to which every document has
been met, whichever list it was met in.  No other document can score more than
the contributions right after the best positions together, so a search stops
when that sum is strictly below the score of its last place, and no tie is lost.

Terms are runs of letters and digits (any character beyond ASCII counts as a
letter), with A-Z in lower case.  With N documents that hold terms, L terms in
them, n terms in the document, tf occurrences of a term in it and df documents
that hold the term, all divisions rounded down, a term adds

    floor(1000 ln((2N + 2) / (2df + 1))) * (10^9 tf / (1000 tf + 20 (50 + 50nN / L)))

Texts that are NULL or have no terms are never found.  The rows of one query id
form one query, NULL being an id too.  Documents that share an id are ranked apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.session import materialize

#: Lower case for A-Z, a blank for every ASCII character that is neither letter nor digit.
LETTERS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
POSTINGS = 2_000_000  # (term, document) pairs after which a task searches a block
TEXTS_AT_ONCE = 500
MERGED_AT_ONCE = 256  # tasks whose finds are ranked together before all are
DOCS, TERMS = -1, -2  # rows of the statistics that count documents and terms


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


class Queries:
    """Queries as arrays of term numbers."""

    def __init__(self, rows: pd.DataFrame) -> None:
        self.numbers: dict[bytes, int] = {}
        found: dict[str | None, set[int]] = {}
        for name, text in zip(rows["query"], rows["text"]):
            found.setdefault(name, set()).update(self.numbers.setdefault(t, len(self.numbers)) for t in terms(text))
        self.names = list(found)
        self.terms = [np.array(sorted(x), np.int64) for x in found.values()]


class Block:
    """Impact lists of some documents."""

    def __init__(self, docs: int, keys: np.ndarray, impacts: np.ndarray, n_terms: int) -> None:
        """``keys`` are term * docs + document in rising order, ``impacts`` their contributions."""
        self.docs, self.keys, self.impacts = docs, keys, impacts
        term, doc = np.divmod(keys, docs)
        order = np.lexsort((-impacts, term))
        self.listed, self.falling = doc[order], impacts[order]
        self.starts = np.searchsorted(term, np.arange(n_terms + 1))

    def scores(self, query: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Direct access: what all lists of ``query`` hold for ``docs``."""
        wanted = query[:, None] * self.docs + docs
        place = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[place] == wanted, self.impacts[place], 0).sum(0)

    def best(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents, with scores, that can be among the ``k`` best and score ``least`` or more."""
        query = query[self.starts[query + 1] > self.starts[query]]
        lists = [slice(a, b) for a, b in zip(self.starts[query], self.starts[query + 1])]
        docs = [self.listed[x] for x in lists]
        falling = [self.falling[x] for x in lists]
        position = [0] * len(lists)
        met = np.zeros(self.docs, bool)
        found, scores, step = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], k
        while lists and sum(int(f[p]) for f, p in zip(falling, position) if p < len(f)) >= max(least, 1):
            new = np.unique(np.concatenate([d[p : p + step] for d, p in zip(docs, position)]))
            new = new[~met[new]]
            met[new] = True
            found.append(new)
            scores.append(self.scores(query, new))
            for i, d in enumerate(docs):
                while position[i] < len(d):
                    ahead = met[d[position[i] : position[i] + 4 * step]]
                    position[i] += len(ahead) if ahead.all() else int(ahead.argmin())
                    if not ahead.all():
                        break
            every = np.concatenate(scores)
            if len(every) >= k:
                least = max(least, int(np.partition(every, -k)[-k]))
            step *= 2
        docs_found, every = np.concatenate(found), np.concatenate(scores)
        kept = every >= max(least, 1)
        return docs_found[kept], every[kept]


class Search:
    """The best documents of a task for each query, block by block."""

    def __init__(self, queries: Queries, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> None:
        self.queries, self.weights, self.n_docs, self.n_terms, self.k = queries, weights, n_docs, n_terms, k
        self.tops = [pd.DataFrame({"doc": [], "absent": [], "score": []}).astype({"doc": "int64", "absent": bool, "score": "int64"})
                     for _ in queries.names]
        self.ids: list[pd.DataFrame] = []
        self.parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.waiting = self.docs = 0

    def add(self, rows: pd.DataFrame) -> None:
        words = [terms(x) for x in rows["text"]]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        number = np.fromiter((i for w in words for i in map(self.queries.numbers.get, w, repeat(-1))), np.int64, sizes.sum())
        doc = np.repeat(np.arange(len(words)), sizes)[number >= 0]
        pairs, tf = np.unique(number[number >= 0] * len(words) + doc, return_counts=True)
        term, doc = np.divmod(pairs, len(words))
        length = 50 + 50 * sizes[doc] * self.n_docs // self.n_terms
        self.parts.append((term, doc + self.docs, self.weights[term] * (10**9 * tf // (1000 * tf + 20 * length))))
        self.ids.append(rows[["doc", "absent"]])
        self.docs += len(words)
        self.waiting += len(pairs)
        if self.waiting >= POSTINGS:
            self.flush()

    def flush(self) -> None:
        if self.waiting:
            term, doc, impacts = map(np.concatenate, zip(*self.parts))
            keys = term * self.docs + doc
            order = np.argsort(keys)
            block = Block(self.docs, keys[order], impacts[order], len(self.weights))
            ids = pd.concat(self.ids, ignore_index=True)
            for i, query in enumerate(self.queries.terms):
                top = self.tops[i]
                docs, scores = block.best(query, self.k, int(top["score"].iloc[-1]) if len(top) == self.k else 0)
                if len(docs):
                    top = pd.concat([top, ids.iloc[docs].assign(score=scores)], ignore_index=True)
                    self.tops[i] = top.sort_values(["score", "absent", "doc"], ascending=[False, True, True]).head(self.k)
        self.ids, self.parts, self.waiting, self.docs = [], [], 0, 0


def search(docs: DataFrame, queries: DataFrame, k: int = 50, block_chars: int = 5_000_000) -> DataFrame:
    """The ``k`` best documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    rising doc_id, NULL last.  Documents that score 0 are left out.  Queries
    are searched for in blocks of about ``block_chars`` characters, one after
    another, and only one block at a time is sent to the tasks.
    """
    rows = queries.select(F.col("item_id").cast("string").alias("query"), "text")
    blocks = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc"),
                        F.col("doc_id").isNull().alias("absent"), "text")
    found = None
    for part in range(blocks):
        some = rows.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == part)
        shared = docs.sparkSession.sparkContext.broadcast(Queries(some.toPandas()))
        best = materialize(_ranked(_found(texts, shared, k), k), "ranked-search")
        shared.destroy()
        found = best if found is None else found.unionByName(best)
    return found.select(F.col("query").cast(queries.schema["item_id"].dataType).alias("item_id"), "rank",
                        F.when(~F.col("absent"), F.col("doc")).alias("doc_id"), "score")


def _found(texts: DataFrame, shared: Broadcast, k: int) -> DataFrame:
    """Each task's ``k`` best documents per query."""
    numbers = _statistics(texts, shared)
    n_docs, n_terms = numbers.pop(DOCS, 0), numbers.pop(TERMS, 0)
    weights = np.zeros(len(shared.value.numbers), np.int64)
    for term, df in numbers.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = Search(shared.value, weights, n_docs, n_terms, k)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                task.add(batch.iloc[at : at + TEXTS_AT_ONCE])
        task.flush()
        for name, top in zip(task.queries.names, task.tops):
            yield top.assign(query=name)[["query", "doc", "absent", "score"]]

    return texts.mapInPandas(best, "query string, doc long, absent boolean, score long")


def _statistics(texts: DataFrame, shared: Broadcast) -> dict[int, int]:
    """Documents that hold each query term; under DOCS and TERMS, documents with terms and terms in all."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = shared.value.numbers
        counts = dict.fromkeys([DOCS, TERMS, *numbers.values()], 0)
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                counts[DOCS] += bool(words)
                counts[TERMS] += len(words)
                for word in numbers.keys() & set(words):
                    counts[numbers[word]] += 1
        yield pd.DataFrame({"term": list(counts), "n": list(counts.values())})

    counts = texts.select("text").mapInPandas(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counts.collect()}  # a row per term of the block of queries


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """Rank what the tasks found: first within groups of tasks, then all."""
    order = [F.col("score").desc(), "absent", "doc"]
    group = F.floor(F.spark_partition_id() / MERGED_AT_ONCE)
    some = found.withColumn("part", group).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).where(F.col("rank") <= k)
    return some.drop("part").withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
