"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint of its word shingles.  Documents belong
to one group if a chain of fingerprints links them, each at most ``max_bits``
bits from the next.

Two fingerprints ``max_bits`` apart are equal in at least one of
``max_bits + 1`` blocks of bits.  For each block a vantage-point tree
cuts the fingerprints by their Hamming distance to a vantage point at every
node.  Equal blocks have equal distances, so each close pair meets in a leaf
and no fingerprint is on both sides of a node.  A leaf compares its fingerprints
on all 64 bits and returns a spanning forest, never all pairs.  The trees are
built from a bounded sample; it affects their balance, not the result.

NULL and empty texts have the fingerprint 0 and are linked like any other.
Repeated rows share a group; a NULL id is never a group's id unless all are.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sitelens.llm.components import components
from sitelens.llm.samples import unused_name
from sitelens.session import materialize

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SEED = 42


def fingerprint(text: str | None, width: int) -> int:
    """SimHash over all shingles of ``width`` words, repeats included, as an unsigned 64-bit number."""
    words = WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    ends = ends[width - 1 :] if len(words) >= width else ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64,
                         len(ends))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: Column, width: int) -> Column:
    """The fingerprint as a long with the same 64 bits."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.fromiter((fingerprint(x, width) for x in texts), np.uint64, len(texts))
            yield pd.Series(found.view(np.int64))

    return hashed(text)


class Trees:
    """A vantage-point tree of ``depth`` levels for each block of bits."""

    def __init__(self, sample: np.ndarray, max_bits: int, depth: int) -> None:
        blocks = max_bits + 1
        self.depth = depth
        edges = [64 * i // blocks for i in range(blocks + 1)]
        self.masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
        self.points = np.zeros((blocks, 1 << depth), np.uint64)
        self.radii = np.full((blocks, 1 << depth), 64, np.int16)  # 64: nothing lies outside
        random = np.random.default_rng(0)
        for k, mask in enumerate(self.masks):
            parts = {1: sample & mask}
            for node in range(1, 1 << depth):
                here = parts.pop(node)
                if len(here) < 2:
                    parts[2 * node], parts[2 * node + 1] = here, here[:0]
                    continue
                best = None
                for point in random.choice(here, 8):
                    far = np.bitwise_count(here ^ point).astype(np.int16)
                    inside = np.cumsum(np.bincount(far, minlength=65))
                    middle = int(np.searchsorted(inside, len(here) / 2))
                    for radius in {middle - 1, middle} - {-1}:
                        cost = max(inside[radius], len(here) - inside[radius])
                        if best is None or cost < best[0]:
                            best = cost, point, radius, far
                _, self.points[k, node], self.radii[k, node], far = best
                parts[2 * node], parts[2 * node + 1] = here[far <= best[2]], here[far > best[2]]

    def leaves(self, prints: np.ndarray) -> np.ndarray:
        """Each fingerprint's leaf in every tree, one row per tree."""
        found = []
        for k, mask in enumerate(self.masks):
            nodes = np.ones(len(prints), np.int64)
            for _ in range(self.depth):
                far = np.bitwise_count((prints & mask) ^ self.points[k, nodes])
                nodes = 2 * nodes + (far > self.radii[k, nodes])
            found.append(nodes + (k << self.depth + 1))
        return np.array(found)


def forest(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges from fingerprints to the first of their group, for groups linked within ``prints``."""
    prints = np.unique(prints)
    label = np.arange(len(prints))
    ones, twos = [], []
    step = max(1, (1 << 17) // max(1, len(prints)))  # few enough to stay in a core's cache
    for at in range(0, len(prints), step):
        close = np.bitwise_count(prints[at : at + step, None] ^ prints[None, at:]) <= max_bits
        a, b = np.divmod(np.flatnonzero(close), close.shape[1])
        ones.append(a[a < b] + at)
        twos.append(b[a < b] + at)
    a, b = np.concatenate(ones), np.concatenate(twos)
    while len(a) and (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        while (label != label[label]).any():
            label = label[label]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def links(prints: DataFrame, max_bits: int, leaf_size: int = 1024, largest: int = 4096) -> DataFrame:
    """Edges (columns a, b) that connect the distinct fingerprints of column ``fp`` as all close pairs would.

    ``leaf_size`` sets the depth of the trees.  A leaf of more than ``largest``
    fingerprints, as around a text with very many variants, is cut into slices
    that meet pairwise in tasks of their own.
    """
    count = prints.count()
    depth = min(18, max(0, math.ceil(math.log2(max(1, count / leaf_size)))))
    share = min(1.0, (32 << depth) * 1.1 / max(1, count))
    sample = prints.sample(share, seed=0).limit(1 << 20).toPandas()["fp"]
    trees = prints.sparkSession.sparkContext.broadcast(
        Trees(np.sort(sample.to_numpy(np.int64)).view(np.uint64), max_bits, depth))  # 10 bytes a node

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            leaves = trees.value.leaves(batch["fp"].to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"leaf": leaves.ravel(), "fp": np.tile(batch["fp"].to_numpy(), len(leaves))})

    routed = materialize(prints.select("fp").mapInPandas(route, "leaf long, fp long"), "simhash-leaves")
    heavy = routed.groupBy("leaf").count().where(F.col("count") > largest)
    heavy = heavy.select("leaf", F.ceil(2 * F.col("count") / largest).cast("int").alias("slices"))
    routed = routed.join(heavy, "leaf", "left").withColumn("slices", F.coalesce("slices", F.lit(1)))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    routed = routed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    routed = routed.select("leaf", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "fp")

    def compare(leaf: pd.DataFrame) -> pd.DataFrame:
        a, b = forest(leaf["fp"].to_numpy(np.int64).view(np.uint64), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return routed.groupBy("leaf", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, text_hash, fp (the fingerprint's bits), component_id (the group's smallest id)."""
    return grouped(docs, width, max_bits).drop("root")


def grouped(docs: DataFrame, width: int, max_bits: int) -> DataFrame:
    """The columns of ``near_duplicates`` and root, a fingerprint that names the group even where ids are NULL or repeat."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), width).alias("fp"))
    rows = materialize(rows, "simhash-prints")
    prints = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = materialize(components(links(prints, max_bits)), "simhash-groups")
    named = groups.join(prints, groups["node"] == prints["fp"]).groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(named, "root").select(F.col("node").alias("fp"), "root", "component_id")
    all_named = prints.join(named, "fp", "left").select("fp", F.coalesce("root", "fp").alias("root"),
                                                        F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(all_named, "fp").select("doc_id", "text_hash", "fp", "component_id", "root")


def keep_one(docs: DataFrame, width: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id, whole and with all its columns.

    Of rows with equal ids in a group, one stays; one with a NULL id only if all ids are NULL.
    """
    found = grouped(docs, width, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    first = found.groupBy("root").agg(F.min(order).alias("keep"))
    first = first.select(F.col("keep.doc_id").alias("_id"), F.col("keep.text_hash").alias("_hash")).distinct()
    text_hash = unused_name(docs, "text_hash")
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    kept = hashed.join(first, hashed["doc_id"].eqNullSafe(first["_id"]) & (hashed[text_hash] == first["_hash"]),
                       "left_semi")
    return kept.dropDuplicates(["doc_id", text_hash]).drop(text_hash)
