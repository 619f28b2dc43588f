"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import materialize


def components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns a, b) to the smallest node it reaches: columns node, root.

    Alternates two steps until no edge changes: each node links its larger
    neighbours, then its smaller ones, to the smallest node it sees.  Both are a
    grouped minimum and a join, so no task gathers the neighbours of a node, and
    the number of rounds grows with the logarithm of the longest path.  Each
    round is written to the shared checkpoint folder.
    """
    edges = materialize(_ordered(edges.select("a", "b")), "components")  # each round reads them several times
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
        edges = materialize(_ordered(small), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node, without loops."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
