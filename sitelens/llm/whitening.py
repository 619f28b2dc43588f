"""Whitening of vectors that repeat, each distinct vector once.

Equal vectors are counted first, and the distinct ones carry their counts as
weights.  Partitions centre their vectors before they multiply them, so large
offsets cost no precision; their weighted products add up to the covariance.
Its unit eigenvectors are the components.  Every distinct vector is projected
once and joined back to the rows that hold it, rows of frequent vectors spread
over several tasks.

Vectors are arrays of whole numbers.  Vectors of different lengths are fitted
apart.  Rows with a NULL or empty vector, or with NULL entries, are left out.
Components without variance can't be scaled: their values are NULL.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.skew import N_SALT, skew_safe_join
from sitelens.session import compute_partitions, materialize

FLAT = 1e-12  # share of the largest eigenvalue up to which a component counts as flat


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _arrays(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values.ravel())


def _totals(vectors: DataFrame, dims: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each dimension, weighted by count."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = batch.column("weight").to_numpy()
            sums = [int(weight.sum()), *(weight @ _matrix(batch, "x")).tolist()]
            yield pa.RecordBatch.from_pydict({"place": np.arange(dims + 1), "total": sums})

    rows = vectors.select("weight", "x").mapInArrow(summed, "place long, total long")
    totals = rows.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    return int(totals[0]["total"]), np.array([int(r["total"]) for r in totals[1:]], object)


def covariance(vectors: DataFrame, column: str, n: int, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) of arrays that stand ``weight`` times each and have the mean ``base + rest``.

    It comes to the driver, row by row; its size depends on the length of the arrays alone.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(base), len(base)))
        for batch in batches:
            centred = _matrix(batch, column) - base - rest
            total += (centred * batch.column("weight").to_numpy()[:, None]).T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(base))), _arrays(total)], ["place", "row"])

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"place": rows["place"].iloc[:1], "row": [np.sum(np.stack(rows["row"]), axis=0)]})

    schema = "place long, row array<double>"
    parts = vectors.select("weight", column).mapInArrow(products, schema)
    return np.array([r["row"] for r in parts.groupBy("place").applyInPandas(added, schema).orderBy("place").collect()]) / n


def _whitened(rows: DataFrame, distinct: DataFrame, dims: int, components: int) -> DataFrame:
    distinct = distinct.where(F.size("x") == dims)
    n, sums = _totals(distinct, dims)
    base = (sums // n).astype(np.int64)  # whole numbers next to the means: differences to them are exact
    rest = (sums % n).astype(np.int64)
    spread = covariance(distinct, "x", n, base, rest / n)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    scaled = values > FLAT * max(values[0], 0)
    turn = vectors[:, scaled] / np.sqrt(values[scaled])

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, "x") - base
            fits = (int(np.abs(x).max(initial=0)) + 1) ** 2 * n**2 * dims < 2**63
            gaps = x.astype(np.int64 if fits else object) * n - rest
            deviation = pa.array([int(d) for d in (gaps**2).sum(1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("x"), batch.column("weight"), deviation,
                                              _arrays((x - rest / n) @ turn)], ["x", "weight", "deviation", "whitened"])

    white = materialize(distinct.mapInArrow(
        projected, "x array<long>, weight long, deviation decimal(38,0), whitened array<double>"), "whitened")
    zero = np.zeros(int(scaled.sum()))
    error = np.abs(covariance(white, "whitened", n, zero, zero) - np.eye(len(zero))).max() if len(zero) else None
    # A vector is frequent if it has more than a task's share of the rows, so there are fewer of them than tasks.
    most = n // compute_partitions(rows.sparkSession) + 1
    frequent = white.where(F.col("weight") > most).select("x", F.ceil(F.col("weight") / most).cast("int").alias(N_SALT))
    total = max(float(np.trace(spread)), np.finfo(float).tiny)
    return skew_safe_join(rows, white.drop("weight"), ["x"], hot=frequent).withColumns({
        "n": F.lit(n).cast("long"),
        "explained": F.array(*(F.lit(float(v) / total) for v in values)),
        "identity_error": F.lit(error).cast("double"),
    })


def whiten(rows: DataFrame, components: int = 32) -> DataFrame:
    """``rows`` with the whitened form of their column ``x``.

    Adds deviation (the sum over dimensions of (n x - sum)^2, exact), whitened
    (an array with an entry per component, by falling variance, at most
    ``components``), n (vectors fitted), explained (each component's share of
    the variance) and identity_error (the largest absolute difference between
    the covariance of the whitened vectors and the identity).
    """
    rows = rows.where(F.col("x").isNotNull() & (F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    distinct = materialize(rows.groupBy("x").agg(F.count("*").alias("weight")), "distinct-vectors")
    lengths = [r["dims"] for r in distinct.select(F.size("x").alias("dims")).distinct().orderBy("dims").collect()]
    if not lengths:
        return rows.selectExpr("*", "CAST(NULL AS decimal(38,0)) AS deviation", "CAST(NULL AS array<double>) AS whitened",
                               "0L AS n", "CAST(NULL AS array<double>) AS explained", "CAST(NULL AS double) AS identity_error")
    return reduce(DataFrame.unionByName, [
        _whitened(rows.where(F.size("x") == dims), distinct, dims, components) for dims in lengths])
