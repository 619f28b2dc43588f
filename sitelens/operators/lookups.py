"""Small reshaping operators for lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_keys_only(df: DataFrame, keys: Sequence[str], value: str, out: str | None = None) -> DataFrame:
    """Keys that occur exactly once, with their value; repeated keys are dropped entirely."""
    return (
        df.groupBy(*keys)
        .agg(F.max(value).alias(out or value), F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") == 1)
        .drop("_rows")
    )


def pivot_sum(df: DataFrame, key: str, category: str, values: Sequence[str], measure: str,
              names: Mapping[str, str] | None = None) -> DataFrame:
    """Long to wide: one column per category holding the summed measure; absent is NULL."""
    wide = df.groupBy(key).pivot(category, list(values)).agg(F.sum(measure))
    names = names or {}
    return wide.select(key, *[F.col(f"`{v}`").alias(names.get(v, v)) for v in values])
