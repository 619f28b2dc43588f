"""Latest record per key, as an aggregation rather than a window.

A window ``row_number`` puts every row of a key into one task; a key that
holds a third of the table would then sit in one task.  ``max`` over a
struct whose leading fields encode the ordering is a declarative aggregate,
so Spark combines it map-side before the shuffle and a hot key costs no more
than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_col: str,
    columns: Sequence[str],
    null_time_first: bool = True,
) -> DataFrame:
    """One row per ``keys``: the row with the latest ``time_col``.

    A NULL time ranks above every time when ``null_time_first`` (below every
    time otherwise); equal times are broken by the lowest ``tie_col``.
    Returns ``keys`` followed by ``columns`` of the chosen row.
    """
    payload = [c for c in columns if c not in keys]
    best = F.max(ranking_struct(time_col, tie_col, payload, null_time_first)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def ranking_struct(time_col: str, tie_col: str, payload: Sequence[str], null_time_first: bool = True) -> Column:
    """A struct whose ``max`` is the latest row: (NULL-time rank, time, reversed tie value, payload...)."""
    t = F.col(time_col)
    null_rank = t.isNull() if null_time_first else t.isNotNull()
    return F.struct(
        null_rank.alias("_r0"),
        t.alias("_r1"),
        F.bitwise_not(F.col(tie_col)).alias("_r2"),  # lowest tie value ranks highest
        *[F.col(c).alias(c) for c in payload],
    )
