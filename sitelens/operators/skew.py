"""Joins that stay balanced when one key holds a large share of the rows.

``hot_keys`` finds keys with more than ``max_rows`` rows.  There can be at
most ``rows / max_rows`` of them, so the list is small by construction and is
broadcast.  A hot key's rows on the large side are spread over
``ceil(count / max_rows)`` salt values; the other side's rows for that key
are copied once per salt.  Cold keys keep salt 0 and join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_KEY = 1_000_000
SALT = "_salt"
N_SALT = "_n_salt"


def hot_keys(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Keys with more than ``max_rows`` rows and the number of salts each needs.

    At most ``df.count() / max_rows`` rows, hence safe to broadcast.
    """
    return (
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > F.lit(max_rows))
        .select(*keys, F.ceil(F.col("count") / F.lit(float(max_rows))).cast("int").alias(N_SALT))
    )


def salt_large_side(df: DataFrame, hot: DataFrame, keys: Sequence[str], salt_by: Sequence[str]) -> DataFrame:
    """Attach ``_salt``: a hash of ``salt_by`` modulo the key's salt count (0 for cold keys)."""
    return (
        df.join(F.broadcast(hot), list(keys), "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*salt_by), F.coalesce(F.col(N_SALT), F.lit(1))).cast("int"))
        .drop(N_SALT)
    )


def replicate_small_side(df: DataFrame, hot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Copy each row once per salt value of its key (once, as salt 0, for cold keys)."""
    return (
        df.join(F.broadcast(hot), list(keys), "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(N_SALT), F.lit(1)) - 1)))
        .drop(N_SALT)
    )


def skew_safe_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    max_rows_per_key: int | None = DEFAULT_MAX_ROWS_PER_KEY,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``keys`` with hot keys of ``large`` salted.

    ``how`` is one of the joins that keep the large side on the left
    (inner, left, left_semi, left_anti).  ``salt_by`` names large-side
    columns that spread a hot key's rows (default: all of its columns).
    ``max_rows_per_key=None`` turns salting off.  ``hot`` passes a hot-key
    list (as from ``hot_keys``) computed elsewhere, typically from a base
    table whose key counts bound those of ``large``; otherwise ``large`` is
    counted, which recomputes it when it is itself a join.
    """
    keys = list(keys)
    if max_rows_per_key is None and hot is None:
        return large.join(small, keys, how)
    if hot is None:
        hot = hot_keys(large, keys, max_rows_per_key)
    salted = salt_large_side(large, hot, keys, list(salt_by or large.columns))
    copied = replicate_small_side(small, hot, keys)
    return salted.join(copied, keys + [SALT], how).drop(SALT)


DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def join_dimension(
    large: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    max_rows_per_key: int | None = DEFAULT_MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Join a lookup table to a large table, broadcasting it only after a size check.

    The lookup's rows are counted first; up to ``max_broadcast_rows`` it is
    broadcast (no shuffle of the large side, so hot keys cost nothing),
    beyond that the join falls back to ``skew_safe_join``.
    """
    if dim.count() <= max_broadcast_rows:
        return large.join(F.broadcast(dim), list(keys), how)
    return skew_safe_join(large, dim, keys, how, max_rows_per_key=max_rows_per_key)
