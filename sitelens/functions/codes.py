"""Code mappings and 0/1 flags as column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vendor letters for pricing tier and building class, in ordinal order.
CLASS_LETTERS = ("A", "B", "C", "D")


def ordinal_encode(value: Column, levels: Sequence[str] = CLASS_LETTERS) -> Column:
    """Exact level -> 1..n; anything else (other case, blanks, NULL) -> NULL."""
    expr = None
    for i, level in enumerate(levels, start=1):
        expr = F.when(value == level, F.lit(i)) if expr is None else expr.when(value == level, F.lit(i))
    return expr.cast("int")


def bucket_codes(value: Column, buckets: Mapping[str, Sequence[int]]) -> Column:
    """Label of the first bucket whose code list holds ``value``; unlisted codes -> NULL."""
    expr = None
    for label, codes in buckets.items():
        cond = value.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def presence_flag(value: Column) -> Column:
    """1 when not NULL (an empty string counts as present), else 0."""
    return value.isNotNull().cast("int")


def predicate_flag(cond: Column) -> Column:
    """1 when ``cond`` is true, 0 when false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))
