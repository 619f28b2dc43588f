"""Number parsing, rounding and safe division as Spark column expressions."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def strip_space(text: Column) -> Column:
    """Remove white space (any kind) at both ends of a string."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_whole_number(text: Column) -> Column:
    """Text to a whole number: a decimal number rounded half away from zero, else NULL.

    ``'02134'`` gives 2134, ``'12.5'`` gives 13; ``'02134-1234'``, ``'250,000+'``,
    ``'-'``, ``''`` and NULL give NULL.
    """
    t = strip_space(text)
    whole = F.regexp_extract(t, r"^[+-]?[0-9]+", 0).try_cast("decimal(38,0)")
    up = F.when(t.rlike(r"\.[5-9]"), F.when(t.startswith("-"), -1).otherwise(1)).otherwise(0)
    return F.when(t.rlike(DECIMAL_TEXT), (whole + up).try_cast("bigint"))


def round_half_up(value: Column, scale: int) -> Column:
    """Round a double half away from zero at ``scale`` places, as a double.

    The value goes through ``decimal(38,9)`` first, so the tie rule acts on the
    decimal digits a reader sees (1.005 -> 1.01) instead of on the binary
    fraction; non-finite values become NULL.
    """
    return F.round(value.try_cast("decimal(38,9)"), scale).cast("double")


def rounded_half_up(values: np.ndarray, scale: int) -> np.ndarray:
    """``round_half_up`` of an array, with decimal arithmetic only for values near a tie; NaN stands for NULL."""
    values = np.where(np.abs(values) < 1e29, values, np.nan)  # more doesn't fit the decimal type
    shifted = np.abs(values) * 10.0**scale
    out = np.copysign(np.floor(shifted + 0.5) / 10.0**scale, values) + 0.0
    near = np.abs(shifted - np.floor(shifted) - 0.5) < 1e-5 + shifted * 1e-14
    ties, places = np.unique(values[near], return_inverse=True)
    exact = Context(prec=60, rounding=ROUND_HALF_UP)
    digits = [Decimal(repr(v)).quantize(Decimal("1e-9"), context=exact) for v in ties.tolist()]
    out[near] = np.array([float(d.quantize(Decimal(1).scaleb(-scale), context=exact)) for d in digits], dtype=float)[places]
    return out


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Quotient as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def null_if_zero(value: Column) -> Column:
    return F.when(value != 0, value)


def sentinel_to_null(value: Column, sentinel=-1) -> Column:
    """Replace exactly ``sentinel`` with NULL; every other value stays."""
    return F.when(value == F.lit(sentinel), F.lit(None)).otherwise(value)
