"""Column functions, exact medians and the latest record per key against plain Python on generated inputs.

Each example is a whole list evaluated in one Spark query, so a handful of
examples covers thousands of values.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sitelens.functions.dates import months_between_dates
from sitelens.functions.numeric import parse_whole_number, round_half_up
from sitelens.operators.latest import latest_per_key
from sitelens.operators.medians import group_medians

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def expected_round(x: float, scale: int) -> float:
    """The decimal digits of x (nine places kept), rounded half away from zero."""
    nine = Decimal(repr(x)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP)
    return float(nine.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


def expected_parse(text):
    if text is None:
        return None
    t = text.strip(" \t")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    return int(Decimal(t).quantize(Decimal(1), rounding=ROUND_HALF_UP))


# values with few decimals hit exact ties (x.xx5) often; the rest are arbitrary
ties = st.integers(-10**9, 10**9).map(lambda n: n / 1000)
finite = st.floats(min_value=-1e11, max_value=1e11, allow_nan=False, allow_infinity=False)


@SETTINGS
@given(values=st.lists(st.one_of(ties, finite), min_size=1, max_size=400), scale=st.sampled_from([0, 1, 2]))
def test_round_half_up_matches_decimal_rounding(spark, values, scale):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), scale)).collect()]
    assert got == [expected_round(v, scale) for v in values]


digits = st.text(alphabet="0123456789", min_size=1, max_size=12)
number_text = st.builds(
    lambda sign, whole, frac, pad: f"{pad}{sign}{whole}{'.' + frac if frac else ''}{pad}",
    st.sampled_from(["", "+", "-"]), digits, st.one_of(st.just(""), digits), st.sampled_from(["", " ", "\t"]),
)
# made-up junk of the kinds ZIP and income columns carry: ZIP+4, thousands separators, dashes, words
junk = st.one_of(
    st.builds(lambda a, b: f"{a}-{b}", digits, digits),
    st.builds(lambda a, b: f"{a},{b}+", digits, digits),
    st.sampled_from(["", "-", "N/A", ".5", "5.", "1e3", "12 34"]),
    st.none(),
)


@SETTINGS
@given(texts=st.lists(st.one_of(number_text, junk), min_size=1, max_size=400))
def test_parse_whole_number_matches_decimal_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_whole_number(F.col("t"))).collect()]
    assert got == [expected_parse(t) for t in texts]


def expected_months(later: dt.datetime, earlier: dt.datetime) -> float:
    """Whole months by calendar fields plus the day difference over 31, none for equal days or two month ends."""
    a, b = later.date(), earlier.date()
    whole = 12 * (a.year - b.year) + (a.month - b.month)
    month_end = (a + dt.timedelta(days=1)).day == 1 and (b + dt.timedelta(days=1)).day == 1
    return float(whole) if a.day == b.day or month_end else whole + (a.day - b.day) / 31


moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2035, 12, 31))


@SETTINGS
@given(pairs=st.lists(st.tuples(moments, moments), min_size=1, max_size=300))
def test_months_between_dates_matches_calendar_rule(spark, pairs):
    df = spark.createDataFrame(pairs, "later timestamp_ntz, earlier timestamp_ntz")
    got = [r[0] for r in df.select(months_between_dates(F.col("later"), F.col("earlier"))).collect()]
    want = [expected_months(a, b) for a, b in pairs]
    assert all(abs(g - w) < 1e-9 for g, w in zip(got, want))


# group key: one hot group ("hot") takes most rows; None forms its own group
group_key = st.one_of(st.just("hot"), st.just("hot"), st.just("hot"), st.sampled_from(["a", "b"]), st.none())
median_value = st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(group_key, median_value, median_value), min_size=1, max_size=300))
def test_group_medians_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double, y double")
    # tiny limits force several refinement rounds before the final ranking
    got = {r.g: r for r in group_medians(df, ["g"], ["x", "y"], buckets=4, exact_rows=3).collect()}
    assert set(got) == {g for g, _, _ in rows}
    for g in got:
        for i, c in ((1, "x"), (2, "y")):
            vals = [r[i] for r in rows if r[0] == g and r[i] is not None]
            want = float(np.median(vals)) if vals else None
            value = getattr(got[g], f"median_{c}")
            assert (value is None) if want is None else value == pytest.approx(want, rel=1e-12, abs=1e-12)


latest_row = st.tuples(
    st.integers(1, 4),                                   # key
    st.integers(1, 6),                                   # tie-break id
    st.one_of(st.none(), st.integers(0, 3).map(lambda d: dt.datetime(2020, 1, 1 + d))),  # few distinct times
)


@SETTINGS
@given(rows=st.lists(latest_row, min_size=1, max_size=200))
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame([(k, i, t, f"{i}@{t}") for k, i, t in rows], "k long, i long, t timestamp_ntz, p string")
    got = {r.k: (r.i, r.t, r.p) for r in latest_per_key(df, ["k"], "t", "i", ["i", "t", "p"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        # NULL time ranks first, then the latest time, then the lowest id
        best = min((r for r in rows if r[0] == k),
                   key=lambda r: (r[2] is not None, -r[2].timestamp() if r[2] else 0.0, r[1]))
        want[k] = (best[1], best[2], f"{best[1]}@{best[2]}")
    assert got == want
