"""Column functions on hand-computed cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitelens.functions.codes import ordinal_encode, presence_flag, predicate_flag
from sitelens.functions.dates import months_between_dates
from sitelens.functions.geo import rounded_km
from sitelens.functions.numeric import parse_whole_number, round_half_up, rounded_half_up, sentinel_to_null


def one_col(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "a, b, want",
    [
        ((0.0, 0.0), (0.0, 1.0), 111.19),
        ((0.0, 179.99), (0.0, -179.99), 2.22),
        ((89.99, 0.0), (89.99, 180.0), 2.22),
        ((0.0, 0.0), (0.0, 180.0), 20015.09),
        ((0.0, 0.0), (0.01802, 0.0), 2.0),
        ((0.0, 0.0), (0.01804, 0.0), 2.01),
    ],
)
def test_rounded_km(spark, a, b, want):
    df = spark.createDataFrame([(*a, *b)], "la double, lo double, lb double, lob double")
    got = df.select(rounded_km(F.col("la"), F.col("lo"), F.col("lb"), F.col("lob"))).first()[0]
    assert got == want


def test_rounded_km_null_coordinate(spark):
    df = spark.createDataFrame([(None, 0.0, 1.0, 1.0)], "la double, lo double, lb double, lob double")
    assert df.select(rounded_km(F.col("la"), F.col("lo"), F.col("lb"), F.col("lob"))).first()[0] is None


def test_parse_whole_number(spark):
    texts = ["02134", "12.5", "02134-1234", "250,000+", "-", "", None, " 2134 ", "91357.5", "-2.5", "N/A"]
    got = one_col(spark, [(t,) for t in texts], "t string", parse_whole_number(F.col("t")))
    assert got == [2134, 13, None, None, None, None, None, 2134, 91358, -3, None]


def test_round_half_up_ties_away_from_zero(spark):
    got = one_col(spark, [(1.005,), (-1.005,), (2.5,), (0.125,), (None,)], "x double", round_half_up(F.col("x"), 2))
    assert got == [1.01, -1.01, 2.5, 0.13, None]
    assert one_col(spark, [(150.5,), (-0.5,)], "x double", round_half_up(F.col("x"), 0)) == [151.0, -1.0]


def test_ordinal_encode_exact_letters_only(spark):
    got = one_col(spark, [("A",), ("D",), ("a",), ("E",), (None,), (" B",)], "c string", ordinal_encode(F.col("c")))
    assert got == [1, 4, None, None, None, None]


def test_sentinel_to_null(spark):
    assert one_col(spark, [(-1,), (0,), (-2,), (None,)], "s int", sentinel_to_null(F.col("s"))) == [None, 0, -2, None]


def test_flags(spark):
    assert one_col(spark, [("",), (None,), ("x",)], "w string", presence_flag(F.col("w"))) == [1, 0, 1]
    cond = F.col("o").like("%GOVERNMENT%")
    got = one_col(spark, [("GOVERNMENT - STATE",), ("government - local",), (None,)], "o string", predicate_flag(cond))
    assert got == [1, 0, 0]


def test_months_between_dates(spark):
    rows = [
        (dt.datetime(2001, 1, 1, 13, 0), dt.date(2002, 1, 1)),
        (dt.datetime(2022, 2, 28, 1, 0), dt.date(2022, 3, 31)),
        (dt.datetime(2022, 1, 15, 0, 0), dt.date(2022, 2, 1)),
    ]
    df = spark.createDataFrame(rows, "first timestamp_ntz, asof date")
    got = [r[0] for r in df.select(months_between_dates(F.col("first"), F.col("asof"))).collect()]
    assert got[0] == -12.0
    assert got[1] == -1.0  # both month ends: no day term
    assert got[2] == pytest.approx(-(1 - 14 / 31))


def test_whole_numbers_are_rounded_once(spark):
    texts = ["12.4999999999", "12.5", "-12.5", "\u00a07\u00a0", "007"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_whole_number(F.col("t"))).collect()
    assert [r[0] for r in rows] == [12, 13, -13, 7, 7]


def test_arrays_are_rounded_like_columns(spark):
    values = [1.005, -1.005, 2.675, 0.125, -0.125, 0.1249999, 0.12499999999, 1e12 + 0.125, 3.0, 0.0, -0.001, 1e28, 1e30, float("inf"), float("nan")]
    values += [i / n for n in (3, 8, 16, 40, 200, 1000) for i in range(0, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for scale in (0, 2):
        want = [r[0] for r in df.select(round_half_up(F.col("v"), scale)).collect()]
        assert [None if np.isnan(v) else v for v in rounded_half_up(np.array(values), scale)] == want
