"""Typed readings of text, dates and exact rounding."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tablewright.functions import (
    exact_round,
    text_to_double,
    text_to_int,
    text_to_timestamp,
    year_to_date,
)


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_text_to_double_reads_only_decimal_numerals(spark):
    values = [".00", "1.50", "-19", " 1.20", "7.0 ", "+3", "7.", "", "N", "1,5", "N/A", "1e5",
              "NaN", "Infinity", None]
    got = [r[0] for r in _one_column(spark, values).select(text_to_double("x")).collect()]
    assert got == [0.0, 1.5, -19.0, 1.2, 7.0, 3.0, 7.0, None, None, None, None, None, None, None, None]


def test_text_to_int_rejects_fractions_and_overflow(spark):
    values = ["1", " 2 ", "-3", "1.0", "", "abc", "99999999999", None]
    got = [r[0] for r in _one_column(spark, values).select(text_to_int("x")).collect()]
    assert got == [1, 2, -3, None, None, None, None, None]


def test_text_to_timestamp_needs_the_exact_layout(spark):
    values = ["2019-01-02 23:49:08", "2018-11-28 15:52:25", "2019-02-30 00:00:00",
              "2019-01-02", " 2019-01-02 23:49:08", "junk", None]
    got = [r[0] for r in _one_column(spark, values).select(text_to_timestamp("x")).collect()]
    assert got[:2] == [datetime.datetime(2019, 1, 2, 23, 49, 8),
                       datetime.datetime(2018, 11, 28, 15, 52, 25)]
    assert got[2:] == [None] * 5


def test_year_to_date(spark):
    df = spark.createDataFrame([(2019,), (19,), (None,), (10000,)], "y int")
    got = [r[0] for r in df.select(year_to_date("y")).collect()]
    assert got == [datetime.date(2019, 1, 1), None, None, None]
    text = _one_column(spark, ["2019", "abc", "19"])
    assert [r[0] for r in text.select(year_to_date("x")).collect()] == [
        datetime.date(2019, 1, 1), None, None]


def test_exact_round_rounds_halves_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (0.285,), (-0.285,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(exact_round("v", 2)).collect()]
    assert got == [1.01, 0.29, -0.29, None, None]
    plus = [r[0] for r in df.select(exact_round("v", 1, offset=2)).collect()]
    assert plus[:3] == [3.0, 2.3, 1.7]


def test_column_functions_stay_in_the_jvm(spark):
    df = _one_column(spark, ["1"]).select(text_to_double("x"), text_to_int(F.col("x")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
