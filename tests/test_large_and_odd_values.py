"""Values far from the usual ones: very large numbers, trailing line breaks, empty text, empty kinds."""

from pyspark.sql import functions as F

from tablewright.functions.numbers import exact_round, text_to_double, text_to_int
from tablewright.operators.aggregates import weighted_sum
from tablewright.plans.indicators import coverage_by_country
from tablewright.plans.trips import PUBLISHED_ORDER, clean_trips, fare_outliers, read_trips
from tablewright.session import scratch_path
from tablewright.sources.files import read_csv, read_files, write_csv


def test_large_values_are_summed_not_dropped(spark):
    rows = spark.createDataFrame([("a", 2e10), ("a", 50.0), ("a", None), ("a", float("nan")), ("b", 50.0)], "k string, v double")
    out = {r.k: r.s for r in rows.groupBy("k").agg(weighted_sum(F.lit(5), F.col("v"), 100, 2).alias("s")).collect()}
    assert out == {"a": 1000000002.5, "b": 2.5}


def test_large_values_are_rounded_not_dropped(spark):
    rows = spark.createDataFrame([(1e21,), (1.005,), (None,), (float("nan"),)], "v double")
    assert [r[0] for r in rows.select(exact_round("v", 2)).collect()] == [1e21, 1.01, None, None]


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    rows = spark.createDataFrame([("7\n",), (" 7 ",)], "t string")
    assert [tuple(r) for r in rows.select(text_to_int("t"), text_to_double("t")).collect()] == [(None, None), (7, 7.0)]


def test_csv_keeps_outer_spaces_and_empty_text(spark):
    rows = [(" a ", 1), ("", 2), (None, 3), ('say "x", then', 4)]
    path = scratch_path(spark, "csv")
    write_csv(spark.createDataFrame(rows, "t string, n int"), path)
    assert sorted((tuple(r) for r in read_csv(spark, path, schema="t string, n int").collect()), key=lambda r: r[1]) == rows


def test_a_kind_without_rows_is_published_without_rows(spark, sf001):
    path = scratch_path(spark, "no-kind")
    clean_trips(read_trips(spark, sf001), path, kind="NoSuchKind")
    published = read_files(spark, path)
    assert published.count() == 0 and set(published.columns) <= set(PUBLISHED_ORDER) and published.columns


def test_fare_outliers_per_zone(spark):
    rows = [(str(10 + k), "1", "5", f"t{k}", "1.0") for k in range(9)] + [("900", "1", "5", "t9", "1.0"), ("900", "1", "6", "t10", "1.0"), ("9", "1", "5", "t11", "x")]
    trips = spark.createDataFrame(rows, "fare_amount string, DOLocationID string, PULocationID string, tpep_pickup_datetime string, trip_distance string")
    assert [(r.tpep_pickup_datetime, r.fare_per_mile) for r in fare_outliers(trips).collect()] == [("t9", 900.0)]


def test_coverage_counts_years_once_and_lists_silent_countries(spark):
    rows = [("A", "X", 1.0, 2001), ("A", "X", 1.0, 2001), ("A", "X", None, 2002), ("B", "Z", 1.0, 2003), ("B", "X", 1.0, 1999), ("A", "X", float("nan"), 2004)]
    ind = spark.createDataFrame(rows, "country_name string, indicator_code string, value double, year int")
    assert sorted(map(tuple, coverage_by_country(ind, ["X"]).collect())) == [("A", "X", 1, 0.25), ("B", "X", 0, 0.0)]
