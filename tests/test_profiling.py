"""Missing-value profiles, summaries and quantiles."""

from __future__ import annotations

import math
import random

from tablewright.operators.profiling import (
    approx_quantiles,
    grouped_quartiles,
    null_fraction,
    numeric_describe,
    present_counts,
    quartile_summary,
    schema_report,
    text_describe,
)


def test_null_fraction_counts_nan_as_missing_and_orders_by_code_point(spark):
    df = spark.createDataFrame([(1.0, "x", None), (float("nan"), "", None), (None, None, None)],
                               "value double, DOLocationID string, extra string")
    got = [tuple(r) for r in null_fraction(df).collect()]
    assert [g[0] for g in got] == ["DOLocationID", "value"]
    assert math.isclose(got[0][1], 1 / 3) and math.isclose(got[1][1], 1 / 3)


def test_present_counts(spark):
    df = spark.createDataFrame([(1, None), (2, "a")], "a int, b string")
    assert sorted(tuple(r) for r in present_counts(df).collect()) == [("a", 2, 2), ("b", 1, 2)]


def test_null_fraction_of_no_rows_is_empty(spark):
    df = spark.createDataFrame([], "a string")
    assert null_fraction(df).collect() == []


def test_text_describe_compares_text_and_averages_numerals(spark):
    df = spark.createDataFrame([("100",), ("97",), ("N/A",), (None,)], "c string")
    (row,) = text_describe(df).collect()
    assert row["count"] == 3 and row["min"] == "100" and row["max"] == "N/A"
    assert row["mean"] == 98.5


def test_quartile_summary_interpolates_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "x double")
    got = {r.statistic: r.x for r in quartile_summary(df).collect()}
    assert got["count"] == 4 and got["25%"] == 1.75 and got["50%"] == 2.5 and got["75%"] == 3.25
    assert math.isclose(got["std"], 1.290994, rel_tol=1e-6)
    assert [r.statistic for r in quartile_summary(df).collect()] == [
        "count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def test_quartile_summary_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    got = {r.statistic: r.x for r in quartile_summary(df).collect()}
    assert got["count"] == 0 and all(got[s] is None for s in got if s != "count")


def test_grouped_quartiles_skip_missing_values(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", None), ("b", float("nan"))],
                               "g string, v double")
    got = {r.g: r for r in grouped_quartiles(df, ["g"], "v").collect()}
    assert got["a"].value_count == 2 and got["a"].q50 == 2.0 and got["a"].std is not None
    assert got["b"].value_count == 0 and got["b"].mean is None


def test_approx_quantiles_pick_input_values_near_the_rank(spark):
    rng = random.Random(3)
    values = [rng.uniform(0, 100) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(values)
    n = len(values)
    for row in approx_quantiles(df, "v").collect():
        assert row.approx_value in set(values)
        positions = [i + 1 for i, x in enumerate(ordered) if x == row.approx_value]
        assert min(abs(r - row.quantile * n) for r in positions) <= 0.01 * n + 1


def test_numeric_describe(spark):
    df = spark.createDataFrame([(1, 2.0), (3, None)], "a int, b double")
    got = {r.column_name: r for r in numeric_describe(df).collect()}
    assert got["a"]["count"] == 2 and got["a"]["mean"] == 2.0 and got["a"]["max"] == 3.0
    assert got["b"]["count"] == 1 and got["b"]["stddev"] is None


def test_schema_report(spark):
    df = spark.createDataFrame([], "country string, salary double, year int")
    got = [tuple(r)[:3] for r in schema_report(spark, df).collect()]
    assert got == [(1, "country", "string"), (2, "salary", "double"), (3, "year", "int")]


def test_summaries_evaluate_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 500, 1, 4).selectExpr("id % 7 AS g", "id * 0.5D AS x", "CAST(id AS STRING) AS t")
    for summarise in (lambda df: quartile_summary(df, ["g", "x"]), lambda df: grouped_quartiles(df, ["g"], "x"), text_describe):
        before = seen.value
        summarise(rows.mapInArrow(count, rows.schema)).collect()
        assert seen.value - before == 500
