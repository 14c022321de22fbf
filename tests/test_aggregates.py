"""Generic grouped aggregates on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.operators.aggregates import (
    column_sum,
    global_mean,
    group_count,
    group_mean,
    group_weighted_sum,
    row_count,
    top_group,
)


def test_counts_means_and_sums_read_text_numbers(spark):
    df = spark.createDataFrame([("a", ".00"), ("a", "1.50"), ("b", "N"), (None, "2")],
                               "g string, x string")
    assert row_count(df).first()[0] == 4
    assert global_mean(df, "x").first()[0] == 3.5 / 3
    assert {tuple(r) for r in group_count(df, ["g"]).collect()} == {("a", 2), ("b", 1), (None, 1)}
    means = {r.g: r.avg_x for r in group_mean(df, ["g"], "x").collect()}
    assert means == {"a": 0.75, "b": None, None: 2.0}
    assert column_sum(df, "x").first()[0] == 3.5


def test_top_group_breaks_ties_by_smallest_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 2.0), ("a", 3.0), (None, 99.0), ("c", None)],
                               "title string, salary double")
    assert tuple(top_group(df, "title", "salary").first()) == ("a", 5.0)


def test_weighted_sum_is_exact_before_rounding(spark):
    df = spark.createDataFrame([("k", 1, 0.5), ("k", 1, 0.505), ("k", 2, None), ("k", 3, float("nan"))],
                               "g string, w int, v double")
    got = group_weighted_sum(df, ["g"], "v", F.col("w").cast("decimal(4,1)"), divisor=100, places=4)
    assert got.first()["weighted_sum"] == 0.0101
