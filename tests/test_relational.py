"""Merge-style joins and top/bottom-k."""

from __future__ import annotations

from tablewright.operators.ranking import bottom_k, top_k
from tablewright.operators.relational import merge_join


def test_null_keys_match_like_a_merge(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20)], "k string, y int")
    got = [tuple(r) for r in merge_join(left, right, ["k"]).collect()]
    assert sorted(got, key=str) == sorted([(None, 1, 10), ("a", 2, 20)], key=str)


def test_repeated_keys_give_every_pair(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), ("a", 20), ("a", 30)], "k string, y int")
    assert merge_join(left, right, ["k"]).count() == 6


def test_overlapping_columns_get_suffixes_in_merge_order(spark):
    left = spark.createDataFrame([(21.0, "AAA", "n", 2013)],
                                 "first_marriage double, country_code string, country_name string, year int")
    right = spark.createDataFrame([(30.1, "AAB", "n", 2013)],
                                  "infant_mortality double, country_code string, country_name string, year int")
    out = merge_join(left, right, ["country_name", "year"])
    assert out.columns == ["first_marriage", "country_code_x", "country_name", "year",
                           "infant_mortality", "country_code_y"]
    assert tuple(out.first()) == (21.0, "AAA", "n", 2013, 30.1, "AAB")


def test_bottom_k_puts_unknown_first_and_top_k_last(spark):
    df = spark.createDataFrame([(2.0, "b"), (None, "n"), (1.0, "a")], "v double, k string")
    assert [r.k for r in bottom_k(df, "v", 2, ["k"]).collect()] == ["n", "a"]
    assert [r.k for r in top_k(df, "v", 3, ["k"]).collect()] == ["b", "a", "n"]


def test_top_k_is_planned_as_a_partial_top_k(spark):
    df = spark.range(1000).selectExpr("id % 7 AS v", "id AS k")
    plan = top_k(df, "v", 5, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
