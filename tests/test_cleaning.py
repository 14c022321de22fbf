"""Missing values, exact copies and repeated keys, against brute force."""

from __future__ import annotations

import random
from collections import Counter

from tablewright.operators.cleaning import (
    distinct_rows,
    drop_null_rows,
    drop_repeated_keys,
    later_occurrences,
    repeated_keys,
)


def test_repeated_keys_drop_every_copy_and_nulls_group_together(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [r.k for r in drop_repeated_keys(df, ["k"]).collect()] == ["b"]


def test_null_drop_before_key_drop_keeps_the_surviving_twin(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "k string, tip int")
    complete = drop_null_rows(df)
    assert [tuple(r) for r in drop_repeated_keys(complete, ["k"]).collect()] == [("a", 1)]


def test_drop_null_rows_treats_nan_as_missing_and_empty_text_as_present(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), "x"), (None, "y"), (2.0, None)],
                               "v double, s string")
    assert [tuple(r) for r in drop_null_rows(df).collect()] == [(1.0, "")]


def test_distinct_rows_equates_nulls_and_nans(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, float("nan")), ("a", 1.0)],
                               "k string, v double")
    assert distinct_rows(df).count() == 2


def test_drop_repeated_keys_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([1, 2, None]), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, id int")
    counts = Counter((k1, k2) for k1, k2, _ in rows)
    expected = sorted(i for k1, k2, i in rows if counts[(k1, k2)] == 1)
    got = sorted(r.id for r in drop_repeated_keys(df, ["k1", "k2"]).collect())
    assert got == expected


def test_repeated_keys_reports_counts_and_size(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "k string")
    ks = repeated_keys(df, ["k"])
    assert [tuple(r) for r in ks.df.collect()] == [("a", 3)]
    assert ks.rows == 1 and ks.metrics["repeated_rows"] == 3 and ks.size_bytes > 0
    assert ks.broadcastable()


def test_later_occurrences_number_by_order_column(spark):
    rows = [(5, "a"), (3, "a"), (9, "a"), (4, "b"), (1, None), (2, None), (7, "c")]
    df = spark.createDataFrame(rows, "id int, k string")
    got = sorted((r.id, r.occurrence) for r in later_occurrences(df, ["k"], ["id"]).collect())
    assert got == [(2, 2), (5, 2), (9, 3)]


def test_later_occurrences_with_a_hot_key_match_brute_force(spark):
    rng = random.Random(1)
    ids = rng.sample(range(100000), 6000)
    rows = [(i, "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None, f"u{i}"])) for i in ids]
    df = spark.createDataFrame(rows, "id int, k string")
    got = sorted((r.id, r.occurrence) for r in later_occurrences(df, ["k"], ["id"]).collect())
    by_key: dict = {}
    for i, k in rows:
        by_key.setdefault(k, []).append(i)
    expected = sorted((i, n + 1) for members in by_key.values()
                      for n, i in enumerate(sorted(members)) if n >= 1)
    assert got == expected


def test_nothing_repeated_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string")
    assert drop_repeated_keys(df, ["k"]).count() == 2
    assert later_occurrences(df, ["k"], ["id"]).count() == 0
    empty = spark.createDataFrame([], "id int, k string")
    assert drop_repeated_keys(empty, ["k"]).count() == 0
