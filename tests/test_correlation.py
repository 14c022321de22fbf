"""Pooled correlations from per-key statistics, against the joined pairs built by brute force."""

from __future__ import annotations

import math
import random

import numpy as np

from tablewright.operators.correlation import join_correlation, labelled_correlation_matrix


def _pearson(pairs):
    xs = np.array([p[0] for p in pairs], dtype=float)
    ys = np.array([p[1] for p in pairs], dtype=float)
    if len(xs) < 2 or xs.min() == xs.max() or ys.min() == ys.max():
        return None
    return float(np.corrcoef(xs, ys)[0, 1])


def _present(v):
    return v is not None and not math.isnan(v)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_one_row_per_key_matches_the_known_value(spark):
    rows = [(1, 1.0, 2.0), (2, 2.0, None), (3, 3.0, 5.0), (4, 4.0, 9.0), (5, None, 1.0)]
    left = spark.createDataFrame([(k, a) for k, a, _ in rows], "k int, a double")
    right = spark.createDataFrame([(k, b) for k, _, b in rows], "k int, b double")
    got = [tuple(r) for r in join_correlation(left, right, ["k"], "a", "b").collect()]
    assert got[0][0] == "a" and got[1][0] == "b"
    assert got[0][1] == 1.0 and got[1][2] == 1.0
    assert math.isclose(got[0][2], 0.963123, rel_tol=1e-6) and got[0][2] == got[1][1]


def test_constant_column_gives_null_not_an_error(spark):
    left = spark.createDataFrame([(k, 0.1) for k in range(5)], "k int, a double")
    right = spark.createDataFrame([(k, float(k)) for k in range(5)], "k int, b double")
    got = [tuple(r) for r in join_correlation(left, right, ["k"], "a", "b").collect()]
    assert got[0][1] is None and got[0][2] is None and got[1][2] == 1.0


def test_repeated_keys_pool_every_pair(spark):
    rng = random.Random(11)
    left_rows = [(rng.randrange(6), rng.choice([None, float("nan"), rng.uniform(0, 50)]))
                 for _ in range(60)]
    right_rows = [(rng.randrange(6), rng.choice([None, rng.uniform(-10, 10)])) for _ in range(45)]
    left = spark.createDataFrame(left_rows, "k int, a double")
    right = spark.createDataFrame(right_rows, "k int, b double")
    joined = [(a, b) for ka, a in left_rows for kb, b in right_rows if ka == kb]
    both = [(a, b) for a, b in joined if _present(a) and _present(b)]
    expected_ab = _pearson(both)
    got = [tuple(r) for r in join_correlation(left, right, ["k"], "a", "b").collect()]
    assert _close(got[0][2], expected_ab) and _close(got[1][1], expected_ab)
    a_only = [a for a, _ in joined if _present(a)]
    assert got[0][1] == (1.0 if len(a_only) >= 2 and min(a_only) < max(a_only) else None)


def test_matrix_matches_brute_force_over_all_code_pairs(spark):
    rng = random.Random(5)
    codes = ["x", "y", "z", "never"]
    rows = []
    for country in ["A", "B", "C"]:
        for year in range(2001, 2009):
            for code in codes[:3]:
                for _ in range(rng.choice([0, 1, 1, 2])):
                    rows.append((country, year, code, rng.choice([None, rng.uniform(0, 9)])))
    df = spark.createDataFrame(rows, "country_name string, year int, code string, value double")
    got = {(r.code_a, r.code_b): (r.pairs, r.correlation)
           for r in labelled_correlation_matrix(df, ["country_name", "year"], "code", "value",
                                                codes).collect()}
    assert len(got) == 16
    for a in codes:
        for b in codes:
            pairs = [(ra[3], rb[3]) for ra in rows for rb in rows
                     if ra[2] == a and rb[2] == b and ra[:2] == rb[:2]
                     and _present(ra[3]) and _present(rb[3])]
            n, r = got[(a, b)]
            assert n == len(pairs)
            assert _close(r, _pearson(pairs)), (a, b, r, _pearson(pairs))
