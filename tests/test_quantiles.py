"""Distributed exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import math
import random

import numpy as np

from tablewright.operators.quantiles import exact_quantiles


def test_exact_quantiles_match_numpy_with_repeats_and_a_hot_value(spark):
    rng = random.Random(9)
    values = [7.0 if rng.random() < 0.3 else round(rng.uniform(-50, 50), 2) for _ in range(20000)]
    rows = [(v,) for v in values] + [(None,), (float("nan"),)]
    df = spark.createDataFrame(rows, "x double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 0.999, 1.0]
    got = exact_quantiles(df, "x", qs)
    expected = np.quantile(np.array(values), qs, method="linear")
    for q, e in zip(qs, expected):
        assert math.isclose(got[q], float(e), rel_tol=1e-12, abs_tol=1e-12), (q, got[q], e)


def test_exact_quantiles_of_small_and_empty_columns(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.5, 0.75]) == {0.25: 1.75, 0.5: 2.5, 0.75: 3.25}
    one = spark.createDataFrame([(5.0,)], "x double")
    assert exact_quantiles(one, "x", [0.25]) == {0.25: 5.0}
    empty = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(empty, "x", [0.5]) == {0.5: None}


def test_grouped_exact_quantiles_match_numpy_per_group(spark):
    from tablewright.operators.quantiles import grouped_exact_quantiles

    rng = random.Random(4)
    rows = []
    for _ in range(12000):
        g = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", None])
        rows.append((g, rng.choice([None, float("nan"), round(rng.uniform(0, 20), 1)])))
    rows.append(("only_missing", None))
    df = spark.createDataFrame(rows, "g string, x double").repartition(4)
    qs = [0.25, 0.5, 0.75, 1.0]
    got = {(r.g, r.quantile): r.value for r in grouped_exact_quantiles(df, ["g"], "x", qs).collect()}
    groups = {g for g, _ in rows}
    for g in groups:
        present = [x for h, x in rows if h == g and x is not None and not math.isnan(x)]
        if not present:
            assert all((g, q) not in got for q in qs)
            continue
        expected = np.quantile(np.array(present), qs, method="linear")
        for q, e in zip(qs, expected):
            assert math.isclose(got[(g, q)], float(e), rel_tol=1e-12, abs_tol=1e-12), (g, q)
