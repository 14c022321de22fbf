"""Changes between extracts, filled years and factor effects on small made-up facts."""

from __future__ import annotations

import numpy as np
import pytest

from tablewright.plans.indicator_history import MORTALITY_FACTORS, extract_changes, factor_effects, fill_gaps

SCHEMA = "country_name string, country_code string, indicator_name string, indicator_code string, value double, year bigint"


@pytest.fixture(scope="module")
def facts(spark):
    nan = float("nan")
    rows = [("A", "a", "n", "X", 1.0, 2000), ("A", "a", "n", "X", 1.0, 2000), ("A", "a", "n", "X", 3.0, 2000), ("A", "a", "n", "X", 8.0, 2003),
            ("A", "a", "n", "X", nan, 2001), ("A", "a", "n", "Y", None, 2001), ("B", "b", "n", "X", 5.0, 2002), ("B", "b", "n", None, 5.0, 2005)]
    return spark.createDataFrame(rows, SCHEMA)


def test_extract_changes(spark, facts):
    later = spark.createDataFrame([("A", "a", "n", "X", 9.0, 2003), ("B", "b", "new name", "X", 5.0, 2002), ("C", "c", "n", "X", None, 2002)], SCHEMA)
    later = later.unionAll(facts.where("year < 2002"))
    found = {tuple(r) for r in extract_changes(facts, later).collect()}
    assert found == {("a", "X", 2003, "revised", 8.0, 9.0), ("b", "X", 2002, "revised", 5.0, 5.0), ("c", "X", 2002, "added", None, None)}
    swap = {"added": "withdrawn", "withdrawn": "added", "revised": "revised"}
    assert {tuple(r) for r in extract_changes(later, facts).collect()} == {(*k, swap[c], b, a) for *k, c, a, b in found}
    assert extract_changes(later, later).count() == 0


def test_gaps_are_filled_on_a_line_between_reports(facts):
    got = sorted(tuple(r) for r in fill_gaps(facts).collect())
    assert got == [("A", "X", 2000, 2.0, True), ("A", "X", 2001, 4.0, False), ("A", "X", 2002, 6.0, False), ("A", "X", 2003, 8.0, True), ("B", "X", 2002, 5.0, True)]


def _observations(spark, values):
    rows = [(c, c, "n", code, float(v), int(y)) for c, y, *xs in values for code, v in zip(("SP.DYN.IMRT.IN", *MORTALITY_FACTORS), xs, strict=True)]
    return spark.createDataFrame(rows, SCHEMA)


def test_factor_effects_equal_least_squares(spark):
    rng = np.random.default_rng(4)
    values = [(f"c{k % 5}", 2001 + k // 5, *(rng.normal(size=4) * (1, 1000, 1, 10) + (k % 5) * 50)) for k in range(40)] + [("alone", 2003, 9, 1, 2, 3)]
    facts = _observations(spark, values)
    table = np.array([v[2:] for v in values], float)
    country = np.array([v[0] for v in values])
    fit = lambda t: np.linalg.lstsq(np.column_stack([t[:, 1:], np.ones(len(t))]), t[:, 0], rcond=None)[0][:3]
    inside = table - np.array([table[country == c].mean(axis=0) for c in country])
    got = factor_effects(facts.unionAll(facts)).collect()
    assert [(r.factor_code, r.observations) for r in got] == [(f, 41) for f in MORTALITY_FACTORS]
    assert np.allclose([r.effect for r in got], fit(table)) and np.allclose([r.effect_within for r in got], fit(inside))


def test_factor_effects_without_a_unique_fit(spark):
    facts = _observations(spark, [(f"c{k}", 2001, k, k, 2 * k, k * k) for k in range(9)])
    assert [(r.observations, r.effect, r.effect_within) for r in factor_effects(facts).collect()] == [(9, None, None)] * 3
    assert [r.observations for r in factor_effects(facts.limit(0)).collect()] == [0, 0, 0]
