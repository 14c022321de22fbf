"""Warehouse reports against direct computations over hand-built and given rows."""

from __future__ import annotations

import math

import duckdb
import pytest

from tablewright.plans import world_report
from tablewright.session import scratch_path

FACTS = "country_name string, country_code string, indicator_name string, indicator_code string, value double, year int"

JOINED = """
WITH f AS (SELECT DISTINCT * FROM '{folder}/health_indicators.parquet'
           WHERE indicator_code IS NOT NULL AND year > 2000 AND value IS NOT NULL AND NOT isnan(value)),
p AS (SELECT * FROM (VALUES {pairs}) t(a, b)),
j AS (SELECT a, b, l.country_name AS c, l.value AS x, r.value AS y
      FROM p JOIN f l ON l.indicator_code = a JOIN f r ON r.indicator_code = b AND r.country_name = l.country_name AND r.year = l.year)
"""
CORRELATION = "CASE WHEN count(*) > 1 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def _direct(folder: str, query: str) -> dict:
    pairs = ", ".join(f"('{a}', '{b}')" for a, b in world_report.ANALYSED_PAIRS)
    return {r[:-2]: r[-2:] for r in duckdb.sql(JOINED.format(folder=folder, pairs=pairs) + query).fetchall()}


def _close(got: dict, expected: dict) -> None:
    assert got.keys() == expected.keys() and got
    for key, values in expected.items():
        for a, b in zip(got[key], values, strict=True):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8)), (key, a, b)


def test_influence_is_the_correlation_within_and_without_a_country(spark, sf001):
    rows = world_report.correlation_influence_by_country(spark, sf001).collect()
    _close({(r[0], r[1], r[2]): (r.pairs, r.correlation_within) for r in rows}, _direct(sf001, f"SELECT a, b, c, count(*), {CORRELATION} FROM j GROUP BY ALL"))
    without = f"SELECT o.a, o.b, k.c, 0, {CORRELATION} FROM (SELECT DISTINCT a, b, c FROM j) k LEFT JOIN j o ON o.a = k.a AND o.b = k.b AND o.c <> k.c GROUP BY ALL"
    expected = {key: value for key, value in _direct(sf001, without).items() if key[0]}
    _close({(r[0], r[1], r[2]): (0, r.correlation_without) for r in rows if (r[0], r[1], r[2]) in expected}, expected)


def test_large_values_that_hardly_vary_keep_their_correlation(spark):
    left, right = world_report.ANALYSED_PAIRS[0]
    facts = [(c, c, "n", code, base + k % 3, 2001 + k) for c, base in (("A", 1e9), ("B", 5.0), ("C", 6.0), ("D", 7.0)) for k in range(6) for code in (left, right)]
    rows = world_report.influence_by_country(spark.createDataFrame(facts, FACTS)).collect()
    assert {r.country_name: (round(r.correlation_within, 9), round(r.correlation_without, 6)) for r in rows} == dict.fromkeys("ABCD", (1.0, 1.0))


def test_group_averages_add_up(spark):
    code = world_report.ind.INFANT_MORTALITY
    facts = spark.createDataFrame([("A", "AAA", "n", code, 1.0, 2001), ("A", "AAA", "n", code, 3.0, 2001), ("B", "BBB", "n", code, 5.0, 2001),
                                   ("C", "CCC", "n", code, None, 2001), ("D", "DDD", "n", code, 7.0, 2000)], FACTS)
    countries = spark.createDataFrame([("AAA", "North", None), ("AAA", "North", None)], "country_code string, region string, income_group string")
    got = {(r.level, r.group_name): (r.countries, r.average) for r in world_report.group_averages(facts, countries).collect()}
    assert got == {("world", "world"): (2, 3.0), ("region", "North"): (1, 2.0), ("region", None): (1, 5.0), ("income_group", None): (2, 3.0)}


def test_merge_replaces_keys_and_leaves_other_years(spark):
    location = scratch_path(spark, "revised_test")
    first = [("A", "AAA", "n", "X", 1.0, 2017), ("A", "AAA", "n", "X", 2.0, 2018), ("A", "AAA", "n", "X", 3.0, 2018), ("A", "AAA", "n", "Y", 4.0, 2018), ("A", "AAA", "n", None, 4.0, 2018)]
    later = [("A", "AAA", "n", "X", 9.0, 2018), ("A", "AAA", "n", "X", 9.0, 2018), ("A", "AAA", "n", "Z", 8.0, 2020), ("A", "AAA", "n", "Z", 8.0, 20)]
    table = lambda: sorted((r.indicator_code, r.year, r.value) for r in world_report.read_revised(spark, location).collect())
    world_report.merge_revision(spark.createDataFrame(first, FACTS), location)
    assert table() == [("X", 2017, 1.0), ("X", 2018, 2.0), ("X", 2018, 3.0), ("Y", 2018, 4.0)]
    for _ in range(2):
        world_report.merge_revision(spark.createDataFrame(later, FACTS), location)
        assert table() == [("X", 2017, 1.0), ("X", 2018, 9.0), ("Y", 2018, 4.0), ("Z", 20, 8.0), ("Z", 2020, 8.0)]


@pytest.mark.parametrize("repeats", [1, 2])
def test_documented_facts_keep_every_row(spark, repeats):
    facts = spark.createDataFrame([("A", "AAA", "n", "X", 1.0, 2004), ("B", "BBB", "n", "Y", None, 2004)], FACTS)
    countries = spark.createDataFrame([("AAA", "North", "High")] * repeats, "country_code string, region string, income_group string")
    series = spark.createDataFrame([("X", "Health", "%")] * repeats, "series_code string, topic string, unit_of_measure string")
    notes = spark.createDataFrame([("AAA", "X", "survey")] * repeats, "country_code string, series_code string, description string")
    times = spark.createDataFrame([("X", "YR2004", "estimate")] * repeats, "series_code string, year string, description string")
    got = sorted(map(tuple, world_report.documented_facts(facts, countries, series, notes, times).collect()))
    assert got == [("A", "AAA", "North", "High", "n", "X", "Health", "%", 2004, 1.0, "survey", "estimate"),
                   ("B", "BBB", None, None, "n", "Y", None, None, 2004, None, None, None)]
