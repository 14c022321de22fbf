"""Queries whose rows are not fixed exactly: checked against the properties they promise."""

from __future__ import annotations

import math
import os

import duckdb

from tablewright.plans import indicators, salary, trips, trips_sql


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in ("trip_entities", "health_indicators"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall()


def _rank_ok(value: float, ordered: list[float], q: float) -> bool:
    n = len(ordered)
    positions = [i + 1 for i, x in enumerate(ordered) if x == value]
    return bool(positions) and min(abs(r - q * n) for r in positions) <= 0.01 * n + 1


def test_trip_distance_quartiles_approx_pick_close_input_values(spark, sf001):
    rows = trips.trip_distance_quartiles_approx(spark, sf001).collect()
    ordered = sorted(r[0] for r in _duck(sf001, trips_sql.CLEANING_CTE +
                                         "SELECT trip_distance FROM typed WHERE trip_distance IS NOT NULL"))
    assert [r.quantile for r in rows] == [0.25, 0.5, 0.75]
    assert all(_rank_ok(r.approx_value, ordered, r.quantile) for r in rows)


def test_indicator_value_quartiles_approx_per_code(spark, odd):
    got = indicators.indicator_value_quartiles_approx(spark, odd).collect()
    values: dict = {}
    for code, v in _duck(odd, "SELECT indicator_code, value FROM health_indicators "
                              "WHERE indicator_code IS NOT NULL"):
        values.setdefault(code, [])
        if v is not None and not math.isnan(v):
            values[code].append(v)
    assert {r.indicator_code for r in got} == set(values)
    for r in got:
        ordered = sorted(values[r.indicator_code])
        assert r.value_count == len(ordered)
        if ordered:
            assert _rank_ok(r.approx_value, ordered, r.quantile)
        else:
            assert r.approx_value is None


def test_trip_preview_is_ten_cleaned_rows(spark, sf001):
    preview = [tuple(r) for r in trips.trip_preview(spark, sf001).collect()]
    cleaned = {tuple(r) for r in _duck(sf001, trips_sql.CLEAN_TRIP_ENTITIES)}
    assert len(preview) == 10 == len(set(preview)) and set(preview) <= cleaned


def test_trip_schema_report_lists_the_text_properties(spark, sf001):
    got = {(r.column_name, r.data_type) for r in trips.trip_schema_report(spark, sf001).collect()}
    assert got == {(c, "string") for c in trips.PUBLISHED_ORDER}


def test_people_schema_report_in_table_order(spark, sf001):
    got = [tuple(r)[:3] for r in salary.people_schema_report(spark, sf001).collect()]
    assert got == [(1, "country", "string"), (2, "last_name", "string"),
                   (3, "first_name", "string"), (4, "salary", "double"), (5, "title", "string")]


def test_describe_text_has_five_statistic_rows(spark, odd):
    df = trips.trip_describe_text(spark, odd)
    rows = df.collect()
    assert df.columns == ["summary", *trips.PUBLISHED_ORDER]
    assert [r.summary for r in rows] == ["count", "mean", "stddev", "min", "max"]
    assert all(isinstance(v, str) or v is None for r in rows for v in r)
