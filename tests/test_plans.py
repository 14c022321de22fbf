"""Plan checks: filters reach the Parquet scan, no Python runs in the plans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from tablewright.plans import indicators, salary, trips


def _plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_indicator_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(indicators.infant_mortality(spark, sf001))
    assert "EqualTo(indicator_code,SP.DYN.IMRT.IN)" in plan and "EqualTo(year,2013)" in plan
    plan = _plan(indicators.average_age_by_country(spark, sf001))
    assert "StringStartsWith(indicator_code,SP.POP.)" in plan


def test_trip_kind_filter_and_column_pruning_reach_the_scan(spark, sf001):
    plan = _plan(trips.trips_by_passenger_count(spark, sf001))
    assert "EqualTo(kind,YellowTripdata2019)" in plan
    assert "lpep_pickup_datetime" not in plan


def test_no_python_evaluation_in_any_plan(spark, sf001):
    frames = [trips.trip_describe(spark, sf001), trips.trip_typed(spark, sf001),
              indicators.indicator_correlation_matrix(spark, sf001),
              salary.high_earners(spark, sf001)]
    for df in frames:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
