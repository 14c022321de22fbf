"""Every query with reference SQL beside its code returns what the SQL states.

Runs each query over the sf0.01 tables and over the small tables full of
nulls, repeated rows and repeated keys, and compares with DuckDB running the
reference SQL over the same Parquet files.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from tablewright.plans import (
    indicator_history,
    indicator_history_sql,
    indicators,
    indicators_sql,
    salary,
    salary_sql,
    text,
    text_sql,
    trip_reports,
    trip_reports_sql,
    trips,
    trips_sql,
)
from tablewright.streaming import trip_stream

PAIRS = [(trips, trips_sql), (indicators, indicators_sql), (salary, salary_sql), (text, text_sql),
         (indicator_history, indicator_history_sql), (trip_reports, trip_reports_sql)]
CASES = sorted(
    (name.lower(), module, getattr(sql_module, name))
    for module, sql_module in PAIRS
    for name in dir(sql_module)
    if name.isupper() and isinstance(getattr(sql_module, name), str)
    and callable(getattr(module, name.lower(), None)))
CASES.append(("trip_counts_stream", trip_stream, trips_sql.TRIP_COUNTS_STREAM))
CASES.append(("trip_entity_stream_clean", trip_stream, trips_sql.CLEAN_TRIP_ENTITIES))

ORDERED = {"trips_by_passenger_count", "trip_clean_and_summarise", "average_age_by_country",
           "female_average_age", "oldest_countries", "youngest_countries",
           "oldest_countries_summary", "infant_mortality_summary", "indicator_correlation_matrix",
           "trip_null_fraction", "first_pregnancy_age", "first_marriage_age", "infant_mortality",
           "trip_distance_quartiles", "repeated_trip_key_occurrences"}


def test_every_case_found():
    assert len(CASES) >= 45


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,module,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, module, sql):
    path = os.path.join(data_root, folder)
    assert_same(getattr(module, name)(spark, path), sql, path, ordered=name in ORDERED)
