"""Trip cleaning on small hand-built entities: the rules, the reports and the job's laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans import trips
from tablewright.session import scratch_path, session_settings
from tablewright.sources.files import read_files, write_files

PROPS = list(trips.PUBLISHED_ORDER)


def _entity(eid, fare="7", do="1", pu="2", pickup="2019-01-01 00:00:00", kind=trips.DEFAULT_KIND,
            **overrides):
    values = {"entity_id": eid, "kind": kind, "fare_amount": fare, "DOLocationID": do,
              "PULocationID": pu, "tpep_pickup_datetime": pickup,
              "tpep_dropoff_datetime": "2019-01-01 00:10:00", "trip_distance": ".50",
              "store_and_fwd_flag": "N", "lpep_pickup_datetime": None,
              "lpep_dropoff_datetime": None, "ehail_fee": None, "trip_type": None}
    names = [f.split(" ")[0] for f in trips.TRIP_ENTITY_SCHEMA.split(", ")]
    values.update(overrides)
    return tuple(values.get(n, "1") for n in names)


@pytest.fixture()
def entities(spark):
    rows = [
        _entity(1),                                   # unique key: kept
        _entity(2, fare="-19"),                       # refund, unique: kept
        _entity(3, fare="9"), _entity(4, fare="9"),   # same key twice: both dropped
        _entity(5, fare="10"), _entity(6, fare="10", tip_amount=None),  # twin dropped for a null first
        _entity(7, fare="11", passenger_count="0", trip_distance=""),    # zero passengers, empty text kept
        _entity(8, kind="GreenTripdata2019", tpep_pickup_datetime=None, lpep_pickup_datetime="x"),
    ]
    return spark.createDataFrame(rows, trips.TRIP_ENTITY_SCHEMA)


def test_kind_properties_are_the_filled_columns(entities):
    assert trips.kind_properties(entities) == PROPS


def test_cleaning_rules(spark, entities):
    prep = trips.prepare_cleaning(entities)
    assert prep.properties == PROPS
    kept = sorted(r.fare_amount for r in prep.cleaned().collect())
    assert kept == ["-19", "10", "11", "7"]
    assert (prep.raw_rows, prep.complete_rows, prep.cleaned_rows) == (7, 6, 4)
    stages = [tuple(r) for r in prep.stage_counts(spark).collect()]
    assert stages == [("raw", 7), ("after_null_drop", 6), ("after_key_drop", 4)]
    rejects = sorted(tuple(r) for r in prep.rejects().collect())
    assert rejects == [(3, "repeated_key", 2), (4, "repeated_key", 2), (6, "missing_value", None)]


def test_given_properties_skip_discovery_and_agree(entities):
    found = trips.prepare_cleaning(entities)
    given = trips.prepare_cleaning(entities, properties=PROPS)
    assert sorted(map(tuple, found.cleaned().collect())) == sorted(map(tuple, given.cleaned().collect()))


def test_other_kind_has_its_own_properties(entities):
    prep = trips.prepare_cleaning(entities, kind="GreenTripdata2019")
    assert "lpep_pickup_datetime" in prep.properties
    assert "tpep_pickup_datetime" not in prep.properties
    assert prep.raw_rows == 1


def test_publishing_replaces_and_cleaning_is_idempotent(spark, entities):
    target = scratch_path(spark, "trips_test")
    trips.clean_trips(entities, target)
    first = sorted(map(tuple, read_files(spark, target).collect()))
    trips.clean_trips(entities, target)
    second = read_files(spark, target)
    assert sorted(map(tuple, second.collect())) == first
    assert second.columns == PROPS
    again = trips.prepare_cleaning(
        second.withColumn("entity_id", F.monotonically_increasing_id()))
    assert sorted(map(tuple, again.cleaned().collect())) == first


def test_rerun_after_a_stopped_run_leaves_no_stale_files(spark, entities):
    target = scratch_path(spark, "trips_partial")
    spark.range(3).write.parquet(os.path.join(target, "leftover"))
    trips.clean_trips(entities, target)
    assert read_files(spark, target).count() == 4


def test_failed_rerun_leaves_the_earlier_output(spark):
    target = scratch_path(spark, "failed_rerun")
    write_files(spark.range(5), target)
    with pytest.raises(Exception, match="made to fail"):
        write_files(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), target)
    assert read_files(spark, target).count() == 5


def test_typed_trips_never_fail(spark, entities):
    typed = trips.typed_trips(trips.prepare_cleaning(entities).cleaned())
    assert typed.columns[:3] == ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    dist = sorted((r.trip_distance is None) for r in typed.collect())
    assert dist.count(True) == 1


def test_summary_job_reads_back_what_it_wrote(spark, entities):
    job = trips.run_trip_job(entities, scratch_path(spark, "trip_job_test"))
    rows = [tuple(r) for r in job.summary.by_passenger_count.collect()]
    assert rows == [("1", 3, 0.5), ("0", 1, None)]
    assert job.summary.preview.count() == 4
    assert job.summary.describe.columns[0] == "summary"


def test_cleaning_scans_only_the_kind_and_broadcasts_the_small_key_set(entities):
    plan = trips.prepare_cleaning(entities).cleaned()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_many_repeated_keys_are_left_out_without_sorting_the_trips(spark, entities, monkeypatch):
    no_zone = [_entity(11, fare="12", do=None), _entity(12, fare="12", do=None), _entity(13, fare="13", do=None),
               _entity(14, fare="", pu=""), _entity(15, fare="", pu="")]
    entities = entities.unionAll(spark.createDataFrame(no_zone, trips.TRIP_ENTITY_SCHEMA))
    written = []

    def write(df, target, fmt):
        written.extend([sorted(r.fare_amount for r in df.collect()), df._jdf.queryExecution().executedPlan().toString()])

    monkeypatch.setattr(trips, "write_files", write)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        trips.clean_trips(entities, "not written", properties=[c for c in PROPS if c != "DOLocationID"])
    fares, plan = written
    assert fares == ["-19", "10", "11", "13", "7"]
    ran = plan.split("== Initial Plan ==")[0]
    assert "ShuffledHashJoin" in ran and "Sort" not in ran
