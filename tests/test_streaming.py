"""Streaming jobs fed by landing files across several runs, compared with the batch jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tablewright.plans import trips
from tablewright.plans.warehouse import FACT_SCHEMA
from tablewright.session import scratch_path
from tablewright.sources.files import read_files
from tablewright.streaming.indicator_stream import read_fact_table, run_incremental_load
from tablewright.streaming.trip_stream import PUBLISHED, read_cleaned, run_trip_cleaning, run_trip_counts

NAMES = [f.split(" ")[0] for f in trips.TRIP_ENTITY_SCHEMA.split(", ")]


def _entity(eid, fare, passengers="1", tip="1"):
    values = {"entity_id": eid, "kind": trips.DEFAULT_KIND, "fare_amount": fare,
              "tpep_pickup_datetime": "2019-01-01 00:00:00",
              "tpep_dropoff_datetime": "2019-01-01 00:10:00", "passenger_count": passengers,
              "tip_amount": tip, "trip_distance": ".50", "store_and_fwd_flag": "N",
              "lpep_pickup_datetime": None, "lpep_dropoff_datetime": None, "ehail_fee": None,
              "trip_type": None}
    return tuple(values.get(n, "1") for n in NAMES)


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, trips.TRIP_ENTITY_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, name))


def _batch_clean(spark, rows):
    entities = spark.createDataFrame(rows, trips.TRIP_ENTITY_SCHEMA)
    return sorted(map(tuple, trips.prepare_cleaning(entities, properties=list(
        trips.PUBLISHED_ORDER)).cleaned().collect()))


def test_stream_cleaning_withdraws_repeated_keys_across_restarts(spark):
    landing = scratch_path(spark, "landing_trips")
    target = scratch_path(spark, "stream_clean")
    schema = spark.createDataFrame([], trips.TRIP_ENTITY_SCHEMA).schema
    source = landing + "/*/*.parquet"

    first = [_entity(1, "7"), _entity(2, "8"), _entity(3, "9", tip=None)]
    _land(spark, landing, "a", first)
    run_trip_cleaning(spark, source, schema, target, target + "_ck", target + "_q",
                      max_files_per_trigger=1)
    assert sorted(map(tuple, read_cleaned(spark, target).collect())) == _batch_clean(spark, first)

    second = [_entity(4, "7", passengers="2"), _entity(5, "10")]
    third = [_entity(5, "10"), _entity(6, "11")]
    _land(spark, landing, "b", second)
    _land(spark, landing, "c", third)
    run_trip_cleaning(spark, source, schema, target, target + "_ck", target + "_q",
                      max_files_per_trigger=1)
    everything = first + second + third
    got = sorted(map(tuple, read_cleaned(spark, target).collect()))
    assert got == _batch_clean(spark, everything)
    assert [r[7] for r in got] == ["11", "8"]
    assert spark.read.parquet(target + "_q").count() == 1

    run_trip_cleaning(spark, source, schema, target, target + "_ck", target + "_q")
    assert sorted(map(tuple, read_cleaned(spark, target).collect())) == got


def test_readers_see_whole_batches_only(spark):
    landing, target = scratch_path(spark, "landing_whole"), scratch_path(spark, "stream_whole")
    schema = spark.createDataFrame([], trips.TRIP_ENTITY_SCHEMA).schema
    run = lambda: run_trip_cleaning(spark, landing + "/*/*.parquet", schema, target, target + "_ck", target + "_q")
    fares = lambda: sorted(r.fare_amount for r in read_cleaned(spark, target).collect())
    _land(spark, landing, "a", [_entity(1, "7"), _entity(2, "8")])
    run()
    before = set(os.listdir(f"{target}/{PUBLISHED}".replace("file:", "")))
    _land(spark, landing, "b", [_entity(3, "7"), _entity(4, "9")])
    run()
    assert fares() == ["8", "9"]

    # As a reader sees it, and as a stopped job leaves it, before the second batch's marker is written.
    folder = f"{target}/{PUBLISHED}".replace("file:", "")
    for name in set(os.listdir(folder)) - before:
        os.remove(os.path.join(folder, name))
    assert fares() == ["7", "8"]
    commits = os.path.join((target + "_ck").replace("file:", ""), "rows", "commits")
    for _ in range(2):  # The second time the marker stands, and only the progress is lost.
        for name in ("1", ".1.crc"):
            os.remove(os.path.join(commits, name))
        run()
        assert fares() == ["8", "9"]
    _land(spark, landing, "c", [_entity(5, "9"), _entity(6, "10")])
    run()
    assert fares() == ["10", "8"]


def test_stream_counts_survive_restarts(spark):
    landing = scratch_path(spark, "landing_counts")
    target = scratch_path(spark, "stream_counts")
    schema = spark.createDataFrame([], trips.TRIP_ENTITY_SCHEMA).schema
    source = landing + "/*/*.parquet"
    _land(spark, landing, "a", [_entity(1, "7"), _entity(2, "7", passengers="2")])
    run_trip_counts(spark, source, schema, target, target + "_ck")
    _land(spark, landing, "b", [_entity(1, "7"), _entity(3, "9", passengers=None)])
    run_trip_counts(spark, source, schema, target, target + "_ck")
    run_trip_counts(spark, source, schema, target, target + "_ck")
    got = {r.passenger_count: r.trips for r in read_files(spark, target).collect()}
    assert got == {"1": 2, "2": 1, None: 1}


def test_incremental_fact_load_collapses_repeats_across_files(spark):
    landing = scratch_path(spark, "landing_facts")
    target = scratch_path(spark, "fact_stream")
    header = "country_name,country_code,indicator_name,indicator_code,value,year\n"
    files = {
        "f1.csv": "N,AAA,x,C1,1.5,2013\nN,AAA,x,C1,1.5,2013\nN,AAA,x,,2.0,2013\n",
        "f2.csv": "N,AAA,x,C1,1.5,2013\nN,AAA,x,C2,NaN,2012\n",
        "f3.csv": "N,AAA,x,C2,NaN,2012\nM,BBB,y,C3,,19\n",
    }
    os.makedirs(landing.replace("file:", ""), exist_ok=True)
    for i, (name, body) in enumerate(files.items()):
        with open(os.path.join(landing.replace("file:", ""), name), "w") as f:
            f.write(header + body)
        if i == 1:
            run_incremental_load(spark, landing, target, target + "_ck", max_files_per_trigger=1)
    run_incremental_load(spark, landing, target, target + "_ck")
    rows = read_fact_table(spark, target)
    assert rows.count() == 3
    expected = (spark.read.schema(FACT_SCHEMA).option("header", "true").csv(landing)
                .where(F.col("indicator_code").isNotNull()).distinct().count())
    assert expected == 3
    assert {r.indicator_code for r in rows.collect()} == {"C1", "C2", "C3"}

    # As if the job had stopped after writing its last batch but before recording it.
    commits = os.path.join((target + "_ck").replace("file:", ""), "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run_incremental_load(spark, landing, target, target + "_ck")
    assert read_fact_table(spark, target).count() == 3


def test_incremental_fact_load_tells_rows_apart_by_their_nulls(spark):
    """Made-up rows that hold the same values in other columns arrive in separate files."""
    landing, target = scratch_path(spark, "landing_nulls"), scratch_path(spark, "fact_nulls")
    os.makedirs(landing.replace("file:", ""))
    for k, row in enumerate(["Q,,x,C1,1.5,2013", ",Q,x,C1,1.5,2013", "Q,,x,C1,1.5,2013", ",,x,C1,0.0,2013", ",,x,C1,-0.0,2013"]):
        with open(os.path.join(landing.replace("file:", ""), f"{k}.csv"), "w") as f:
            f.write("country_name,country_code,indicator_name,indicator_code,value,year\n" + row + "\n")
        run_incremental_load(spark, landing, target, target + "_ck")
    rows = read_fact_table(spark, target)
    assert rows.columns == ["country_name", "country_code", "indicator_name", "indicator_code", "value", "year", "dateYear"]
    assert sorted((r.country_name or "", r.country_code or "", r.value) for r in rows.collect()) == [("", "", 0.0), ("", "Q", 1.5), ("Q", "", 1.5)]
