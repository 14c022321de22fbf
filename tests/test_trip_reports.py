"""Trips of every kind, and fare estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans.trip_reports import estimate_fares, learn_fares, trip_fare_estimate, zone_taxi_balance
from tablewright.plans.trips import ALL_KINDS_ORDER, clean_kinds, clean_trip_entities, read_trips, trip_typed
from tablewright.session import scratch_path
from tablewright.sources.files import read_files


def _all_kinds(entities):
    target = scratch_path(entities.sparkSession, "kinds")
    clean_kinds(entities, target)
    return read_files(entities.sparkSession, target)


def test_kinds_without_rows_or_values_have_typed_nulls(spark, odd):
    entities = read_trips(spark, odd)
    whole = _all_kinds(entities)
    for part in (entities.where("kind LIKE 'Yellow%'"), entities.withColumn("ehail_fee", F.lit(None).cast("string")), entities.limit(0)):
        got = _all_kinds(part)
        assert got.columns == list(ALL_KINDS_ORDER) and got.dtypes == whole.dtypes
    yellow = whole.where("kind LIKE 'Yellow%'")
    assert yellow.count() == trip_typed(spark, odd).count()


def test_estimates_use_distance_only_and_beat_the_mean_fare(spark, sf001):
    got = trip_fare_estimate(spark, sf001)
    rows = got.select("estimated_fare", F.col("fare_amount").cast("double").alias("fare")).toPandas()
    early = clean_trip_entities(spark, sf001).where("tpep_pickup_datetime < '2019-01-25'").selectExpr("avg(try_cast(fare_amount AS double))").first()[0]
    assert rows.estimated_fare.notna().all()
    assert (rows.estimated_fare - rows.fare).abs().mean() < 0.3 * (rows.fare - early).abs().mean()


def test_nothing_to_learn_from(spark, sf001):
    trips = clean_trip_entities(spark, sf001)
    assert not learn_fares(trips.limit(0), scratch_path(spark, "model"))
    assert estimate_fares(trips.limit(5), None).where("estimated_fare IS NOT NULL").count() == 0


def test_last_balance_is_all_arrivals_minus_all_departures(spark, odd):
    zones = zone_taxi_balance(spark, odd).groupBy("zone").agg(F.max_by("balance", "hour").alias("last"), F.sum(F.col("arrivals") - F.col("departures")).alias("all"))
    assert zones.where("last <> all").count() == 0
