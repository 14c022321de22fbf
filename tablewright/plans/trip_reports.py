"""Reports on the cleaned trips: where taxis pile up or run short, and what a trip will cost."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.dates import text_to_timestamp
from tablewright.functions.numbers import text_to_double
from tablewright.plans.trips import TRIP_KEY, clean_all_trip_kinds, clean_trip_entities
from tablewright.session import scratch_path

log = logging.getLogger(__name__)

LEARN_BEFORE = "2019-01-25 00:00:00"


def zone_balance(trips: DataFrame) -> DataFrame:
    """Departures and arrivals per zone and clock hour, and how many more taxis have come than gone since the
    zone's first hour.

    A departure or arrival without its zone or time is left out; the trip's other half still counts.
    """
    def half(zone: str, time: str, step: int):
        t = F.col(time)
        hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))
        return F.struct(F.col(zone).alias("zone"), hour.alias("hour"), F.lit(step).alias("step"))

    halves = trips.select(F.inline(F.array(half("PULocationID", "pickup_datetime", -1), half("DOLocationID", "dropoff_datetime", 1))))
    hourly = (halves.where(F.col("zone").isNotNull() & F.col("hour").isNotNull()).groupBy("zone", "hour")
              .agg(F.count_if(F.col("step") < 0).alias("departures"), F.count_if(F.col("step") > 0).alias("arrivals")))
    so_far = Window.partitionBy("zone").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))


def _priced(trips: DataFrame) -> DataFrame:
    """Trips whose fare, distance and pickup time can be read."""
    typed = trips.withColumns({"fare": text_to_double("fare_amount"), "miles": text_to_double("trip_distance"), "pickup": text_to_timestamp("tpep_pickup_datetime")})
    return typed.dropna(subset=["fare", "miles", "pickup"])


def learn_fares(trips: DataFrame, path: str) -> bool:
    """Fit fare to distance over ``trips`` and save the model at ``path``; False if there is nothing to learn from."""
    priced = _priced(trips).select("fare", "miles")
    if priced.isEmpty():
        return False
    features = VectorAssembler(inputCols=["miles"], outputCol="features")
    fit = LinearRegression(labelCol="fare", predictionCol="estimated_fare", solver="normal").fit(features.transform(priced))
    PipelineModel([features, fit]).write().overwrite().save(path)
    return True


def estimate_fares(trips: DataFrame, path: str | None) -> DataFrame:
    """Trips with ``estimated_fare`` by the model saved at ``path``, or NULL without one. Only the distance is used."""
    priced = _priced(trips)
    if path is None:
        return priced.withColumn("estimated_fare", F.lit(None).cast("double"))
    return PipelineModel.load(path).transform(priced).drop("features")


# ---------------------------------------------------------------- queries over a table folder


def zone_taxi_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly departures, arrivals and running surplus of taxis per zone, over trips of every kind."""
    return zone_balance(clean_all_trip_kinds(spark, folder))


def trip_fare_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Learn fares from the trips before LEARN_BEFORE, then estimate all later ones."""
    trips = clean_trip_entities(spark, folder)
    early = text_to_timestamp("tpep_pickup_datetime") < F.lit(LEARN_BEFORE).cast("timestamp_ntz")
    model = scratch_path(spark, "fare_model")
    estimated = estimate_fares(trips.where(~early), model if learn_fares(trips.where(early), model) else None)
    log.info("mean absolute difference of the estimates: %s", estimated.agg(F.avg(F.abs(F.col("estimated_fare") - F.col("fare")))).first()[0])
    return estimated.select(*TRIP_KEY, "trip_distance", "estimated_fare")
