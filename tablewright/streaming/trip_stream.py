"""Streaming trip jobs: running counts, and a cleaned table kept current as entities land.

Both jobs read landing files with Structured Streaming and keep their
progress (offsets and aggregation state) in a checkpoint folder, so a stopped
job restarts where it left off: no file is read twice and none is skipped.

Cleaning as a stream. The batch rule -- drop every row whose trip key occurs
more than once among the complete rows -- means a row published earlier must
be withdrawn when a later row repeats its key. Streaming state holds each trip
key, how often it was seen and its first row. Every batch writes the rows whose
key is new and unrepeated, beside the keys that are repeated, and then one marker
that publishes both. The table is the published
rows without the published repeated keys, so a reader sees whole batches only,
also while one is being written. A batch replayed after a failure writes the
same folder again unless its marker stands. Rows with a missing property go
to a quarantine folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.operators.cleaning import any_missing
from tablewright.plans.trips import DEFAULT_KIND, PUBLISHED_ORDER, TRIP_KEY
from tablewright.session import scratch_path
from tablewright.sources.files import read_files, write_files

#: Folders of the cleaned table: what each batch found for its keys, and the batches to be read.
KEYS, PUBLISHED = "keys", "published"


def _stream(spark: SparkSession, source: str, schema: StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_trip_counts(spark: SparkSession, source: str, schema: StructType, target: str,
                    checkpoint: str, kind: str = DEFAULT_KIND,
                    max_files_per_trigger: int | None = None) -> None:
    """Count arriving entities of ``kind`` per passenger count; process what has landed, then stop.

    The counts (one row per passenger count, so the state stays small) are
    rewritten to ``target`` after every micro-batch.
    """
    rows = _stream(spark, source, schema, max_files_per_trigger)
    counts = (rows.where(F.col("kind") == F.lit(kind)).groupBy("passenger_count")
              .agg(F.count(F.lit(1)).alias("trips")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_files(batch, target)

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_trip_cleaning(spark: SparkSession, source: str, schema: StructType, target: str,
                      checkpoint: str, quarantine: str, kind: str = DEFAULT_KIND,
                      properties: Sequence[str] = PUBLISHED_ORDER,
                      key: Sequence[str] = TRIP_KEY,
                      max_files_per_trigger: int | None = None) -> None:
    """Keep ``target`` equal to the batch cleaning of every entity of ``kind`` that has landed.

    Processes what has landed, then stops; run it again (on a schedule or after
    a stop) to continue. Read the published table with :func:`read_cleaned`.
    """
    props, key = list(properties), list(key)
    rows = _stream(spark, source, schema, max_files_per_trigger).where(F.col("kind") == F.lit(kind))
    rows = rows.select(*props)

    def publish(changed: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_published(spark, target):
            changed.write.format("noop").mode("overwrite").save()  # only brings the state up to date
            return
        alone = F.col("count") == 1
        columns = [F.col(p) if p in key else F.when(alone, F.col(f"others.{p}")).alias(p) for p in props]
        changed.select(*columns, F.when(alone, 0).otherwise(1).alias("repeated")).write.mode("overwrite").partitionBy("repeated").parquet(f"{target}/{KEYS}/batch={batch_id}")
        _mark_published(spark, target, batch_id)

    # An empty batch gives the table its columns before any row lands.
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(f"{target}/{KEYS}/batch=-1/repeated=0")
    _mark_published(spark, target, -1)
    others = F.struct(*[p for p in props if p not in key])
    seen = rows.where(~any_missing(rows, props)).groupBy(*key).agg(F.count(F.lit(1)).alias("count"), F.first(others).alias("others"))
    queries = [(rows.where(any_missing(rows, props)).writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(quarantine)),
               (seen.writeStream.outputMode("update").foreachBatch(publish)
                .option("checkpointLocation", f"{checkpoint}/rows").trigger(availableNow=True).start())]
    for query in queries:
        query.awaitTermination()


def _mark_published(spark: SparkSession, target: str, batch_id: int) -> None:
    """Publish everything up to a batch by one small file, which appears as a whole or not at all."""
    spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch")).write.mode("append").parquet(f"{target}/{PUBLISHED}")


def _last_published(spark: SparkSession, target: str) -> int:
    return read_files(spark, f"{target}/{PUBLISHED}", schema="batch long").agg(F.max("batch")).first()[0]


def read_cleaned(spark: SparkSession, target: str, key: Sequence[str] = TRIP_KEY) -> DataFrame:
    """The cleaned table as of the last batch that :func:`run_trip_cleaning` published.

    Repeated keys are read from files, so the planner broadcasts them when their size is under the
    broadcast limit and shuffles both sides otherwise.
    """
    seen = read_files(spark, f"{target}/{KEYS}").where(F.col("batch") <= _last_published(spark, target))
    rows = seen.where("repeated = 0").drop("batch", "repeated")
    return rows.join(seen.where("repeated = 1").select(*key), list(key), "left_anti").select(*rows.columns)


# ---------------------------------------------------------------- queries over a table folder


def _source(folder: str) -> str:
    return f"{folder.rstrip('/')}/trip_entities*.parquet"


def trip_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running trip counts per passenger count over the trip entities read as a stream."""
    schema = spark.read.parquet(_source(folder)).schema
    target = scratch_path(spark, "trip_counts_stream")
    run_trip_counts(spark, _source(folder), schema, target, f"{target}_checkpoint")
    return read_files(spark, target, "parquet")


def trip_entity_stream_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned trip table kept current by the streaming cleaning job."""
    schema = spark.read.parquet(_source(folder)).schema
    target = scratch_path(spark, "trip_stream_clean")
    run_trip_cleaning(spark, _source(folder), schema, target, f"{target}_checkpoint",
                      f"{target}_quarantine")
    return read_cleaned(spark, target)
