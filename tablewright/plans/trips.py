"""Taxi trip entities: cleaning, publishing and summaries.

Trips arrive as schemaless entities whose properties are all text. The
cleaning job keeps one entity kind, drops every entity with a missing
property, then drops every entity whose trip key (fare, drop-off zone, pickup
zone, pickup time) occurs more than once -- no copy is kept, since a repeated
import cannot tell which copy is right. The survivors are published unchanged
as text; the summaries read numbers out of that text without failing on junk.

Scale notes. The kind filter is pushed into the Parquet scan. The repeated
trip keys are counted with a partial aggregation (a hot key collapses per task
before the shuffle) and materialised with their measured size; the rows are
then anti-joined against them by broadcast when that size fits, so the full
rows are never shuffled in the usual case. Row counts and missing-value
counts of every step are observed during those same passes, not recounted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tablewright.functions.dates import text_to_timestamp
from tablewright.functions.numbers import text_to_double, text_to_int
from tablewright.operators.cleaning import (
    KEY_COUNT,
    any_missing,
    drop_null_rows,
    drop_repeated_keys,
    later_occurrences,
    with_repeat_counts,
)
from tablewright.operators.profiling import (
    approx_quantiles,
    counts_report,
    null_fraction,
    numeric_describe,
    quartile_summary,
    schema_report,
    text_describe,
)
from tablewright.operators.quantiles import grouped_exact_quantiles
from tablewright.operators.ranking import preview
from tablewright.session import scratch_path, session_settings
from tablewright.sources.entities import entity_properties
from tablewright.sources.files import read_files, read_table, write_files
from tablewright.sources.tables import KeySet, ScratchTables, materialize

log = logging.getLogger(__name__)

TRIP_TABLE = "trip_entities"
DEFAULT_KIND = "YellowTripdata2019"
ENTITY_ID = "entity_id"

# Every property an exported trip entity may carry, all held as text.
TRIP_ENTITY_SCHEMA = (
    "entity_id BIGINT, kind STRING, VendorID STRING, tpep_pickup_datetime STRING, "
    "tpep_dropoff_datetime STRING, lpep_pickup_datetime STRING, lpep_dropoff_datetime STRING, "
    "passenger_count STRING, trip_distance STRING, RatecodeID STRING, store_and_fwd_flag STRING, "
    "PULocationID STRING, DOLocationID STRING, payment_type STRING, fare_amount STRING, "
    "extra STRING, mta_tax STRING, tip_amount STRING, tolls_amount STRING, "
    "improvement_surcharge STRING, total_amount STRING, ehail_fee STRING, trip_type STRING"
)

# The trip key: a repeated import of one trip repeats these four properties.
TRIP_KEY = ("fare_amount", "DOLocationID", "PULocationID", "tpep_pickup_datetime")

# Column order of a published yellow-trip file, as the entity store exports it.
PUBLISHED_ORDER = (
    "tolls_amount", "store_and_fwd_flag", "kind", "RatecodeID", "mta_tax",
    "tpep_dropoff_datetime", "passenger_count", "fare_amount", "PULocationID",
    "total_amount", "payment_type", "extra", "tip_amount", "improvement_surcharge",
    "tpep_pickup_datetime", "DOLocationID", "trip_distance", "VendorID",
)

# Column order of typed trips: the order of the trip record definition.
TYPED_ORDER = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "lpep_pickup_datetime",
    "lpep_dropoff_datetime", "passenger_count", "trip_distance", "RatecodeID",
    "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "ehail_fee", "trip_type", "kind",
)

# Kinds of trips and the prefix of their pickup and drop-off times.
TRIP_KINDS = {DEFAULT_KIND: "tpep", "GreenTripdata2019": "lpep"}
# Columns of the table that holds trips of every kind.
ALL_KINDS_ORDER = (
    "kind", "VendorID", "pickup_datetime", "dropoff_datetime", "passenger_count", "trip_distance",
    "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID", "payment_type", "fare_amount",
    "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "ehail_fee", "trip_type",
)

# Typed forms of trip properties; all other properties stay text.
INTEGER_PROPERTIES = ("VendorID", "RatecodeID", "passenger_count", "PULocationID",
                      "DOLocationID", "payment_type", "trip_type")
DOUBLE_PROPERTIES = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount",
                     "tolls_amount", "improvement_surcharge", "total_amount", "ehail_fee")
TIMESTAMP_PROPERTIES = ("tpep_pickup_datetime", "tpep_dropoff_datetime",
                        "lpep_pickup_datetime", "lpep_dropoff_datetime")


def published_order(properties: Sequence[str]) -> list[str]:
    """Properties in publication order; unknown ones keep their relative order at the end."""
    rank = {c: i for i, c in enumerate(PUBLISHED_ORDER)}
    known = sorted((c for c in properties if c in rank), key=rank.__getitem__)
    return known + [c for c in properties if c not in rank]


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip entity table of a table folder."""
    return read_table(spark, folder, TRIP_TABLE)


def kind_rows(entities: DataFrame, kind: str = DEFAULT_KIND) -> DataFrame:
    """Entities of one kind (exact match, pushed down to the scan)."""
    return entities.where(F.col("kind") == F.lit(kind))


def kind_properties(entities: DataFrame, kind: str = DEFAULT_KIND) -> list[str]:
    """Properties of a kind: columns other than the id holding a value in one of its rows."""
    rows = kind_rows(entities, kind)
    found = entity_properties(rows, [c for c in entities.columns if c != ENTITY_ID])
    return published_order(found)


@dataclass
class TripCleaning:
    """One cleaning run over the entities of a kind, with what was measured on the way."""

    kind: str
    key: tuple[str, ...]
    properties: list[str]
    raw: DataFrame
    complete: DataFrame
    repeated: KeySet
    raw_rows: int
    present: dict[str, int]
    complete_rows: int
    written: dict = field(default_factory=dict)

    @property
    def cleaned_rows(self) -> int:
        return self.complete_rows - int(self.repeated.metrics["repeated_rows"])

    def cleaned(self) -> DataFrame:
        """Rows with every property present whose key occurs once; values unchanged."""
        kept = drop_repeated_keys(self.complete, self.key, self.repeated)
        return kept.select(*self.properties)

    def rejects(self) -> DataFrame:
        """Removed rows: ``(entity_id, reason, key_count)``."""
        missing = (self.raw.where(any_missing(self.raw, self.properties))
                   .select(ENTITY_ID, F.lit("missing_value").alias("reason"),
                           F.lit(None).cast("long").alias("key_count")))
        repeated = (with_repeat_counts(self.complete, self.key, self.repeated)
                    .select(ENTITY_ID, F.lit("repeated_key").alias("reason"),
                            F.col("key_count").cast("long")))
        return missing.unionByName(repeated)

    def stage_counts(self, spark: SparkSession) -> DataFrame:
        """Rows left after each step: raw, after_null_drop, after_key_drop."""
        return counts_report(spark, [("raw", self.raw_rows),
                                     ("after_null_drop", self.complete_rows),
                                     ("after_key_drop", self.cleaned_rows)])

    def null_fraction(self, spark: SparkSession) -> DataFrame:
        """Share of missing values per property, ordered by property name."""
        schema = StructType([StructField("column_name", StringType(), False),
                             StructField("null_fraction", DoubleType(), True)])
        rows = [(c, None if self.raw_rows == 0 else
                 (self.raw_rows - self.present[c]) / self.raw_rows)
                for c in sorted(self.properties)]
        return spark.createDataFrame(rows, schema)

    def present_counts(self, spark: SparkSession) -> DataFrame:
        """Present values per stage and property; after the null drop every property is present."""
        schema = StructType([StructField("stage", StringType(), False),
                             StructField("column_name", StringType(), False),
                             StructField("present", LongType(), False)])
        rows = [("raw", c, int(self.present[c])) for c in self.properties]
        rows += [("after_null_drop", c, int(self.complete_rows)) for c in self.properties]
        rows += [("after_key_drop", c, int(self.cleaned_rows)) for c in self.properties]
        return spark.createDataFrame(rows, schema)


MASK_BITS = 62


def _missing_masks(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Bit masks (62 columns per long) with a bit set for each missing column of the row."""
    masks = []
    for j in range(0, len(columns), MASK_BITS):
        bits = [F.when(any_missing(df, [c]), F.lit(1 << b)).otherwise(F.lit(0))
                for b, c in enumerate(columns[j:j + MASK_BITS])]
        masks.append(sum(bits[1:], bits[0]).cast("long").alias(f"_mask{j // MASK_BITS}"))
    return masks


def prepare_cleaning(entities: DataFrame, kind: str = DEFAULT_KIND,
                     properties: Sequence[str] | None = None,
                     key: Sequence[str] = TRIP_KEY) -> TripCleaning:
    """Measure the entities of ``kind`` and materialise their repeated trip keys, in one pass.

    The kind's properties need not be known up front. Every candidate column is
    either a property (a value in some row) or empty in every row, so a row is
    complete -- no property missing -- exactly when its number of missing
    candidates equals the number of empty candidates. The pass counts rows per
    (trip key, mask of missing candidates) with a partial aggregation, which
    shuffles only key columns and masks; after the shuffle it sums, over those
    groups, the rows, the present values per candidate and a histogram of
    missing counts, and it writes the groups seen more than once. Once it
    finishes, the empty candidates are known, and the repeated keys among
    complete rows are the written groups with the matching missing count.

    The sums are observed after the shuffle, in the tasks that write, which
    Spark counts once each even when an executor is lost and earlier stages
    re-run. With ``properties`` given, only those are candidates.
    """
    key = tuple(key)
    given = properties is not None
    candidates = (published_order(list(properties)) if given
                  else published_order([c for c in entities.columns if c != ENTITY_ID]))
    extra_key = [k for k in key if k not in candidates]
    raw_all = kind_rows(entities, kind).select(ENTITY_ID, *candidates, *extra_key)
    masks = _missing_masks(raw_all, candidates)
    mask_names = [f"_mask{j}" for j in range(len(masks))]

    groups = (raw_all.select(*key, *masks).groupBy(*key, *mask_names)
              .agg(F.count(F.lit(1)).alias(KEY_COUNT)))
    missing = sum((F.bit_count(F.col(m)) for m in mask_names[1:]), F.bit_count(F.col(mask_names[0])))
    groups = groups.withColumn("_missing", missing.cast("int"))

    def bit_clear(i: int) -> Column:
        word, bit = divmod(i, MASK_BITS)
        return (F.col(mask_names[word]).bitwiseAND(F.lit(1 << bit))) == 0

    count = F.col(KEY_COUNT)
    zero = F.lit(0)
    obs = Observation("raw_entities")
    observed = groups.observe(
        obs, F.coalesce(F.sum(count), zero).alias("rows"),
        *[F.coalesce(F.sum(F.when(bit_clear(i), count)), zero).alias(f"p{i}")
          for i in range(len(candidates))],
        *[F.coalesce(F.sum(F.when(F.col("_missing") == m, count)), zero).alias(f"m{m}")
          for m in range(len(candidates) + 1)])
    table, metrics = materialize(
        observed.where(count > 1).drop(*mask_names), "repeated_trip_keys",
        extra_metrics=[F.coalesce(F.sum(F.when(F.col("_missing") == m, count)), zero).alias(f"r{m}")
                       for m in range(len(candidates) + 1)])
    raw_m = obs.get
    present = {c: int(raw_m[f"p{i}"]) for i, c in enumerate(candidates)}
    props = list(candidates) if given else [c for c in candidates if present[c] > 0]
    # A kind without rows has the published columns and no rows.
    props = props or [c for c in PUBLISHED_ORDER if c in candidates]
    empty = len(candidates) - len(props)
    repeated = KeySet(table.where(F.col("_missing") == empty).drop("_missing"), key,
                      int(metrics["rows"]), int(metrics["bytes"]),
                      {**metrics, "repeated_rows": int(metrics[f"r{empty}"])})
    raw = raw_all.select(ENTITY_ID, *props, *[k for k in key if k not in props])
    return TripCleaning(
        kind=kind, key=key, properties=props, raw=raw,
        complete=drop_null_rows(raw, props), repeated=repeated,
        raw_rows=int(raw_m["rows"]), present={c: present[c] for c in props},
        complete_rows=int(raw_m[f"m{empty}"]))


def clean_trips(entities: DataFrame, target: str, kind: str = DEFAULT_KIND,
                properties: Sequence[str] | None = None, fmt: str = "parquet",
                rejects_target: str | None = None) -> TripCleaning:
    """Clean the entities of ``kind`` and publish them to ``target``, replacing earlier output.

    Optionally writes the removed rows with their reason to ``rejects_target``.
    A failed write raises and leaves the earlier output in place; readers
    (:func:`tablewright.sources.files.read_files`) see one whole run or the other.
    """
    prep = prepare_cleaning(entities, kind, properties)
    for c in sorted(prep.properties):
        share = (prep.raw_rows - prep.present[c]) / prep.raw_rows if prep.raw_rows else None
        log.info("missing share of %s: %s", c, share)
    log.info("%s rows of kind %s; %s after dropping incomplete rows", prep.raw_rows, kind,
             prep.complete_rows)
    obs = Observation("published_trips")
    out = prep.cleaned().observe(obs, F.count(F.lit(1)).alias("rows"))
    # Repeated keys too large to broadcast are hashed, each task its share, so that no task sorts its trips. Spark
    # still sorts where a share is larger than a partition should be.
    spark = entities.sparkSession
    share = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    with session_settings(spark, {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": share}):
        write_files(out, target, fmt)
    prep.written["rows"] = int(obs.get["rows"])
    log.info("%s rows after dropping repeated trip keys, written to %s", prep.written["rows"], target)
    if rejects_target:
        write_files(prep.rejects(), rejects_target, fmt)
    return prep


def typed_trips(trips: DataFrame) -> DataFrame:
    """Trip properties in typed form; malformed text becomes NULL, never an error."""
    order = [c for c in TYPED_ORDER if c in trips.columns]
    order += [c for c in trips.columns if c not in order]
    cols = []
    for c in order:
        if c in INTEGER_PROPERTIES:
            cols.append(text_to_int(c).alias(c))
        elif c in DOUBLE_PROPERTIES:
            cols.append(text_to_double(c).alias(c))
        elif c in TIMESTAMP_PROPERTIES:
            cols.append(text_to_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return trips.select(*cols)


def _property_type(name: str) -> str:
    """Type of a typed trip property, for kinds that do not have it."""
    if name in INTEGER_PROPERTIES:
        return "int"
    if name in DOUBLE_PROPERTIES:
        return "double"
    return "timestamp_ntz" if name.endswith("_datetime") else "string"


def clean_kinds(entities: DataFrame, target: str, kinds: Mapping[str, str] = TRIP_KINDS) -> None:
    """Clean each kind on its own and publish all trips to ``target`` as one typed table.

    Keys are compared as text, before typing. A property that a kind does not have is NULL.
    """
    parts, counts = [], {}
    for kind, prefix in kinds.items():
        names = {f"{prefix}_{event}_datetime": f"{event}_datetime" for event in ("pickup", "dropoff")}
        key = [c.replace("tpep", prefix) for c in TRIP_KEY]
        cleaning = prepare_cleaning(entities, kind, key=key)
        log.info("%s: %s rows, %s complete", kind, cleaning.raw_rows, cleaning.complete_rows)
        counts[kind] = Observation(f"published_{kind}")
        rows = typed_trips(cleaning.cleaned()).observe(counts[kind], F.count(F.lit(1)).alias("rows")).withColumnsRenamed(names)
        parts.append(rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(_property_type(c)).alias(c) for c in ALL_KINDS_ORDER]))
    write_files(reduce(DataFrame.unionAll, parts), target)
    for kind, seen in counts.items():
        log.info("%s: %s rows after dropping repeated trip keys", kind, seen.get["rows"])


def mean_distance(trips: DataFrame) -> DataFrame:
    """``avg_trip_distance`` over the distances that read as numbers."""
    return trips.agg(F.avg(text_to_double("trip_distance")).alias("avg_trip_distance"))


def by_passenger_count(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per passenger count text, descending."""
    return (trips.groupBy("passenger_count")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(text_to_double("trip_distance")).alias("avg_trip_distance"))
            .orderBy(F.col("passenger_count").desc_nulls_last()))


@dataclass
class TripSummary:
    """The summaries of a published trip file."""

    describe: DataFrame
    mean_distance: DataFrame
    preview: DataFrame
    by_passenger_count: DataFrame


def summarise_trips(trips: DataFrame) -> TripSummary:
    """Descriptive summary, mean distance, a ten-row preview and per-passenger-count figures."""
    return TripSummary(describe=trips.describe(), mean_distance=mean_distance(trips),
                       preview=preview(trips, 10), by_passenger_count=by_passenger_count(trips))


@dataclass
class TripJob:
    cleaning: TripCleaning
    target: str
    summary: TripSummary


def run_trip_job(entities: DataFrame, target: str, kind: str = DEFAULT_KIND,
                 fmt: str = "parquet") -> TripJob:
    """Clean and publish, then summarise what was written (read back from ``target``).

    The summary only starts after the write has committed; it describes the
    rows as stored, not as computed.
    """
    spark = entities.sparkSession
    cleaning = clean_trips(entities, target, kind, fmt=fmt)
    written = read_files(spark, target, fmt)
    job = TripJob(cleaning, target, summarise_trips(written))
    for name in ("describe", "mean_distance", "preview", "by_passenger_count"):
        for row in getattr(job.summary, name).collect():
            log.info("%s: %s", name, row.asDict())
    return job


# ---------------------------------------------------------------- queries over a table folder


def _cleaned(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    return prepare_cleaning(read_trips(spark, folder), kind).cleaned()


def clean_trip_entities(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    """Clean one kind of trip entities, publish them as Parquet and return what was written."""
    target = scratch_path(spark, "clean_trip_entities")
    clean_trips(read_trips(spark, folder), target, kind)
    return read_files(spark, target, "parquet")


def rerun_clean_trip_entities(spark: SparkSession, folder: str,
                              kind: str = DEFAULT_KIND) -> DataFrame:
    """Run the cleaning job twice into one target; the second run replaces the first."""
    target = scratch_path(spark, "rerun_clean_trip_entities")
    entities = read_trips(spark, folder)
    clean_trips(entities, target, kind)
    clean_trips(entities, target, kind)
    return read_files(spark, target, "parquet")


def trip_null_fraction(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    """Share of missing values per property among the raw entities of a kind."""
    rows = kind_rows(read_trips(spark, folder), kind).drop(ENTITY_ID)
    return null_fraction(rows)


def trip_present_counts(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    """Present values per property: raw, after the null drop, after the key drop."""
    return prepare_cleaning(read_trips(spark, folder), kind).present_counts(spark)


def trip_cleaning_stage_counts(spark: SparkSession, folder: str,
                               kind: str = DEFAULT_KIND) -> DataFrame:
    """Rows left after each cleaning step."""
    return prepare_cleaning(read_trips(spark, folder), kind).stage_counts(spark)


def trip_rejects(spark: SparkSession, folder: str, kind: str = DEFAULT_KIND) -> DataFrame:
    """Removed entities with their reason, written beside the cleaned output."""
    target = scratch_path(spark, "clean_trip_entities")
    rejects = f"{target}_rejects"
    clean_trips(read_trips(spark, folder), target, kind, rejects_target=rejects)
    return read_files(spark, rejects, "parquet")


def repeated_trip_key_occurrences(spark: SparkSession, folder: str,
                                  kind: str = DEFAULT_KIND) -> DataFrame:
    """Second and later entities of each trip key among the raw entities, by entity id."""
    raw = kind_rows(read_trips(spark, folder), kind).select(ENTITY_ID, *TRIP_KEY)
    later = later_occurrences(raw, TRIP_KEY, [ENTITY_ID])
    return (later.select(ENTITY_ID, *TRIP_KEY, F.col("occurrence").cast("int"))
            .orderBy(ENTITY_ID))


def trip_entities_by_kind(spark: SparkSession, folder: str) -> DataFrame:
    """Entities and number of properties per kind in the raw store."""
    entities = read_trips(spark, folder)
    props = [c for c in entities.columns if c not in (ENTITY_ID,)]
    filled = [(F.count(F.col(c)) > 0).cast("int") for c in props]
    total = filled[0]
    for f in filled[1:]:
        total = total + f
    return (entities.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("entities"), total.cast("int").alias("properties")))


def trip_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips with typed properties."""
    return typed_trips(_cleaned(spark, folder))


def trip_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of every cleaned trip column, text extremes."""
    cleaned = _cleaned(spark, folder)
    return text_describe(cleaned, cleaned.columns)


def trip_describe_text(spark: SparkSession, folder: str) -> DataFrame:
    """Spark's describe table of the cleaned trips: five statistic rows, all cells text."""
    return _cleaned(spark, folder).describe()


def trip_numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    """count, mean, stddev, min and max of the typed numeric trip columns."""
    typed = typed_trips(_cleaned(spark, folder))
    numeric = [c for c in typed.columns if c in INTEGER_PROPERTIES or c in DOUBLE_PROPERTIES]
    return numeric_describe(typed, numeric)


def trip_mean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Average trip distance over all cleaned trips."""
    return mean_distance(_cleaned(spark, folder))


def trip_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Ten cleaned trips."""
    return preview(_cleaned(spark, folder), 10)


def trips_by_passenger_count(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned trips per passenger count, passenger count descending."""
    return (_cleaned(spark, folder).groupBy("passenger_count")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.col("passenger_count").desc_nulls_last()))


def mean_distance_by_passenger_count(spark: SparkSession, folder: str) -> DataFrame:
    """Average distance of the cleaned trips per passenger count."""
    return (_cleaned(spark, folder).groupBy("passenger_count")
            .agg(F.avg(text_to_double("trip_distance")).alias("avg_trip_distance")))


def trip_clean_and_summarise(spark: SparkSession, folder: str) -> DataFrame:
    """The whole trip job; returns trips and mean distance per passenger count of the written rows."""
    job = run_trip_job(read_trips(spark, folder), scratch_path(spark, "trip_job"))
    return job.summary.by_passenger_count


def trips_by_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, mean distance and total fare per pickup zone."""
    return (_cleaned(spark, folder).groupBy("PULocationID")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(text_to_double("trip_distance")).alias("avg_trip_distance"),
                 F.sum(text_to_double("fare_amount")).alias("total_fare")))


def trips_by_pickup_date(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean distance per calendar day of pickup."""
    typed = typed_trips(_cleaned(spark, folder))
    return (typed.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_distance").alias("avg_trip_distance")))


def fare_totals_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, summed fares and summed totals per payment type."""
    return (_cleaned(spark, folder).groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum(text_to_double("fare_amount")).alias("total_fare"),
                 F.sum(text_to_double("total_amount")).alias("total_amount_sum")))


def trip_distance_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean, std, min, quartiles and max of cleaned trip distances."""
    typed = typed_trips(_cleaned(spark, folder))
    return quartile_summary(typed.select("trip_distance"), ["trip_distance"])


def trip_distance_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of cleaned trip distances from a bounded sketch."""
    typed = typed_trips(_cleaned(spark, folder))
    return approx_quantiles(typed, "trip_distance")


def trip_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Names and types of the published trip file as read back from storage."""
    written = clean_trip_entities(spark, folder)
    return schema_report(spark, written).select("column_name", "data_type", "nullable")


def clean_trips_to_orc(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned trips as ORC and read them back."""
    target = scratch_path(spark, "clean_trips_orc")
    clean_trips(read_trips(spark, folder), target, fmt="orc")
    return read_files(spark, target, "orc")


def clean_trips_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the cleaned trips as JSON lines and read them back with every column as text."""
    target = scratch_path(spark, "clean_trips_json")
    prep = clean_trips(read_trips(spark, folder), target, fmt="json")
    schema = StructType([StructField(c, StringType(), True) for c in prep.properties])
    return read_files(spark, target, "json", schema=schema)


def fare_outliers(trips: DataFrame, factor: float = 3.0) -> DataFrame:
    """Trips whose fare per mile lies more than ``factor`` quartile ranges outside their pickup zone's quartiles.

    Trips whose distance or fare does not read as a number, or whose distance is not above 0, take no part.
    """
    priced = (trips.withColumn("_miles", text_to_double("trip_distance")).where(F.col("_miles") > 0)
              .withColumn("fare_per_mile", text_to_double("fare_amount") / F.col("_miles"))
              .where(F.col("fare_per_mile").isNotNull())
              .select(*TRIP_KEY, "trip_distance", "fare_per_mile"))
    priced = ScratchTables(trips.sparkSession).write(priced, "fares_per_mile")
    quartiles = grouped_exact_quantiles(priced, ["PULocationID"], "fare_per_mile", (0.25, 0.75))
    at = lambda q: F.max(F.when(F.col("quantile") == q, F.col("value")))
    limits = (quartiles.groupBy("PULocationID").agg(at(0.25).alias("_q25"), at(0.75).alias("_q75"))
              .withColumn("_reach", F.lit(float(factor)) * (F.col("_q75") - F.col("_q25")))
              .select("PULocationID", (F.col("_q25") - F.col("_reach")).alias("range_low"),
                      (F.col("_q75") + F.col("_reach")).alias("range_high")))
    return (priced.join(limits, "PULocationID")
            .where((F.col("fare_per_mile") < F.col("range_low")) | (F.col("fare_per_mile") > F.col("range_high")))
            .select(*TRIP_KEY, "trip_distance", "fare_per_mile", "range_low", "range_high"))


def trip_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Fare outliers among the cleaned trips."""
    return fare_outliers(_cleaned(spark, folder))


def clean_all_trip_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of every kind, cleaned and typed, in one table."""
    target = scratch_path(spark, "clean_all_trip_kinds")
    clean_kinds(read_trips(spark, folder), target)
    return read_files(spark, target)
