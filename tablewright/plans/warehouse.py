"""Warehouse loads: CSV extracts into de-duplicated, partitioned and clustered tables.

Each source table is described by a :class:`TableSpec`: its schema (or text
for every column), the columns a row must have, whether a ``dateYear`` is
derived from the year, and the layout of the published table. A load reads the
CSV once, keeps one copy of rows identical in every column, drops rows missing
a required column, adds derived columns and writes the table -- one Spark job,
with the row counts after each step observed on the way.

Layout. Identical rows are collapsed first by a hash aggregation whose
partial (map-side) step merges copies inside each task, so even a group of
copies holding a third of the rows never reaches one task. The fact table is
then partitioned by ``dateYear`` and clustered by ``indicator_code``: the
distinct rows are range-partitioned on (partition columns, clustering
columns, every other column) and sorted within each task, so a large year is
spread over several files whose ``indicator_code`` ranges do not overlap, and
Parquet min/max statistics skip files on a code filter.

Counts are observed after the last exchange, in the tasks that write: each
row passes there exactly once (the range sampler runs the stages below the
exchange a second time), and Spark counts those tasks once even when a lost
executor makes earlier stages run again.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewright.functions.dates import year_to_date
from tablewright.operators.cleaning import drop_null_rows
from tablewright.operators.profiling import column_profile, schema_report
from tablewright.sources.files import committed, read_csv, record_problem, write_files
from tablewright.sources.tables import ScratchTables, write_table

log = logging.getLogger(__name__)

FACT_TABLE = "health_indicators"
# Column types of the indicator fact extract.
FACT_SCHEMA = ("country_name STRING, country_code STRING, indicator_name STRING, "
               "indicator_code STRING, value DOUBLE, year INT")


@dataclass(frozen=True)
class TableSpec:
    """How one CSV extract becomes a table."""

    name: str
    schema: str | None = None
    infer_types: bool = False
    required: tuple[str, ...] = ()
    date_from_year: str | None = None
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    csv_options: Mapping[str, object] = field(default_factory=dict)


FACT_SPEC = TableSpec(FACT_TABLE, schema=FACT_SCHEMA, required=("indicator_code",),
                      date_from_year="year", partition_by=("dateYear",),
                      cluster_by=("indicator_code",))

# The fact table and the four lookup tables of the indicator warehouse.
WORLD_TABLES: dict[str, TableSpec] = {
    FACT_TABLE: FACT_SPEC,
    "country_summary": TableSpec("country_summary", csv_options={"multiLine": True}),
    "series_summary": TableSpec("series_summary", csv_options={"multiLine": True}),
    "series_times": TableSpec("series_times", csv_options={"multiLine": True}),
    "country_series_definition": TableSpec("country_series_definition",
                                           csv_options={"multiLine": True}),
}


@dataclass
class LoadAudit:
    """What one load has measured so far: it is filled in step by step, so counts outlive a failure.

    ``rows_read`` are all records, ``rows_broken`` those kept out because they do not fit the schema.
    ``rows_loaded`` is None unless the table was published.
    """

    table_name: str
    rows_read: int | None = None
    rows_broken: int | None = None
    rows_distinct: int | None = None
    rows_loaded: int | None = None
    error: str | None = None


AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), True),
    StructField("rows_distinct", LongType(), True),
    StructField("rows_loaded", LongType(), True),
])


#: Column of a staged extract with the text of broken records.
BROKEN = "_broken_record"


def stage_extract(source: str, spec: TableSpec, scratch: ScratchTables, audit: LoadAudit) -> DataFrame:
    """The records of a header CSV extract as columnar files, read once and counted.

    Types are the spec's, inferred, or text for every column.
    """
    options = dict(spec.csv_options)
    schema = spec.schema or (read_csv(scratch.spark, source, **options).schema if spec.infer_types else None)
    seen = Observation(f"{spec.name}_read")
    extract = read_csv(scratch.spark, source, schema=schema, broken=BROKEN, **options)
    staged = scratch.write(extract.observe(seen, F.count(F.lit(1)).alias("rows"), F.count(BROKEN).alias("broken")), f"{spec.name}_extract")
    audit.rows_read, audit.rows_broken = int(seen.get["rows"]), int(seen.get["broken"])
    return staged


def prepare_load(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, dict[str, Observation]]:
    """The rows to publish for ``spec``, laid out for writing, with their step counts observed."""
    obs = {k: Observation(f"{spec.name}_{k}") for k in ("distinct", "loaded")}
    if spec.date_from_year:
        df = df.withColumn("dateYear", year_to_date(spec.date_from_year))
    distinct = df.distinct()
    order = [*spec.partition_by, *spec.cluster_by]
    if order:
        rest = [c for c in df.columns if c not in order]
        distinct = distinct.repartitionByRange(*order, *rest).sortWithinPartitions(*order)
    counted = distinct.observe(obs["distinct"], F.count(F.lit(1)).alias("rows"))
    kept = drop_null_rows(counted, spec.required) if spec.required else counted
    return kept.observe(obs["loaded"], F.count(F.lit(1)).alias("rows")), obs


def load_table(spark: SparkSession, source: str, spec: TableSpec, location: str, *,
               table: str | None = None, mode: str = "errorifexists", quarantine: str | None = None,
               broken: str | None = None, profile: str | None = None, audit: LoadAudit | None = None) -> LoadAudit:
    """Load the CSV extract at ``source`` into the table at ``location``.

    ``mode`` ``errorifexists`` fails when the table exists; ``overwrite``
    replaces it as a whole (a daily reload, or a rerun after a stopped run), once the new rows are written.
    Records with too few or too many fields, or text where a number belongs, never reach the table.

    Three more outputs come from the same read of the extract, each where a folder is given:
    ``profile`` of all records as read; ``broken`` records, as ``record`` and ``problem``; ``quarantine`` for
    the distinct rows dropped for a missing required column.
    Raises on failure; nothing is reported as loaded unless the write committed. What was counted until then
    is in ``audit``.
    """
    audit = audit or LoadAudit(spec.name)
    scratch = ScratchTables(spark)
    staged = stage_extract(source, spec, scratch, audit)
    if profile:
        write_files(column_profile(staged.drop(BROKEN)), profile)
    if broken:
        record = F.col(BROKEN)
        write_files(staged.where(record.isNotNull()).select(record.alias("record"), record_problem(record, len(staged.columns) - 1).alias("problem")), broken)
    good = staged.where(F.col(BROKEN).isNull()).drop(BROKEN)
    if quarantine and spec.required:
        write_files(good.where(F.greatest(*[F.col(c).isNull() for c in spec.required], F.lit(False))).distinct(), quarantine)
    rows, obs = prepare_load(good, spec)
    write_table(rows, location, table=table, replace=mode == "overwrite", partition_by=spec.partition_by)
    audit.rows_distinct, audit.rows_loaded = (int(obs[k].get["rows"]) for k in ("distinct", "loaded"))
    scratch.drop(staged)
    log.info("%s: %s rows read, %s of them broken, %s after removing repeats, %s loaded into %s", spec.name,
             audit.rows_read, audit.rows_broken, audit.rows_distinct, audit.rows_loaded, location)
    return audit


def load_tables(spark: SparkSession, sources: Mapping[str, str], locations: Mapping[str, str],
                specs: Mapping[str, TableSpec] = WORLD_TABLES, *, mode: str = "errorifexists",
                tables: Mapping[str, str] | None = None, concurrency: int = 5) -> DataFrame:
    """Load several independent extracts, concurrently; one audit row per table.

    A failing table does not stop the others: its audit row keeps the counts
    that were measured and has ``rows_loaded`` NULL.
    """
    def one(name: str) -> LoadAudit:
        audit = LoadAudit(name)
        try:
            load_table(spark, sources[name], specs[name], locations[name],
                       table=(tables or {}).get(name), mode=mode, audit=audit)
        except Exception as exc:  # a failed table is reported, not raised
            log.exception("loading %s failed", name)
            audit.error = f"{type(exc).__name__}: {exc}"
        return audit

    names = list(sources)
    with ThreadPoolExecutor(max_workers=max(1, min(concurrency, len(names)))) as pool:
        audits = list(pool.map(one, names))
    return spark.createDataFrame(
        [(a.table_name, a.rows_read, a.rows_distinct, a.rows_loaded) for a in audits],
        AUDIT_SCHEMA)


def extract_schema_report(spark: SparkSession, source: str) -> DataFrame:
    """Column positions, names and inferred SQL types of a header CSV extract."""
    extract = read_csv(spark, source, infer_schema=True)
    log.info("schema of %s: %s", source, extract.schema.simpleString())
    return schema_report(spark, extract)


def read_loaded(spark: SparkSession, location: str, spec: TableSpec = FACT_SPEC) -> DataFrame:
    """The table as last loaded; partition columns come last, typed as they were written."""
    reader = spark.read
    if spec.schema:
        derived = ", dateYear DATE" if spec.date_from_year else ""
        reader = reader.schema(spec.schema + derived)
    return reader.parquet(committed(spark, f"{location}/run-*")[-1])


def year_slice(table: DataFrame, year: int = 2013, indicator_code: str = "SP.DYN.IMRT.IN") -> DataFrame:
    """Rows of one indicator for one year from the partitioned fact table.

    The ``dateYear`` predicate prunes every other partition folder and the code
    predicate is pushed to the Parquet reader, where the clustered files let
    min/max statistics skip row groups.
    """
    first_day = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    rows = table.where((F.col("dateYear") == first_day) & (F.col("year") == year)
                       & (F.col("indicator_code") == indicator_code))
    return rows.select("country_name", "country_code", "indicator_code", "value", "year")
