"""Incremental fact loads: indicator CSV extracts loaded as they land.

Each micro-batch collapses its own copies (an aggregation, so a large group of identical rows merges
inside each task before it moves), drops rows without an indicator code and then the rows that an
earlier batch loaded. The table itself is the memory: no row is kept in streaming state. Every row is
stored with a 128-bit fingerprint of its values, so looking for earlier rows reads and moves
fingerprints alone, and only those of the years that the batch has.

A batch writes a folder of its own. If it is repeated after a stop, it writes that folder again and
leaves it out when it looks for earlier rows, so the table comes out the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import year_to_date
from tablewright.plans.warehouse import FACT_SPEC, TableSpec
from tablewright.sources.files import committed, read_csv
from tablewright.sources.tables import ScratchTables


#: Columns that hold a row's fingerprint.
PRINTS = ("print_a", "print_b")


def _with_prints(rows: DataFrame) -> DataFrame:
    """Add the fingerprint. Hashes skip nulls, so which columns are null is hashed too."""
    values = [*map(F.col, rows.columns), *[F.col(c).isNull() for c in rows.columns]]
    return rows.withColumns({name: F.xxhash64(F.lit(name), *values) for name in PRINTS})


def _unseen(new: DataFrame, loaded: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose fingerprint is not in ``loaded``, of which only the partitions present in ``new`` are read."""
    if partition_by:
        parts = [tuple(r) for r in new.select(*partition_by).distinct().collect()]
        wanted = [reduce(and_, [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(partition_by, part, strict=True)]) for part in parts]
        loaded = loaded.where(reduce(or_, wanted, F.lit(False)))
    missing = F.raise_error(F.lit("the table holds rows without fingerprints; load it anew"))
    return new.join(loaded.select(*[F.coalesce(c, missing).alias(c) for c in PRINTS]), list(PRINTS), "left_anti")


def run_incremental_load(spark: SparkSession, landing: str, target: str, checkpoint: str,
                         spec: TableSpec = FACT_SPEC, max_files_per_trigger: int | None = None) -> None:
    """Append every new distinct row of the extracts in ``landing`` to ``target``; stop when caught up."""
    options = dict(spec.csv_options)
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = max_files_per_trigger
    rows = read_csv(spark, landing, schema=spec.schema, stream=True, **options)
    for c in spec.required:
        rows = rows.where(F.col(c).isNotNull())
    if spec.date_from_year:
        rows = rows.withColumn("dateYear", year_to_date(spec.date_from_year))

    def load(batch: DataFrame, batch_id: int) -> None:
        fresh, scratch = _with_prints(batch.dropDuplicates()), ScratchTables(spark)
        own = f"batch={batch_id}"
        earlier = [f for f in committed(spark, f"{target}/batch=*") if not f.endswith(f"/{own}")]
        new = scratch.write(fresh, "landed-rows") if earlier else None
        if new is not None:
            fresh = _unseen(new, _read(spark, target, earlier, spec, PRINTS), spec.partition_by)
        fresh.write.mode("overwrite").partitionBy(*spec.partition_by).parquet(f"{target}/{own}")
        scratch.drop(new)

    (rows.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def _read(spark: SparkSession, target: str, batches: list[str], spec: TableSpec, more: Sequence[str] = ()) -> DataFrame:
    """Rows of the given batches; ``more`` names whole-number columns stored beside the table's own."""
    schema = spec.schema + ", batch LONG" + (", dateYear DATE" if spec.date_from_year else "") + "".join(f", {c} LONG" for c in more)
    if not batches:
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).option("basePath", target).parquet(*batches).drop("batch")


def read_fact_table(spark: SparkSession, target: str, spec: TableSpec = FACT_SPEC) -> DataFrame:
    """The fact table as committed by :func:`run_incremental_load`."""
    return _read(spark, target, committed(spark, f"{target}/batch=*"), spec)
