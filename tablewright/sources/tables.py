"""Materialised intermediate tables and warehouse tables.

``materialize`` writes an intermediate result to the shared checkpoint folder
and reads it back. That cuts the lineage (a lost executor never forces a
recomputation from the source), and the row count and byte size measured
while writing decide whether the result is small enough to broadcast.

``write_table`` publishes a warehouse table: optionally partitioned, with the
rows of each partition range-partitioned and sorted on the clustering columns
so every file covers a narrow, sorted slice that Parquet min/max statistics can
skip.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tablewright.session import remove_scratch, scratch_path, session_settings
from tablewright.sources.files import committed, new_run


def broadcast_limit(spark) -> int:
    """Largest size in bytes the session lets the planner broadcast (-1: never)."""
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
             "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def _row_bytes(df: DataFrame) -> F.Column:
    """Approximate in-memory bytes of one row: text lengths plus 8 per other value."""
    parts = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + F.lit(8))
        elif isinstance(f.dataType, NumericType):
            parts.append(F.lit(8))
        else:
            parts.append(F.lit(16))
    total = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        total = total + p
    return total.cast("long")


@dataclass
class KeySet:
    """A materialised table of keys with its measured size."""

    df: DataFrame
    keys: tuple[str, ...]
    rows: int
    size_bytes: int
    metrics: dict

    def broadcastable(self) -> bool:
        limit = broadcast_limit(self.df.sparkSession)
        return 0 <= self.size_bytes <= limit

    def side(self) -> DataFrame:
        """The key table as a join side: broadcast only when its measured size fits."""
        return F.broadcast(self.df) if self.broadcastable() else self.df


def materialize(df: DataFrame, name: str, extra_metrics: Sequence[F.Column] = ()) -> tuple[DataFrame, dict]:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Returns the re-read frame and the metrics observed during the write:
    ``rows``, ``bytes`` and any ``extra_metrics`` (aggregate columns over ``df``).
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"),
                          F.coalesce(F.sum(_row_bytes(df)), F.lit(0)).alias("bytes"),
                          *extra_metrics)
    observed.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path), dict(obs.get)


class ScratchTables:
    """Intermediate tables of one job, in the shared checkpoint folder.

    ``write`` cuts the lineage, so a lost executor never makes Spark start from the source again, and what
    was shuffled for the table leaves the disks once it is written;
    ``drop`` removes a table as soon as no later step reads it.
    """

    def __init__(self, spark):
        self.spark = spark
        self._tables: list[tuple[DataFrame, str]] = []

    def write(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        path = scratch_path(self.spark, name)
        with session_settings(self.spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}):
            df.write.partitionBy(*partition_by).parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((out, path))
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table, path in self._tables:
            if any(table is gone for gone in tables):
                remove_scratch(self.spark, path)
        self._tables = [x for x in self._tables if not any(x[0] is gone for gone in tables)]


def write_table(df: DataFrame, location: str, *, table: str | None = None, replace: bool = False,
                partition_by: Sequence[str] = (), cluster_by: Sequence[str] = ()) -> None:
    """Publish ``df`` as a Parquet table stored under ``location``, and as ``table`` in the catalog.

    Every call writes a run folder of its own, which counts once it has committed. Only then is the name in the
    catalog, a view, pointed at the new run: one change of one catalog entry. So a failed or stopped run leaves
    the earlier table readable, by name and by path, and no reader sees half a table.
    Without ``replace``, an existing table is an error.

    ``partition_by`` gives one folder per value; ``cluster_by`` range-partitions
    on the partition and clustering columns and sorts each task's rows on them,
    so a large partition value is spread over several sorted files instead of
    landing in one task. Frames already laid out (see the warehouse loads) are
    written as they are when ``cluster_by`` is empty.
    """
    spark = df.sparkSession
    if not replace and (committed(spark, f"{location}/run-*") or table and spark.catalog.tableExists(table)):
        raise AnalysisException(f"table {table or location} exists already")
    if cluster_by:
        order = [*partition_by, *cluster_by]
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    run = new_run(location)
    writer = df.write.format("parquet").partitionBy(*partition_by).option("path", run)
    if not table:
        writer.save()
        return
    version = f"{table}_{run[-8:]}"
    writer.saveAsTable(version)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {version}")


def sql_over_view(df: DataFrame, view: str, query: str, **args) -> DataFrame:
    """Register ``df`` as the temporary view ``view`` and run ``query`` over it.

    Named parameters (``:name`` markers in the query) are bound from ``args``,
    so values never need to be formatted into the SQL text.
    """
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(query, args=args or None)
