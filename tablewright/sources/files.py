"""File sources and sinks.

An output that is written again goes to a new run folder inside its path, and readers turn to it
once its write has committed. A failed or stopped run leaves the earlier output as it was. Earlier
runs stay until their owner deletes them, so a job that still reads one is not disturbed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Stands for quoted empty text while a CSV file is read, to tell it from NULL.
EMPTY_TEXT = "\ufdd0"
#: Stand for line feed and carriage return in CSV files, so that a record stays on one line and files can be split.
BREAK_MARKS = "\ufdd1\ufdd2"
FORMATS = ("parquet", "orc", "json", "csv", "text")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``, optionally pruned to ``columns``."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def committed(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write has committed, in name order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(status.getPath().getParent().toString() for status in found)


def new_run(path: str) -> str:
    """A fresh run folder inside ``path``; later ones sort last."""
    return f"{path}/run-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_files(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: StructType | str | None = None, **options) -> DataFrame:
    """Read the last committed output of :func:`write_files` at ``path`` (or any folder of that format)."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    reader = spark.read.format(fmt).options(**{k: str(v) for k, v in options.items()})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load((committed(spark, f"{path}/run-*") or [path])[-1])


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             header: bool = True, infer_schema: bool = True, stream: bool = False, broken: str | None = None,
             **options) -> DataFrame:
    """Read CSV with a header line, as a table or as a stream of arriving files.

    With ``schema`` the file is read once; without it Spark infers the types in
    an extra pass over the data. Quoted empty text stays empty text; only an
    empty field without quotes is NULL. ``multiLine`` and ``escape`` pass through for
    quoted fields that hold line breaks or doubled quotes (note that a
    multi-line file cannot be split across tasks).

    With ``broken``, a column of that name is added. It holds the whole text of every record that has
    another number of fields than the schema, or a field that does not read as its type, and is NULL for
    all others. Without ``schema``, every column is text then.
    """
    if broken:
        if schema is None:
            schema = spark.read.option("header", str(header).lower()).options(**{k: str(v) for k, v in options.items()}).csv(path).schema
        schema = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).add(broken, "string")
        options["columnNameOfCorruptRecord"] = broken
    reader = (spark.readStream if stream else spark.read).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer_schema).lower())
    reader = reader.option("emptyValue", EMPTY_TEXT)
    df = reader.options(**{k: str(v) for k, v in options.items()}).csv(path)

    def text(name: str) -> F.Column:
        value = F.col(f"`{name}`")
        return F.when(value == EMPTY_TEXT, "").otherwise(F.translate(value, BREAK_MARKS, "\n\r")).alias(name)

    return df.select(*[text(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`") for f in df.schema])


def record_problem(record: Column, fields: int) -> Column:
    """Why a CSV record is broken: ``field_count`` if it has not ``fields`` fields, else ``bad_number``."""
    commas = F.regexp_replace(F.regexp_replace(record, '"[^"]*"', ""), "[^,]", "")
    return F.when(F.length(commas) + 1 != fields, "field_count").otherwise("bad_number")


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files that :func:`read_csv` gives back unchanged: outer spaces, empty text and line breaks included."""
    kept = [F.translate(f"`{f.name}`", "\n\r", BREAK_MARKS).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f"`{f.name}`") for f in df.schema]
    (df.select(*kept).write.option("header", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_files(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: Sequence[str] = (), **options) -> None:
    """Write ``df`` as the new output at ``path``; :func:`read_files` gives it once the write has committed.

    Failures raise, and the earlier output stays the one that is read.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    df.write.format(fmt).options(**{k: str(v) for k, v in options.items()}).partitionBy(*partition_by).save(new_run(path))
