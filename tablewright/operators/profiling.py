"""Profiles of a table: missing values, present counts, summaries and quantiles.

Each profile is one global (or grouped) aggregation with partial aggregation
per task, reshaped into rows with ``inline``; nothing is collected to the
driver except where a report is explicitly built from observed metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tablewright.functions.numbers import text_to_double
from tablewright.operators.quantiles import rank_values, ranked_quantiles
from tablewright.sources.tables import ScratchTables

QUARTILES = (0.25, 0.5, 0.75)
#: Columns of a table summed up together.
NARROW = 5
SUMMARY_STATISTICS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def _present(c: str, df: DataFrame) -> Column:
    """The column with NaN read as NULL, for floating columns."""
    col = F.col(c)
    if df.schema[c].dataType.typeName() in ("double", "float"):
        return F.when(~F.isnan(col), col)
    return col


def _unpivot_one_row(agg: DataFrame, rows: list[list[Column]], names: list[str]) -> DataFrame:
    structs = [F.struct(*[v.alias(n) for v, n in zip(r, names)]) for r in rows]
    return agg.select(F.inline(F.array(*structs)))


def present_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, present, rows)``: non-NULL values per column and the row count."""
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count(F.col(c)).alias(f"__p{i}") for i, c in enumerate(cols)])
    rows = [[F.lit(c), F.col(f"__p{i}"), F.col("__rows")] for i, c in enumerate(cols)]
    return _unpivot_one_row(agg, rows, ["column_name", "present", "rows"])


def null_fraction(df: DataFrame, columns: Sequence[str] | None = None,
                  only_filled: bool = True) -> DataFrame:
    """``(column_name, null_fraction)`` ordered by column name in code-point order.

    ``only_filled`` keeps the columns holding a value in at least one row (the
    properties of a schemaless kind); with no rows the result is empty.
    """
    pc = present_counts(df, columns)
    if only_filled:
        pc = pc.where(F.col("present") > 0)
    return (pc.select("column_name",
                      F.try_divide(F.col("rows") - F.col("present"), F.col("rows"))
                      .cast("double").alias("null_fraction"))
            .orderBy("column_name"))


def _long(df: DataFrame, cols: Sequence[str], values: dict) -> DataFrame:
    """Unpivot ``cols`` into rows ``(_i, column_name, <value fields>)``, one per column and row.

    Profiles over many columns aggregate these long rows grouped by column:
    each group keeps a handful of aggregate buffers, so the aggregation stays
    inside whole-stage code generation however wide the table is (one wide
    aggregate with a buffer per column and statistic exceeds the generated-code
    field limit and falls back to interpreted evaluation). Partial aggregation
    collapses the long rows to one per column and task before any shuffle.
    """
    structs = [F.struct(F.lit(i).alias("_i"), F.lit(c).alias("column_name"),
                        *[fn(c).alias(name) for name, fn in values.items()])
               for i, c in enumerate(cols)]
    return df.select(F.inline(F.array(*structs)))


def text_describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Summary of text columns: count, mean, stddev, min, max per column.

    ``count`` is the non-NULL values; mean and sample standard deviation are
    over the values that read as decimal numerals; min and max compare the text
    itself (``'100' < '97'``).

    The rows are written once and then summed up a few columns at a time. One aggregate over all columns
    would be too wide for generated code.
    """
    cols = list(columns or df.columns)
    copy = ScratchTables(df.sparkSession).write(df.select(*[F.col(c).cast("string").alias(f"t{i}") for i, c in enumerate(cols)]), "described")

    def row(i: int) -> Column:
        text, number = F.col(f"t{i}"), text_to_double(f"t{i}")
        return F.struct(F.lit(i).alias("_i"), F.lit(cols[i]).alias("column_name"), F.count(text).alias("count"), F.avg(number).alias("mean"),
                        F.stddev_samp(number).alias("stddev"), F.min(text).alias("min"), F.max(text).alias("max"))

    parts = [copy.agg(F.array(*[row(i) for i in range(k, min(k + NARROW, len(cols)))]).alias("_rows")) for k in range(0, len(cols), NARROW)]
    return reduce(DataFrame.unionAll, parts).select(F.inline("_rows")).orderBy("_i").drop("_i")


def numeric_describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample stddev, min and max of numeric columns, one row per column."""
    cols = list(columns or df.columns)
    long = _long(df, cols, {"v": lambda c: _present(c, df).cast("double")})
    return (long.groupBy("_i", "column_name")
            .agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                 F.stddev_samp("v").alias("stddev"), F.min("v").alias("min"),
                 F.max("v").alias("max"))
            .orderBy("_i").drop("_i"))


def _summaries(df: DataFrame, group: Sequence[str], value: str, count_name: str = "count") -> DataFrame:
    """Per group: count, mean, std, min, q25, q50, q75, max of ``value``, all from one ranking of its values."""
    ranked = rank_values(df, group, value)
    v, c = F.col("_v"), F.when(F.col("_v").isNotNull(), F.col("_c")).otherwise(0)
    stats = ranked.groupBy(*group).agg(F.sum(c).alias(count_name), F.try_divide(F.sum(v * c), F.sum(c)).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"))
    quartiles = ranked_quantiles(ranked, group, QUARTILES).groupBy(*group).agg(
        *[F.max(F.when(F.col("quantile") == q, F.col("value"))).alias(name) for q, name in zip(QUARTILES, ("q25", "q50", "q75"), strict=True)])

    def beside(left: DataFrame, right: DataFrame) -> DataFrame:
        same = [F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}")) for g in group]
        rest = [F.col(f"r.`{x}`") for x in right.columns if x not in group]
        return left.alias("l").join(right.alias("r"), reduce(lambda a, b: a & b, same), "left").select("l.*", *rest)

    off = beside(ranked, stats.select(*group, "mean")).groupBy(*group).agg(
        F.sqrt(F.try_divide(F.sum(c * (v - F.col("mean")) ** 2), F.nullif(F.sum(c) - 1, F.lit(0)))).alias("std"))
    return beside(beside(stats, off), quartiles).select(*group, count_name, "mean", "std", "min", "q25", "q50", "q75", "max")


def quartile_summary(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, std, min, 25%, 50%, 75%, max of each column, one row per statistic.

    Quartiles are exact and linearly interpolated between sorted values at
    position q(n-1) (1, 2, 3, 4 give 1.75, 2.5, 3.25), located by a distributed
    ranking (see :mod:`tablewright.operators.quantiles`), so no task ever holds
    a column's values. All statistics of all columns come from that one ranking, and ``df``
    is evaluated once. NULL and NaN are skipped.
    """
    cols = list(columns or df.columns)
    long = _long(df, cols, {"v": lambda c: _present(c, df).cast("double")})
    found = {r["column_name"]: r for r in _summaries(long, ["column_name"], "v").collect()}
    names = dict(zip(SUMMARY_STATISTICS, ("count", "mean", "std", "min", "q25", "q50", "q75", "max"), strict=True))

    def cell(c: str, statistic: str) -> float | None:
        value = found[c][names[statistic]] if c in found else None
        return float(value or 0) if statistic == "count" else value

    schema = StructType([StructField("statistic", StringType(), False)]
                        + [StructField(c, DoubleType(), True) for c in cols])
    rows = [(s, *[cell(c, s) for c in cols]) for s in SUMMARY_STATISTICS]
    return df.sparkSession.createDataFrame(rows, schema)


def grouped_quartiles(df: DataFrame, group: Sequence[str], value: str,
                      count_name: str = "value_count") -> DataFrame:
    """Per group: count, mean, std, min, q25, q50, q75, max of ``value`` (NULL/NaN skipped).

    Quartiles are exact and located by a distributed ranking, which the other statistics share. A group
    without present values has NULL statistics and ``count`` 0.
    """
    return _summaries(df, group, value, count_name)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, present values, and statistics of numbers or the range of text.

    NULL and NaN are not present. Text is compared by code point. The numbers' statistics are NULL for a
    text column and the other way round.
    """
    def row(position: int, field: StructField) -> Column:
        v = _present(field.name, df)
        number, text = (v, F.lit(None)) if isinstance(field.dataType, NumericType) else (F.lit(None), v)
        number, text = number.cast("double"), text.cast("string")
        return F.struct(F.lit(position).alias("position"), F.lit(field.name).alias("column_name"), F.count("*").alias("row_count"),
                        F.count(v).alias("present_count"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("stddev"),
                        F.min(number).alias("min_number"), F.max(number).alias("max_number"), F.min(text).alias("min_text"), F.max(text).alias("max_text"))

    return df.agg(F.array(*[row(k, f) for k, f in enumerate(df.schema, 1)]).alias("_rows")).select(F.inline("_rows"))


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float] = QUARTILES,
                     group: Sequence[str] = (), accuracy: int = 10000,
                     value_name: str = "approx_value", count_name: str | None = None) -> DataFrame:
    """Approximate quantiles from a mergeable sketch; one row per (group, quantile).

    Each value returned is one of the inputs, ranked within about n/accuracy of
    the exact rank. The sketch is bounded in size, so this scales to groups far
    too large for exact ranking.
    """
    v = _present(value, df).cast("double")
    aggs = [F.percentile_approx(v, F.array(*[F.lit(float(q)) for q in quantiles]), accuracy)
            .alias("_q")]
    if count_name:
        aggs.append(F.count(v).alias(count_name))
    agg = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    rows = F.transform(qs, lambda q, i: F.struct(q.alias("quantile"),
                                                 F.col("_q")[i].alias(value_name)))
    out = agg.select(*group, *([count_name] if count_name else []), F.inline(rows))
    return out.select(*group, "quantile", *([count_name] if count_name else []), value_name)


SCHEMA_REPORT = StructType([
    StructField("position", IntegerType(), False),
    StructField("column_name", StringType(), False),
    StructField("data_type", StringType(), False),
    StructField("nullable", BooleanType(), False),
])


def schema_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column of ``df``: 1-based position, name, SQL type name, nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, SCHEMA_REPORT)


def counts_report(spark: SparkSession, counts: Sequence[tuple[str, int]],
                  label: str = "stage", value: str = "row_count") -> DataFrame:
    """A small two-column report built from measured counts (one row per step)."""
    schema = StructType([StructField(label, StringType(), False),
                         StructField(value, LongType(), True)])
    return spark.createDataFrame([(k, None if v is None else int(v)) for k, v in counts], schema)
