"""Cleaning operators: missing values, exact copies and repeated keys.

Repeated keys are found by counting rows per key with a partial (map-side)
aggregation, so a hot key collapses to one row per task before any shuffle.
The repeated keys are then materialised with their measured size; the rows are
anti-joined (or joined) against them, broadcasting the key table only when it
measures under the broadcast limit, and shuffling both sides otherwise, where
adaptive execution splits a skewed key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tablewright.sources.tables import KeySet, materialize

KEY_COUNT = "key_count"


def is_missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN in a floating column. The empty string is a value."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def any_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is missing in the row."""
    if not columns:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [is_missing(df, c) for c in columns])


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN in a floating column) in any of ``subset`` (default all)."""
    return df.na.drop("any", subset=list(subset) if subset is not None else None)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each row identical in every column (NULL equals NULL, NaN equals NaN)."""
    return df.distinct()


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key; a NULL key part is a group of its own, as in GROUP BY."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(KEY_COUNT))


def repeated_keys(df: DataFrame, keys: Sequence[str], name: str = "repeated_keys",
                  extra_metrics: Sequence[Column] = ()) -> KeySet:
    """Materialise the keys that occur more than once in ``df``, with their counts.

    The count runs as a partial aggregation; only the repeated keys (usually a
    small share) are written, and their measured size decides how they are
    joined later. ``extra_metrics`` are aggregates over the written key table.
    """
    repeated = key_counts(df, keys).where(F.col(KEY_COUNT) > 1)
    table, metrics = materialize(
        repeated, name,
        extra_metrics=[F.coalesce(F.sum(KEY_COUNT), F.lit(0)).alias("repeated_rows"),
                       *extra_metrics])
    return KeySet(table, tuple(keys), int(metrics["rows"]), int(metrics["bytes"]), metrics)


def _match(left: str, right: str, keys: Sequence[str], null_safe: bool) -> Column:
    parts = []
    for k in keys:
        lc, rc = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        parts.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    return reduce(lambda a, b: a & b, parts)


def drop_repeated_keys(df: DataFrame, keys: Sequence[str], repeated: KeySet | None = None,
                       null_safe: bool = True) -> DataFrame:
    """Drop every row whose key occurs more than once; no copy is kept.

    ``repeated`` may be given when the keys were already materialised (for
    example counted over another stage of the same data).
    """
    ks = repeated if repeated is not None else repeated_keys(df, keys)
    cond = _match("rows", "rep", keys, null_safe)
    return df.alias("rows").join(ks.side().alias("rep"), cond, "left_anti")


def with_repeat_counts(df: DataFrame, keys: Sequence[str], repeated: KeySet,
                       null_safe: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is repeated, with the key's ``key_count``."""
    cond = _match("rows", "rep", keys, null_safe)
    return (df.alias("rows").join(repeated.side().alias("rep"), cond, "inner")
            .select("rows.*", F.col(f"rep.{KEY_COUNT}")))


def later_occurrences(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                      repeated: KeySet | None = None, occurrence: str = "occurrence") -> DataFrame:
    """Second and later rows of each key, numbered in ``order_by`` order (1 is the first).

    Only rows whose key is repeated are numbered; keys that occur once never
    leave their task. The numbering is spread so that no key, however many
    rows it holds, lands in one task: the candidate rows are range-partitioned
    on (key, order) -- a hot key spans several contiguous ranges -- and written
    to the shared checkpoint folder, so every later step sees the same ranges.
    Rows are numbered within each (range, key); the rows of the same key in
    earlier ranges give the offset, from a running sum over one small row per
    (range, key).
    """
    ks = repeated if repeated is not None else repeated_keys(df, keys)
    cand = df.alias("rows").join(ks.side().alias("rep"), _match("rows", "rep", keys, True),
                                 "left_semi")
    spread, _ = materialize(
        cand.repartitionByRange(*keys, *order_by).withColumn("_range", F.spark_partition_id()),
        "occurrence_ranges")
    local = spread.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order_by)))
    sizes = spread.groupBy("_range", *keys).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    cond = _match("l", "o", keys, True) & (F.col("l._range") == F.col("o._range"))
    numbered = (local.alias("l").join(offsets.alias("o"), cond, "inner")
                .select("l.*", (F.col("o._before") + F.col("l._local")).alias(occurrence)))
    return numbered.where(F.col(occurrence) > 1).drop("_range", "_local")
