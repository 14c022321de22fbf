"""Grouped aggregates used across the jobs.

Every aggregate here is partial (map-side) first, so a group holding a large
share of the rows is reduced inside each task before the shuffle, and the
shuffle carries one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numbers import text_to_double, to_exact_decimal


def _number(df: DataFrame, column: str) -> Column:
    """The column as a double; text columns are read as decimal numerals (junk is NULL)."""
    if df.schema[column].dataType.typeName() == "string":
        return text_to_double(column)
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v), v)


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def global_mean(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """One row: the mean of ``column`` over the values that read as numbers."""
    return df.agg(F.avg(_number(df, column)).alias(name or f"avg_{column}"))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; a NULL key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """Mean of ``column`` per group over the values that read as numbers."""
    return df.groupBy(*keys).agg(F.avg(_number(df, column)).alias(name or f"avg_{column}"))


def column_sum(df: DataFrame, column: str, keys: Sequence[str] = (), name: str | None = None) -> DataFrame:
    """Sum of ``column`` overall or per group (NULL when a group has no number)."""
    total = F.sum(_number(df, column)).alias(name or f"total_{column}")
    return df.groupBy(*keys).agg(total) if keys else df.agg(total)


def top_group(df: DataFrame, key: str, column: str, name: str | None = None) -> DataFrame:
    """The non-NULL ``key`` with the largest sum of ``column``; ties go to the smallest key."""
    name = name or f"total_{column}"
    totals = column_sum(df.where(F.col(key).isNotNull()), column, [key], name)
    return (totals.where(F.col(name).isNotNull())
            .orderBy(F.col(name).desc(), F.col(key).asc()).limit(1))


def weighted_sum(weight: Column, value: Column, divisor: int | Decimal = 100,
                 places: int | None = None, scale: int = 8) -> Column:
    """Aggregate ``Σ weight * value / divisor`` in exact decimals, optionally rounded.

    NULL and NaN values are skipped. ``value`` is taken to ``scale`` decimals and
    the sum is exact, so rounding halves away from zero does not depend on the
    order in which the values were added. A group with a value too large for
    such a decimal is summed in doubles instead. The divisor is a
    constant, not the sum of the weights; the division is exact when its
    reciprocal is a short decimal (10, 100, 1000, ...).
    """
    share = to_exact_decimal(value, scale=scale, precision=18)
    total = F.sum(weight * share) * F.lit(Decimal(1) / Decimal(divisor))
    exact = (F.round(total, places) if places is not None else total).cast("double")
    number = value.cast("double")
    present = number.isNotNull() & ~F.isnan(number)
    plain = F.sum(F.when(present, weight.cast("double") * number)) / F.lit(float(divisor))
    return F.when(F.count_if(present & share.isNull()) > 0, plain).otherwise(exact)


def group_weighted_sum(df: DataFrame, keys: Sequence[str], value: str, weight: Column,
                       divisor: int = 100, places: int | None = None,
                       name: str = "weighted_sum") -> DataFrame:
    """Per group, ``Σ weight * value / divisor`` in exact decimals (see :func:`weighted_sum`)."""
    return df.groupBy(*keys).agg(weighted_sum(weight, F.col(value), divisor, places).alias(name))
