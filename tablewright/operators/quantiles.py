"""Exact quantiles of one column without gathering its values in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a column with very many distinct values overwhelms the
single task that merges them. Here the values are first counted per distinct
value (a partial aggregation, so a hot value collapses before the shuffle),
then range-partitioned on the value and written to the shared checkpoint
folder: each range partition holds a contiguous slice of the sorted values.
The per-range totals (one row per partition) give the global rank at which
each range starts; only the few ranges holding a wanted rank are scanned with
a running count, and the interpolated quantile comes from the values at ranks
floor(q(n-1)) and ceil(q(n-1)) -- the linear interpolation of pandas and
DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tablewright.sources.tables import materialize


def _present(df: DataFrame, value: str):
    v = F.col(value).cast("double")
    return F.when(~F.isnan(v), v)


def exact_quantiles(df: DataFrame, value: str, quantiles: Sequence[float]) -> dict[float, float | None]:
    """Exact, linearly interpolated quantiles of ``value`` (NULL and NaN skipped)."""
    spark = df.sparkSession
    v = _present(df, value)
    counts = (df.select(v.alias("v")).where(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    ranged, _ = materialize(
        counts.repartitionByRange("v").withColumn("_range", F.spark_partition_id()),
        "quantile_ranges")
    sizes = sorted((r["_range"], int(r["n"])) for r in
                   ranged.groupBy("_range").agg(F.sum("c").alias("n")).collect())
    total = sum(n for _, n in sizes)
    if total == 0:
        return {q: None for q in quantiles}

    starts, running = {}, 0
    for part, n in sizes:
        starts[part] = running
        running += n

    def part_of(rank: int) -> int:
        for part, n in sizes:
            if starts[part] <= rank < starts[part] + n:
                return part
        raise ValueError(rank)

    positions = {q: q * (total - 1) for q in quantiles}
    ranks = sorted({r for p in positions.values() for r in (math.floor(p), math.ceil(p))})
    wanted = spark.createDataFrame(
        [(r, part_of(r), r - starts[part_of(r)]) for r in ranks],
        StructType([StructField("rank", LongType(), False),
                    StructField("_range", LongType(), False),
                    StructField("local", LongType(), False)]))
    w = Window.partitionBy("_range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = (ranged.where(F.col("_range").isin(sorted({part_of(r) for r in ranks})))
           .withColumn("_end", F.sum("c").over(w)))
    located = (wanted.join(cum.withColumn("_range", F.col("_range").cast("long")), "_range")
               .where((F.col("local") >= F.col("_end") - F.col("c")) & (F.col("local") < F.col("_end")))
               .select("rank", "v"))
    at = {int(r["rank"]): float(r["v"]) for r in located.collect()}
    out = {}
    for q, p in positions.items():
        lo, hi = math.floor(p), math.ceil(p)
        out[q] = at[lo] + (p - lo) * (at[hi] - at[lo])
    return out


def exact_quantile_frame(df: DataFrame, value: str, quantiles: Sequence[float]) -> DataFrame:
    """:func:`exact_quantiles` as a ``(quantile, value)`` frame."""
    got = exact_quantiles(df, value, quantiles)
    schema = StructType([StructField("quantile", DoubleType(), False),
                         StructField("value", DoubleType(), True)])
    return df.sparkSession.createDataFrame([(float(q), got[q]) for q in quantiles], schema)


def rank_values(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """``(<group>, _v, _c, _range)``: each group's distinct values, how often they occur, and their range.

    ``df`` is evaluated once and the result written. Ranges follow the order of (group, value), so a large group
    spans several. Missing values (NULL, NaN) count under a NULL ``_v``, so every group is there.
    """
    counts = df.select(*group, _present(df, value).alias("_v")).groupBy(*group, "_v").agg(F.count(F.lit(1)).alias("_c"))
    ranged, _ = materialize(counts.repartitionByRange(*group, "_v").withColumn("_range", F.spark_partition_id()), "value_ranks")
    return ranged


def grouped_exact_quantiles(df: DataFrame, group: Sequence[str], value: str,
                            quantiles: Sequence[float]) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``value`` per group: ``(<group>, quantile, value)``.

    Only groups with a present value are returned.
    """
    return ranked_quantiles(rank_values(df, group, value), group, quantiles)


def ranked_quantiles(ranked: DataFrame, group: Sequence[str], quantiles: Sequence[float]) -> DataFrame:
    """Quantiles from the result of :func:`rank_values`.

    Each (range, group) slice gets its starting rank within the group from a
    running sum over the slices (one small row each); the wanted ranks of a
    group are matched to the slice holding them, and only those slices are
    scanned with a running count. No group's values are gathered in one task.
    """
    group = list(group)
    ranged = ranked.where(F.col("_v").isNotNull())
    slices = ranged.groupBy(*group, "_range").agg(F.sum("_c").alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    slices = (slices.withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .withColumn("_total", F.sum("_n").over(whole)))

    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    totals = slices.select(*group, "_total").distinct()
    wanted = (totals.select(*group, "_total", F.explode(qs).alias("quantile"))
              .withColumn("_pos", F.col("quantile") * (F.col("_total") - 1))
              .select(*group, "quantile", "_pos",
                      F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_rank"))
              .distinct())
    def same(left: str, right: str, cols: Sequence[str]):
        cond = F.lit(True)
        for c in cols:
            cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        return cond

    located = (wanted.alias("w").join(slices.alias("s"), same("w", "s", group), "inner")
               .where((F.col("w._rank") >= F.col("s._start"))
                      & (F.col("w._rank") < F.col("s._start") + F.col("s._n")))
               .select(*[F.col(f"w.{g}").alias(g) for g in group], "w.quantile", "w._pos",
                       "w._rank", "s._range", (F.col("w._rank") - F.col("s._start")).alias("_local")))

    run = Window.partitionBy("_range", *group).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    needed = located.select("_range", *group).distinct()
    cum = (ranged.alias("r").join(needed.alias("n"), same("r", "n", ["_range", *group]), "left_semi")
           .withColumn("_end", F.sum("_c").over(run)))
    at = (located.alias("l").join(cum.alias("c"), same("l", "c", ["_range", *group]), "inner")
          .where((F.col("l._local") >= F.col("c._end") - F.col("c._c"))
                 & (F.col("l._local") < F.col("c._end")))
          .select(*[F.col(f"l.{g}").alias(g) for g in group], "l.quantile", "l._pos", "l._rank",
                  "c._v"))
    lo = F.min_by("_v", "_rank")
    hi = F.max_by("_v", "_rank")
    return (at.groupBy(*group, "quantile")
            .agg(F.first("_pos").alias("_pos"), F.min("_rank").alias("_lo"), lo.alias("_xlo"),
                 hi.alias("_xhi"))
            .select(*group, "quantile",
                    (F.col("_xlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_xhi") - F.col("_xlo")))
                    .alias("value")))
