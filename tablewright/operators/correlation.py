"""Pearson correlations pooled over the pairs of an equi-join, without building the pairs.

Joining two series on a key (country and year, say) and correlating the
joined columns pairs every row of one series with every row of the other
that shares its key. Materialising those pairs would square the size of any
repeated (or hot) key. Instead each series is reduced to sufficient
statistics per key -- row count, present count, mean, sum of squared
deviations, min and max -- with one partial aggregation. Within a key the
pairs form a product set, whose statistics follow from the two keys' summaries
(the within-key covariance of a product set is zero). Keys are then combined
with the parallel (Chan) update in two global passes: one for the pooled
means, one for the deviation sums. Both passes aggregate per key-level rows,
so the work grows with the number of keys, never with the number of pairs.

A variance is zero exactly when the minimum equals the maximum, which is how a
constant column is detected (its correlation is NULL, not an error).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tablewright.sources.tables import materialize

CELL_FIELDS = ("row_var", "col_var", "c", "xbar", "ybar", "m2x", "m2y", "cxy",
               "lo_x", "hi_x", "lo_y", "hi_y", "diag")


def _present(df: DataFrame, value: str) -> Column:
    v = F.col(value).cast("double")
    return F.when(~F.isnan(v), v)


def series_stats(df: DataFrame, key: Sequence[str], value: str,
                 label: str | None = None) -> DataFrame:
    """Per key (and label): rows m, present values n, mean, m2 = n * var_pop, lo, hi."""
    v = _present(df, value)
    group = [*key, *([label] if label else [])]
    return (df.groupBy(*group)
            .agg(F.count(F.lit(1)).alias("m"), F.count(v).alias("n"), F.avg(v).alias("mean"),
                 F.coalesce(F.var_pop(v) * F.count(v), F.lit(0.0)).alias("m2"),
                 F.min(v).alias("lo"), F.max(v).alias("hi")))


def _key_match(left: str, right: str, key: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b,
                  [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in key])


def _cell(row_var: Column, col_var: Column, c: Column, xbar: Column, ybar: Column,
          m2x: Column, m2y: Column, cxy: Column, lo_x: Column, hi_x: Column,
          lo_y: Column, hi_y: Column, diag: bool) -> Column:
    vals = [row_var, col_var, c.cast("long"), xbar, ybar, m2x.cast("double"),
            m2y.cast("double"), cxy.cast("double"), lo_x, hi_x, lo_y, hi_y, F.lit(diag)]
    return F.struct(*[v.alias(n) for v, n in zip(vals, CELL_FIELDS)])


def combine_cells(cells: DataFrame) -> DataFrame:
    """Pool per-key cell statistics into ``(row_var, col_var, pairs, correlation)``.

    The per-key cell rows (one per key and cell, so they grow with the number
    of keys, not rows) are written once to the shared checkpoint folder; both
    passes read them there instead of recomputing the scans and the per-key
    join. The first pass computes each cell's pooled means and ranges (one row
    per cell, so its size is bounded by the number of cells and it is
    broadcast); the second sums the squared and cross deviations from those
    means.
    """
    live, _ = materialize(cells.where(F.col("c") > 0), "correlation_cells")
    cw = F.col("c").cast("double")
    firsts = (live.groupBy("row_var", "col_var")
              .agg(F.sum("c").alias("pairs"),
                   (F.sum(cw * F.col("xbar")) / F.sum(cw)).alias("gx"),
                   (F.sum(cw * F.col("ybar")) / F.sum(cw)).alias("gy"),
                   F.min("lo_x").alias("glo_x"), F.max("hi_x").alias("ghi_x"),
                   F.min("lo_y").alias("glo_y"), F.max("hi_y").alias("ghi_y"),
                   F.max(F.col("diag").cast("int")).alias("is_diag")))
    dx = F.col("xbar") - F.col("gx")
    dy = F.col("ybar") - F.col("gy")
    sums = (live.join(firsts, ["row_var", "col_var"])
            .groupBy("row_var", "col_var", "pairs", "glo_x", "ghi_x", "glo_y", "ghi_y", "is_diag")
            .agg(F.sum(F.col("m2x") + cw * dx * dx).alias("sxx"),
                 F.sum(F.col("m2y") + cw * dy * dy).alias("syy"),
                 F.sum(F.col("cxy") + cw * dx * dy).alias("sxy")))
    defined = ((F.col("pairs") >= 2) & (F.col("glo_x") < F.col("ghi_x"))
               & (F.col("glo_y") < F.col("ghi_y")))
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    corr = F.when(defined, F.when(F.col("is_diag") == 1, F.lit(1.0)).otherwise(clipped))
    return sums.select("row_var", "col_var", "pairs", corr.alias("correlation"))


def join_correlation(left: DataFrame, right: DataFrame, key: Sequence[str],
                     left_value: str, right_value: str) -> DataFrame:
    """The correlation matrix of ``left_value`` and ``right_value`` over ``left ⋈ right``.

    Rows of the join are every pair of a left and a right row with equal key
    (NULL keys match). Each cell is the Pearson correlation over the joined rows
    where both of its variables are present (not NULL, not NaN); the diagonal is
    1 where defined. Undefined cells (under two rows, zero variance) are NULL.
    Returns ``(variable, <left_value>, <right_value>)``, the left variable first.
    """
    a = series_stats(left, key, left_value).alias("a")
    b = series_stats(right, key, right_value).alias("b")
    j = a.join(b, _key_match("a", "b", key), "inner")
    an, bn, am, bm = F.col("a.n"), F.col("b.n"), F.col("a.m"), F.col("b.m")
    amean, bmean, am2, bm2 = F.col("a.mean"), F.col("b.mean"), F.col("a.m2"), F.col("b.m2")
    alo, ahi, blo, bhi = F.col("a.lo"), F.col("a.hi"), F.col("b.lo"), F.col("b.hi")
    la, lb = F.lit(left_value), F.lit(right_value)
    zero = F.lit(0.0)
    cells = j.select(F.inline(F.array(
        _cell(la, lb, an * bn, amean, bmean, am2 * bn, bm2 * an, zero, alo, ahi, blo, bhi, False),
        _cell(lb, la, an * bn, bmean, amean, bm2 * an, am2 * bn, zero, blo, bhi, alo, ahi, False),
        _cell(la, la, an * bm, amean, amean, am2 * bm, am2 * bm, am2 * bm, alo, ahi, alo, ahi, True),
        _cell(lb, lb, bn * am, bmean, bmean, bm2 * am, bm2 * am, bm2 * am, blo, bhi, blo, bhi, True),
    )))
    res = combine_cells(cells)
    order = F.when(F.col("row_var") == la, 0).otherwise(1)
    wide = (res.groupBy("row_var")
            .pivot("col_var", [left_value, right_value])
            .agg(F.first("correlation")))
    spark = left.sparkSession
    variables = spark.createDataFrame([(left_value,), (right_value,)], "row_var string")
    return (variables.join(wide, "row_var", "left")
            .orderBy(order)
            .select(F.col("row_var").alias("variable"),
                    F.col(left_value).cast("double").alias(left_value),
                    F.col(right_value).cast("double").alias(right_value)))


def labelled_correlation_matrix(df: DataFrame, key: Sequence[str], label: str, value: str,
                                labels: Sequence[str]) -> DataFrame:
    """Pairwise correlations of the series named in ``labels`` within a long table.

    For each ordered pair (a, b) of labels the pairs are every a row with every
    b row sharing the key where both values are present; returns
    ``(code_a, code_b, pairs, correlation)`` for all ordered pairs of ``labels``
    in the given order (pairs 0 and correlation NULL where none).
    """
    labels = list(dict.fromkeys(labels))
    st = series_stats(df.where(F.col(label).isin(labels)), key, value, label)
    a, b = st.alias("a"), st.alias("b")
    j = a.join(b, _key_match("a", "b", key), "inner")
    an, bn = F.col("a.n"), F.col("b.n")
    cells = j.select(F.inline(F.array(_cell(
        F.col(f"a.{label}"), F.col(f"b.{label}"), an * bn, F.col("a.mean"), F.col("b.mean"),
        F.col("a.m2") * bn, F.col("b.m2") * an, F.lit(0.0),
        F.col("a.lo"), F.col("a.hi"), F.col("b.lo"), F.col("b.hi"), False))))
    res = combine_cells(cells)
    spark: SparkSession = df.sparkSession
    grid_schema = StructType([StructField("code_a", StringType(), False),
                              StructField("code_b", StringType(), False),
                              StructField("_ia", LongType(), False),
                              StructField("_ib", LongType(), False)])
    grid = spark.createDataFrame(
        [(x, y, i, k) for i, x in enumerate(labels) for k, y in enumerate(labels)], grid_schema)
    out = grid.join(res.withColumnRenamed("row_var", "code_a").withColumnRenamed("col_var", "code_b"),
                    ["code_a", "code_b"], "left")
    return (out.orderBy("_ia", "_ib")
            .select("code_a", "code_b", F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"),
                    F.col("correlation").cast("double").alias("correlation")))
