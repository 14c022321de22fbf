"""Equi-joins with the semantics of a data-frame merge.

Keys appear once in the output, NULL keys match each other (a merge treats a
missing key as a value), repeated keys on both sides give every pair, and a
non-key column present on both sides is kept twice with a suffix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
               suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = True) -> DataFrame:
    """Join on ``on`` like a data-frame merge; overlapping columns get ``suffixes``.

    Output columns: the left columns in order (keys once, overlapping ones with
    the left suffix), then the right non-key columns (overlapping ones with the
    right suffix).
    """
    keys = list(on)
    overlap = (set(left.columns) & set(right.columns)) - set(keys)
    cond = reduce(lambda a, b: a & b,
                  [(F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) if null_safe
                    else F.col(f"l.{k}") == F.col(f"r.{k}")) for k in keys])
    joined = left.alias("l").join(right.alias("r"), cond, how)
    cols = []
    for c in left.columns:
        if c in keys:
            src = F.col(f"l.{c}") if how in ("inner", "left") else F.coalesce(F.col(f"l.{c}"), F.col(f"r.{c}"))
            cols.append(src.alias(c))
        else:
            cols.append(F.col(f"l.{c}").alias(c + suffixes[0] if c in overlap else c))
    for c in right.columns:
        if c not in keys:
            cols.append(F.col(f"r.{c}").alias(c + suffixes[1] if c in overlap else c))
    return joined.select(*cols)
