"""Ordering, top-k and bottom-k with explicit tie-breaks.

``top_k`` and ``bottom_k`` sort then limit, which Spark runs as a per-task
top-k followed by one small merge (TakeOrderedAndProject): no global sort and
no unpartitioned window. A unique tie-break makes the chosen rows stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: str, k: int = 20, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the highest ``by``; NULLs after every number."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc() for c in tie_break]).limit(k)


def bottom_k(df: DataFrame, by: str, k: int = 20, tie_break: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the lowest ``by``; NULLs before every number."""
    return df.orderBy(F.col(by).asc_nulls_first(), *[F.col(c).asc() for c in tie_break]).limit(k)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in whatever order the data comes; a quick look, not a ranking."""
    return df.limit(n)
