"""Vector columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_comparable(vector_col: str) -> Column:
    """Whether a vector is not null, not zero and free of null and non-finite components."""
    value = F.col(vector_col)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(value.isNotNull() & finite & F.exists(value, lambda x: x != 0), F.lit(False))


def comparable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``dim`` and ``vector`` of the rows with a comparable vector."""
    value = F.col(vector_col)
    return rows.where(is_comparable(vector_col)).select(
        F.col(id_col).cast("long").alias("id"), F.size(value).alias("dim"), value.alias("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, kind: str = "f8") -> np.ndarray:
    """A list column of equal lengths as one row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)
