"""The bounded sample of labelled documents that a classifier learns from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.boosted_trees import BoostedTrees, fit

#: Labelled documents that a classifier is fitted on; beyond it more rows hardly move the trees.
SAMPLE_ROWS = 20_000


def fold(id_col: str, folds: int) -> F.Column:
    """Which of ``folds`` folds a document is in, from the crc32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: F.Column, rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents for which ``learn`` holds.

    Which ones depends on a hash of the id alone. The sample's ids are few enough to be broadcast.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & learn)
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")


def fit_on(rows: DataFrame, **options) -> BoostedTrees:
    """Fit trees on the rows ``doc_id``, ``x`` (features) and ``label`` of a bounded sample, in id order."""
    table = rows.toArrow().sort_by("doc_id")
    x = np.array(table["x"].to_pylist(), np.float64) if table.num_rows else np.zeros((0, 1))
    return fit(x, table["label"].to_numpy().astype(np.float64), **options)
