"""Quality of documents: gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.boosted_trees import BoostedTrees
from tablewright.llm.labelled import fit_on, fold, labelled_sample
from tablewright.sources.files import read_table

#: Characters whose share of the text is a feature, by group.
GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\n\r", ".,;:?", "!", "|", "#$%&*", "<>{}[]()=/\\_", "-'\"", "@~^+")
#: Documents whose quality score reaches this are kept.
KEEP_FROM = 0.3


def _group_table() -> np.ndarray:
    table = np.zeros((256, len(GROUPS) + 1))
    for k, group in enumerate(GROUPS):
        table[list(group.encode()), k] = 1
    table[128:, -1] = 1
    return table


def text_statistics(texts: list[str | None]) -> np.ndarray:
    """One row of numbers per text; a null text counts as empty."""
    table, rows = _group_table(), []
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        words, lines = data.lower().split(), data.split(b"\n")
        n, counts = max(1, len(words)), Counter(words)
        pairs = len(set(zip(words, words[1:], strict=False)))
        top = [c for _, c in counts.most_common(2)] + [0, 0]
        shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ table / max(1, len(data))
        stuck = sum(a == b for a, b in zip(words, words[1:], strict=False))
        rows.append([*shares, np.log1p(len(data)), np.log1p(len(words)), len(data) / n, len(counts) / n, pairs / n, top[0] / n, top[1] / n, stuck / n,
                     len(set(lines)) / len(lines), len(lines) / n, max(map(len, counts), default=0), len(counts) / n ** 0.8])
    return np.array(rows, np.float64).reshape(len(texts), -1)


def fit_quality(docs: DataFrame, labels: DataFrame, learn: F.Column) -> BoostedTrees:
    """Learn ``quality`` from a bounded sample of the labelled documents for which ``learn`` holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column(0), "x": pa.array(list(text_statistics(batch.column(1).to_pylist())), pa.list_(pa.float64())), "label": batch.column(2)})

    return fit_on(labelled_sample(docs, labels, "quality", learn).mapInArrow(run, "doc_id long, x array<double>, label int"))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with a last column ``quality_score`` between 0 and 1, higher for better texts.

    Null and empty texts get a score too. A column of that name in ``docs`` is replaced.
    """
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = [model.score(text_statistics(texts[k:k + 1000].to_pylist())) for k in range(0, len(texts), 1000)]
            yield batch.append_column("quality_score", pa.array(np.concatenate([np.empty(0), *scores])))

    return docs.mapInArrow(run, docs.withColumn("quality_score", F.lit(0.5)).schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one fold in five is held out of learning."""
    docs, labels = read_table(spark, folder, "documents", ["doc_id", "text"]), read_table(spark, folder, "labels")
    scored = score_quality(docs, fit_quality(docs, labels, fold("doc_id", 5) != 0))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
