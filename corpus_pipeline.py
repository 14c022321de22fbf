"""Prepare a document table for training: drop toxic and poor documents, keep one of each group of near
copies, mix the sources to their target weights and encode the result.

Each stage takes what the stage before it kept. Run all with :func:`run`, or step by step from STAGES.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import encode_texts, word_tokenizer
from tablewright.llm.mixing import mix_documents
from tablewright.llm.ngram_join import near_duplicate_classes
from tablewright.llm.quality import KEEP_FROM, fit_quality, score_quality
from tablewright.llm.toxicity import TOXIC_FROM, fit_toxicity, score_toxicity
from tablewright.session import remove_scratch, scratch_path
from tablewright.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity limit."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels"), F.lit(True))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_FROM).drop("toxicity")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that reach the quality limit, each row with a ``row_key`` of its own: ids may be null or repeat."""
    model = fit_quality(docs, read_table(spark, folder, "labels"), F.lit(True))
    kept = score_quality(docs, model).where(F.col("quality_score") >= KEEP_FROM).drop("quality_score")
    return kept.withColumn("row_key", F.monotonically_increasing_id())


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one of the smallest id: five-word n-grams, similarity 0.8 or more."""
    classes = near_duplicate_classes(docs, "row_key").select(F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = classes.join(docs.select("row_key", "doc_id"), "row_key").groupBy("component_id").agg(first.alias("first"))
    return docs.join(kept.select("first.row_key"), "row_key", "left_semi").drop("row_key")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    # Without near copies, id and text tell all documents with words apart.
    return mix_documents(docs.withColumn("document", F.xxhash64("doc_id", "text")), "document").drop("document")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, and the text decoded from them."""
    return encode_texts(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written before the next stage reads it."""
    docs, before = read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_scratch(spark, before)
        before = path
    return docs
