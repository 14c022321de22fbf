"""Word counts over a text corpus.

Text is split on runs of Unicode white space (line breaks included) inside
the JVM; words are counted with a partial aggregation, so very frequent words
are summed per task before the shuffle. The counts are saved as text lines
``<word>\\t<count>``; a word never holds white space, so the line splits
unambiguously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import scratch_path
from tablewright.sources.files import read_files, read_table, write_files

# Runs of Unicode White_Space characters (Java regex property).
WHITE_SPACE_RUN = r"\p{IsWhite_Space}+"


def words(text: DataFrame, column: str = "text") -> DataFrame:
    """One row per white-space separated token of ``column``; NULL text gives none."""
    tokens = F.explode(F.split(F.col(column), WHITE_SPACE_RUN))
    return text.select(tokens.alias("word")).where(F.length("word") > 0)


def count_words(text: DataFrame, column: str = "text") -> DataFrame:
    """``(word, occurrences)`` for every distinct token."""
    return words(text, column).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def save_word_counts(counts: DataFrame, target: str) -> None:
    """Write ``<word>\\t<count>`` text lines to ``target``, replacing earlier output."""
    line = F.concat_ws("\t", F.col("word"), F.col("occurrences").cast("string"))
    write_files(counts.select(line.alias("value")), target, "text")


def read_word_counts(spark: SparkSession, target: str) -> DataFrame:
    """Read word counts saved by :func:`save_word_counts`."""
    lines = read_files(spark, target, "text")
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(parts[0].alias("word"), parts[1].cast("long").alias("occurrences"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words of every document, save the counts as text and return them."""
    target = scratch_path(spark, "word_count")
    save_word_counts(count_words(read_table(spark, folder, "documents", ["text"])), target)
    return read_word_counts(spark, target)
