"""Ranked lexical search: the best documents for each query text, by term weights.

Documents are scanned once and stay where they are; only their counts of query terms are kept. Each task ranks
its own documents, one query term at a time, rarest first. A document gets an accumulator when a term finds it.
As soon as all terms still to come cannot lift a new document to the task's k-th best score, no more accumulators
are made, and the rest of the terms only complete the scores that exist. Those scores are exact, so the best of
all tasks' best are the best of the corpus.

Scores are integers. N documents have terms, L terms in all; n of them are in this document, tf times this
one, which df documents hold::

    w     = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))
    m     = 25 + 75 * n * N div L
    score = sum over the query's terms of w * (10^9 * tf div (1000 * tf + 8 * m))
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.words import lower, pieces, word_hashes
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: Query text in bytes that one scan of the documents answers; it passes through the driver.
BLOCK_BYTES = 8 << 20

#: Terms are runs of digits, letters and all characters beyond ASCII.
_BREAKS = np.array([not (b > 127 or chr(b).isalnum()) for b in range(256)])
_COUNTS = "doc_id long, n long, terms array<int>, tf array<int>"
_BEST = "query int, doc_id long, score long"


class Query(NamedTuple):
    """Distinct terms of one query, rarest first, with their weights times their occurrences in it."""

    number: int
    terms: np.ndarray
    weights: np.ndarray


def _term_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word offsets of the texts, and term hashes, piece by piece."""
    for piece in pieces(column, _BREAKS):
        yield piece.row, piece.first, word_hashes(piece._replace(data=lower(piece.data)))


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Length of every document and how often it has each term of the vocabulary."""
    for batch in batches:
        for row, first, hashes in _term_hashes(batch.column(1)):
            texts = len(first) - 1
            term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[term] == hashes
            text = np.repeat(np.arange(texts), np.diff(first))[known]
            both, tf = np.unique(text * len(vocabulary) + term[known], return_counts=True)
            text, term = np.divmod(both, len(vocabulary))
            offsets = pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, tf)]
            yield pa.record_batch([batch.column(0).slice(row, texts), pa.array(np.diff(first), pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])


class Best(NamedTuple):
    """The best documents so far, best first: scores, whether the id is null, and ids."""

    score: np.ndarray
    no_id: np.ndarray
    doc_id: np.ndarray

    def merge(self, other: Best, k: int) -> Best:
        joined = [np.concatenate(x) for x in zip(self, other, strict=True)]
        order = np.lexsort((joined[2], joined[1], -joined[0]))[:k]
        return Best(*(x[order] for x in joined))


def accumulate(query: Query, starts: np.ndarray, docs: np.ndarray, gains: np.ndarray, top: np.ndarray, size: int, k: int, least: int) -> np.ndarray:
    """Scores of the documents that can be among the ``k`` best; 0 where a document has no accumulator.

    ``docs[starts[t]:starts[t + 1]]`` hold term ``t``, which adds its weight times ``gains`` there, ``top[t]`` at
    most. Only scores of ``least`` or more are wanted.
    """
    scores = np.zeros(size, np.int64)
    ahead = np.cumsum((query.weights * top[query.terms])[::-1])[::-1]
    create = True
    for term, weight, bound in zip(query.terms, query.weights, ahead, strict=True):
        part = slice(starts[term], starts[term + 1])
        found = docs[part]
        create = create and bound >= least and np.count_nonzero(scores > bound) < k
        if create:
            scores[found] += weight * gains[part]
        else:
            alive = scores[found] > 0
            scores[found[alive]] += weight * gains[part][alive]
    return scores


def _rank(batches: Iterator[pa.RecordBatch], queries: list[Query], terms: int, mean: tuple[int, int], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best of this task's documents for each query."""
    n_docs, n_terms = mean
    empty = Best(np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64))
    best = {q.number: empty for q in queries}
    for batch in batches:
        no_id = np.asarray(batch.column(0).is_null())
        ids, n = batch.column(0).fill_null(0).to_numpy(), batch.column(1).to_numpy()
        lists = batch.column(2)
        doc = np.repeat(np.arange(len(n)), np.diff(np.asarray(lists.offsets)))
        term, tf = lists.flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
        order = np.argsort(term, kind="stable")
        doc, tf, starts = doc[order], tf[order], np.searchsorted(term[order], np.arange(terms + 1))
        length = 25 + 75 * n * n_docs // n_terms
        gains = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
        top = np.zeros(terms, np.int64)
        has = np.flatnonzero(np.diff(starts))
        if len(has):
            top[has] = np.maximum.reduceat(gains, starts[has])
        for query in queries:
            before = best[query.number]
            least = int(before.score[-1]) if len(before.score) == k else 1
            scores = accumulate(query, starts, doc, gains, top, len(n), k, least)
            found = np.flatnonzero(scores >= least)
            if len(found):
                best[query.number] = before.merge(Best(scores[found], no_id[found], ids[found]), k)
    for number, b in best.items():
        if len(b.score):
            yield pa.record_batch({"query": np.full(len(b.score), number, np.int32), "doc_id": pa.array(b.doc_id, mask=b.no_id), "score": b.score})


def _search_block(spark: SparkSession, texts: DataFrame, block: list[str | None], k: int) -> DataFrame:
    """``query`` (place in the block), ``doc_id``, ``rank`` and ``score``."""
    hashed = [np.empty(0, np.uint64) for _ in block]
    for row, first, hashes in _term_hashes(pa.array(block, pa.string())):
        for at, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            hashed[row + at] = hashes[a:b]
    vocabulary = np.unique(np.concatenate([*hashed, np.zeros(1, np.uint64)]))

    words = spark.sparkContext.broadcast(vocabulary)
    counts = ScratchTables(spark).write(texts.mapInArrow(lambda x: _count(x, words.value), _COUNTS), "term-counts")
    n_docs, n_terms = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = np.zeros(len(vocabulary), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)

    queries = []
    for number, hashes in enumerate(hashed):
        terms, times = np.unique(np.searchsorted(vocabulary, hashes), return_counts=True)
        order = np.argsort(df[terms], kind="stable")
        order = order[df[terms][order] > 0]
        if len(order):
            queries.append(Query(number, terms[order], weight[terms][order] * times[order]))
    asked = spark.sparkContext.broadcast(queries)
    best = counts.where("n > 0").mapInArrow(lambda x: _rank(x, asked.value, len(vocabulary), (n_docs, n_terms), k), _BEST)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").isNull(), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query: ``query_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Only scores above 0 count, so a query without terms, or whose terms no document has, has no rows. Equal
    scores go by ascending document id, null ids last. Each row of ``docs`` and of ``queries`` counts for itself,
    also where ids repeat. A null or empty text has no terms. Other columns are ignored.

    Queries pass through the driver in blocks of BLOCK_BYTES, each answered by one scan of the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    asked = queries.select(F.col(query_id).alias("query_id"), F.col(query_text).cast("string").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    out = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame([(k, row[0]) for k, row in enumerate(rows)], f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}")
        found = _search_block(spark, texts, [row[1] for row in rows], k).join(F.broadcast(names), "query")
        found = found.select(F.col("query_id").alias(query_id), "rank", F.col("doc_id").alias("doc_id"), "score")
        out = found if out is None else out.unionAll(found)
    return out


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
