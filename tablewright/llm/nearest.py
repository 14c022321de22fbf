"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree gives every row a long string of hash bits, one per random hyperplane, and keeps the strings
sorted. A query descends each tree to its longest matching prefix; all trees then ascend together, one
bit at a time, until the rows under the reached prefixes are enough candidates. Distances to those are
exact. How many are enough is measured, not assumed: rows of the index stand in as queries, and the
depth is the greatest at which they find the wanted share of their true neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.vectors import comparable_vectors, matrix
from tablewright.sources.files import read_table

TREES, BITS = 16, 32
#: Share of true neighbours that the probes must find.
RECALL = 0.97
#: Rows of the index and queries that meet in one task, and index rows that stand in as queries.
SHARD_ROWS, BLOCK_QUERIES, PROBES = 16_384, 4_096, 48


class PrefixForest:
    """Sorted hash strings of a set of vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._planes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], TREES * BITS))
        self._squares = (vectors ** 2).sum(1)
        keys = self.hash(vectors)
        self._order = np.argsort(keys, axis=0, kind="stable")
        self._sorted = np.take_along_axis(keys, self._order, 0)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """One string of bits per vector and tree, most significant first."""
        bits = np.packbits((vectors @ self._planes > 0).reshape(-1, BITS), axis=1)
        return bits.view(">u4").astype(np.uint64).reshape(len(vectors), TREES)

    def _ranges(self, keys: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """For every query and tree, the run of rows that share the first ``depth`` bits."""
        low = keys >> np.uint64(BITS - depth) << np.uint64(BITS - depth)
        high = low + np.uint64(1 << (BITS - depth))
        return tuple(np.stack([np.searchsorted(self._sorted[:, t], x[:, t]) for t in range(TREES)], 1) for x in (low, high))

    def search(self, queries: np.ndarray, k: int, wanted: float) -> list[np.ndarray]:
        """The ``k`` nearest candidates of each query (more where distances are nearly equal), by position.

        ``wanted`` is the number of candidates, repeats over trees counted, at which the ascent ends.
        """
        keys, out = self.hash(queries), []
        low, high = self._ranges(keys, 0)
        open_ = np.ones(len(queries), bool)
        for depth in range(BITS, 0, -1):
            a, b = self._ranges(keys[open_], depth)
            enough = (b - a).sum(1) >= wanted
            at = np.flatnonzero(open_)[enough]
            low[at], high[at], open_[at] = a[enough], b[enough], False
            if not open_.any():
                break
        seen = np.zeros(len(self.vectors), bool)
        for query, a, b in zip(queries, low.tolist(), high.tolist(), strict=True):
            seen[:] = False
            for t in range(TREES):
                seen[self._order[a[t]:b[t], t]] = True
            found = np.flatnonzero(seen)
            far = self._squares[found] - 2 * (self.vectors[found] @ query)
            if len(found) > k:
                limit = np.partition(far, k - 1)[k - 1]
                found = found[far <= limit + 1e-9 * (abs(limit) + query @ query + 1)]
            out.append(found)
        return out

    def wanted(self, k: int) -> float:
        """Candidates that the forest needs for the recall, measured on evenly spread rows of its own."""
        n = len(self.vectors)
        probes = self.vectors[np.unique(np.linspace(0, n - 1, PROBES).astype(int))]
        true = [set(np.argsort(self._squares - 2 * (self.vectors @ p), kind="stable")[:k + 1].tolist()) for p in probes]
        wanted = 4.0 * k
        while wanted < n * TREES:
            found = self.search(probes, k + 1, wanted)
            if sum(len(t & set(f.tolist())) for t, f in zip(true, found, strict=True)) >= RECALL * sum(map(len, true)):
                return wanted
            wanted *= 1.4
        return float(n * TREES)


def _search(rows: pa.Table, k: int) -> pa.Table:
    """Nearest rows of one shard for one block of queries."""
    asks = rows["ask"].is_valid().to_numpy(zero_copy_only=False)
    index, queries = rows.filter(pa.array(~asks)), rows.filter(pa.array(asks))
    out = []
    if len(index) and len(queries):
        forest, ids, wanted = PrefixForest(matrix(index["vector"])), index["id"].to_numpy(), None
        asked, query_ids, asks = matrix(queries["vector"]), queries["id"].to_numpy(), queries["ask"].to_numpy()
        wanted = forest.wanted(k)
        for ask, query_id, query, found in zip(asks, query_ids, asked, forest.search(asked, k + 1, wanted), strict=True):
            found = found[ids[found] != query_id]
            far = np.sqrt(((forest.vectors[found] - query) ** 2).sum(1))
            best = np.lexsort((ids[found], far))[:k]
            out += [(ask, query_id, i, d) for i, d in zip(ids[found[best]], far[best], strict=True)]
    columns = zip(*out, strict=True) if out else ([], [], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()), strict=True)], ["ask", "query_id", "vec_id", "score"])


def nearest_vectors(rows: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for each query by Euclidean distance: ``query_id``, ``rank``, ``vec_id``, ``score``.

    A query never finds the row with its own id. Equal distances rank by the smaller id. Vectors that are
    null, zero or hold null or non-finite components take no part, and vectors are compared with those
    of their own length. Index rows are dealt to shards and queries to blocks; each shard keeps only its
    ``k`` best for a query. Rows and queries count one by one, also where ids repeat: each query row has ranks
    of its own. Those with a null id take no part. Other columns are ignored.
    """
    index, asked = (comparable_vectors(x, id_col, vector_col).where(F.col("id").isNotNull()) for x in (rows, queries))
    shards, blocks = max(1, -(-index.count() // SHARD_ROWS)), max(1, -(-asked.count() // BLOCK_QUERIES))
    place = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = (index.withColumn("shard", place(shards)).withColumn("block", every(blocks)).withColumn("ask", F.lit(None).cast("long"))
             .unionByName(asked.withColumn("block", place(blocks)).withColumn("ask", F.monotonically_increasing_id()).withColumn("shard", every(shards))))
    found = dealt.groupBy("dim", "shard", "block").applyInArrow(lambda t: _search(t, k), "ask long, query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("ask").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 100 = 0"))
