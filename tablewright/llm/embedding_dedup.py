"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Random projections keep close vectors close. Rows are sorted by many projections, and around each row
a window as wide as a true neighbour needs is searched; for every pair met there, the projections on
which it lies within the window are counted. Only pairs whose count a true neighbour reaches with the
wanted recall are verified by their cosine. Before its sort, each projection is cut into cells of a few
further projections, so that a window holds a handful of chance neighbours at any corpus size.

A pair may meet under several projections and counts under the first of them alone. Tasks therefore
return sums and spanning links, never pairs, and equal vectors take part once with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, erf, log, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import components, name_classes
from tablewright.llm.shingles import mix
from tablewright.llm.vectors import comparable_vectors, is_comparable, matrix
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: Share of pairs exactly at the similarity limit that must be found; closer pairs are found more surely.
RECALL = 0.99
#: Width of a cell, in standard deviations of a projection, and chance neighbours wanted in a window.
CELL, CHANCE = 1.2, 16
#: Rows of one cell in one task; a fuller cell is dealt to several tasks, block against block.
CELL_ROWS = 4096


class Projections:
    """How many projections to sort by, how each is cut into cells, and the count a pair must reach."""

    def __init__(self, rows: int, cosine: float):
        apart = sqrt(2 - 2 * cosine)
        self.window = 2 * apart
        inside = erf(self.window / apart / sqrt(2))
        self.cuts = max(1, round(log(max(rows, 100) * 0.35 / CHANCE) / log(1 / 0.37)))
        meets = inside * (1 - sqrt(2 / pi) * apart / CELL) ** self.cuts
        self.sorts = ceil(log(1 - RECALL) / log(1 - meets))
        at_least = lambda c: sum(comb(self.sorts, k) * inside ** k * (1 - inside) ** (self.sorts - k) for k in range(c, self.sorts + 1))
        self.count = max(c for c in range(self.sorts + 1) if at_least(c) >= 0.9999)

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's cell and place on the line, for every sort."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        random = np.random.default_rng(vectors.shape[1])
        lines = random.standard_normal((vectors.shape[1], self.sorts))
        cuts = random.standard_normal((vectors.shape[1], self.sorts * self.cuts))
        cells = np.floor(unit @ cuts / CELL + random.random(self.sorts * self.cuts)).astype(np.int64).astype(np.uint64)
        key = np.zeros((len(unit), self.sorts), np.uint64)
        for part in np.moveaxis(cells.reshape(len(unit), self.sorts, self.cuts), 2, 0):
            key = mix(key * np.uint64(31) + part + np.uint64(1))
        return (key >> np.uint64(33)).astype(np.int32), (unit @ lines).astype(np.float32)


def _pairs(rows: pa.Table, plan: Projections, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the linked pairs that meet first in the cell and sort where they stand here."""
    sort, group = rows["sort"].to_numpy(), rows["group"].to_numpy()
    cells, line, side = matrix(rows["cells"], "i4"), matrix(rows["line"], "f4"), rows["side"].to_numpy()
    vectors = matrix(rows["vector"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    here = line[np.arange(len(sort)), sort]
    order = np.lexsort((here, group))
    left, right = [], []
    for step in range(1, len(order)):
        a, b = order[:-step], order[step:]
        near = (group[a] == group[b]) & (here[b] - here[a] <= plan.window)
        if not near.any():
            break
        a, b = a[near], b[near]
        crossed = (side[a] != side[b]) | (side[a] < 0)
        a, b = a[crossed], b[crossed]
        close = np.abs(line[a] - line[b]) <= plan.window
        passed = close.sum(1) >= plan.count
        a, b, close = a[passed], b[passed], close[passed]
        first = (close & (cells[a] == cells[b])).argmax(1) == sort[a]
        a, b = a[first], b[first]
        linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
        left.append(a[linked])
        right.append(b[linked])
    return (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))


def _links(batches: Iterator[pa.RecordBatch], plan: Projections, cosine: float) -> Iterator[pa.RecordBatch]:
    """Of rows that come cell by cell: links per vector, and links that hold its component together."""
    def found(rows: pa.Table) -> pa.RecordBatch:
        ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
        a, b = _pairs(rows, plan, cosine)
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        root = np.arange(len(ids))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        joined = []
        for x, y in zip(a.tolist(), b.tolist(), strict=True):
            p, q = find(x), find(y)
            if p != q:
                root[p] = q
                joined.append((x, y))
        with_links, joined = np.flatnonzero(n), np.array(joined, np.int64).reshape(-1, 2)
        return pa.record_batch({"a": np.concatenate([ids[with_links], ids[joined[:, 0]]]), "b": np.concatenate([ids[with_links], ids[joined[:, 1]]]),
                                "n": np.concatenate([n[with_links], np.zeros(len(joined))]).astype(np.int64)})

    held = None
    for batch in batches:
        batch = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, batch]) if held is not None else batch
        group = held["group"].to_numpy()
        end = int(np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))[-1])
        if end:
            yield found(held[:end])
            held = held[end:]
    if held is not None and len(held):
        yield found(held)


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """One row per vector: its id, ``n_links`` (other vectors with at least that cosine), ``component_id``
    (smallest id reachable by links) and ``kept`` (whether that is its own).

    Vectors that are null, zero or hold null or non-finite components have no links; vectors are
    compared with those of their own length. No link is reported below ``cosine``. Of pairs exactly at
    it a share of 0.99 is found. Each row counts for itself, so ids may be null or repeat; a class without any
    id has a null ``component_id``. Other columns are ignored.
    """
    scratch = ScratchTables(rows.sparkSession)
    every = comparable_vectors(rows, id_col, vector_col).withColumn("row_key", F.monotonically_increasing_id())
    same = scratch.write(every.groupBy("vector").agg(F.min("row_key").alias("id"), F.min("id").alias("least"), F.count("*").alias("copies")), "distinct-vectors")
    plan = Projections(same.count(), cosine)
    kind = same.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column(0)], np.int64)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                cells, line = plan.place(matrix(part.column(0)))
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, plan.sorts), pa.int32()), pa.array(x.ravel())) for x in (cells, line)]
                yield pa.record_batch([*part.columns, *lists], ["vector", "id", "copies", "cells", "line"])

    placed = scratch.write(same.select("vector", "id", "copies").mapInArrow(place, f"vector {kind}, id long, copies long, cells array<int>, line array<float>"), "projections")
    cut = placed.select("id", F.size("vector").alias("dim"), F.posexplode("cells").alias("sort", "cell"))
    full = cut.groupBy("dim", "sort", "cell").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / CELL_ROWS).cast("int"))
    dealt = cut.join(full, ["dim", "sort", "cell"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    block = F.xxhash64("dim", "sort", "cell", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.select("id", "sort", block.alias("group"), F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"))
    # A block meets itself once, and each other block with both present.
    grouped = dealt.join(placed, "id").repartition("group").sortWithinPartitions("group")
    found = grouped.select("group", "sort", "side", "id", "copies", "cells", "line", "vector").mapInArrow(lambda b: _links(b, plan, cosine), "a long, b long, n long")
    found = scratch.write(found, "vector-links")

    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    classes = components(found.where("a <> b").select("a", "b"), scratch)
    known = (same.join(counts, "id", "left").join(classes, same.id == classes.node, "left")
             .select("vector", F.col("id").alias("row_key"), F.col("least").alias("id"), F.coalesce("component", "id").alias("component"),
                     (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    known = name_classes(scratch.write(known, "vector-classes")).select("vector", "n_links", "component_id")
    linked = every.select("id", "vector").join(known, "vector").select("id", "n_links", "component_id")
    own = F.col(id_col).cast("long")
    alone = rows.where(~is_comparable(vector_col)).select(own.alias("id"), F.lit(0).cast("long").alias("n_links"), own.alias("component_id"))
    out = linked.unionAll(alone).withColumnRenamed("id", id_col)
    return out.withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
