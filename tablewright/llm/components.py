"""Connected components of an undirected link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.sources.tables import ScratchTables


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as stars: every node beside the smallest node its links reach."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = root[up]
            x = up
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            if a != b:
                root[max(a, b)] = min(a, b)
    nodes = [x for x in root if find(x) != x]
    yield pa.record_batch({"node": pa.array(nodes, pa.int64()), "low": pa.array([find(x) for x in nodes], pa.int64())})


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link a node's larger (or smaller) neighbours to the smallest node among it and its neighbours."""
    if larger:
        links = links.unionAll(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = links.groupBy("node").agg(F.least("node", F.min("low")).alias("least"))
    joined = links.join(least, "node")
    if larger:
        joined = joined.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        joined = joined.select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
    return joined.where("node <> low").distinct()


def components(links: DataFrame, scratch: ScratchTables) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node with a link to a smaller one.

    ``links`` has two columns of node ids. Each task first shrinks its own links to stars; then links
    move to the smallest neighbour from above and from below in turn until nothing changes. The
    number of turns grows with the logarithm of a component's size, and no task holds a component.
    """
    a, b = links.columns
    state = links.select(F.greatest(a, b).cast("long").alias("node"), F.least(a, b).cast("long").alias("low"))
    state = scratch.write(state.mapInArrow(_forest, "node long, low long").distinct(), "links")
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
    seen = mark(state)
    while seen[0]:
        after = scratch.write(_star(_star(state, True), False), "links")
        scratch.drop(state)
        state, before, seen = after, seen, mark(after)
        if seen == before:
            break
    return state.select("node", F.col("low").alias("component"))


def name_classes(rows: DataFrame) -> DataFrame:
    """``rows`` with ``component_id``, the smallest ``id`` of the class; null ids count only where there is no other.

    ``component`` is the ``row_key`` of one row of the class. Rows that are a class of their own do not move far:
    only classes with several rows are summed up.
    """
    others = rows.where("component <> row_key").groupBy("component").agg(F.min("id").alias("least"))
    first = rows.select(F.col("row_key").alias("component"), F.col("id").alias("own"))
    least = others.join(first, "component").select("component", F.least("least", "own").alias("least"))
    return rows.join(least, "component", "left").withColumn("component_id", F.coalesce("least", "id")).drop("least")
