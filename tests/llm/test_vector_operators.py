"""Operators on vectors against brute force."""

import numpy as np
import pytest

from tablewright.llm.components import components
from tablewright.llm.embedding_dedup import near_duplicate_vectors
from tablewright.llm.nearest import nearest_vectors
from tablewright.sources.tables import ScratchTables


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, equal ones, a tight group, and rows that must take no part."""
    rng = np.random.default_rng(4)
    x = rng.standard_normal((400, 24))
    x[350:390] = x[0] + 0.1 * rng.standard_normal((40, 24))
    x[390:] = x[1]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24]
    return [*x.tolist(), *odd]


@pytest.fixture(scope="module")
def rows(spark, vectors):
    return spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, id string")


def test_near_duplicate_vectors_equal_brute_force(rows, vectors, smallest_ids):
    x = np.array(vectors[:400])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.95
    np.fill_diagonal(linked, False)
    wanted = smallest_ids(range(len(vectors)), zip(*np.nonzero(linked), strict=True))
    n = [*linked.sum(1).tolist(), *[0] * 5]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(rows).collect()}
    assert found == {k: (n[k], wanted[k], wanted[k] == k) for k in wanted}


def test_nearest_vectors_find_true_neighbours(rows, vectors):
    x, found = np.array(vectors[:400]), {}
    for r in nearest_vectors(rows, rows.where("vec_id % 20 = 0"), k=5).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 400, 20):
        far = np.sqrt(((x - x[query]) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(400), far))[:5]
        assert sorted(found[query]) == [1, 2, 3, 4, 5]
        assert all(score == pytest.approx(far[i]) for i, score in found[query].values())
        hits += len({i for i, _ in found[query].values()} & set(best.tolist()))
    assert hits >= 0.9 * 100


def test_few_or_no_vectors(rows):
    assert nearest_vectors(rows.limit(0), rows.limit(0)).collect() == [] == near_duplicate_vectors(rows.limit(0)).collect()
    two = rows.where("vec_id < 2")
    assert [(r.query_id, r.vec_id) for r in nearest_vectors(two, two.where("vec_id = 0")).collect()] == [(0, 1)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 260)] + [(300, 300)]
    frame = spark.createDataFrame(links, "a long, b long").repartition(12)
    found = {r.node: r.component for r in components(frame, ScratchTables(spark)).collect()}
    assert found == {**{k: 100 for k in range(101, 161)}, **{k: 7 for k in range(200, 260)}}
