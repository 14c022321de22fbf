"""Every row counts for itself, whatever its id: the same rows twice, equal and null ids. All rows are made up."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.embedding_dedup import near_duplicate_vectors
from tablewright.llm.mixing import mix_documents
from tablewright.llm.nearest import nearest_vectors
from tablewright.llm.ngram_join import near_duplicate_classes
from tablewright.llm.token_files import read_token_files, write_token_files
from tablewright.session import scratch_path

LARGE = 2**53 + 1
TEXTS = [(LARGE, "one two three four five six seven"), (None, "one two three four five six seven"), (None, "a b c d e f g h"), (3, "p q r s t u v w x y z"), (4, ""), (3, "quite another text than before")]


@pytest.fixture(scope="module")
def docs(spark):
    """The same documents in two files."""
    path = scratch_path(spark, "twice")
    rows = spark.createDataFrame([(*r, "s") for r in TEXTS], "doc_id long, text string, source string").coalesce(1)
    rows.write.parquet(path)
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def test_near_duplicate_classes(docs):
    found = Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicate_classes(docs).collect())
    assert found == {(LARGE, 3, LARGE): 2, (None, 3, LARGE): 2, (None, 4, None): 2, (3, 7, 3): 2, (4, 0, 4): 2, (3, 1, 3): 2}


def test_near_duplicate_vectors(spark):
    rows = [(LARGE, [1.0, 0.0]), (None, [1.0, 0.01]), (3, [0.0, 1.0]), (3, [-1.0, 0.0]), (5, None)]
    frame = spark.createDataFrame(rows * 2, "vec_id long, embedding array<double>")
    found = Counter((r.vec_id, r.n_links, r.component_id) for r in near_duplicate_vectors(frame).collect())
    assert found == {(LARGE, 3, LARGE): 2, (None, 3, LARGE): 2, (3, 1, 3): 4, (5, 0, 5): 2}


def test_nearest_vectors_rank_each_query_row(spark):
    x = np.random.default_rng(1).standard_normal((30, 4))
    frame = spark.createDataFrame([(k or None, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_vectors(frame, frame.where("vec_id = 7").unionAll(frame.where("vec_id = 7 OR vec_id IS NULL")), k=5)
    best = [k for k in np.argsort(((x - x[7]) ** 2).sum(1)).tolist() if k not in (0, 7)][:5]
    assert Counter((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == {(7, rank, k): 2 for rank, k in enumerate(best, 1)}


def test_token_files_keep_ids(spark, docs):
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    read = read_token_files(spark, path).collect()
    assert Counter(r.doc_id for r in read) == {k: 2 * n for k, n in Counter(k for k, _ in TEXTS).items()}
    order, before = sorted(read, key=lambda r: (r.file.first_id, r.file.name, r.place)), 0
    for row in order:
        before = before if row.place else 0
        assert row.before == before
        before += row.n_tokens
    ids = [r.doc_id for r in order]
    assert ids == sorted(ids, key=lambda k: (k is not None, k or 0))


def test_mixed_documents_keep_null_ids(docs):
    mixed = mix_documents(docs, share=1.0)
    assert mixed.where(F.col("doc_id").isNull()).count() > 0
