"""The whole preparation of a document table, on odd rows and on empty tables."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import run
from tablewright.llm.bpe import word_tokenizer
from tablewright.session import scratch_path
from tablewright.sources.files import read_table


def test_odd_documents(spark, odd):
    """Every result is a document of the input, encoded as the tokenizers library does; no document with words comes from two rows."""
    library = Tokenizer.from_file(word_tokenizer())
    texts = {}
    for row in read_table(spark, odd, "documents").collect():
        texts.setdefault(row.doc_id, set()).add(tuple(library.encode(row.text or "", add_special_tokens=False).ids))
    ready = run(spark, odd).collect()
    assert ready
    assert all(tuple(r.ids) in texts[r.doc_id] for r in ready)
    assert all(r.decoded == library.decode(r.ids, skip_special_tokens=False) for r in ready)
    long = {(r.doc_id, tuple(r.ids)) for r in ready if len(r.ids) > 5}
    assert len({ids for _, ids in long}) == len(long)


@pytest.mark.parametrize("emptied", [("documents",), ("labels",), ("documents", "labels")])
def test_empty_tables(spark, odd, emptied):
    folder = scratch_path(spark, "emptied")
    for name in ("documents", "labels"):
        rows = read_table(spark, odd, name)
        rows.where(F.lit(name not in emptied)).write.parquet(os.path.join(folder, f"{name}.parquet"))
    ready = run(spark, folder)
    assert ready.columns == ["doc_id", "ids", "decoded"]
    assert (ready.count() == 0) == ("documents" in emptied)
