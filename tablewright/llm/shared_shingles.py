"""For each text, the shingles it shares with other texts, rarest first.

Only shared shingles can be part of an overlap between two texts, and most texts share too few
of them to have a near copy at all. Finding those texts needs the document frequency of every
shingle, which is the one step that moves the whole corpus. It moves packed arrays of 5-byte
shingle remainders dealt by hash range, not rows, and only shared shingles travel back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shingles import ID_BITS, Shingler, mix

#: Shingles that a task gathers before it deals them out.
BATCH_SHINGLES = 3_000_000
#: Text bytes that one hash range stands for; the number of ranges follows the corpus.
RANGE_BYTES = 4 << 20
MIN_RANGES = 256

_DEALT = "part long, batch long, texts binary, low binary, high binary, extra binary"
_SETS = "doc_id long, n_shingles long, set_key long, shared array<long>"


def _u(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values).astype(kind).tobytes()


def _deal(batches: Iterator[pa.RecordBatch], width: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """One row per batch and hash range with the shingles in it, and one with the batch's texts."""
    shingler, docs, counts, ids, held = Shingler(width), [], [], [], 0

    def flush() -> pa.RecordBatch:
        doc, n, x = np.concatenate(docs), np.concatenate(counts), np.concatenate(ids)
        sums = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(mix(x + np.uint64(1)), out=sums[1:])
        ends = np.cumsum(n)
        set_keys = sums[ends] - sums[ends - n]
        batch = int(mix(np.array([len(doc)], np.uint64) + mix(doc.astype(np.uint64)).sum())[0] >> np.uint64(1))
        shift = np.uint64(ID_BITS - (ranges.bit_length() - 1))
        place = (x >> shift).astype(np.min_scalar_type(ranges - 1))
        order = np.argsort(place, kind="stable")
        text = np.repeat(np.arange(len(doc), dtype=np.uint32), n)[order]
        x, cuts = x[order] & ((np.uint64(1) << shift) - np.uint64(1)), np.searchsorted(place[order], np.arange(ranges + 1))
        rows = [(r, batch, _u(text[a:b], "<u4"), _u(x[a:b], "<u4"), _u(x[a:b] >> np.uint64(32), "u1"), b"")
                for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        rows.append((-1 - batch % ranges, batch, _u(doc, "<i8"), _u(n, "<i8"), _u(set_keys, "<u8"), b""))
        names = ["part", "batch", "texts", "low", "high", "extra"]
        kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    for batch in batches:
        doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
        for row, n, x in shingler.pieces(batch.column(1)):
            docs.append(doc_ids[row:row + len(n)])
            counts.append(n)
            ids.append(x)
            held += len(x)
            if held >= BATCH_SHINGLES:
                yield flush()
                docs, counts, ids, held = [], [], [], 0
    if docs:
        yield flush()


def _keep_shared(key: tuple, table: pa.Table, ranges: int) -> pa.Table:
    """Of one hash range, the shingles that more than one text has, with their document frequency."""
    if key[0].as_py() < 0:
        return table
    shift = np.uint64(ID_BITS - (ranges.bit_length() - 1))
    parts = [[np.frombuffer(x.as_py(), kind) for x in table[name]] for name, kind in (("texts", "<u4"), ("low", "<u4"), ("high", "u1"))]
    sizes = [len(x) for x in parts[0]]
    text, low, high = (np.concatenate(x) for x in parts)
    ids = low.astype(np.uint64) | (high.astype(np.uint64) << np.uint64(32))
    order = np.argsort(ids, kind="stable")
    ordered = ids[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    runs = np.diff(np.append(starts, len(ordered)))
    frequency = np.empty(len(ids), np.uint32)
    frequency[order] = np.repeat(runs, runs)
    ids |= np.uint64(key[0].as_py()) << shift
    rows, at = [], 0
    for batch, size in zip(table["batch"].to_pylist(), sizes, strict=True):
        kept = at + np.flatnonzero(frequency[at:at + size] > 1)
        if len(kept):
            rows.append((0, batch, _u(text[kept], "<u4"), _u(ids[kept], "<u4"), _u(ids[kept] >> np.uint64(32), "<u2"), _u(frequency[kept], "<u4")))
        at += size
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, table.schema, strict=True)], schema=table.schema)


def _gather(table: pa.Table, percent: int) -> pa.Table:
    """The texts of one batch with their shared shingles, rarest first, where they can reach ``percent``."""
    rows = table.to_pylist()
    head = next(r for r in rows if r["part"] < 0)
    doc, n, keys = (np.frombuffer(head[c], "<i8") for c in ("texts", "low", "high"))
    rest = [r for r in rows if r["part"] >= 0]
    join = lambda name, kind: np.concatenate([np.frombuffer(r[name], kind) for r in rest]) if rest else np.empty(0, kind)
    text, frequency = join("texts", "<u4"), join("extra", "<u4")
    ids = join("low", "<u4").astype(np.int64) | (join("high", "<u2").astype(np.int64) << 32)
    shared = np.bincount(text, minlength=len(doc))
    able = (shared * 100 >= percent * n) & (n > 0)
    kept = able[text]
    text, frequency, ids = text[kept], frequency[kept], ids[kept]
    order = np.lexsort((ids, frequency, text))
    offsets = np.concatenate([[0], np.cumsum(np.where(able, shared, 0))])
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[order]))
    return pa.table({"doc_id": doc, "n_shingles": n, "set_key": keys, "shared": lists})


def shared_shingles(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """One row per text: ``doc_id``, ``n_shingles`` (size of its shingle set), ``set_key`` (equal for
    equal sets) and ``shared``.

    ``shared`` lists the text's shingles that other texts have too, rarest first (ties by id: one
    order for the whole corpus). It is empty where they are less than ``percent`` of the set, since
    such a text has no partner. Ids are unique and not null. ``docs`` must come from files or a written table, so that a task
    that runs again sees the same rows.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    ranges = max(MIN_RANGES, 1 << (size // RANGE_BYTES).bit_length())
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    dealt = rows.mapInArrow(lambda batches: _deal(batches, width, ranges), _DEALT)
    repeated = dealt.groupBy("part").applyInArrow(lambda key, table: _keep_shared(key, table, ranges), _DEALT)
    return repeated.groupBy("batch").applyInArrow(lambda table: _gather(table, percent), _SETS)
