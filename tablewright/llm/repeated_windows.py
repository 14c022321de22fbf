"""Which runs of ``width`` words stand more than once in a corpus, and where.

This is the one step of passage removal that looks at every word. Each task hashes its windows and deals
32-bit remainders out by hash range, at most two of each hash, so that a passage which a third of all texts
share weighs no more than any other. The number of ranges follows the corpus, so the share of windows that
meet a stranger by chance (one in some thousands) does not grow; whoever reads the result compares words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.words import pieces, sequence_hashes, word_hashes

#: Words that a task gathers before it deals their windows out.
BATCH_WORDS = 2_000_000
#: Text bytes that one hash range stands for.
RANGE_BYTES = 4 << 20
MIN_RANGES = 64

_DEALT = "part long, batch long, places binary, ids binary, rows binary, sizes binary"
_NAMES = [name.split()[0] for name in _DEALT.split(", ")]


def pack_places(places: np.ndarray) -> bytes:
    """Ascending numbers as byte planes of their differences, which compress well."""
    return np.diff(places, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack_places(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.int64)


def _record(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], _NAMES)


def _deal(batches: Iterator[pa.RecordBatch], width: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """One row per batch of texts and hash range with the windows in it, and one about the batch's texts."""
    task, number = TaskContext.get().partitionId(), 0
    rows, sizes, hashes, held = [], [], [], 0

    def flush() -> pa.RecordBatch:
        batch = (task << 32) + number
        x = np.concatenate(hashes)
        order = np.argsort(x, kind="stable")
        again = np.zeros(len(x), bool)  # third and later windows of a hash: known to be repeated
        again[order[2:]] = x[order[2:]] == x[order[:-2]]
        sent = np.flatnonzero(~again)
        x = x[sent]
        part = (x >> np.uint64(32)) % np.uint64(ranges)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(ranges + 1))
        ids, sent = x[order].astype("<u4"), sent[order]
        out = [(r, batch, pack_places(sent[a:b]), ids[a:b].tobytes(), b"", b"")
               for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        out.append((-1 - batch, batch, pack_places(np.flatnonzero(again)), b"", np.concatenate(rows).astype("<i8").tobytes(), np.concatenate(sizes).astype("<i8").tobytes()))
        return _record(out)

    for record in batches:
        keys = record.column(0).to_numpy()
        for piece in pieces(record.column(1)):
            n = np.diff(piece.first)
            windows = np.maximum(n - width + 1, 0)
            if not windows.any():
                continue
            x = sequence_hashes(word_hashes(piece), width)
            whole = np.ones(len(piece.starts), bool)  # windows that end in the text they start in
            for k in range(1, width):
                whole[piece.first[1:][n >= k] - k] = False
            hashes.append(x[whole[:len(x)]])
            rows.append(keys[piece.row:piece.row + len(n)][windows > 0])
            sizes.append(windows[windows > 0])
            held += len(piece.starts)
            if held >= BATCH_WORDS:
                yield flush()
                number, rows, sizes, hashes, held = number + 1, [], [], [], 0
    if held:
        yield flush()


def _keep_repeated(key: tuple, table: pa.Table) -> pa.Table:
    """Of one hash range, the places whose window stands elsewhere too."""
    if key[0].as_py() < 0:
        return table
    ids = [np.frombuffer(x.as_py(), "<u4") for x in table["ids"]]
    every = np.concatenate(ids)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    repeated = np.zeros(len(every), bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    ends = np.cumsum([len(x) for x in ids])
    rows = []
    for batch, places, part, end in zip(table["batch"].to_pylist(), table["places"], ids, ends, strict=True):
        kept = repeated[end - len(part):end]
        if kept.any():
            rows.append((0, batch, pack_places(unpack_places(places.as_py())[kept]), b"", b"", b""))
    return pa.Table.from_batches([_record(rows)])


def _gather(table: pa.Table) -> pa.Table:
    """The texts of one batch that hold repeated windows."""
    places = np.sort(np.concatenate([unpack_places(x.as_py()) for x in table["places"]]))
    head = next(k for k, part in enumerate(table["part"].to_pylist()) if part < 0)
    rows, sizes = (np.frombuffer(table[c][head].as_py(), "<i8") for c in ("rows", "sizes"))
    ends = np.cumsum(sizes)
    offsets = np.searchsorted(places, np.concatenate([[0], ends]))
    has = np.diff(offsets) > 0
    starts = (places - np.repeat(ends - sizes, np.diff(offsets))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(np.append(offsets[:-1][has], len(places)), pa.int32()), pa.array(starts))
    return pa.table({"row_key": rows[has], "repeated": lists})


def repeated_windows(texts: DataFrame, width: int) -> DataFrame:
    """``row_key`` and ``repeated`` (word numbers, ascending) of every text with windows that stand elsewhere too.

    ``texts`` has the columns ``row_key`` and ``text`` and comes from files or a written table, so that a
    task that runs again sees the same rows.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(MIN_RANGES, size // RANGE_BYTES)
    dealt = texts.mapInArrow(lambda batches: _deal(batches, width, ranges), _DEALT)
    found = dealt.groupBy("part").applyInArrow(_keep_repeated, _DEALT)
    return found.groupBy("batch").applyInArrow(_gather, "row_key long, repeated array<int>")
