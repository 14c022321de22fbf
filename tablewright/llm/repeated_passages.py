"""Remove passages that a corpus has already shown: every run of ``width`` words that also starts earlier.

Documents stream past suffix automata of earlier text; where a match reaches ``width`` words, the whole
matched stretch goes. One automaton of the whole corpus fits nowhere, and sending every document past every
shard takes work that grows with the square of the corpus. So a passage meets only the shard that can hold it:

1. Windows of ``width`` words that stand only once are left out (:mod:`repeated_windows`).
2. Every window has an anchor, the eight-word run in it with the least hash. Equal windows have equal anchors,
   so passages are dealt to shards by anchor. Copies of a passage become one row before they move.
3. In a shard, passages come in the order of their first appearance: each streams through the automaton of
   those before it, then joins it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.repeated_windows import repeated_windows
from tablewright.llm.suffix_automaton import SuffixAutomaton
from tablewright.llm.words import pieces, sequence_hashes, word_hashes
from tablewright.sources.files import read_table
from tablewright.sources.tables import ScratchTables

#: States after which a task starts the automaton of the next shard; an anchor's passages stay together.
SHARD_STATES = 50_000

_PASSAGES = "row_key long, id long, place long, start int, n int, anchor long, passage binary"


def _anchors(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window, the place and the hash of its least run of two fifths of its words."""
    gram = max(1, 2 * width // 5)
    grams = sequence_hashes(words, gram)
    n = max(0, len(words) - width + 1)
    least, place = grams[:n].copy(), np.zeros(n, np.int64)
    for k in range(1, width - gram + 1):
        less = grams[k:k + n] < least
        least[less] = grams[k:k + n][less]
        place[less] = k
    return np.arange(n) + place, least.view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Passages: consecutive repeated windows of a text that have one anchor."""
    for batch in batches:
        keys, ids = batch.column(0).to_numpy(), batch.column(1)
        lists = batch.column(3)
        offsets, windows = np.asarray(lists.offsets), lists.values.to_numpy()
        for piece in pieces(batch.column(2)):
            words = word_hashes(piece)
            place, anchor = _anchors(words, width)
            bounds = offsets[piece.row:piece.row + len(piece.first)]
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            at = windows[bounds[0]:bounds[-1]] + piece.first[text]
            if not len(at):
                continue
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) > 1) | (np.diff(place[at]) != 0) | (np.diff(text) != 0)
            begin = np.flatnonzero(new)
            n = np.diff(np.append(begin, len(at)))
            text, at = text[begin], at[begin]
            raw = piece.data.tobytes()
            cuts = zip(piece.starts[at].tolist(), piece.ends[at + n + width - 2].tolist(), strict=True)
            yield pa.record_batch({
                "row_key": keys[piece.row + text], "id": ids.take(pa.array(piece.row + text)), "place": place[at] - piece.first[text],
                "start": (at - piece.first[text]).astype(np.int32), "n": n.astype(np.int32), "anchor": anchor[at],
                "passage": pa.array([b" ".join(raw[a:b].split()) for a, b in cuts], pa.binary())})


def _match(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For the first appearance of every passage, the windows in it that earlier passages hold."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    known, out = SuffixAutomaton(), []
    for _, group in groupby(rows, key=lambda row: row[0]):
        before = None
        for _, passage, row_key, start in group:
            words = passage.split()
            found = []
            if before:
                known.add(before)
                found = [start + end + 1 - width for end, length in enumerate(known.matches(words)) if length >= width]
            before = words
            out.append((row_key, start, found))
        if len(known) > SHARD_STATES:
            known = SuffixAutomaton()
        if len(out) > 10_000:
            yield _found(out)
            out = []
    yield _found(out)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.record_batch([pa.array(list(c), k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.list_(pa.int32())), strict=True)], ["row_key", "start", "found"])


def _remove(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The text of every document without the windows that are known from before."""
    for batch in batches:
        totals, removed, texts = [], [], []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            words = (text or "").encode().split()
            totals.append(len(words))
            if runs:
                first = {run["start"]: run["found"] for run in runs if run["found"] is not None}
                edge = np.zeros(len(words) + 1, np.int64)
                for run in runs:
                    if run["found"] is None and run["start"] not in first:
                        edge[run["start"]] += 1
                        edge[run["start"] + run["n"] + width - 1] -= 1
                for start in (s for found in first.values() for s in found):
                    edge[start] += 1
                    edge[start + width] -= 1
                covered = np.cumsum(edge)[:-1] > 0
                words = [words[k] for k in np.flatnonzero(~covered).tolist()]
            removed.append(totals[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.record_batch({"doc_id": batch.column(0), "n_words": pa.array(totals, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by spaces.

    A word goes when a run of ``width`` words over it also starts earlier: in a document of a smaller id, or
    further up in the same one. Runs are judged on the input, not on what is left. Rows with equal or null
    ids stay rows of their own; null ids come last, and equal ids in the order of the files. A null or empty
    text has no words and an empty text. Other columns are ignored. ``docs`` must come from files or a
    written table, so that a task that runs again sees the same rows.
    """
    scratch = ScratchTables(docs.sparkSession)
    texts = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    repeated = scratch.write(repeated_windows(texts.select("row_key", "text"), width), "repeated-windows")
    passages = texts.join(repeated, "row_key").select("row_key", "id", "text", "repeated").mapInArrow(lambda x: _cut(x, width), _PASSAGES)
    passages = scratch.write(passages, "passages")
    scratch.drop(repeated)

    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key", "place", "start")).alias("first")
    distinct = passages.groupBy("anchor", "passage").agg(first).repartition("anchor").sortWithinPartitions("anchor", "first")
    found = distinct.select("anchor", "passage", "first.row_key", "first.start").mapInArrow(lambda x: _match(x, width), "row_key long, start int, found array<int>")
    found = scratch.write(found, "known-windows")
    runs = (passages.select("row_key", "start", "n", F.lit(None).cast("array<int>").alias("found"))
            .unionAll(found.select("row_key", "start", F.lit(0).alias("n"), "found")))
    runs = scratch.write(runs.groupBy("row_key").agg(F.collect_list(F.struct("start", "n", "found")).alias("runs")), "passage-runs")
    scratch.drop(passages, found)
    return (texts.join(runs, "row_key", "left").select("id", "text", "runs")
            .mapInArrow(lambda x: _remove(x, width), "doc_id long, n_words long, n_removed long, text string"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove what 20-word windows show to be repeated from all documents; the kept text as its digest."""
    out = remove_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
