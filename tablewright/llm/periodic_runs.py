"""Find text that repeats itself: stretches of words that say the same thing three times or more in a row.

A run is a stretch with smallest period q, of LEAST_WORDS and LEAST_TIMES * q words at least, that no word beside
it extends. The search compares no two words that a run could not bring together:

1. Blocks of 1, 2, 4, ... words get ranks, equal for equal blocks; the last ranks order the suffixes.
2. A run of period q holds an aligned block of 2^k words, 2^k <= q < 2^(k+1), whose copy stands q words further on.
   Copies of a block in the two windows after it are looked up as the next positions in its range of the suffix
   array, by a wavelet matrix.
3. The copies in one window form an arithmetic progression; its members are the candidate periods.
4. The ranks tell how far a candidate reaches to either side. What is long enough is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.shingles import mix
from tablewright.llm.words import Piece, pieces, sequence_hashes, word_hashes

#: The steps above rest on these: a shorter run need not hold an aligned block with a copy.
LEAST_WORDS, LEAST_TIMES = 24, 3
#: Words in the smallest block, which serves all shorter periods too.
SMALLEST = 8

_RUNS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string"


class WaveletMatrix:
    """Order statistics over any range of an array of numbers below 2^bits."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            one = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~one)])
            self._levels.append((bit, zeros))
            values = np.concatenate([values[~one], values[one]])

    def below(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of ``values[left:right]`` are smaller than ``limit``."""
        count = np.where(limit >> len(self._levels) > 0, right - left, 0)
        limit = np.minimum(limit, (1 << len(self._levels)) - 1) if len(limit) else limit
        full = count > 0
        for bit, zeros in self._levels:
            a, b = zeros[left], zeros[right]
            one = (limit >> bit & 1).astype(bool)
            count += np.where(one & ~full, b - a, 0)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return count

    def smallest(self, left: np.ndarray, right: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The ``k``-th smallest, from 0, of ``values[left:right]``."""
        value = np.zeros(len(left), np.int64)
        for bit, zeros in self._levels:
            a, b = zeros[left], zeros[right]
            one = k >= b - a
            value += one.astype(np.int64) << bit
            k = np.where(one, k - (b - a), k)
            left, right = np.where(one, zeros[-1] + left - a, a), np.where(one, zeros[-1] + right - b, b)
        return value


def _block_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the rank of the 2^k words from each position, until no two are equal."""
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1]]
    while ranks[-1].max() < n - 1:
        width = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:max(0, n - width)] = ranks[-1][width:] + 1
        ranks.append(np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)[1])
    return ranks


def _reach(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before ``a`` and ``b``, and from them on, are the same. ``a`` < ``b``."""
    n = len(ranks[0])
    before, after = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
    for k in reversed(range(len(ranks))):
        x, y = a - before - (1 << k), b - before - (1 << k)
        before += np.where((x >= 0) & (ranks[k][np.maximum(x, 0)] == ranks[k][np.maximum(y, 0)]), 1 << k, 0)
        x, y = a + after, b + after
        after += np.where((y < n) & (ranks[k][np.minimum(x, n - 1)] == ranks[k][np.minimum(y, n - 1)]), 1 << k, 0)
    return before, after


def _candidates(block: np.ndarray, width: int, left: np.ndarray, right: np.ndarray, tree: WaveletMatrix) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and the distances to their copies in the ``2 * width`` places after them."""
    found = []
    chained = np.zeros(len(block), bool)
    for window in range(2):
        low = tree.below(left, right, block + 1 + window * width)
        copies = tree.below(left, right, block + 1 + (window + 1) * width) - low
        has = copies > 0
        first, second = np.zeros((2, len(block)), np.int64)
        first[has] = tree.smallest(left[has], right[has], low[has])
        more = copies > 1
        second[more] = tree.smallest(left[more], right[more], low[more] + 1)
        step = np.where(more, second - first, 1)
        # Copies that overlap all the way from the block on have its own short period and no longer one.
        if window == 0:
            chained = (copies > 2) & (first - block == step)
            reached, copies = block + copies * step, np.where(chained, 1, copies)
        else:
            copies = np.where(chained & (first - reached == step), 0, copies)
        one = np.repeat(np.arange(len(block)), copies)
        nth = np.arange(len(one)) - np.repeat(np.cumsum(copies) - copies, copies)
        found.append((block[one], first[one] + nth * step[one] - block[one]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows of start, end and period of all runs in a sequence of numbers, by start and period."""
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    ranks = _block_ranks(words)
    suffixes = np.argsort(ranks[-1], kind="stable")
    tree, runs = WaveletMatrix(suffixes), []
    for k in range(SMALLEST.bit_length() - 1, len(ranks)):
        width = 1 << k
        ordered = ranks[k][suffixes]
        block = np.arange(0, len(words) - width + 1, width)
        left, right = (np.searchsorted(ordered, ranks[k][block], side=side) for side in ("left", "right"))
        twice = right - left > 1
        at, period = _candidates(block[twice], width, left[twice], right[twice], tree)
        fits = (period < 2 * width) & (period >= (1 if width == SMALLEST else width))
        at, period = at[fits], period[fits]
        before, after = _reach(ranks, at, at + period)
        length = before + after + period
        kept = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        runs.append(np.stack([at - before, at + after + period, period], axis=1)[kept])
    runs = np.unique(np.concatenate(runs), axis=0) if runs else np.empty((0, 3), np.int64)
    smallest = np.ones(len(runs), bool)  # a run also has the multiples of its period
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_piece(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Runs of all texts of a piece, as word numbers in the piece, and the text of each."""
    n = np.diff(piece.first)
    text, words = np.repeat(np.arange(len(n)), n), word_hashes(piece)
    own = mix(np.arange(1, len(n) + 1).astype(np.uint64))[text]  # no two texts have a word in common
    words = words + own
    blocks = sequence_hashes(words, SMALLEST)
    order = np.argsort(blocks)
    again = np.zeros(len(n), bool)  # texts where a block of the smallest size comes twice; others have no run
    again[text[order[1:][blocks[order[1:]] == blocks[order[:-1]]]]] = True
    searched = np.flatnonzero(again[text])
    runs = find_runs(words[searched])
    runs[:, 1] = searched[runs[:, 1] - 1] + 1
    runs[:, 0] = searched[runs[:, 0]]
    return runs, text[runs[:, 0]]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch.column(1)):
            runs, text = _runs_of_piece(piece)
            edge = np.zeros(len(piece.starts) + 1, np.int64)
            np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
            np.add.at(edge, runs[:, 1], -1)
            kept = np.cumsum(edge[:-1]) == 0
            raw, n = piece.data.tobytes(), len(piece.first) - 1
            texts, at = [], np.searchsorted(text, np.arange(n + 1))
            for k in range(n):
                a, b = piece.first[k], piece.first[k + 1]
                words = raw[piece.starts[a]:piece.ends[b - 1]].split() if b > a else []
                if at[k] < at[k + 1]:
                    words = [words[j] for j in np.flatnonzero(kept[a:b]).tolist()]
                texts.append(b" ".join(words))
            rows = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (runs[:, 0] - piece.first[text], runs[:, 1] - runs[:, 0], runs[:, 2])], ["start", "length", "period"])
            yield pa.record_batch({"doc_id": batch.column(0).slice(piece.row, n), "runs": pa.ListArray.from_arrays(pa.array(at, pa.int32()), rows), "text": pa.array(texts, pa.binary()).cast(pa.string())})


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``runs`` (start in words, length and period, by start and period) and
    ``text`` with only the first period of every run, its words joined by spaces.

    A null or empty text has no runs and an empty text. Rows are taken one by one, so ids may be null or repeat.
    Other columns are ignored. The documents do not move.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(_collapse, _RUNS)
