"""Words of whole text columns as numpy arrays: where each stands and a 64-bit hash of it.

Words are the runs of bytes between white space: space, tab, line feed, vertical tab, form feed and carriage
return. Other tables of breaks give other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tablewright.llm.shingles import mix

#: Bytes of text taken at a time; a longer text is taken in one piece.
PIECE_BYTES = 1 << 20

#: Bytes that are white space.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


class Piece(NamedTuple):
    """Consecutive texts of a column with their words."""

    row: int  # of the first text in the column
    data: np.ndarray  # UTF-8 bytes of all texts
    inside: np.ndarray  # which of them belong to words
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    first: np.ndarray  # word number where each text begins, and the end of the last


def pieces(column: pa.Array, breaks: np.ndarray = SPACES) -> Iterator[Piece]:
    """Cut a text column into pieces of about PIECE_BYTES; null texts have no words. ``breaks`` tells for
    each byte whether it ends words."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1)
        yield _piece(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row], breaks)
        row = end


def _piece(row: int, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Piece:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(data.tobytes().translate((~breaks).tobytes()), bool)
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words end where their text ends
    starts[edges] |= inside[1:-1][edges]
    ends[edges - 1] |= inside[1:-1][edges - 1]
    starts = np.flatnonzero(starts)
    return Piece(row, data, inside[1:-1], starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def lower(data: np.ndarray) -> np.ndarray:
    """Bytes of text with A-Z as a-z."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def word_hashes(piece: Piece) -> np.ndarray:
    """A 64-bit hash of every word: a polynomial over its bytes, taken from sums that run over the whole piece."""
    up, down = _powers(max(PIECE_BYTES, len(piece.data)))
    sums = np.zeros(len(piece.data) + 1, np.uint64)
    np.add(piece.data, np.uint64(1), out=sums[1:])
    sums[1:] *= up[:len(piece.data)]
    np.cumsum(sums, out=sums)
    return mix((sums[piece.ends] - sums[piece.starts]) * down[piece.starts])


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 1 to n of the hash's base, and 0 to n - 1 of its inverse."""
    up, down = np.full(n, _BASE), np.full(n, _INVERSE)
    down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive words."""
    n = max(0, len(words) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * _BASE + words[k:k + n]
    return mix(out)
