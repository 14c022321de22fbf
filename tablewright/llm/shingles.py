"""Vectorised word shingles: whole text columns turned into 48-bit shingle ids.

Words are the runs of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return, with A-Z lower-cased. A word's hash is a difference of prefix sums
of a polynomial hash over the column's bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bits of a shingle id. Two given texts of 20,000 shingles share an id by chance once in 700,000.
ID_BITS = 48
#: Bytes of text hashed at a time; a longer text is hashed in one piece.
PIECE_BYTES = 1 << 20
#: Texts in one piece, so that a text's place fits beside its shingle id in 64 bits.
PIECE_TEXTS = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _byte_table() -> np.ndarray:
    table = np.arange(1, 257, dtype=np.uint64)
    table[65:91] = table[97:123]
    return table


def _space_table() -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[32, 9, 10, 11, 12, 13]] = True
    return table


class Shingler:
    """Distinct ``width``-word shingles of each text of an Arrow column.

    A text with fewer words has one shingle, the whole sequence; a text without words,
    empty or null, has none.
    """

    def __init__(self, width: int):
        self.width = width
        self._bytes, self._spaces = _byte_table(), _space_table()
        self._grow(PIECE_BYTES)

    def _grow(self, n: int) -> None:
        self._up, self._down = _powers(_BASE, n + 1), _powers(_BASE_INVERSE, n + 1)

    def pieces(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(first row, counts, ids)``: ids sorted within each text, ``counts[i]`` of them for text i."""
        column = column.cast(pa.large_string())
        if column.null_count:
            column = column.fill_null("")
        buffers = column.buffers()
        offsets = np.frombuffer(buffers[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] else np.empty(0, np.uint8)
        row = 0
        while row < len(column):
            end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, side="right")) - 1
            end = min(max(end, row + 1), row + PIECE_TEXTS, len(column))
            yield row, *self._piece(data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
            row = end

    def _piece(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = len(offsets) - 1
        if not len(data):
            return np.zeros(texts, np.int64), np.empty(0, np.uint64)
        if len(data) >= len(self._up):
            self._grow(len(data))
        inside = ~self._spaces[data]
        before = np.empty_like(inside)
        before[0], before[1:] = False, inside[:-1]
        after = np.empty_like(inside)
        after[-1], after[:-1] = False, inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        before[edges], after[edges - 1] = False, False
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._bytes[data] * self._up[:len(data)], out=sums[1:])
        words = mix((sums[ends] - sums[starts]) * self._down[starts])
        first = np.searchsorted(starts, offsets)
        n_words = np.diff(first)
        text_of = np.repeat(np.arange(texts, dtype=np.uint64), n_words)

        full = max(0, len(words) - self.width + 1)
        ids = np.zeros(full, np.uint64)
        for k in range(self.width):
            ids = ids * np.uint64(_BASE) + words[k:k + full]
        whole = text_of[self.width - 1:] == text_of[:full] if full else np.empty(0, bool)
        ids, owner = ids[whole], text_of[:full][whole]
        short = np.flatnonzero((n_words > 0) & (n_words < self.width))
        if len(short):
            rest = np.zeros(len(short), np.uint64)
            for k in range(self.width - 1):
                has = n_words[short] > k
                rest[has] = rest[has] * np.uint64(_BASE) + words[first[short[has]] + k]
            ids = np.concatenate([ids, rest + np.uint64(1)])
            owner = np.concatenate([owner, short.astype(np.uint64)])
        both = (owner << np.uint64(ID_BITS)) | (mix(ids) >> np.uint64(64 - ID_BITS))
        both.sort()
        if len(both):
            both = both[np.concatenate([[True], both[1:] != both[:-1]])]
        counts = np.bincount((both >> np.uint64(ID_BITS)).astype(np.int64), minlength=texts)
        return counts, both & np.uint64((1 << ID_BITS) - 1)
