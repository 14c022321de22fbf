"""Rows of different lengths kept in one flat array."""

from __future__ import annotations

import numpy as np


def take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + length]`` one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


def blocks(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Cut rows into runs whose sizes add up to about ``most``; a larger row is a run of its own."""
    ends, out, start = np.cumsum(sizes), [], 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        out.append((start, end))
        start = end
    return out
