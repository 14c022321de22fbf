"""Histogram gradient-boosted trees for a 0/1 label, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """``feature`` and ``threshold`` hold one complete binary tree per row, children of node i at 2i+1 and
    2i+2; ``value`` holds its leaves. A row goes right where its feature is above the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(inner.bit_length()):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64,
        least: float = 5.0, shrink: float = 2.0) -> BoostedTrees:
    """Boost trees on the logistic loss. Without rows the score is 0.5; with one label it is constant.

    Each feature is cut into at most ``bins`` bins at its quantiles; ``least`` is the smallest number of
    rows in a leaf and ``shrink`` pulls leaf values to 0.
    """
    inner = 2 ** depth - 1
    model = BoostedTrees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), 0.0)
    if not len(y):
        return model
    share = (y.sum() + 0.5) / (len(y) + 1)
    model.start = float(np.log(share / (1 - share)))
    if y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)], axis=1)
    width = x.shape[1]
    flat = binned + np.arange(width) * bins
    total, made = np.full(len(y), model.start), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        feature, threshold, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (width * bins) + flat).ravel()
            g, h, c = (np.bincount(cell, np.repeat(w, width), n * width * bins).reshape(n, width, bins).cumsum(2) for w in (slope, bend, np.ones(len(y))))
            gain = lambda a, b: a * a / (b + shrink)
            gains = gain(g, h) + gain(g[..., -1:] - g, h[..., -1:] - h) - gain(g[..., -1:], h[..., -1:])
            gains[(c < least) | (c[..., -1:] - c < least)] = 0
            best = gains.reshape(n, -1).argmax(1)
            for k, at in enumerate(best):
                column, cut = divmod(int(at), bins)
                if gains[k, column, cut] > 1e-9 and cut < len(edges[column]):
                    feature[first + k], threshold[first + k] = column, edges[column][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + shrink)
        total += value[leaf]
        made.append((feature, threshold, value))
    model.feature, model.threshold, model.value = (np.stack(x) for x in zip(*made, strict=True))
    return model
