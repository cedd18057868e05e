"""Histogram gradient-boosted trees for 0/1 labels, in numpy.

Features are cut into quantile bins once. Every tree is complete and of fixed depth,
stored as flat arrays (split feature and threshold per inner node, value per leaf), so
scoring walks all rows of a batch down one level at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    base: float
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; a row goes right if its value is larger
    leaf: np.ndarray       # trees x leaves

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, at = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            total += leaf[node - inner] if len(rows) else 0
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64,
                      rate: float = 0.15, penalty: float = 1.0, least: float = 2.0) -> BoostedTrees:
    """Fit to ``rows`` (n x features) and 0/1 ``labels``. A split needs ``least`` hessian on
    both sides. With no rows, or one label only, every score is that label's share."""
    n, width = rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    model = BoostedTrees(base, feature, threshold, leaf)
    if n == 0 or labels.min() == labels.max():
        return model
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f], "left") for f in range(width)], axis=1)
    columns, total = np.arange(width) * bins, np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            cell = (((node - first) * width * bins)[:, None] + columns + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), count * width * bins).reshape(count, width, bins).cumsum(2)
                    for x in (slope, bend))
            gain = _gain(g, h, penalty) + _gain(g[..., -1:] - g, h[..., -1:] - h, penalty) - _gain(g[..., -1:], h[..., -1:], penalty)
            gain[(h < least) | (h[..., -1:] - h < least)] = 0
            best = gain.reshape(count, -1).argmax(1)
            f, b = np.divmod(best, bins)
            split = gain.reshape(count, -1).max(1) > 1e-9
            feature[t, first:first + count] = f
            threshold[t, first:first + count] = np.where(split, edges[np.minimum(b, bins - 2), f], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > threshold[t, node])
        at = node - inner
        leaf[t] = rate * np.bincount(at, slope, inner + 1) / (np.bincount(at, bend, inner + 1) + penalty)
        total += leaf[t, at]
    return model


def _gain(g: np.ndarray, h: np.ndarray, penalty: float) -> np.ndarray:
    return g * g / (h + penalty)
