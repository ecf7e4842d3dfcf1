"""Gradient-boosted decision trees over histograms of feature values."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of equal depth, flattened into arrays.

    Node ``i`` of a tree has the children ``2i+1`` (value at most the threshold)
    and ``2i+2``; the leaves follow the inner nodes.
    """

    prior: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``, all rows walking each tree together."""
        logit = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            logit += leaf[node - len(feature)]
        return 1.0 / (1.0 + np.exp(-logit))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.12,
    ridge: float = 5.0, min_rows: int = 10,
) -> BoostedTrees:
    """Boost ``trees`` trees on the logistic loss.

    Feature values are replaced by the number of their quantile bin, so finding
    a split takes one weighted histogram per level instead of a sort.  Without
    rows of both classes the model is the smoothed share of class 1.
    """
    inner = 2**depth - 1
    share = (y.sum() + 1.0) / (len(y) + 2.0)
    prior = float(np.log(share / (1.0 - share)))
    if len(y) == 0 or y.min() == y.max():
        none = np.zeros((0, inner))
        return BoostedTrees(prior, depth, none.astype(np.int64), none, np.zeros((0, inner + 1)))

    n, width = x.shape
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower")
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f], side="left") for f in range(width)], axis=1)
    cell = binned + np.arange(width) * bins
    logit = np.full(n, prior)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1.0 / (1.0 + np.exp(-logit))
        grad, hess = y - p, p * (1.0 - p)
        feature = np.zeros(inner, dtype=np.int64)
        threshold = np.full(inner, np.inf)
        node = np.zeros(n, dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            shape = (count, width, bins)
            g, h, c = (
                np.bincount(at, np.repeat(v, width), count * width * bins).reshape(shape).cumsum(axis=2)
                for v in (grad, hess, np.ones(n))
            )
            g_all, h_all, c_all = g[:, :, -1:], h[:, :, -1:], c[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(c < min_rows) | (c_all - c < min_rows)] = 0.0
            best = gain[:, :, :-1].reshape(count, -1)
            pick = best.argmax(axis=1)
            for k in np.flatnonzero(best[np.arange(count), pick] > 1e-9):
                feature[first + k], cut = divmod(int(pick[k]), bins - 1)
                threshold[first + k] = cuts[cut, feature[first + k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, grad, inner + 1) / (np.bincount(at, hess, inner + 1) + ridge)
        logit += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(leaf)
    return BoostedTrees(prior, depth, np.array(features), np.array(thresholds), np.array(leaves))
