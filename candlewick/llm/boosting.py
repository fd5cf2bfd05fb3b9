"""Small histogram gradient-boosted trees for binary labels, kept as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees of one depth. Node i of a tree has the children 2i+1 and 2i+2.

    A row goes right where its feature exceeds the threshold. ``leaf`` holds the
    log-odds that each of the last level's nodes adds.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    bias: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        """All rows pass each tree level by level, as whole numpy arrays."""
        out, rows = np.full(len(x), self.bias), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += leaf[node - inner]
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, bins: int = 64, rate: float = 0.15, ridge: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the log loss; splits come from per-bin gradient sums.

    With rows of one label only, or none, the result is the label's share alone.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    inner, n = 2**depth - 1, len(y)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not n or y.min() == y.max():
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], 1)
    width = x.shape[1] * bins
    cell = binned + np.arange(x.shape[1]) * bins
    odds, rows = np.full(n, model.bias), np.arange(n)
    for t in range(trees):
        p = sigmoid(odds)
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            nodes, first = 2**level, 2**level - 1
            key = (cell + (node - first)[:, None] * width).ravel()
            g, h = (
                np.bincount(key, np.repeat(v, x.shape[1]), nodes * width).reshape(nodes, x.shape[1], bins).cumsum(2)
                for v in (gradient, weight)
            )
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[:, :, -1] = 0
            best = gain.reshape(nodes, -1).argmax(1)
            useful = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            feature, cut = best // bins, np.minimum(best % bins, bins - 2)
            model.feature[t, first : first + nodes] = feature
            model.threshold[t, first : first + nodes] = np.where(useful, edges[cut, feature], np.inf)
            node = 2 * node + 1 + (x[rows, model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, weight, inner + 1) + ridge)
        odds += model.leaf[t, leaf]
    return model


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (scores, shares of label 1) that fit ``y`` best, by pooling adjacent violators."""
    order = np.argsort(score, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of scores
    for s, label in zip(score[order], y[order], strict=True):
        pools.append([float(label), 1.0, float(s)])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    table = np.array(pools).reshape(-1, 3)
    return table[:, 2] / table[:, 1], table[:, 0] / table[:, 1]
