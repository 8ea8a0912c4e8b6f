"""Small gradient-boosted trees with monotonic constraints, held as numpy node arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees x nodes arrays in heap order: node i has the children 2i + 1 and 2i + 2.

    A row goes right where its feature exceeds the threshold.  Nodes that were
    not split send every row left, so all rows take ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of features."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, direction: Sequence[int], n_trees: int = 80, depth: int = 4,
        rate: float = 0.15, n_bins: int = 64, l2: float = 2.0) -> BoostedTrees:
    """Fit trees to 0/1 labels by logistic loss.

    ``direction`` has +1 or -1 for features with which the score may only rise or
    fall, else 0.  A split on such a feature is taken only if its sides are in
    order, and their midpoint then bounds everything below either side.
    """
    n_rows, n_features = rows.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1], method="lower")) for column in rows.T]
    bins = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T, strict=True)])
    flat = bins + np.arange(n_features) * n_bins
    ordered = np.asarray(direction)[:, None]
    mean = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    total, n_nodes = np.full(n_rows, start), 2 ** (depth + 1) - 1
    features = np.zeros((n_trees, n_nodes), np.int64)
    thresholds = np.full((n_trees, n_nodes), np.inf)
    values = np.zeros((n_trees, n_nodes))

    def best_value(g, h, low, high):
        return np.clip(-g / (h + l2), low, high)

    def loss(g, h, v):
        return g * v + (h + l2) * v * v / 2

    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        gradient, curvature = p - labels, np.maximum(p * (1 - p), 1e-6)
        members, bounds = {0: np.arange(n_rows)}, {0: (-np.inf, np.inf)}
        for node in range(n_nodes):
            mine, (low, high) = members.pop(node), bounds.pop(node)
            g, h = gradient[mine], curvature[mine]
            value = best_value(g.sum(), h.sum(), low, high)
            values[t, node] = rate * value
            if 2 * node + 1 >= n_nodes:
                total[mine] += rate * value
                continue
            sums = [np.bincount(flat[mine].ravel(), np.repeat(x, n_features), n_features * n_bins)
                    .reshape(n_features, n_bins).cumsum(axis=1) for x in (g, h)]
            left, right = [s[:, :-1] for s in sums], [s[:, -1:] - s[:, :-1] for s in sums]
            below, above = best_value(*left, low, high), best_value(*right, low, high)
            gain = loss(g.sum(), h.sum(), value) - loss(*left, below) - loss(*right, above)
            gain[(ordered * (above - below) < 0) | (left[1] < 1e-3) | (right[1] < 1e-3)] = 0
            f, b = np.unravel_index(np.argmax(gain), gain.shape)
            goes_right = np.zeros(len(mine), bool)
            bounds[2 * node + 1] = bounds[2 * node + 2] = (low, high)
            if gain[f, b] > 1e-6 and b < len(cuts[f]):
                features[t, node], thresholds[t, node] = f, cuts[f][b]
                goes_right = bins[mine, f] > b
                middle = (below[f, b] + above[f, b]) / 2
                if direction[f]:
                    sides = [(low, middle), (middle, high)]
                    bounds[2 * node + 1], bounds[2 * node + 2] = sides if direction[f] > 0 else [
                        (middle, high), (low, middle)]
            else:  # every row goes left and keeps this node's value
                bounds[2 * node + 1] = (value, value)
            members[2 * node + 1], members[2 * node + 2] = mine[~goes_right], mine[goes_right]
    return BoostedTrees(features, thresholds, values, start, depth)
