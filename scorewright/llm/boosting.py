"""Gradient-boosted trees for a yes/no target, trained on feature histograms.

A fitted model is three arrays (split feature, threshold, leaf value), one row
per tree in heap order, so a whole batch walks a tree in `depth` vectorised
steps.
"""

from dataclasses import dataclass

import numpy as np


@dataclass
class TreeEnsemble:
    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    depth: int

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for every row of `x`."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x, y, trees=80, depth=4, rate=0.15, bins=64, smoothing=2.0, least_rows=8) -> TreeEnsemble:
    """Boost `trees` trees on the logistic loss.

    Without rows, or with one class only, the model has no trees and predicts
    the smoothed share of the positive class.
    """
    y = np.asarray(y, dtype=float)
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    nodes = 2 ** (depth + 1) - 1
    if len(y) == 0 or y.min() == y.max():
        empty = np.zeros((0, nodes))
        return TreeEnsemble(base, empty.astype(np.int64), empty, empty, depth)
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    score = np.full(len(y), base)
    grown = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        feature = np.zeros(nodes, dtype=np.int64)
        threshold = np.full(nodes, np.inf)
        value = np.zeros(nodes)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = (node - first) * bins + binned
            sums = np.stack([
                [np.bincount(c, w, minlength=width * bins).reshape(width, bins).cumsum(axis=1) for c in cell]
                for w in (slope, curve, np.ones(len(y)))
            ])
            left, total = sums[..., :-1], sums[..., -1:]
            right = total - left
            gain = (
                left[0] ** 2 / (left[1] + smoothing)
                + right[0] ** 2 / (right[1] + smoothing)
                - total[0] ** 2 / (total[1] + smoothing)
            )
            gain[(left[2] < least_rows) | (right[2] < least_rows)] = 0
            for k in range(width):
                f, b = np.unravel_index(np.argmax(gain[:, k]), gain[:, k].shape)
                if gain[f, k, b] > 1e-9 and b < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        first = 2**depth - 1
        top = np.bincount(node - first, slope, minlength=first + 1)
        bottom = np.bincount(node - first, curve, minlength=first + 1)
        value[first:] = rate * top / (bottom + smoothing)
        score += value[node]
        grown.append((feature, threshold, value))
    return TreeEnsemble(base, *(np.stack(a) for a in zip(*grown)), depth)
