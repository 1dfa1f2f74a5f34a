"""Gradient-boosted trees for a bounded table of dense features, in a form that scores NumPy batches inside tasks."""

from dataclasses import dataclass

import numpy as np

from rekindle.llm.calibration import sigmoid

_NUM_BINS = 64
_L2_REGULARIZATION = 1.0
_MIN_LEAF_ROWS = 4


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. A row goes right where its feature exceeds the node's threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), np.int64)
        row = np.arange(len(rows))
        for _ in range(len(self.features).bit_length()):
            node = (
                2 * node + 1 + (rows[row, self.features[node]] > self.thresholds[node])
            )
        return self.leaves[node - len(self.features)]


@dataclass(frozen=True)
class BoostedTrees:
    """Log odds as a sum of trees, each a damped Newton step on the logistic loss of those before it."""

    prior: float
    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        trees: int = 60,
        depth: int = 3,
        rate: float = 0.15,
    ):
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(prior, ())
        edges = np.array([_compute_bin_edges(values) for values in rows.T])
        bins = np.array(
            [np.searchsorted(cuts, values) for cuts, values in zip(edges, rows.T)]
        )
        margins, grown = np.full(len(labels), prior), []
        for _ in range(trees):
            fitted = sigmoid(margins)
            grown.append(
                _grow_tree(
                    bins, edges, rate * (labels - fitted), fitted * (1 - fitted), depth
                )
            )
            margins += grown[-1](rows)
        return cls(prior, tuple(grown))

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return sum((tree(rows) for tree in self.trees), np.full(len(rows), self.prior))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Thresholds halfway between distinct values. The last is infinite, and stands for not splitting."""
    distinct = np.unique(values)
    halfway = np.append((distinct[1:] + distinct[:-1]) / 2, np.inf)
    return halfway[np.linspace(0, len(halfway) - 1, _NUM_BINS).astype(np.int64)]


def _grow_tree(
    bins: np.ndarray,
    edges: np.ndarray,
    residuals: np.ndarray,
    curvatures: np.ndarray,
    depth: int,
) -> Tree:
    """Split all nodes of a level at once, each where histograms of its rows promise the greatest gain."""
    node = np.zeros(len(residuals), np.int64)
    features = []
    thresholds = []
    for level in range(depth):
        nodes, cells = 1 << level, node * _NUM_BINS + bins
        sums = [
            np.bincount(cell, values, nodes * _NUM_BINS)
            for values in (residuals, curvatures, None)
            for cell in cells
        ]
        left = (
            np.reshape(sums, (3, len(bins), nodes, _NUM_BINS))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        right = left[..., -1:] - left
        gain = left[0] ** 2 / (left[1] + _L2_REGULARIZATION) + right[0] ** 2 / (
            right[1] + _L2_REGULARIZATION
        )
        gain[..., :-1][np.minimum(left[2], right[2])[..., :-1] < _MIN_LEAF_ROWS] = -1
        feature, cut = np.divmod(gain.reshape(nodes, -1).argmax(axis=1), _NUM_BINS)
        features.append(feature)
        thresholds.append(edges[feature, cut])
        node = 2 * node + (bins[feature[node], np.arange(len(node))] > cut[node])
    leaves = np.bincount(node, residuals, 1 << depth) / (
        np.bincount(node, curvatures, 1 << depth) + _L2_REGULARIZATION
    )
    return Tree(np.concatenate(features), np.concatenate(thresholds), leaves)
