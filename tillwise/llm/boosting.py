"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes right when its `feature` value exceeds `threshold`. Nodes without a split have an infinite
    threshold, so every path has the same depth and traversal can be vectorized across all trees.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted probability of class 1 for each row of `features`."""
        n_trees, n_internal_nodes = self.feature.shape
        tree = np.arange(n_trees)
        row = np.arange(len(features))[:, None]
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (features[row, self.feature[tree, node]] > self.threshold[tree, node])
            )
        return _sigmoid(
            self.prior + self.leaf_value[tree, node - n_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for Newton boosting with logistic loss."""

    trees: int = 80
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.15
    l2: float = 2.0
    min_leaf_rows: int = 5

    def fit(self, features: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest to 0/1 labels. Empty or single-class training data yields a constant prediction."""
        edges = np.array([self._bin_edges(column) for column in features.T])
        binned = np.array(
            [
                np.searchsorted(edge, column)
                for edge, column in zip(edges, features.T, strict=True)
            ]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

        margins, trees = np.full(len(labels), prior), []
        for _ in range(self.trees):
            predicted = _sigmoid(margins)
            feature, split_bin, values, leaf = self._grow(
                binned, predicted - labels, predicted * (1 - predicted)
            )
            trees.append((feature, edges[feature, split_bin], values))
            margins += values[leaf]
        return Forest(prior, *map(np.array, zip(*trees, strict=True)))

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges, each midway between a quantile and the next larger value. The last is infinite."""
        if not len(column):
            return np.full(self.bins, np.inf)
        sorted_values = np.sort(column)
        quantiles = sorted_values[
            np.arange(1, self.bins + 1) * (len(sorted_values) - 1) // self.bins
        ]
        return (
            quantiles
            + np.append(sorted_values, np.inf)[
                np.searchsorted(sorted_values, quantiles, "right")
            ]
        ) / 2

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level-wise. Return its split features, split bins, leaf values and each row's leaf index."""
        rows = np.arange(len(gradients))
        node, features, split_bins = np.zeros_like(rows), [], []
        for level in range(self.depth):
            histograms = np.empty((3, 1 << level, len(binned), self.bins))
            for feature_idx, column in enumerate(binned):
                flat_idx = node * self.bins + column
                for histogram, weights in zip(
                    histograms, (gradients, hessians, None), strict=True
                ):
                    histogram[:, feature_idx] = np.bincount(
                        flat_idx, weights, self.bins << level
                    ).reshape(-1, self.bins)
            feature, split_bin = self._best_splits(histograms)
            node = 2 * node + (binned[feature[node], rows] > split_bin[node])
            features.append(feature)
            split_bins.append(split_bin)
        grad_sum, hess_sum = (
            np.bincount(node, weights, 1 << self.depth)
            for weights in (gradients, hessians)
        )
        leaf_values = -self.learning_rate * grad_sum / (hess_sum + self.l2)
        return np.concatenate(features), np.concatenate(split_bins), leaf_values, node

    def _best_splits(self, histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and bin with the highest gain for each node.

        If no split has a positive gain, use the last bin, which sends all rows left.
        """

        def leaf_score(sums: np.ndarray) -> np.ndarray:
            return sums[0] ** 2 / (sums[1] + self.l2)

        left = histograms.cumsum(axis=-1)
        parent = left[..., -1:]
        right = parent - left
        valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(
            valid, leaf_score(left) + leaf_score(right) - leaf_score(parent), 0
        ).reshape(left.shape[1], -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
        return feature, np.where(gains.max(axis=1) > 0, split_bin, self.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
