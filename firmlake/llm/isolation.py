"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An isolation forest stored as arrays with one row per tree.

    The root is node 1, and node ``i`` has children ``2i`` and ``2i + 1``. An early leaf routes all
    points left down to the last level, where its path length is stored.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        n_trees: int,
        sample_size: int,
        feature_weights: np.ndarray,
    ) -> "IsolationForest":
        """Fit each tree on its own random sample of up to ``sample_size`` points.

        Split features are sampled in proportion to ``feature_weights``.
        """
        sample_size = min(sample_size, len(points))
        max_depth = math.ceil(math.log2(max(sample_size, 2)))
        features = np.zeros((n_trees, 1 << max_depth), np.int64)
        thresholds = np.full((n_trees, 1 << max_depth), np.inf)
        path_lengths = np.zeros((n_trees, 1 << max_depth))
        rng = np.random.default_rng(0)
        for tree in range(n_trees):
            stack = [
                (1, 0, points[rng.choice(len(points), sample_size, replace=False)])
            ]
            while stack:
                node, depth, samples = stack.pop()
                mins = samples.min(0, initial=np.inf)
                maxs = samples.max(0, initial=-np.inf)
                cum_weights = np.cumsum(feature_weights * (mins < maxs))
                if depth == max_depth or not cum_weights[-1]:
                    leaf_index = (node << max_depth - depth) - (1 << max_depth)
                    path_lengths[tree, leaf_index] = depth + _average_path_length(
                        len(samples)
                    )
                    continue
                feature = np.searchsorted(
                    cum_weights, rng.uniform(0, cum_weights[-1]), "right"
                )
                threshold = rng.uniform(mins[feature], maxs[feature])
                features[tree, node], thresholds[tree, node] = feature, threshold
                right_mask = samples[:, feature] > threshold
                stack.append((2 * node, depth + 1, samples[~right_mask]))
                stack.append((2 * node + 1, depth + 1, samples[right_mask]))
        return cls(
            features, thresholds, path_lengths, _average_path_length(sample_size)
        )

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return an anomaly score between 0 and 1 for each point.

        An average path length scores 0.5, as does every point if the training data had no variance.
        """
        if not self.usual_length:
            return np.full(len(points), 0.5)
        n_leaves = self.cuts.shape[1]
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            nodes = np.ones(len(points), np.int64)
            for _ in range(n_leaves.bit_length() - 1):
                nodes = 2 * nodes + (
                    points[row_indices, features[nodes]] > thresholds[nodes]
                )
            total_length += path_lengths[nodes - n_leaves]
        return 0.5 ** (total_length / len(self.cuts) / self.usual_length)


def _average_path_length(n_points: int) -> float:
    """Return the expected leaf depth of a random binary tree over ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))
