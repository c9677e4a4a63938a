"""Hashed sparse features and linear models trained with hinge loss."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firmlake.llm.blocks import (
    lengths_to_offsets,
    segmented_sum,
    count_pairs,
    iter_text_blocks,
)

_MAX_EPOCHS = 20
_TOLERANCE = 0.1


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, row_indices: np.ndarray, features: np.ndarray, n_rows: int, n_features: int
    ) -> "SparseRows":
        """Build a count matrix from (row, feature) pairs."""
        row_indices, features, counts = count_pairs(row_indices, features, n_features)
        offsets = lengths_to_offsets(
            np.bincount(row_indices.astype(np.int64), minlength=n_rows)
        )
        return cls(offsets, features.astype(np.int32), counts.astype(np.float32))

    @classmethod
    def of_texts(
        cls, texts: pa.Array, featurize: Callable[[pa.Array], "SparseRows"]
    ) -> "SparseRows":
        """Apply ``featurize`` to each block of texts and concatenate the resulting rows."""
        matrices = [featurize(block) for block in iter_text_blocks(texts)] or [
            featurize(texts)
        ]
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(matrix.bounds) for matrix in matrices])
            ),
            np.concatenate([matrix.features for matrix in matrices]),
            np.concatenate([matrix.values for matrix in matrices]),
        )

    def with_values(self, values: np.ndarray) -> "SparseRows":
        return SparseRows(self.bounds, self.features, values)

    def normalised(self) -> "SparseRows":
        """Scale each row to unit L2 norm so that text length does not bias the model."""
        norms = np.sqrt(segmented_sum(self.values**2, self.bounds))
        return self.with_values(self.values / np.repeat(norms, np.diff(self.bounds)))


@dataclass(frozen=True)
class LinearModel:
    """Several binary classifiers over the same features, one for each column of ``weights``."""

    weights: np.ndarray
    biases: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        terms = self.weights[rows.features] * rows.values[:, None]
        return segmented_sum(terms.astype(np.float64), rows.bounds) + self.biases


def fit_hinge(
    rows: SparseRows, labels: np.ndarray, n_features: int, cost: float
) -> LinearModel:
    """Train linear SVMs with dual coordinate descent (Hsieh et al., 2008).

    Each column of ``labels`` holds the -1/+1 labels for one classifier, which minimizes half the
    squared norm of its weights and bias plus ``cost`` times its total hinge loss. Each step sets
    one row's dual variables to their optimum in [0, ``cost``] and updates the weights to match.
    """
    weights = np.zeros((n_features, labels.shape[1]), np.float32)
    biases = np.zeros(labels.shape[1])
    duals = np.zeros(labels.shape)
    hessian_diag = segmented_sum(rows.values**2, rows.bounds) + 1
    rng = np.random.default_rng(0)
    for epoch in range(_MAX_EPOCHS):
        # Shrinking: most rows stay outside the margin, so only every fourth epoch is a full pass.
        is_full_pass = epoch % 4 == 0
        max_violation = 0.0
        for row in rng.permutation(np.flatnonzero(is_full_pass | duals.any(axis=1))):
            row_slice = slice(rows.bounds[row], rows.bounds[row + 1])
            features = rows.features[row_slice]
            values = rows.values[row_slice]
            current_weights = weights.take(features, axis=0)
            slack = 1 - labels[row] * (values @ current_weights + biases)
            step = (duals[row] + slack / hessian_diag[row]).clip(0, cost) - duals[row]
            if step.any():
                duals[row] += step
                weights[features] = current_weights + np.outer(
                    values, step * labels[row]
                )
                biases += step * labels[row]
                max_violation = max(
                    max_violation, np.abs(step).max() * hessian_diag[row]
                )
        if is_full_pass and max_violation < _TOLERANCE:
            break
    return LinearModel(weights, biases)
