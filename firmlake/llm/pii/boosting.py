"""Gradient-boosted trees with logistic loss, fitted on a small dataset and compiled to SQL."""

from dataclasses import dataclass

import numpy as np

_LEAF_PENALTY = 1.0
_MIN_GAIN = 1e-3


@dataclass(frozen=True)
class Leaf:
    value: float

    def predict(self, features: np.ndarray) -> np.ndarray:
        return np.full(len(features), self.value)

    def sql(self, features_sql: str) -> str:
        return f"{self.value:.6f}D"


@dataclass(frozen=True)
class Split:
    feature: int
    limit: int
    low: "Leaf | Split"
    high: "Leaf | Split"

    def predict(self, features: np.ndarray) -> np.ndarray:
        is_low = features[:, self.feature] <= self.limit
        return np.where(is_low, self.low.predict(features), self.high.predict(features))

    def sql(self, features_sql: str) -> str:
        condition = f"{features_sql}[{self.feature}] <= {self.limit}"
        return f"if({condition}, {self.low.sql(features_sql)}, {self.high.sql(features_sql)})"


@dataclass(frozen=True)
class BoostedTrees:
    trees: list[Leaf | Split]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        n_positive: np.ndarray,
        n_negative: np.ndarray,
        n_trees: int,
        max_depth: int,
        learning_rate: float,
    ) -> "BoostedTrees":
        """Fit on integer ``features``, weighting each row by its positive and negative counts.

        Each tree takes a Newton step on the loss of the ensemble built so far.
        """
        bins = [np.unique(column, return_inverse=True) for column in features.T]
        trees, margins = [], np.zeros(len(features))
        for _ in range(n_trees):
            probabilities = _sigmoid(margins)
            residuals = n_positive - (n_positive + n_negative) * probabilities
            hessians = (n_positive + n_negative) * probabilities * (1 - probabilities)
            trees.append(
                _grow_tree(
                    bins,
                    np.arange(len(features)),
                    residuals,
                    hessians,
                    max_depth,
                    learning_rate,
                )
            )
            margins += trees[-1].predict(features)
        return cls(trees)

    def predict(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(sum(tree.predict(features) for tree in self.trees))

    def sql(self, features_sql: str) -> str:
        """Return the SQL equivalent of :meth:`predict` for the array expression ``features_sql``."""
        return f"1 / (1 + exp(-({' + '.join(tree.sql(features_sql) for tree in self.trees)})))"


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def _grow_tree(
    bins: list[tuple[np.ndarray, np.ndarray]],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> Leaf | Split:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_PENALTY)

    residual_sum = residuals[rows].sum()
    hessian_sum = hessians[rows].sum()
    best_score = score_leaf(residual_sum, hessian_sum) + _MIN_GAIN
    best_split = None
    for feature, (_, bin_indices) in enumerate(bins if max_depth and len(rows) else []):
        low_residual = np.bincount(bin_indices[rows], residuals[rows]).cumsum()
        low_hessian = np.bincount(bin_indices[rows], hessians[rows]).cumsum()
        scores = score_leaf(low_residual, low_hessian) + score_leaf(
            residual_sum - low_residual, hessian_sum - low_hessian
        )
        if scores.max() > best_score:
            best_score = scores.max()
            best_split = (feature, scores.argmax())
    if best_split is None:
        return Leaf(
            round(learning_rate * residual_sum / (hessian_sum + _LEAF_PENALTY), 6)
        )
    feature, split_bin = best_split
    bin_values, bin_indices = bins[feature]
    is_low = bin_indices[rows] <= split_bin
    low = _grow_tree(
        bins, rows[is_low], residuals, hessians, max_depth - 1, learning_rate
    )
    high = _grow_tree(
        bins, rows[~is_low], residuals, hessians, max_depth - 1, learning_rate
    )
    return Split(feature, int(bin_values[split_bin]), low, high)
