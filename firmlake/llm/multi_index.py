"""Inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantized with its own codebook, and a cell is a pair of codes. Two small
codebooks therefore define a large grid of cells that can still be enumerated in distance order.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_codes: int) -> "MultiIndex":
        rng = np.random.default_rng(0)
        return cls(
            *(
                _fit_kmeans(half, n_codes, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_cells(self) -> int:
        return len(self.front) * len(self.back)

    def nearest_cells(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells in order, starting with its own cell."""
        return np.vstack(
            [self._traverse(batch, n_probes) for batch in _split_into_batches(vectors)]
        )

    def _traverse(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over the batch.

        With both codebooks sorted by distance, the next nearest cell is always the first unvisited
        cell in some row of the grid. ``frontier`` holds the distances to only those cells.
        """
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        row_codes, row_distances = _find_nearest_centroids(
            first_half, self.front, n_probes
        )
        column_codes, column_distances = _find_nearest_centroids(
            second_half, self.back, n_probes
        )
        column_distances = np.pad(
            column_distances, [(0, 0), (0, 1)], constant_values=np.inf
        )
        frontier = row_distances + column_distances[:, :1]
        next_column = np.zeros(frontier.shape, np.int64)
        vector_ids, cells = np.arange(len(vectors)), []
        for _ in range(n_probes):
            row = frontier.argmin(axis=1)
            column = next_column[vector_ids, row]
            cells.append(
                row_codes[vector_ids, row] * len(self.back)
                + column_codes[vector_ids, column]
            )
            next_column[vector_ids, row] = column + 1
            frontier[vector_ids, row] = (
                row_distances[vector_ids, row]
                + column_distances[vector_ids, column + 1]
            )
        return np.column_stack(cells).astype(np.int32)


def _split_into_batches(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _BATCH_ROWS + 1)


def _centroid_distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting a term that is constant per point."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _find_nearest_centroids(
    points: np.ndarray, codebook: np.ndarray, top_k: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = _centroid_distances(points, codebook)
    codes = distances.argsort(axis=1, kind="stable")[:, :top_k]
    return codes, np.take_along_axis(distances, codes, axis=1)


def _fit_kmeans(
    points: np.ndarray, n_codes: int, rng: np.random.Generator
) -> np.ndarray:
    codebook = points[rng.choice(len(points), n_codes, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        codes = np.concatenate(
            [
                _centroid_distances(batch, codebook).argmin(1)
                for batch in _split_into_batches(points)
            ]
        )
        cluster_sums = np.zeros_like(codebook)
        np.add.at(cluster_sums, codes, points)
        cluster_sizes = np.bincount(codes, minlength=n_codes)[:, None]
        codebook = np.where(
            cluster_sizes, cluster_sums / cluster_sizes.clip(1), codebook
        )
    return codebook
