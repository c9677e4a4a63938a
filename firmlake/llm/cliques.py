"""Find cliques of mutually similar unit vectors without comparing their members pairwise.

Angular distance satisfies the triangle inequality, so any two vectors within half the threshold
angle of the same centre meet the similarity threshold. A large group of near-duplicates can
therefore be counted without enumerating its pairs.
"""

import math
from dataclasses import dataclass

import numpy as np

NO_CLIQUE = -1
MAX_CLIQUES = 1024
_MIN_SAMPLE_MEMBERS = 16
_BATCH_ROWS = 128
# Safety margin subtracted from the radius, in radians. Far larger than any rounding error.
_MARGIN = 1e-6


@dataclass(frozen=True)
class Cliques:
    """Up to ``MAX_CLIQUES`` cliques, defined by their unit-length ``centres``.

    ``reach`` is the minimum cosine similarity between a member and its centre.
    """

    centres: np.ndarray
    reach: float

    @classmethod
    def find(cls, sample: np.ndarray, min_cosine: float) -> "Cliques":
        """Fit a clique to each dense region in a sample of unit vectors, densest first.

        The first rows are used as seeds, so the sample should be in random order. Missing a region
        adds comparisons but does not lose any matches.
        """
        radius = math.acos(np.clip(min_cosine, -1, 1)) / 2 - _MARGIN
        min_centre_cosine = math.cos(radius) if radius > 0 else math.inf
        neighbour_counts = np.concatenate(
            [
                (seeds @ sample.T >= min_cosine).sum(axis=1)
                for seeds in _split_into_batches(sample[:MAX_CLIQUES])
            ]
        )
        is_unvisited = np.ones(len(sample), bool)
        centres = []
        for seed in np.argsort(-neighbour_counts, kind="stable"):
            if is_unvisited[seed] and neighbour_counts[seed] >= _MIN_SAMPLE_MEMBERS:
                is_neighbour = is_unvisited & (sample @ sample[seed] >= min_cosine)
                vector_sum = sample[is_neighbour].sum(axis=0)
                centre = vector_sum / (np.linalg.norm(vector_sum) or 1)
                if (
                    sample[is_neighbour] @ centre >= min_centre_cosine
                ).sum() >= _MIN_SAMPLE_MEMBERS:
                    centres.append(centre)
                is_unvisited &= ~is_neighbour
        return cls(np.reshape(centres, (-1, sample.shape[1])), min_centre_cosine)

    def of(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first clique containing each unit vector, or ``NO_CLIQUE``."""
        if not len(self.centres):
            return np.full(len(unit_vectors), NO_CLIQUE, np.int32)
        membership_masks = (
            batch @ self.centres.T >= self.reach
            for batch in _split_into_batches(unit_vectors)
        )
        clique_ids = [
            np.where(mask.any(axis=1), mask.argmax(axis=1), NO_CLIQUE)
            for mask in membership_masks
        ]
        return np.concatenate(clique_ids).astype(np.int32)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(rows, range(_BATCH_ROWS, len(rows), _BATCH_ROWS))
