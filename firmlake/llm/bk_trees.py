"""Batched BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

Each child is keyed by its Hamming distance to its parent. By the triangle inequality, a query at
distance ``d`` from a node only needs to follow the edges from ``d - radius`` to ``d + radius``.
Trees are stored as concatenated flat arrays, each with its root first, and traversed breadth-first.
"""

import numpy as np

from firmlake.llm.blocks import offsets_to_parent_indices, ranges

_N_DISTANCES = 65


def build(points: np.ndarray, tree_offsets: np.ndarray) -> np.ndarray:
    """Return each point's parent index relative to its tree's start. A root is its own parent."""
    roots = tree_offsets[offsets_to_parent_indices(tree_offsets)]
    parents = roots.copy()
    pending = np.flatnonzero(roots != np.arange(len(points)))
    while len(pending):
        edges = _edge_keys(parents[pending], points[pending], points)
        _, first_indices, edge_groups = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_indices][edge_groups]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    return parents - roots


def search(
    points: np.ndarray,
    parents: np.ndarray,
    tree_offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and point indices of all pairs within Hamming distance ``radius``.

    Query ``i`` searches only the tree ``tree_ids[i]``.
    """
    parents = parents + tree_offsets[offsets_to_parent_indices(tree_offsets)]
    children = np.flatnonzero(parents != np.arange(len(points)))
    edges = _edge_keys(parents[children], points[children], points)
    edge_order = np.argsort(edges)
    children = children[edge_order]
    edges = edges[edge_order]

    matches = [np.empty((2, 0), np.int64)]
    query_indices = np.arange(len(queries))
    nodes = tree_offsets[tree_ids]
    while len(nodes):
        distances = np.bitwise_count(queries[query_indices] ^ points[nodes]).astype(
            np.int64
        )
        is_match = distances <= radius
        matches.append(np.stack([query_indices[is_match], nodes[is_match]]))
        start_keys = nodes * _N_DISTANCES + np.maximum(distances - radius, 0)
        stop_keys = nodes * _N_DISTANCES + np.minimum(
            distances + radius + 1, _N_DISTANCES
        )
        frontier_indices, edge_indices = ranges(
            np.searchsorted(edges, start_keys), np.searchsorted(edges, stop_keys)
        )
        query_indices = query_indices[frontier_indices]
        nodes = children[edge_indices]
    return tuple(np.concatenate(matches, axis=1))


def _edge_keys(
    parents: np.ndarray, child_points: np.ndarray, points: np.ndarray
) -> np.ndarray:
    return parents * _N_DISTANCES + np.bitwise_count(points[parents] ^ child_points)
