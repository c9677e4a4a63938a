import math

import numpy as np
import pytest

from firmlake.llm import embedding_dedup
from firmlake.llm.cliques import NO_CLIQUE, Cliques
from firmlake.llm.embedding_dedup import IndexOptions, find_near_duplicates
from firmlake.llm.multi_index import MultiIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support import brute_force
from tests.support.tables import assert_same_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors():
    """Generate random vectors, neighbours around the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 33))
    neighbours = base[:600] + rng.standard_normal((600, 33)) * rng.uniform(
        0.2, 0.4, (600, 1)
    )
    dense = base[0] + 0.05 * rng.standard_normal((60, 33))
    return np.vstack(
        [base, neighbours, dense, neighbours[:50], 4 * neighbours[:20]]
    ).astype(np.float32)


def test_links_have_no_false_positives_and_high_recall_regardless_of_tile_size(table):
    vectors = make_clustered_vectors()
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = brute_force.find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    component_by_id = {
        node: component for component in components for node in component
    }

    embeddings = table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    actual = sorted(
        find_near_duplicates(embeddings, options=IndexOptions(cell_size=4)).collect()
    )
    n_links = np.array([row.n_links for row in actual])
    n_expected = adjacency.sum(axis=1)
    assert (n_links <= n_expected).all()
    for mask in (n_expected < 5, n_expected >= 5):
        assert n_links[mask].sum() >= 0.95 * n_expected[mask].sum()
    assert all(row.component_id in component_by_id[row.vec_id] for row in actual)
    assert (
        np.mean(
            [row.component_id == min(component_by_id[row.vec_id]) for row in actual]
        )
        >= 0.98
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)
    small_tiles_df = find_near_duplicates(
        embeddings, options=IndexOptions(cell_size=4, tile_size=16)
    )
    assert_same_rows(small_tiles_df, actual)


def test_links_and_cliques_are_computed_per_vector_dimension(table):
    rng = np.random.default_rng(6)
    matrices = []
    for dim, n_pairs in [(8, 800), (48, 600), (64, 100)]:
        base = rng.standard_normal((n_pairs, dim))
        dense = base[0] + 0.02 * rng.standard_normal((40, dim))
        neighbours = base + 0.28 * rng.standard_normal(base.shape)
        if dim > 8:
            # Randomize the first 8 components of longer vectors so they do not predict similarity.
            base[:, :8], neighbours[:, :8] = 0.1 * rng.standard_normal((2, n_pairs, 8))
        matrices.append(np.vstack([base, neighbours, dense]).astype(np.float32))
    vectors = [vector for matrix in matrices for vector in matrix.tolist()]
    embeddings = table(enumerate(vectors), EMBEDDINGS_SCHEMA)
    actual = sorted(
        find_near_duplicates(embeddings, options=IndexOptions(cell_size=2)).collect()
    )
    assert all(
        len(vectors[row.vec_id]) == len(vectors[row.component_id]) for row in actual
    )
    for matrix, min_recall in zip(matrices, [0.97, 0.97, 1]):
        normalized = matrix / np.linalg.norm(
            matrix.astype(float), axis=1, keepdims=True
        )
        n_expected = (normalized @ normalized.T >= 0.95).sum(axis=1) - 1
        n_links = [
            row.n_links for row in actual if len(vectors[row.vec_id]) == matrix.shape[1]
        ]
        assert (n_links <= n_expected).all() and sum(
            n_links
        ) >= min_recall * n_expected.sum()


def test_links_within_and_across_clique_boundaries_are_counted_once(table):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(24)
    centroids = [centre, centre + 0.45 * rng.standard_normal(24), -centre]
    scales = rng.uniform(0.01, 0.25, (150, 1))
    clusters = np.vstack(
        [centroid + scales * rng.standard_normal((150, 24)) for centroid in centroids]
    )
    vectors = np.vstack(
        [clusters, clusters[::9], rng.standard_normal((200, 24))]
    ).astype(np.float32)
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    assert len(set(Cliques.find(normalized, 0.95).of(normalized[:450]))) > 3
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = brute_force.find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    component_ids = {n: min(component) for component in components for n in component}
    expected = [
        (n, adjacency[n].sum(), component_ids[n], n == component_ids[n])
        for n in component_ids
    ]
    higher_dim_row = (9000, [*centre.tolist(), 0.0])

    embeddings = table(
        [*enumerate(vectors.tolist()), higher_dim_row], EMBEDDINGS_SCHEMA
    )
    actual = find_near_duplicates(
        embeddings, options=IndexOptions(target_recall=1.0, tile_size=32)
    )
    assert_same_rows(actual, [*expected, (9000, 0, 9000, True)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, table, monkeypatch
):
    rng = np.random.default_rng(4)
    cluster = rng.standard_normal(32) + 0.03 * rng.standard_normal((6000, 32))
    vectors = np.vstack([cluster, rng.standard_normal((2000, 32))])
    n_compared = spark.sparkContext.accumulator(0)
    original_verify = embedding_dedup._verify_tiles

    def spy_verify_tiles(tiles, bounds, min_cosine):
        side_flags = [
            np.asarray(tiles[side]).astype(int) for side in ("indexed", "probing")
        ]
        n_compared.add(
            int(np.add.reduceat(side_flags, bounds[:-1], axis=1).prod(axis=0).sum())
        )
        return original_verify(tiles, bounds, min_cosine)

    monkeypatch.setattr(embedding_dedup, "_verify_tiles", spy_verify_tiles)
    actual = sorted(
        find_near_duplicates(
            table(enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        ).collect()
    )
    assert {(row.n_links, row.component_id) for row in actual[:6000]} == {(5999, 0)}
    assert all(row.kept and not row.n_links for row in actual[6000:])
    assert 0 < n_compared.value < 6000**2 / 10


@pytest.mark.parametrize("min_cosine", [-1.0, 0.5, 0.95, 1.0])
def test_all_members_of_a_clique_are_linked(min_cosine):
    angles = np.random.default_rng(5).uniform(0, 2 * math.pi, 2000)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    clique_ids = Cliques.find(unit_vectors, min_cosine).of(unit_vectors)
    same_clique = (clique_ids[:, None] == clique_ids) & (clique_ids != NO_CLIQUE)
    assert same_clique.any() == (min_cosine < 1)
    assert ((unit_vectors @ unit_vectors.T)[same_clique] >= min_cosine).all()


def test_handles_invalid_and_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    rows = list(enumerate(invalid_vectors, 100))
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [(3, [1e300, 0.0]), (2, [1e-300, -0.0]), (4, [2.0, 0.1]), (4, [2.0, 0.1])]
    rows += [(None, [5.0, 0.0]), (None, [0.0, 1.0]), (6, [-1.0, 0.0])]
    rows += [
        (7, [1.0, 0.0, 0.0]),
        (8, [1.0, 0.0, 0.1]),
        (9, [1.0, 0.0, 9.0]),
        (10, [1.0]),
    ]
    expected += [(3, 4, 2, False), (2, 4, 2, True), (4, 4, 2, False), (4, 4, 2, False)]
    expected += [(None, 4, 2, False), (None, 0, None, True), (6, 0, 6, True)]
    expected += [(7, 1, 7, True), (8, 1, 7, False), (9, 0, 9, True), (10, 0, 10, True)]
    embeddings = with_conflicting_columns(
        table(rows, "vec_id long, embedding array<double>")
    )
    assert_same_rows(find_near_duplicates(embeddings), expected)


@pytest.mark.parametrize("n_visits", [1, 5, 49])
def test_nearest_cells_are_ordered_by_distance(n_visits):
    vectors = np.random.default_rng(2).standard_normal((200, 7))
    index = MultiIndex.fit(vectors, n_codes=7)
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    assert (
        index.nearest_cells(vectors, n_visits) == cells_by_distance[:, :n_visits]
    ).all()
