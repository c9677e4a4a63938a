import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from firmlake.llm import bk_trees, simhash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    groups,
    with_conflicting_columns,
    split_words,
)
from tests.support import brute_force
from tests.support.tables import assert_same_rows, get_executed_plan


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def are_near(first, second):
    return ((first ^ second) % 2**64).bit_count() <= 4


def make_clustered_fingerprints(count, seed):
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 5, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


def test_fingerprints_and_components_match_brute_force(table):
    generator = TextGenerator(1)
    originals = [
        generator.prose(generator.choice([3, 40, 300]), "de") for _ in range(25)
    ]
    texts = [
        generator.mistyped(text, generator.randrange(4)) for text in originals * 5
    ] + EDGE_CASE_TEXTS
    fingerprints = list(map(fingerprint, texts))
    components = groups(
        range(len(texts)), lambda a, b: are_near(fingerprints[a], fingerprints[b])
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", min(components[n]), n == min(components[n]))
        for n in components
    ]
    assert len({min(component) for component in components.values()}) < len(
        set(fingerprints)
    )
    documents_df = with_conflicting_columns(table(enumerate(texts)))
    assert_same_rows(simhash.near_duplicates(documents_df), expected)


@pytest.mark.parametrize("shard_size", [1, 8])
def test_sharding_preserves_connected_components(table, shard_size):
    fingerprints = make_clustered_fingerprints(500, seed=2).view(np.int64).tolist()
    edges = simhash.find_hamming_edges(
        table(zip(fingerprints), "node long"), shard_size=shard_size
    ).collect()
    expected = set(map(frozenset, groups(fingerprints, are_near).values()))
    assert (
        set(map(frozenset, brute_force.find_connected_components(fingerprints, edges)))
        == expected
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(table, monkeypatch):
    fingerprints = [
        sum(bits) for bits in combinations([1 << bit for bit in range(0, 64, 4)], 4)
    ]
    query_counts = []
    original_search = simhash._searched

    def search_spy(tiles, radius):
        query_counts.extend(len(tile.queries) for tile in tiles.collect())
        return original_search(tiles, radius)

    monkeypatch.setattr(simhash, "_searched", search_spy)
    edges = simhash.find_hamming_edges(
        table(zip(fingerprints), "node long"), shard_size=32
    ).collect()
    assert len(list(brute_force.find_connected_components(fingerprints, edges))) == 1
    assert sum(query_counts) <= 1.1 * len(fingerprints) * len(
        simhash.bucket_masks(len(fingerprints), 4)
    )


def test_bk_tree_search_returns_exactly_the_points_within_radius():
    points = make_clustered_fingerprints(400, seed=3)[:350]
    bounds = np.array([0, 1, 120, 350])
    tree_ids = np.arange(350) % 3
    matches = bk_trees.search(
        points, bk_trees.build(points, bounds), bounds, points, tree_ids, 4
    )
    expected = [
        (query, point)
        for query, tree_id in enumerate(tree_ids)
        for point in range(bounds[tree_id], bounds[tree_id + 1])
        if are_near(int(points[query]), int(points[point]))
    ]
    assert sorted(zip(*matches)) == expected


@pytest.mark.parametrize("n_fingerprints", [0, 10**7, 10**10, 10**13])
def test_any_four_bit_flips_preserve_at_least_one_bucket_key(n_fingerprints):
    masks = np.array(simhash.bucket_masks(n_fingerprints, 4)).view(np.uint64)
    flip_masks = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    assert np.any([flip_masks & mask == 0 for mask in masks], axis=0).all()


def test_dedup_keeps_one_row_per_cluster_with_null_or_duplicate_ids(table, settings):
    rows = [
        (None, "a b"),
        (7, "A b"),
        (7, "A b"),
        (9, "a B"),
        (7, "c"),
        (None, "d"),
        (4, None),
    ]
    documents_df = with_conflicting_columns(table([*rows, (5, " ")]))
    expected = [(7, "A b"), (7, "c"), (None, "d"), (4, None)]
    deduped_df = simhash.without_near_duplicates(documents_df)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffles = re.findall(r"Exchange hashpartitioning.*", get_executed_plan(deduped_df))
    assert (
        sum("document#" in keys and "root#" not in keys for keys in shuffles) == 2
    ), shuffles
    assert_same_rows(deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected])
