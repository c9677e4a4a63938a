import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise, product

import pytest

from firmlake.operators.components import connected_components
from firmlake.operators.overlap import find_overlapping_sets
from firmlake.operators.paths import compute_distances_from_roots
from firmlake.operators.rings import find_strongly_connected_components
from firmlake.storage.scratch import materialize
from tests.support import brute_force
from tests.support.tables import assert_same_rows


def random_edges(n_nodes, n_edges, seed):
    rng = random.Random(seed)
    return {tuple(rng.sample(range(n_nodes), 2)) for _ in range(n_edges)}


def chain_edges(start, stop):
    return {(node, node + 1) for node in range(start, stop)}


GRAPHS = {
    "sparse": random_edges(300, 360, seed=1),
    "dense": random_edges(40, 110, seed=2),
    "long_chain": chain_edges(0, 1500),
    "long_ring_with_tails": chain_edges(0, 400) | {(300, 100)},
    "unreachable_ring": chain_edges(0, 20) | {(6, 0), (50, 51), (51, 15)},
    "rings_in_a_row": chain_edges(0, 36)
    | {(node + 2, node) for node in range(1, 33, 4)},
    "hubs": {(0, node) for node in range(2, 900)}
    | {(node, 1) for node in range(600, 1200)},
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return [(f"n{src}", f"n{dst}") for src, dst in GRAPHS[request.param]]


def make_string_df(spark, rows, *columns):
    return materialize(
        spark.createDataFrame(rows, ", ".join(f"{name} string" for name in columns))
    )


def to_component_rows(components):
    return [
        (node, min(nodes), len(nodes))
        for nodes in components
        if len(nodes) > 1
        for node in nodes
    ]


def test_connected_components(spark, edges):
    edges_df = make_string_df(spark, [*edges * 2, ("alone", "alone")], "src", "dst")
    components = brute_force.find_connected_components({src for src, _ in edges}, edges)
    assert_same_rows(connected_components(edges_df), to_component_rows(components))


def test_connected_components_supports_struct_nodes(spark):
    edges_df = spark.range(60).selectExpr(
        "struct('s', id) AS src", "struct('s', id + 1 AS id) AS dst"
    )
    components_df = connected_components(edges_df).select("node.id", "least.id", "size")
    assert_same_rows(components_df, to_component_rows([range(61)]))


def test_strongly_connected_components(spark, edges):
    graph = brute_force.Graph(edges)
    reachable = {node: graph.distances(node) for edge in edges for node in edge}
    components = {
        frozenset(other for other in reachable[node] if node in reachable[other])
        for node in reachable
    }
    assert_same_rows(
        find_strongly_connected_components(make_string_df(spark, edges, "src", "dst")),
        to_component_rows(components),
    )


@pytest.mark.parametrize("nearest_only", [False, True])
def test_distances_from_roots(spark, edges, nearest_only):
    graph = brute_force.Graph(edges)
    distances_by_node = defaultdict(list)
    roots = {src for src, _ in edges} - {dst for _, dst in edges}
    for root in roots:
        for node, depth in graph.distances(root).items():
            distances_by_node[node].append((depth, root))
    expected = [
        (node, root, depth)
        for node, distances in distances_by_node.items()
        for depth, root in ([min(distances)] if nearest_only else distances)
    ]
    input_dfs = make_string_df(spark, edges, "src", "dst"), make_string_df(
        spark, list(zip(roots)), "node"
    )
    assert_same_rows(compute_distances_from_roots(*input_dfs, nearest_only), expected)


def test_deep_joint_ownership_converges_in_few_iterations(spark, written):
    levels = [(f"a{level}", f"b{level}") for level in range(201)]
    edges = [
        edge
        for parents, children in pairwise(levels)
        for edge in product(parents, children)
    ]
    roots_df = make_string_df(spark, list(zip(levels[0])), "node")
    distances_df = compute_distances_from_roots(
        make_string_df(spark, edges, "src", "dst"), roots_df
    )
    expected = [
        (*pair, n) for n in range(1, 201) for pair in product(levels[n], levels[0])
    ]
    assert_same_rows(distances_df.filter("depth > 0"), expected)

    # After the roots are written, each iteration writes its candidates and then the new frontier.
    frontiers = [
        write.rows for write in written if write.columns == distances_df.columns
    ][2::2]
    assert len(frontiers) < 20
    assert_same_rows([row for rows in frontiers for row in rows], expected)


@pytest.mark.parametrize(
    ("n_sets", "n_items"), [(30, 30), (90, 8), (8, 90), (150, 150)]
)
def test_overlapping_sets(spark, n_sets, n_items):
    rng = random.Random(n_sets)
    items = defaultdict(set)
    for _ in range(450):
        items[str(int(n_sets * rng.random() ** 2))].add(
            str(int(n_items * rng.random() ** 2))
        )
    overlap_counts = Counter(
        {(a, b): len(items[a] & items[b]) for a, b in combinations(sorted(items), 2)}
    )
    members_df = make_string_df(
        spark, [(name, item) for name in items for item in items[name]], "set", "item"
    )
    expected = [
        (*pair, n_shared) for pair, n_shared in overlap_counts.items() if n_shared > 1
    ]
    assert_same_rows(find_overlapping_sets(members_df, tile_size=5), expected)


def test_overlapping_sets_scales_with_skewed_items_and_sets(spark):
    """A naive self-join on the common item would produce five billion pairs."""
    n_sets = 100_000
    members_df = spark.range(n_sets).selectExpr(
        "stack(3, string(id), 'common', string(id), string(id), 'giant', string(id)) AS (set, item)"
    )
    extra_member_df = spark.sql("SELECT 'giant', 'common'")
    pairs_df = find_overlapping_sets(members_df.union(extra_member_df))
    assert_same_rows(
        pairs_df.groupBy("set_b", "n_shared").count(), [("giant", 2, n_sets)]
    )
