"""Shortest distances from root nodes along directed edges.

Chains are collapsed first, so the search only visits nodes where paths merge. Each iteration stores
only the distances it improves, and those form the next frontier. As the search continues,
progressively longer shortcut edges are added so that one iteration covers many levels.
"""

import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.chains import collapse_chains, filter_multi_parent_edges
from firmlake.operators.joins import lookup_join, semi_join
from firmlake.storage.scratch import Snapshot, read_snapshots

# Most searches finish within a few iterations, where shortcut edges are not worth their cost.
_PASSES_BEFORE_SHORTCUTS = 3
# Maximum number of shortcut edges to create across one node. Hubs above it are traversed normally.
_EDGES_PER_SHORTCUT = 256


def compute_distances_from_roots(
    edges: DataFrame, roots: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return (node, root, depth) for each root and reachable node, including the root at depth 0.

    ``edges`` must contain distinct (src, dst) pairs and is read several times. No edge may point to
    one of the distinct ``roots`` (node). With ``nearest_only``, each node keeps only its closest
    root, with ties broken by the smallest root.
    """
    unit_edges = edges.selectExpr("src", "dst", "1L AS weight")
    chains = collapse_chains(unit_edges, operator.add)
    multi_parent_edges = lookup_join(
        filter_multi_parent_edges(unit_edges),
        chains.toDF("head", "src", "before"),
        ["src"],
    )
    distances = _find_shortest_paths(
        multi_parent_edges.selectExpr(
            "coalesce(head, src) AS src", "dst", "nvl(before, 0) + weight AS weight"
        ),
        roots.selectExpr("node", "node AS root", "0L AS depth"),
        ["node"] if nearest_only else ["node", "root"],
    )
    return distances.unionByName(_expand_frontier(distances, chains))


def _find_shortest_paths(
    weighted_edges: DataFrame, initial_frontier: DataFrame, key: list[str]
) -> DataFrame:
    edges = Snapshot.counted(weighted_edges)
    frontiers = [Snapshot.counted(initial_frontier)]
    can_add_shortcuts = True
    while frontiers[-1].count:
        if can_add_shortcuts and len(frontiers) > _PASSES_BEFORE_SHORTCUTS:
            previous_count = edges.count
            with edges as current_edges:
                edges = Snapshot.counted(_add_shortcut_edges(current_edges))
            can_add_shortcuts = edges.count > previous_count
        candidate_snapshot = Snapshot.counted(
            _select_min_distances(_expand_frontier(frontiers[-1].rows, edges.rows), key)
        )
        with candidate_snapshot as candidates:
            if not candidate_snapshot.count:
                break
            frontiers.append(
                Snapshot.counted(
                    _filter_improved_distances(
                        candidates, read_snapshots(frontiers), key
                    )
                )
            )
    return _select_min_distances(read_snapshots(frontiers), key)


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    expanded = edges.join(frontier.withColumnRenamed("node", "src"), "src")
    return expanded.selectExpr("dst AS node", "root", "depth + weight AS depth")


def _select_min_distances(distances: DataFrame, key: list[str]) -> DataFrame:
    min_distances = distances.groupBy(key).agg(
        F.min(F.struct("depth", "root")).alias("best")
    )
    return min_distances.select("node", "best.root", "best.depth")


def _filter_improved_distances(
    candidates: DataFrame, distances: DataFrame, key: list[str]
) -> DataFrame:
    """Return candidates that are new or improve on ``distances``, aggregating only matching keys."""
    min_distances = _select_min_distances(
        semi_join(distances, candidates.select(key)), key
    )
    current_best = min_distances.select(
        *key, F.struct("depth", "root").alias("standing")
    )
    joined = candidates.join(current_best, key, "left")
    return joined.filter("standing IS NULL OR (depth, root) < standing").drop(
        "standing"
    )


def _add_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Add a shortcut edge for each two-hop path through a low-degree node, preserving distances."""
    low_degree_nodes = (
        edges.selectExpr("stack(2, src, true, dst, false) AS (via, leaves)")
        .groupBy("via")
        .agg(F.expr("count_if(leaves) * count_if(NOT leaves) AS n_ways"))
        .filter(F.col("n_ways").between(1, _EDGES_PER_SHORTCUT))
    )
    shortcuts = (
        semi_join(edges.toDF("src", "via", "before"), low_degree_nodes.select("via"))
        .join(edges.toDF("via", "dst", "after"), "via")
        .filter("src != dst")
        .selectExpr("src", "dst", "before + after")
    )
    return (
        edges.union(shortcuts)
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"))
    )
