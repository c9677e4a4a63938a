"""Strongly connected components of two or more nodes.

Edges that cannot lie on a cycle are trimmed until a pass removes too few. Each node is then labeled
with its minimum-hash ancestor and its minimum-hash descendant. If the two labels are equal, they
identify the component. An edge whose endpoints differ on either label crosses components and is
dropped; the process repeats on the remaining edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.chains import collapse_chains, filter_multi_parent_edges
from firmlake.operators.components import with_component_stats
from firmlake.operators.joins import lookup_join, union_by_name, semi_join
from firmlake.storage.scratch import Snapshot, iterate_until_converged, materialize

# Trimming shortens a chain one edge per pass, so stop once a pass retains more than this fraction.
_TRIM_RETENTION_THRESHOLD = 0.9


def find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle with its component's minimum node (``least``) and ``size``.

    ``edges`` must contain distinct (src, dst) pairs without self-loops.
    """
    assignments = [edges.selectExpr("src AS node", "dst AS leader").limit(0)]
    remaining = _trim_sources_and_sinks(edges)
    while remaining.count:
        with remaining as current_edges:
            same_label_edges = materialize(_filter_same_label_edges(current_edges))
        assignments.append(
            same_label_edges.filter("up = down")
            .selectExpr("src AS node", "up AS leader")
            .distinct()
        )
        remaining = _trim_sources_and_sinks(
            same_label_edges.filter("up != down").select("src", "dst")
        )
    return with_component_stats(union_by_name(assignments)).filter("size > 1")


def _trim_sources_and_sinks(edges: DataFrame) -> Snapshot:
    """Drop edges that start at a source (in-degree 0) or end at a sink (out-degree 0)."""
    remaining = Snapshot.counted(edges)
    while previous_count := remaining.count:
        with remaining as current_edges:
            internal_nodes = (
                current_edges.selectExpr(
                    "stack(2, src, true, dst, false) AS (node, leaves)"
                )
                .groupBy("node")
                .agg((F.min("leaves") != F.max("leaves")).alias("both_ways"))
                .filter("both_ways")
                .select("node")
            )
            edges_from_internal = semi_join(current_edges, internal_nodes.toDF("src"))
            remaining = Snapshot.counted(
                semi_join(edges_from_internal, internal_nodes.toDF("dst"))
            )
        if remaining.count > previous_count * _TRIM_RETENTION_THRESHOLD:
            break
    return remaining


def _filter_same_label_edges(edges: DataFrame) -> DataFrame:
    """Return (src, dst, up, down) for edges whose endpoints share upstream and downstream labels."""
    # Search both directions at once, using two copies of the graph.
    bidirectional_edges = _orient_edges(edges, "up", "src", "dst").union(
        _orient_edges(edges, "down", "dst", "src")
    )
    node_labels = (
        _find_min_ancestor_labels(bidirectional_edges)
        .groupBy("node.id")
        .agg(
            F.expr("max(label.node.id) FILTER (WHERE node.side = 'up') AS up"),
            F.expr("max(label.node.id) FILTER (WHERE node.side = 'down') AS down"),
        )
    )
    labeled_edges = lookup_join(
        edges, node_labels.withColumnRenamed("id", "src"), ["src"], "inner"
    )
    return semi_join(labeled_edges, node_labels.withColumnRenamed("id", "dst"))


def _orient_edges(
    edges: DataFrame, direction: str, src_col: str, dst_col: str
) -> DataFrame:
    """Return edges from ``src_col`` to ``dst_col``, weighted by the destination's initial label."""
    src, dst = (
        F.struct(F.lit(direction).alias("side"), F.col(c).alias("id"))
        for c in (src_col, dst_col)
    )
    label = F.struct(F.xxhash64(dst_col).alias("draw"), dst.alias("node"))
    return edges.select(src.alias("src"), dst.alias("dst"), label.alias("weight"))


def _find_min_ancestor_labels(edges: DataFrame) -> DataFrame:
    """Return (node, label) with the minimum label that reaches each node.

    A chain whose head has no parent lies on no cycle, so its nodes neither receive nor send labels.
    """
    chains = collapse_chains(edges, F.least, around_rings=True)
    chains_with_parent = semi_join(chains, edges.selectExpr("dst AS src").distinct())
    collapsed_edges = materialize(
        chains_with_parent.unionByName(filter_multi_parent_edges(edges))
    )
    initial_labels = collapsed_edges.selectExpr(
        "dst AS node", "weight AS label"
    ).distinct()
    return iterate_until_converged(
        initial_labels,
        lambda labels: _propagate_min_labels(
            labels.select("node", "label"), collapsed_edges
        ),
    )


def _propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node the minimum label of itself, its parents and the node its label points to.

    Following the label (pointer jumping) needs far fewer iterations on long paths of merge nodes.
    """
    propagation_edges = edges.select("src", "dst").union(
        labels.select("label.node", "node")
    )
    candidates = propagation_edges.join(labels.toDF("src", "label"), "src").selectExpr(
        "dst", "label", "true"
    )
    return (
        labels.withColumn("changed", F.lit(False))
        .union(candidates)
        .groupBy("node")
        .agg(F.min(F.struct("label", "changed")).alias("best"))
        .select("node", "best.*")
    )
