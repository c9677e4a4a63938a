"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019).

Every edge points from its larger node to its smaller one, and a node's minimum target is its
parent. Each iteration redirects parent edges to the grandparent, and all other edges to the parents
of their endpoints. This preserves connectivity and halves tree depth until every tree is a star.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import iterate_until_converged, materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where ``root`` is its component's minimum node.

    ``edges`` has the columns ``src`` and ``dst`` of any orderable type. It is treated as undirected
    and is read several times.
    """
    return iterate_until_converged(_orient_edges(edges), _hook).toDF("node", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, least, size) for each non-isolated node. See :func:`with_component_stats`."""
    non_root_nodes = component_roots(materialize(edges))
    sizes = non_root_nodes.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = lookup_join(non_root_nodes, sizes, ["root"], "inner")
    return members.unionByName(sizes.withColumn("node", F.col("root"))).selectExpr(
        "node", "root AS least", "size"
    )


def with_component_stats(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``leader`` group's minimum node (``least``) and ``size``."""
    members = materialize(members)
    stats = members.groupBy("leader").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    return lookup_join(members, stats, ["leader"], "inner").select(
        "node", "least", "size"
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"src": F.greatest("src", "dst"), "dst": F.least("src", "dst")}
    return edges.filter("src != dst").withColumns(endpoints)


def _hook(edges: DataFrame) -> DataFrame:
    edges = edges.select("src", "dst")
    parents = edges.groupBy("src").agg(F.min("dst"))
    joined = lookup_join(
        edges, parents.toDF("src", "parent"), ["src"], nulls_match=True
    )
    joined = lookup_join(
        joined, parents.toDF("dst", "beyond"), ["dst"], nulls_match=True
    )
    redirected = joined.selectExpr(
        "if(dst = parent, src, parent) AS src",
        "coalesce(beyond, dst) AS dst",
        "dst != parent OR beyond IS NOT NULL AS changed",
    )
    return (
        _orient_edges(redirected)
        .groupBy("src", "dst")
        .agg(F.max("changed").alias("changed"))
    )
