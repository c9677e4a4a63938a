"""Collapse chains of single-parent nodes by pointer doubling.

Graph traversal takes one Spark job per hop, which is too expensive for long chains. In ownership
data nearly every node has one parent, and such chains can be collapsed in O(log n) iterations.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join, semi_join
from firmlake.storage.scratch import iterate_until_converged


def collapse_chains(
    edges: DataFrame,
    combine: Callable[[Column, Column], Column],
    around_rings: bool = False,
) -> DataFrame:
    """Return a direct edge (src, dst, weight) to each single-parent node from its chain's head.

    The head is the nearest ancestor with zero or multiple parents. Weights along the path are
    reduced with ``combine``. Nodes in or downstream of a single-parent cycle have no head, so
    ``src`` is an arbitrary node in the cycle. With ``around_rings``, their weight covers the whole
    cycle, which requires an idempotent ``combine`` such as a minimum.
    """

    def jump_pointers(pointers: DataFrame) -> DataFrame:
        parent_pointers = pointers.selectExpr(
            "dst AS src", "struct(src, weight, arrived) AS above"
        )
        reached_head = F.expr("above.arrived IS NOT false")
        weight = F.coalesce(combine(F.col("weight"), F.col("above.weight")), "weight")
        changed = reached_head & ~F.col("arrived")
        if around_rings:
            changed |= weight != F.col("weight")
        return lookup_join(pointers, parent_pointers, ["src"], nulls_match=True).select(
            F.coalesce("above.src", "src").alias("src"),
            "dst",
            weight.alias("weight"),
            reached_head.alias("arrived"),
            changed.alias("changed"),
        )

    single_parent_edges = (
        edges.groupBy("dst")
        .agg(
            F.min("src").alias("src"),
            F.min("weight").alias("weight"),
            F.count("*").alias("n"),
        )
        .filter("n = 1")
    )
    return iterate_until_converged(
        single_parent_edges.withColumn("arrived", F.lit(False)), jump_pointers
    ).drop("arrived")


def filter_multi_parent_edges(edges: DataFrame) -> DataFrame:
    """Return the edges into nodes with multiple parents, which :func:`collapse_chains` excludes."""
    return semi_join(
        edges, edges.groupBy("dst").count().filter("count > 1").select("dst")
    )
