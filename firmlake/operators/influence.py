"""Influence scores computed as PageRank on the reversed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join, flag_matches
from firmlake.storage.scratch import materialize

# Longer join lineages cost more to plan, and more to recompute after losing an executor.
_ITERATIONS_PER_PLAN = 5


def compute_influence_scores(
    edges: DataFrame, iterations: int, base_score: float
) -> DataFrame:
    """Return (node, score, n_out) for each node in the distinct (src, dst) ``edges``.

    All scores start at 1. In each iteration, every node distributes its score equally among its
    predecessors. Its new score is ``base_score`` plus ``1 - base_score`` times the sum it receives.
    """
    in_degrees = edges.groupBy("dst").agg(F.count("*").alias("n_in"))
    edges_with_degree = lookup_join(edges, in_degrees, ["dst"], "inner")
    weighted_edges = materialize(
        flag_matches(
            edges_with_degree, in_degrees.selectExpr("dst AS src"), "from_relay"
        )
    )
    contribution_sum = F.sum(F.col("score") / F.col("n_in"))
    new_score = (base_score + (1 - base_score) * contribution_sum).alias("score")

    def with_scores(links: DataFrame, scores: DataFrame | None) -> DataFrame:
        if scores is None:
            return links.withColumn("score", F.lit(1.0))
        return lookup_join(links, scores, ["dst"], nulls_match=True).fillna(
            base_score, "score"
        )

    # Until the last iteration, only the few relay nodes (with both in- and out-edges) need scores.
    relay_edges, scores = weighted_edges.filter("from_relay"), None
    for iteration in range(1, iterations):
        scores = (
            with_scores(relay_edges, scores)
            .groupBy(F.col("src").alias("dst"))
            .agg(new_score)
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)

    return (
        with_scores(weighted_edges, scores)
        .selectExpr(
            "stack(2, src, score, 1, dst, 0D, 0) AS (node, score, is_out)", "n_in"
        )
        .groupBy("node")
        .agg(new_score, F.sum("is_out").alias("n_out"))
    )
