"""Find pairs of sets that share at least two items, without a full self-join on item.

Two sets and two shared items form a four-cycle in the membership graph. Each cycle is enumerated
only from its highest-degree vertex, the pivot or ``corner`` (Chiba and Nishizeki, 1985). An item in
a third of all sets, or a set with a third of all items, thus has linear rather than quadratic cost.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import materialize

TILE_SIZE = 1000


def find_overlapping_sets(
    memberships: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return (set_a, set_b, n_shared) for each pair of sets that share at least two items.

    ``memberships`` must contain distinct (set, item) rows and is read several times. In the result
    ``set_a < set_b``.
    """
    ranked = materialize(
        _rank_by_degree(materialize(_rank_by_degree(memberships, "item")), "set")
    )
    counts = _count_overlaps_via_sets(ranked).unionByName(
        _count_overlaps_via_items(ranked, tile_size)
    )
    # Each pivot counts the shared items ranked below it, so the top-ranked one has the full count.
    return counts.groupBy(
        F.least("one", "other").alias("set_a"),
        F.greatest("one", "other").alias("set_b"),
    ).agg(F.max("count").alias("n_shared"))


def _rank_by_degree(memberships: DataFrame, column: str) -> DataFrame:
    """Convert ``column`` to a (degree, id) struct. Drop degree-1 vertices, which are on no cycle."""
    degrees = (
        memberships.groupBy(column)
        .agg(F.count("*").alias("degree"))
        .filter("degree > 1")
    )
    rank = F.struct("degree", F.col(column).alias("id"))
    return (
        lookup_join(memberships, degrees, [column], "inner")
        .withColumn(column, rank)
        .drop("degree")
    )


def _count_overlaps_via_sets(ranked: DataFrame) -> DataFrame:
    pivots = ranked.filter("set.degree >= item.degree").withColumnRenamed(
        "set", "corner"
    )
    return (
        pivots.join(ranked, "item")
        .filter("set < corner")
        .groupBy(F.col("corner.id").alias("one"), F.col("set.id").alias("other"))
        .count()
        .filter("count > 1")
    )


def _count_overlaps_via_items(ranked: DataFrame, tile_size: int) -> DataFrame:
    pivots = ranked.filter("item.degree > set.degree").withColumnRenamed(
        "item", "corner"
    )
    item_pair_sets = (
        pivots.join(ranked, "set")
        .filter("item < corner")
        .selectExpr("corner.id AS corner", "item.id AS item", "set.id AS set")
    )
    return (
        _generate_set_pairs(item_pair_sets, ["corner", "item"], tile_size)
        .groupBy("one", "other", "corner")
        .agg((F.count("*") + 1).alias("count"))
        .drop("corner")
    )


def _generate_set_pairs(
    item_pair_sets: DataFrame, key: Sequence[str], tile_size: int
) -> DataFrame:
    """Pair the sets that contain the same two items. Every such pair belongs in the result.

    Large groups are split into tiles to spread pair generation across many tasks.
    """
    tile_counts = (
        item_pair_sets.groupBy(*key)
        .count()
        .filter("count > 1")
        .select(*key, F.ceil(F.col("count") / tile_size).alias("n_tiles"))
    )
    tiled = lookup_join(item_pair_sets, tile_counts, key, "inner").selectExpr(
        *key,
        "set",
        "pmod(xxhash64(set), n_tiles)",
        "explode(sequence(0L, n_tiles - 1))"
    )
    left = tiled.toDF(*key, "one", "row", "column")
    right = tiled.toDF(*key, "other", "column", "row")
    return left.hint("merge").join(right, [*key, "row", "column"]).filter("one < other")
