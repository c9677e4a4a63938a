"""Pairwise comparison of the entries in each bucket, in tiles of bounded size.

A skewed bucket is split into a grid: indexed entries are hashed to rows and probing entries to
columns, and each tile is an independent unit of work. Every (indexed, probing) pair appears in
exactly one tile. Tasks emit only a spanning forest of the edges they find, so a cluster of
duplicates is never expanded into all of its pairs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm.tables import sparing_disk, store
from firmlake.operators.components import component_roots
from firmlake.operators.joins import lookup_join

TileFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def with_shard_counts(entries: DataFrame, limit: int, **weights: Column) -> DataFrame:
    """Add each ``bucket``'s shard count for each named weight, at about ``limit`` per shard."""
    counts = [
        F.ceil(F.sum(weight) / limit).alias(name) for name, weight in weights.items()
    ]
    is_skewed = " OR ".join(f"{name} > 1" for name in weights)
    skewed_buckets = store(entries.groupBy("bucket").agg(*counts).filter(is_skewed))
    return lookup_join(entries, skewed_buckets, ["bucket"]).fillna(1, list(weights))


def map_tiles(
    entries: DataFrame,
    weight: Column,
    limit: int,
    work: TileFunction,
    schema: str,
    probes: str = "true",
) -> DataFrame:
    """Apply ``work`` to the tiles of ``entries`` (bucket long, node, indexed boolean, ...).

    Each side of a tile has a total weight of about ``limit``. ``work`` receives a batch of complete
    tiles and their offsets; the ``indexed`` and ``probing`` columns flag which sides of its tile an
    entry is on. Only entries matching the SQL predicate ``probes`` are on the probe side.
    ``entries`` is read twice.
    """
    indexed_weight = weight * F.col("indexed").cast("int")
    probing_weight = weight * F.expr(probes).cast("int")
    with_coordinates = (
        with_shard_counts(entries, limit, height=indexed_weight, width=probing_weight)
        .filter("height > 0 AND width > 0")
        .withColumn("y", F.expr("pmod(xxhash64(node), greatest(height, 1))"))
        .withColumn("x", F.expr("pmod(xxhash64(node), greatest(width, 1))"))
    )
    column_tiles = F.expr(
        f"if({probes}, sequence(x, height * width - 1, width), array())"
    )
    row_tiles = F.expr("if(indexed, sequence(y * width, (y + 1) * width - 1), array())")
    side_flags = {
        "indexed": F.expr("indexed AND tile DIV width = y"),
        "probing": F.expr(f"({probes}) AND tile % width = x"),
    }

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (work(*tile_batch) for tile_batch in _rebatch_by_tile(batches))

    return (
        with_coordinates.withColumn(
            "tile", F.explode(F.array_union(column_tiles, row_tiles))
        )
        .withColumns(side_flags)
        .select(*entries.columns, "tile", "probing")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile")
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align sorted batches to tile boundaries by buffering each batch's last tile for the next."""
    buffered: list[pa.RecordBatch] = []
    for incoming in batches:
        batch = pa.concat_batches([*buffered, incoming])
        key_changes = np.diff(batch["bucket"].to_numpy()) | np.diff(
            batch["tile"].to_numpy()
        )
        offsets = np.concatenate([[0], np.flatnonzero(key_changes) + 1])
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        buffered = [batch.slice(offsets[-1])]
    for last_tile in buffered:
        yield last_tile, np.array([0, len(last_tile)])


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node 0, 1, ... with the smallest node connected to it by (left, right) edges."""
    labels = np.arange(n_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        left, right = labels[left], labels[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return labels


def find_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node connected to a smaller one.

    ``edges`` must be a materialized (src, dst) table.
    """
    with sparing_disk(edges.sparkSession):
        return component_roots(edges)


def with_roots(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node in the connected component of each row's ``node``.

    ``edges`` must be a materialized (src, dst) table.
    """
    return lookup_join(df, find_roots(edges), ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
