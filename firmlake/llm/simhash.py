"""Near-duplicate document detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated first. The 64 bits are then split into blocks, and two fingerprints
within the radius differ in at most ``max_distance`` of them. Bucketing on every combination of the
remaining blocks therefore puts each edge inside some bucket. Each bucket is hash-partitioned into
shards of bounded size, and each shard builds and searches its own tree.

This first pass connects most of a large near-duplicate cluster, and further edges within a
component are redundant. So only fingerprints outside a bucket's largest component query its other
shards. Trees are shuffled between executors, and no fingerprint is collected to the driver.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm import bk_trees
from firmlake.llm.blocks import (
    flatten_list_array,
    to_list_array,
    offsets_to_parent_indices,
    map_text_blocks,
    runs,
)
from firmlake.llm.tables import (
    document_key,
    key_by_document,
    get_shuffle_partitions,
    store,
)
from firmlake.llm.tiles import (
    label_components,
    find_roots,
    with_roots,
    with_shard_counts,
)
from firmlake.llm.words import Words, xxh64_of_spans
from firmlake.operators.joins import lookup_join, anti_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 1024
_MEAN_BUCKET_SIZE = 128
_PAIRS_PER_SEARCH = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id, kept) for each row.

    ``fingerprint`` is :func:`simhash` as 16 hex digits. Two documents share an edge if their
    fingerprints differ in at most ``max_distance`` bits. All such edges are found regardless of
    ``shard_size``. ``component_id`` is the smallest id in the connected component, and ``kept``
    marks that document.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Long texts
    are not truncated. ``component_id`` is null only if all ids in the component are null. Rows with
    the same id and text are treated as one document and get the same result; other ties on id are
    broken by a hash of the text. Other columns are ignored, and empty input gives empty output.
    """
    return _find_components(
        documents, shingle_words, max_distance, shard_size
    ).selectExpr(
        "document.doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
        "document = keeper AS kept",
    )


def without_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`near_duplicates`."""
    components = _find_components(documents, shingle_words, max_distance, SHARD_SIZE)
    canonical_keys = (
        components.filter("document = keeper").select("document").distinct()
    )
    deduplicated = key_by_document(documents).dropDuplicates(["document"])
    return deduplicated.join(canonical_keys, "document").select("row.*")


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a signed long of the bits that are set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and the words of a shingle are joined by spaces. Repeated shingles
    count each time, and a text with fewer than ``shingle_words`` words forms a single shingle.
    """
    return map_text_blocks(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long", text
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return materialized (src, dst) edges between distinct ``node`` values.

    The edges give the same connected components as all pairs within ``max_distance`` would.
    """
    trees = store(_build_shard_trees(fingerprints, max_distance, shard_size))
    local_edges = store(
        _searched(trees.withColumn("queries", F.col("points")), max_distance)
    )
    multi_shard = trees.filter("n_shards > 1")
    if multi_shard.isEmpty():
        return local_edges
    roots = find_roots(local_edges)
    tiles = _join_trees_with_queries(
        multi_shard, _find_minority_nodes(multi_shard, roots), shard_size
    )
    return roots.toDF("src", "dst").unionByName(store(_searched(tiles, max_distance)))


def bucket_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed long masks such that any pair within ``max_distance`` matches on at least one.

    More blocks give more masks with more bits each. Using just enough blocks to keep buckets small
    keeps the work per fingerprint steady as the corpus grows, and does not affect the results.
    """
    for n_blocks in range(max_distance + 1, 2 * max_distance + 2):
        key_bits = 64 * (n_blocks - max_distance) // n_blocks
        if n_fingerprints <= _MEAN_BUCKET_SIZE << key_bits:
            break
    boundaries = [1 << 64 * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [high - low for low, high in pairwise(boundaries)]
    masks = [
        sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _find_components(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (document, node, keeper): each row's key, fingerprint and canonical document key."""
    fingerprint = simhash(F.col("text"), shingle_words)
    fingerprinted = store(
        documents.select(document_key().alias("document"), fingerprint.alias("node"))
    )
    nodes = store(fingerprinted.select("node").distinct())
    components = with_roots(
        fingerprinted, find_hamming_edges(nodes, max_distance, shard_size)
    )
    canonical_key = F.expr(
        "min(struct(document.doc_id IS NULL, document)).document AS keeper"
    )
    return lookup_join(
        components,
        components.groupBy("root").agg(canonical_key),
        ["root"],
        nulls_match=True,
    )


def _build_shard_trees(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Build one BK-tree per shard, as (bucket, n_shards, shard, points, parents).

    The shard hash is salted with the bucket, so one bucket's shards connect those of another.
    """
    masks = bucket_masks(fingerprints.count(), max_distance)
    keys = [
        f"xxhash64({mask_index}, node & {mask}L)"
        for mask_index, mask in enumerate(masks)
    ]
    entries = fingerprints.selectExpr(
        "node", f"explode(array({', '.join(keys)})) AS bucket"
    )
    return (
        with_shard_counts(entries, shard_size, n_shards=F.lit(1))
        .groupBy(
            "bucket",
            "n_shards",
            F.expr("pmod(xxhash64(bucket, node), n_shards) AS shard"),
        )
        .agg(F.sort_array(F.collect_list("node")).alias("points"))
        .filter("n_shards > 1 OR size(points) > 1")
        .mapInArrow(
            _build_trees,
            "bucket long, n_shards long, shard long, points array<long>, parents array<int>",
        )
    )


def _find_minority_nodes(trees: DataFrame, roots: DataFrame) -> DataFrame:
    """Return (bucket, n_shards, node) for points outside their bucket's largest component."""
    points = trees.selectExpr("bucket", "n_shards", "explode(points) AS node")
    components = lookup_join(points, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )
    sizes = components.groupBy("bucket", "root").count()
    largest = sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, root)).root AS root")
    )
    return store(anti_join(components, largest).drop("root"))


def _join_trees_with_queries(
    trees: DataFrame, query_nodes: DataFrame, batch_size: int
) -> DataFrame:
    """Join each tree to every ``queries`` batch in its bucket and repartition across all tasks."""
    batches = (
        with_shard_counts(query_nodes, batch_size, n_batches=F.lit(1))
        .groupBy(
            "bucket", "n_shards", F.expr("pmod(xxhash64(node), n_batches) AS batch")
        )
        .agg(F.collect_list("node").alias("queries"))
        .selectExpr(
            "bucket", "explode(sequence(0, n_shards - 1)) AS shard", "batch", "queries"
        )
    )
    n_partitions = get_shuffle_partitions(trees.sparkSession)
    return trees.join(batches, ["bucket", "shard"]).repartition(
        n_partitions, "bucket", "shard", "batch"
    )


def _searched(tiles: DataFrame, radius: int) -> DataFrame:
    """Search each row's tree for its ``queries`` and return a (src, dst) spanning forest."""
    search = partial(_search_trees, radius=radius)
    return tiles.select("points", "parents", "queries").mapInArrow(
        search, "src long, dst long"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    data, offsets = words.spaced()
    n_shingles = np.where(
        words.counts, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    starts = np.flatnonzero(words.positions() < n_shingles[words.owners])
    text_indices = words.owners[starts]
    ends = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    hashes = xxh64_of_spans(data, offsets[starts], offsets[ends] - 1).astype("<u8")

    # A histogram per byte needs 8 passes over the hashes, whereas counting each bit would need 64.
    bit_counts = []
    for byte in hashes.view(np.uint8).reshape(-1, 8).T:
        byte_counts = np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256)
        bit_counts.append(byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE)
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in batches:
        points, offsets = flatten_list_array(shards["points"])
        parents = bk_trees.build(points.view(np.uint64), offsets).astype(np.int32)
        trees = shards.drop_columns("points").append_column(
            "points", to_list_array(points, offsets)
        )
        yield trees.append_column("parents", to_list_array(parents, offsets))


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [
            pc.list_value_length(batch[column]).to_numpy()
            for column in ("points", "queries")
        ]
        for chunk in runs(np.prod(sizes, axis=0), _PAIRS_PER_SEARCH):
            points, offsets = flatten_list_array(batch["points"][chunk])
            queries, query_offsets = flatten_list_array(batch["queries"][chunk])
            query_indices, point_indices = bk_trees.search(
                points.view(np.uint64),
                flatten_list_array(batch["parents"][chunk])[0],
                offsets,
                queries.view(np.uint64),
                offsets_to_parent_indices(query_offsets),
                radius,
            )
            nodes, inverse = np.unique(
                np.concatenate([points, queries]), return_inverse=True
            )
            roots = nodes[
                label_components(
                    len(nodes),
                    inverse[point_indices],
                    inverse[len(points) + query_indices],
                )
            ]
            yield pa.record_batch(
                {"src": nodes[nodes != roots], "dst": roots[nodes != roots]}
            )
