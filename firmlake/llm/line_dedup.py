"""Corpus-wide exact and near-duplicate line removal.

Near duplicates are found with a partition-based edit-distance join (Li, Deng, Wang and Feng, 2011).
Each line is indexed by ``max_edits + 1`` segments, so ``max_edits`` edits leave at least one
intact. A line of equal or greater length can therefore find it by probing a few substrings for each
candidate length. The join runs on hashes; text is fetched and verified only for lines that match
another line's segment. Lines with a higher, length-based threshold are joined in :mod:`long_lines`.
"""

import math
import string
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm import long_lines, segments
from firmlake.llm.banded_distance import within_edits
from firmlake.llm.blocks import lengths_to_offsets, iter_text_blocks
from firmlake.llm.tables import document_key, key_by_document, store
from firmlake.llm.tiles import map_tiles, with_roots
from firmlake.llm.words import mix64
from firmlake.operators.joins import (
    lookup_join,
    sieved,
    get_bloom_filter_misses,
    semi_join,
)
from firmlake.session import overriding

MAX_EDITS = 2
MIN_LENGTH = 20
TILE_LINES = 1024
# Lines longer than this count as more than one line, which caps the amount of text per tile.
_LINE_CHARS = 1024
_FOR_MOSTLY_DISTINCT_TEXT = {
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}
_PARTITION_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_HASH_JOIN_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
# Columns that locate a line, in the sort order used to pick the line kept from each cluster.
_PLACE = ["doc_id", "digest", "line_no"]


def dedup_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    tile_lines: int = TILE_LINES,
    edit_percent: int = 0,
) -> DataFrame:
    """Deduplicate lines and return (doc_id, text, n_lines, n_removed, removed) for each row.

    Texts are split on line feeds. Two lines match if they are equal, or if both have at least
    ``min_length`` code points and their edit distance is at most ``max_edits``. Shorter lines must
    match exactly, because a few edits change their meaning. Each cluster (connected component) of
    matches keeps only its first line, ordered by ``doc_id`` and then position. ``removed`` lists
    the zero-based ``line_no`` of each dropped line, with the ``kept_doc_id`` and ``kept_line_no``
    that identify its cluster. ``tile_lines`` does not affect the result.

    ``edit_percent`` raises the threshold to that percentage of the shorter line's length, rounded
    down, where this exceeds ``max_edits``. Use it for prose, where changing one word takes several
    edits.

    Blank lines are always kept. Null text stays null and has no lines; long lines are compared in
    full. Null ids sort first. Rows with the same id and text are treated as one document and get
    the same result; other rows that share an id are ordered by a hash of their text. Other columns
    are ignored, and empty input produces empty output.
    """
    removals = _find_lines_to_remove(
        documents, max_edits, min_length, tile_lines, edit_percent
    )
    return _apply_removals(documents.select("doc_id", "text"), removals).selectExpr(
        "row.doc_id", "text", "n_lines", "bigint(size(removed)) AS n_removed", "removed"
    )


def without_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    edit_percent: int = 0,
) -> DataFrame:
    """Deduplicate texts as in :func:`dedup_lines`, dropping documents that become blank."""
    removals = _find_lines_to_remove(
        documents, max_edits, min_length, TILE_LINES, edit_percent
    )
    deduplicated = _apply_removals(documents, removals)
    all_lines_removed = (F.size("removed") > 0) & (
        F.size("removed") == F.col("n_worded")
    )
    updated_row = F.col("row").withField("text", F.col("text")).alias("row")
    return deduplicated.filter(~all_lines_removed).select(updated_row).select("row.*")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its location and ``node``, a 128-bit digest of it."""
    # Split inline: with an intermediate column, Spark infers filters that split the text again.
    return (
        documents.select(document_key().alias("document"), "text")
        .select(
            "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
        )
        .filter(_has_word(F.col("line")))
        .selectExpr("document.*", "line_no", "line", "unhex(md5(line)) AS node")
    )


def _has_word(line: Column) -> Column:
    return F.ltrim(line, F.lit(string.whitespace)) != ""


def _find_lines_to_remove(
    documents: DataFrame,
    max_edits: int,
    min_length: int,
    tile_lines: int,
    edit_percent: int,
) -> DataFrame:
    """Return (document, removed) for each document with at least one line to remove."""
    if not 0 <= max_edits < min_length:
        raise ValueError(
            "min_length must exceed max_edits, so that no segment is empty"
        )
    if not 0 <= edit_percent < 100:
        raise ValueError("edit_percent must be at least 0 and below 100")
    spark = documents.sparkSession
    # Let AQE skip the sort with a shuffled hash join when one side is small in every partition.
    hash_join_conf = {_HASH_JOIN_BYTES: spark.conf.get(_PARTITION_BYTES, None) or "64m"}
    with overriding(spark, _FOR_MOSTLY_DISTINCT_TEXT | hash_join_conf):
        locations = _cluster_lines(
            _explode_lines(documents), max_edits, min_length, tile_lines, edit_percent
        )
        first_locations = locations.groupBy("root").agg(
            F.min(F.struct(*_PLACE)).alias("kept")
        )
        canonical = first_locations.selectExpr(
            "root", *(f"kept.{name} AS kept_{name}" for name in _PLACE)
        )
        removal = F.struct("line_no", "kept_doc_id", "kept_line_no")
        return store(
            lookup_join(locations, canonical, ["root"], "inner")
            .filter(" OR ".join(f"NOT {name} <=> kept_{name}" for name in _PLACE))
            .groupBy("digest", "doc_id")
            .agg(F.sort_array(F.collect_set(removal)).alias("removed"))
            .selectExpr("struct(doc_id, digest) AS document", "removed")
        )


def _cluster_lines(
    lines: DataFrame,
    max_edits: int,
    min_length: int,
    tile_lines: int,
    edit_percent: int,
) -> DataFrame:
    """Materialize line locations with their cluster's ``root``. Singletons may be omitted."""
    if edit_percent:
        min_long_length = max(
            math.ceil(100 * (max_edits + 1) / edit_percent), min_length
        )
        lines_with_ids = _assign_line_ids(lines)
        duplicate_hashes = store(
            lines_with_ids.groupBy("hash").count().filter("count > 1").select("hash")
        )
        distinct_lines = _drop_exact_duplicates(lines_with_ids, duplicate_hashes)
        # A short line can match one up to max_edits longer, which may itself be a long line.
        short_lines = store(
            distinct_lines.filter(F.col("length") < min_long_length + max_edits).select(
                "line"
            )
        )
        edges = _find_near_duplicate_edges(
            short_lines, max_edits, min_length, tile_lines
        ).unionByName(
            store(long_lines.links(distinct_lines, edit_percent, min_long_length))
        )
        matched_hashes = edges.selectExpr(
            "explode(array(xxhash64(src), xxhash64(dst))) AS hash"
        )
        lines = sieved(lines_with_ids, matched_hashes.union(duplicate_hashes), "hash")
    else:
        edges = _find_near_duplicate_edges(lines, max_edits, min_length, tile_lines)
    return store(with_roots(lines.select(*_PLACE, "node"), edges).drop("node"))


def _assign_line_ids(lines: DataFrame) -> DataFrame:
    """Materialize ``lines`` with added ``id``, ``length`` and node ``hash`` columns.

    Each file is sorted by length, so scans that filter on length can skip non-matching pages.
    """
    with_length = lines.selectExpr("*", "bigint(length(line)) AS length")
    key_exprs = "monotonically_increasing_id() AS id", "xxhash64(node) AS hash"
    return store(with_length.sortWithinPartitions("length").selectExpr("*", *key_exprs))


def _drop_exact_duplicates(lines: DataFrame, duplicate_hashes: DataFrame) -> DataFrame:
    """Return (id, length, line) for each distinct line, shuffling only possible duplicates."""
    candidates = (
        sieved(lines, duplicate_hashes, "hash").select("length", "line").distinct()
    )
    # Consecutive ids compress well, so assign these lines new ids above all existing ones.
    new_id = F.monotonically_increasing_id() + (1 << 62)
    deduplicated = store(
        candidates.sortWithinPartitions("length").withColumn("id", new_id)
    )
    return (
        get_bloom_filter_misses(lines, duplicate_hashes, "hash")
        .select(deduplicated.columns)
        .unionByName(deduplicated)
    )


def _find_near_duplicate_edges(
    lines: DataFrame, max_edits: int, min_length: int, tile_lines: int
) -> DataFrame:
    """Materialize (src, dst) edges that span each cluster of lines within ``max_edits``."""
    candidates = _find_candidate_lines(lines, max_edits, min_length)
    return store(
        map_tiles(
            segments.split_crowded(candidates, max_edits, 2 * tile_lines),
            F.greatest(F.length("line"), F.lit(_LINE_CHARS)),
            tile_lines * _LINE_CHARS,
            partial(_verify_tiles, max_edits=max_edits),
            "src binary, dst binary",
        )
    )


def _find_candidate_lines(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return (bucket, indexed, node, line) for each segment a distinct line shares with another.

    The index keeps only the minimum and maximum line hash per segment, so the join is many-to-one.
    If several lines index a segment, each finds another through its own probes. If only one does,
    it is emitted by the probe that matches it.
    """
    hashed_lines = lines.selectExpr("xxhash64(line) AS hash", "line")

    def build_join_keys(probes: list[segments.Probe]) -> DataFrame:
        probe_keys = segments.explode_probes(hashed_lines, "line", probes, max_edits)
        return probe_keys.filter(F.col("sought_length") >= min_length)

    index = (
        build_join_keys(segments.build_index_probes(max_edits))
        .groupBy(F.col("key").alias("bucket"))
        .agg(F.min("hash").alias("least"), F.max("hash").alias("greatest"))
    )
    # Joining on bitwise complements forces a separate shuffle of the index, so skewed segments can
    # be split. Unlike a null-safe comparison, it keeps one integer key, which Spark radix-sorts.
    matches = store(
        build_join_keys(segments.build_probes(max_edits))
        .select("hash", "key", "own")
        .join(index, F.expr("~key = ~bucket"))
        .filter("hash != least OR hash != greatest")
        .selectExpr("bucket", "stack(2, hash, own, least, true) AS (hash, indexed)")
        .groupBy("bucket", "hash")
        .agg(F.max("indexed").alias("indexed"))
    )
    prefiltered = sieved(hashed_lines, matches, "hash")
    texts = semi_join(prefiltered, matches.select("hash").distinct()).distinct()
    return store(
        matches.join(texts, "hash").selectExpr(
            "bucket", "indexed", "unhex(md5(line)) AS node", "line"
        )
    )


def _verify_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, max_edits: int
) -> pa.RecordBatch:
    """Return verified edges that span each tile's clusters, skipping already connected pairs."""
    lines = tiles["line"].to_pylist()
    sketches = np.concatenate(
        [_bigram_sketches(block) for block in iter_text_blocks(tiles["line"])]
    )
    is_indexed, is_probe = (np.asarray(tiles[side]) for side in ("indexed", "probing"))
    labels = np.arange(len(lines))
    for start, stop in pairwise(bounds.tolist()):
        tile_labels = labels[start:stop]
        probe_ids = start + np.flatnonzero(is_probe[start:stop])
        for build_id in start + np.flatnonzero(is_indexed[start:stop]):
            is_candidate = (
                np.bitwise_count(sketches[probe_ids] ^ sketches[build_id])
                <= 4 * max_edits
            )
            for probe_id in probe_ids[
                is_candidate & (labels[probe_ids] != labels[build_id])
            ]:
                is_unconnected = labels[probe_id] != labels[build_id]
                if is_unconnected and within_edits(
                    lines[build_id], lines[probe_id], max_edits
                ):
                    tile_labels[tile_labels == labels[probe_id]] = labels[build_id]
    non_roots = np.flatnonzero(labels != np.arange(len(lines)))
    nodes = tiles["node"]
    return pa.record_batch(
        {"src": nodes.take(non_roots), "dst": nodes.take(labels[non_roots])}
    )


def _bigram_sketches(block: pa.Array) -> np.ndarray:
    """Return a 64-bit sketch per line. Each bigram flips one bit, so an edit flips at most four."""
    lines = block.to_pylist()
    code_points = np.frombuffer(
        "\n".join(["", *lines, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    bit_masks = np.uint64(1) << (mix64(code_points[:-1] << 21 | code_points[1:]) >> 58)
    return np.bitwise_xor.reduceat(
        bit_masks, lengths_to_offsets([len(line) + 1 for line in lines])[:-1]
    )


def _apply_removals(documents: DataFrame, removals: DataFrame) -> DataFrame:
    """Remove the listed lines and return (row, text, removed, n_lines, n_worded) for each row."""
    joined = lookup_join(key_by_document(documents), removals, ["document"]).select(
        "row",
        F.split("row.text", "\n").alias("lines"),
        F.expr("nvl(removed, array()) AS removed"),
    )
    kept_indices = "array_except(sequence(0, array_size(lines) - 1), removed.line_no)"
    deduplicated_text = F.array_join(
        F.expr(f"transform({kept_indices}, n -> lines[n])"), "\n"
    )
    return joined.select(
        "row",
        F.when(F.size("removed") > 0, deduplicated_text)
        .otherwise(F.col("row.text"))
        .alias("text"),
        "removed",
        F.expr("bigint(coalesce(array_size(lines), 0)) AS n_lines"),
        F.array_size(F.filter("lines", _has_word)).alias("n_worded"),
    )
