"""Segment-based similarity join for lines whose edit threshold is a percentage of their length.

A line with threshold ``k`` is indexed by ``k + 1`` disjoint segments, so any near duplicate
contains at least one of them unchanged. :mod:`anchors` finds the candidate pairs that share a
segment, and only their texts are fetched and verified. In each pair, ``host`` is the indexed
(build) side and ``guest`` is the probe side.

Hot segments, shared by many lines, would generate too many pairs. Those lines are instead shuffled
into tiles by approximate length, where the join runs on arrays and skips already connected pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.llm import anchors
from firmlake.llm.banded_distance import pairs_within_edits, without_common_ends
from firmlake.llm.blocks import (
    lengths_to_offsets,
    find_group_offsets,
    offsets_to_parent_indices,
    ranges,
    runs,
    sort_with_indices,
)
from firmlake.llm.substrings import (
    iter_encoded_blocks,
    distinct,
    hash_substrings,
    text_lengths,
)
from firmlake.llm.tables import store
from firmlake.llm.tiles import label_components, map_tiles
from firmlake.operators.joins import lookup_join, sieved

TILE_BYTES = 48 << 20
_LINKS = "src binary, dst binary"
# A segment indexed by more lines than this is a hot key and is not expanded into pairs.
_CROWD = 64
_PAIRS_AT_ONCE = 4096
_MAX_WAITING = 1 << 19
_WORTH_SPARING = 256
_GLANCE = 8
# Longer lines use 16-bit bigram counts, because 8-bit overflow would hide their differences.
_NARROW_LENGTH = 1024
_SIEVE_BITS = 24


def links(lines: DataFrame, edit_percent: int, min_length: int) -> DataFrame:
    """Return (src, dst) edges that span each near-duplicate cluster, with MD5 digests as node ids.

    Two lines of at least ``min_length`` match if their edit distance is within ``edit_percent`` of
    the shorter one's length. ``lines`` must have one (id, length, line) row per distinct line, and
    is scanned several times.
    """
    lines = lines.filter(F.col("length") >= min_length).select("id", "length", "line")
    candidate_pairs = anchors.find_candidate_pairs(lines, edit_percent)
    candidate_ids = store(
        candidate_pairs.selectExpr(
            "explode(array(host, nvl(guest, host))) AS id", "guest"
        )
        .groupBy("id")
        .agg(F.max(F.isnull("guest")).alias("crowded"))
    )
    id_hash = F.xxhash64("id").alias("spread")
    prefiltered = sieved(
        lines.select("*", id_hash), candidate_ids.select(id_hash), "spread"
    ).drop("spread")
    candidate_lines = store(lookup_join(prefiltered, candidate_ids, ["id"], "inner"))
    hot_bucket_edges = _find_hot_bucket_edges(
        candidate_lines.filter("crowded"), edit_percent, min_length
    )
    return hot_bucket_edges.unionByName(
        _verify_candidate_pairs(candidate_pairs.dropna(), candidate_lines, edit_percent)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, edit_percent: int
) -> DataFrame:
    """Verify the (host, guest) pairs not covered by tiles, fetching text only for those pairs."""

    def join_both_sides(rows: DataFrame, *columns: str) -> DataFrame:
        for side in "host", "guest":
            aliased_columns = (f"{name} AS {side}_{name}" for name in columns)
            rows = lookup_join(
                rows,
                lines.selectExpr(f"id AS {side}", *aliased_columns),
                [side],
                "inner",
            )
        return rows

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch["host_line"].to_pylist(), batch["guest_line"].to_pylist()
            texts = [text for pair in map(without_common_ends, *sides) for text in pair]
            pair_indices = np.arange(len(texts)).reshape(-1, 2).T
            edit_limits = batch["allowed"].to_numpy()
            # Check prefixes first: non-matches diverge early, and trimming equal-length suffixes
            # never increases the edit distance.
            trim_lengths = (
                (text_lengths(texts[::2]) - 2 * edit_limits - 4)
                .clip(0)
                .repeat(2)
                .tolist()
            )
            prefixes = [
                text[: len(text) - trim_length]
                for text, trim_length in zip(texts, trim_lengths)
            ]
            is_match = pairs_within_edits(prefixes, pair_indices, edit_limits)
            is_match[is_match] = pairs_within_edits(
                texts, pair_indices[:, is_match], edit_limits[is_match]
            )
            yield batch.select(["src", "dst"]).filter(is_match)

    pairs_to_verify = (
        join_both_sides(pairs, "length", "crowded")
        .withColumn("allowed", F.expr(f"host_length * {edit_percent} DIV 100"))
        .filter("NOT (host_crowded AND guest_crowded)")
        .filter("guest_length - host_length BETWEEN int(guest < host) AND allowed")
        .repartition("host", "guest")
    )
    node_exprs = "unhex(md5(host_line)) AS src", "unhex(md5(guest_line)) AS dst"
    text_pairs = join_both_sides(pairs_to_verify, "line").selectExpr(
        *node_exprs, "allowed", "host_line", "guest_line"
    )
    return text_pairs.mapInArrow(verify_batches, _LINKS)


def _find_hot_bucket_edges(
    lines: DataFrame, edit_percent: int, min_length: int
) -> DataFrame:
    def get_length_bucket(length: Column) -> Column:
        return F.floor(F.ln(length) / math.log1p(edit_percent / 100))

    length = F.col("length")
    min_match_length = F.greatest(
        F.ceil(length * 100 / (100 + edit_percent)), F.lit(min_length)
    )
    bucketed_lines = (
        lines.withColumns(
            {"node": F.unhex(F.md5("line")), "home": get_length_bucket(length)}
        )
        .withColumn(
            "bucket", F.explode(F.sequence(get_length_bucket(min_match_length), "home"))
        )
        .selectExpr("bucket", "bucket = home AS indexed", "node", "line")
    )
    join_fn = partial(_join_tiles, edit_percent=edit_percent)
    return map_tiles(
        bucketed_lines, F.octet_length("line"), TILE_BYTES, join_fn, _LINKS
    )


def _join_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, edit_percent: int
) -> pa.RecordBatch:
    labels = np.arange(len(tiles))
    for start, stop in pairwise(bounds.tolist()):
        tile = _Tile(tiles.slice(start, stop - start), edit_percent)
        tile.join(np.arange(stop - start), tile.lines)
        tile.verify_waiting()
        labels[start:stop] = start + tile.classes
    non_roots = np.flatnonzero(labels != np.arange(len(tiles)))
    nodes = tiles["node"]
    return pa.record_batch(
        {"src": nodes.take(non_roots), "dst": nodes.take(labels[non_roots])}
    )


class _Tile:
    """Clusters each indexed line with its near-duplicate probe lines of equal or greater length."""

    def __init__(self, rows: pa.RecordBatch, edit_percent: int) -> None:
        self.lines = rows["line"].to_pylist()
        self.indexed, self.probing = (
            np.asarray(rows[side]) for side in ("indexed", "probing")
        )
        self.lengths = text_lengths(self.lines)
        self.limits = self.lengths * edit_percent // 100
        self.classes = np.arange(len(rows))
        # Pending pairs. Each array has three rows: build ids, probe ids and bigram count distances.
        self._waiting = [np.empty((3, 0), np.int32)]
        self._n_waiting, self._n_due = 0, _PAIRS_AT_ONCE
        use_uint8 = self.lengths.max() <= _NARROW_LENGTH
        self._bigrams = np.zeros((len(rows), 256), np.uint8 if use_uint8 else np.uint16)
        self._totals = np.uint16 if use_uint8 else np.uint32
        self._counted = np.zeros(len(rows), bool)

    def join(self, line_ids: np.ndarray, texts: list[str]) -> None:
        """Self-join ``line_ids`` on their ``texts``, which may have common affixes stripped."""
        indexed_rows = np.flatnonzero(self.indexed[line_ids])
        if not len(indexed_rows) or len(line_ids) < 2:
            return
        lengths = text_lengths(texts)
        edit_limits = self.limits[line_ids]
        segment_size = int((lengths // (edit_limits + 1))[indexed_rows].min())
        if not segment_size:
            self._compare_all(line_ids)
            return
        index = _SegmentIndex(
            [texts[row] for row in indexed_rows],
            edit_limits[indexed_rows] + 1,
            segment_size,
        )
        is_hot = np.diff(index.bounds) > _CROWD
        hot_hits = []
        for hit_rows, keys, positions in index.hits(texts):
            hot_hits.append((keys * len(line_ids) + hit_rows)[is_hot[keys]])
            should_expand = ~is_hot[keys] & self.probing[line_ids[hit_rows]]
            hit_rows = hit_rows[should_expand]
            positions = positions[:, should_expand]
            keys = keys[should_expand]
            hit_ids, segment_ids = ranges(index.bounds[keys], index.bounds[keys + 1])
            build_rows = indexed_rows[index.owners[segment_ids]]
            probe_rows = hit_rows[hit_ids]
            # A repeated segment has a range of shifts; the one closest to 0 needs the fewest edits.
            shift_range = (
                positions.take(hit_ids, axis=1)
                - index.starts.take(segment_ids, axis=1)[::-1]
            )
            shift = np.clip(0, *shift_range)
            length_diff = lengths[probe_rows] - lengths[build_rows]
            is_candidate = (length_diff >= 0) & (
                abs(shift) + abs(length_diff - shift) <= edit_limits[build_rows]
            )
            is_candidate &= (
                self.classes[line_ids[build_rows]] != self.classes[line_ids[probe_rows]]
            )
            build_rows, probe_rows = np.divmod(
                distinct((build_rows * len(line_ids) + probe_rows)[is_candidate]),
                len(line_ids),
            )
            self._compare(line_ids[build_rows], line_ids[probe_rows])
        keys, members = np.divmod(np.sort(np.concatenate(hot_hits)), len(line_ids))
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        hot_buckets, seen_templates = {}, set()
        for key, bucket in zip(
            keys[group_starts].tolist(), np.split(members, group_starts[1:])
        ):
            if (
                bucket.tobytes() in seen_templates
                or not np.diff(self.classes[line_ids[bucket]]).any()
            ):
                continue
            if stripped_texts := _strip_template_affixes(texts, bucket):
                seen_templates.add(bucket.tobytes())
                self.join(line_ids[bucket], stripped_texts)
            else:
                hot_buckets[key] = line_ids[bucket][self.probing[line_ids[bucket]]]
        keys = np.fromiter(hot_buckets, np.int64)
        bucket, segment_ids = ranges(index.bounds[keys], index.bounds[keys + 1])
        self._compare_crowds(
            line_ids[indexed_rows[index.owners[segment_ids]]],
            bucket,
            list(hot_buckets.values()),
        )

    def _compare_crowds(
        self, build_ids: np.ndarray, bucket_ids: np.ndarray, buckets: list[np.ndarray]
    ) -> None:
        """Compare each indexed line with its buckets' members, deduplicating pairs across buckets.

        Each bucket caches the members outside its largest cluster, since lines in that cluster
        only need to be compared with those.
        """
        build_ids, bucket_ids = np.divmod(
            distinct(build_ids * len(buckets) + bucket_ids), max(len(buckets), 1)
        )
        group_starts = np.flatnonzero(np.diff(build_ids, prepend=-1))
        representatives = np.zeros(len(buckets), np.int64)
        outside_cluster = list(buckets)
        for build_id, line_buckets in zip(
            build_ids[group_starts].tolist(), np.split(bucket_ids, group_starts[1:])
        ):
            cache_hits = (
                self.classes[representatives[line_buckets]] == self.classes[build_id]
            ).tolist()
            candidate_groups = [
                (outside_cluster if is_cached else buckets)[i]
                for i, is_cached in zip(line_buckets, cache_hits)
            ]
            probe_ids = np.concatenate(candidate_groups)
            is_unconnected = self.classes.take(probe_ids) != self.classes[build_id]
            if 4 * np.count_nonzero(is_unconnected) < 3 * len(probe_ids):
                for bucket_id, members in zip(line_buckets, candidate_groups):
                    unconnected_ids = members[
                        self.classes.take(members) != self.classes[build_id]
                    ]
                    if len(unconnected_ids) < len(outside_cluster[bucket_id]):
                        representatives[bucket_id], outside_cluster[bucket_id] = (
                            build_id,
                            unconnected_ids,
                        )
            self._compare_with(
                build_id, distinct(probe_ids[is_unconnected].astype(np.int32))
            )

    def _compare_all(self, line_ids: np.ndarray) -> None:
        build_ids = line_ids[self.indexed[line_ids]]
        self._compare_crowds(
            build_ids, np.zeros_like(build_ids), [line_ids[self.probing[line_ids]]]
        )

    def _compare_with(self, host: int, probe_ids: np.ndarray) -> None:
        length_diff = self.lengths[probe_ids] - self.lengths[host]
        probe_ids = probe_ids[(length_diff >= 0) & (length_diff <= self.limits[host])]
        self._compare(np.full_like(probe_ids, host), probe_ids)

    def _compare(self, build_ids: np.ndarray, probe_ids: np.ndarray) -> None:
        """Queue the pairs that pass a bigram count filter for verification.

        One edit changes at most four bigram counts, so pairs can be pruned without aligning them.
        """
        for start in range(0, len(build_ids), _PAIRS_AT_ONCE):
            pairs = np.stack(
                [
                    side[start : start + _PAIRS_AT_ONCE]
                    for side in (build_ids, probe_ids)
                ]
            )
            if len(uncached_ids := distinct(pairs[~self._counted[pairs]])):
                self._bigrams[uncached_ids] = _bigram_counts(
                    [self.lines[line_id] for line_id in uncached_ids]
                )
                self._counted[uncached_ids] = True
            build_counts, probe_counts = self._bigrams[pairs]
            bigram_distances = np.minimum(
                probe_counts - build_counts, build_counts - probe_counts
            ).sum(axis=1, dtype=self._totals)
            is_candidate = bigram_distances <= 4 * self.limits[pairs[0]]
            self._waiting.append(
                np.vstack([pairs, bigram_distances])[:, is_candidate].astype(np.int32)
            )
            self._n_waiting += self._waiting[-1].shape[1]
            if self._n_waiting >= _MAX_WAITING:
                self.verify_waiting()
            elif self._n_waiting >= self._n_due:
                self._verify_likeliest()

    def verify_waiting(self) -> None:
        """Verify all pending pairs and merge the clusters of those that match."""
        if self._n_waiting:
            self._verify_likeliest()
            (pending,) = self._waiting
            for start in range(0, self._n_waiting, _PAIRS_AT_ONCE):
                self._verify(self._apart(pending[:2, start : start + _PAIRS_AT_ONCE]))
            self._keep_waiting(pending[:, :0])

    def _verify_likeliest(self) -> None:
        """Verify each cluster's best candidate pair, repeating while merges prune enough others."""
        pending = self._apart(np.concatenate(self._waiting, axis=1))
        min_ids = pending[:2].min(axis=0)
        max_ids = pending[:2].max(axis=0)
        keys, order = sort_with_indices(min_ids * np.int64(len(self.lines)) + max_ids)
        pending = pending.take(order[find_group_offsets(keys)[:-1]], axis=1)
        n_pruned = pending.shape[1]
        while n_pruned >= _WORTH_SPARING:
            n_pairs = pending.shape[1]
            ranks = pending[2] * np.int64(n_pairs) + np.arange(n_pairs)
            pair_labels = self.classes.take(pending[:2])
            best_ranks = np.full(len(self.lines), ranks.max())
            for labels in pair_labels:
                np.minimum.at(best_ranks, labels, ranks)
            is_best = (best_ranks.take(pair_labels) == ranks).any(axis=0)
            self._verify(pending[:2, is_best])
            pending = self._apart(pending.compress(~is_best, axis=1))
            n_pruned = n_pairs - np.count_nonzero(is_best) - pending.shape[1]
        self._keep_waiting(pending)

    def _keep_waiting(self, pending: np.ndarray) -> None:
        self._waiting, self._n_waiting = [pending], pending.shape[1]
        self._n_due = 4 * self._n_waiting + _PAIRS_AT_ONCE

    def _apart(self, pairs: np.ndarray) -> np.ndarray:
        return pairs.compress(
            self.classes.take(pairs[0]) != self.classes.take(pairs[1]), axis=1
        )

    def _verify(self, pairs: np.ndarray) -> None:
        is_match = pairs_within_edits(self.lines, pairs, self.limits[pairs[0]])
        if is_match.any():
            merged_labels = label_components(
                len(self.lines), *self.classes[pairs[:, is_match]]
            )
            self.classes = merged_labels[self.classes]


def _strip_template_affixes(texts: list[str], bucket: np.ndarray) -> list[str]:
    """Return the bucket's texts without their common prefix and suffix.

    Return an empty list unless the affixes cover at least half of the shortest text.
    """
    for members in bucket[:_GLANCE], bucket:
        member_texts = [texts[member] for member in members]
        min_length = min(map(len, member_texts))
        prefix_length = len(commonprefix(member_texts))
        suffix_length = min(
            len(commonprefix([text[::-1] for text in member_texts])),
            min_length - prefix_length,
        )
        if 2 * (prefix_length + suffix_length) < max(min_length, 1):
            return []
    return [text[prefix_length : len(text) - suffix_length] for text in member_texts]


class _SegmentIndex:
    """Inverted index of evenly spaced segments of a fixed ``size``.

    ``bounds`` holds the posting list offsets for ``keys``. A segment repeated within a text is
    listed once, with its first and last positions in ``starts``.
    """

    def __init__(self, texts: list[str], n_segments: np.ndarray, size: int) -> None:
        text_ids, segment_numbers = ranges(np.zeros_like(n_segments), n_segments)
        starts = segment_numbers * text_lengths(texts)[text_ids] // n_segments[text_ids]
        segment_offsets = lengths_to_offsets(n_segments)
        keys = np.empty(len(text_ids), np.uint64)
        for block, codes, offsets in iter_encoded_blocks(texts):
            block_segments = slice(
                segment_offsets[block.start], segment_offsets[block.stop]
            )
            keys[block_segments] = hash_substrings(
                codes,
                offsets[text_ids[block_segments] - block.start]
                + starts[block_segments],
                size,
            )
        order = np.argsort(keys, kind="stable")
        self.owners, keys, self.starts = _group_position_ranges(
            text_ids[order], keys[order], starts[order]
        )
        self.size = size
        self.bounds = find_group_offsets(keys)
        self.keys = keys[self.bounds[:-1]]
        n_bits = min(len(keys).bit_length() + 5, _SIEVE_BITS)
        self._shift = 64 - n_bits
        self._sieve = np.zeros(1 << n_bits, bool)
        self._sieve[self.keys >> self._shift] = True

    def hits(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's matches as (text indices, key indices, first and last positions)."""
        for block, codes, offsets in iter_encoded_blocks(texts):
            hashes = hash_substrings(codes, slice(len(codes)), self.size)
            positions = np.flatnonzero(
                self._sieve.take((hashes >> self._shift).view(np.int64))
            )
            hashes, order = sort_with_indices(hashes[positions])
            positions = positions[order]
            text_ids = offsets_to_parent_indices(offsets)[positions]
            text_ids, hashes, positions = _group_position_ranges(
                text_ids, hashes, positions - offsets[text_ids]
            )
            key_indices = np.searchsorted(self.keys, hashes).clip(
                max=len(self.keys) - 1
            )
            is_match = self.keys[key_indices] == hashes
            yield block.start + text_ids[is_match], key_indices[is_match], positions[
                :, is_match
            ]


def _group_position_ranges(
    text_ids: np.ndarray, keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Collapse runs of equal (text id, key), keeping their first and last positions as two rows."""
    offsets = find_group_offsets(text_ids, keys)
    return (
        text_ids[offsets[:-1]],
        keys[offsets[:-1]],
        positions[np.stack([offsets[:-1], offsets[1:] - 1])],
    )


def _bigram_counts(texts: list[str]) -> np.ndarray:
    """Count each text's bigrams in 256 hash bins. Overflow can only underestimate distances."""
    counts = np.empty((len(texts), 256), np.uint16)
    for block, codes, offsets in iter_encoded_blocks(texts):
        text_ids = offsets_to_parent_indices(offsets)
        bins = text_ids << 8 | (
            hash_substrings(codes, slice(len(codes)), 2) >> 56
        ).view(np.int64)
        block_counts = np.bincount(
            bins[:-1][np.diff(text_ids) == 0], minlength=len(offsets) - 1 << 8
        )
        counts[block] = block_counts.reshape(-1, 256)
    return counts
