"""Find long lines that contain a segment of another line, using a self-join on anchors.

A near-duplicate can contain a segment at almost any position, and shuffling a probe for every
position is too expensive. Instead, each segment-sized substring selects one of its first four
positions as its anchor, based only on its content (mod-minimizers; Groot Koerkamp and Pibiri,
2024). Adjacent substrings usually select the same anchor, and equal substrings always do. Using
the text after each anchor as the join key therefore misses no pairs, and shuffles about three
bytes per character regardless of the number of lines.

Boilerplate would match many unrelated lines, so each line is split into a few more segments than
required and skips those that are most frequent in a sample of about 16 million characters. Any
choice of segments finds all near-duplicates, so the sample affects only performance. If a rare
spare segment remains, it is indexed too. A near-duplicate then matches two segments, which an
unrelated line rarely does.

Each anchor is packed into one integer. From the most significant bits down, the fields are: a hash
of the text, the line's log-scale length bucket, the anchor's relative position in the line, a
checksum for each of the four surrounding substrings, and a role. The role is 1 to 4 if the
corresponding substring is a segment of the line and 0 otherwise, plus 8 if a near-duplicate may
contain only one of the line's segments.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from firmlake.llm.blocks import (
    to_binary_array,
    lengths_to_offsets,
    find_group_offsets,
    ranges,
    raw_bytes,
    runs,
)
from firmlake.llm.substrings import iter_encoded_blocks, distinct, hash_substrings
from firmlake.llm.tables import store
from firmlake.llm.words import mix64
from firmlake.operators.joins import union_by_name

_PAIRS = "host long, guest long"
# Votes are shuffled as packed (host, guest, count) triples. High-fanout lines have no guest.
_VOTES = "part int, votes binary"
_NO_GUEST = -1
_ANCHORS = "part int, page long, anchors binary, lines binary"

_CHOICES = 4
_CHECKS_AT = 4
_PLACE_AT = 20
_LENGTH_AT = 28
_HASH_AT = 39
_ONE_IS_ENOUGH = 8
_VOTES_NEEDED = 2
_MAX_TRIGRAMS = 16
_LENGTH_STEPS = 95
# IDs that share all higher bits form a page, whose number is shuffled once for many anchors.
_PAGE_BITS = 16
_BATCH_CHARS = 1 << 22
_PART_CHARS = 1 << 22
_PARTS_IN_TASK = 4
# Approximate number of anchor partitions per vote partition.
_PARTS_IN_POLL = 8
# Length ranges are joined sequentially, so only a fraction of the anchors is on disk at a time.
_MAX_PASSES = 3
_PASS_CHARS = 1 << 26
# Fanout limits before and after filtering. An anchor that exceeds either is not expanded to pairs.
_MAX_MET = 64
_MAX_FITTING = 4
_MATCHES_AT_ONCE = 1 << 15
_SPARE_SEGMENTS = 2
# Segments are not shrunk below this size to make room for spares, to limit chance matches.
_SELECTIVE_SIZE = 15
_SAMPLE_CHARS = 1 << 24
_COMMON = 4
_SLOT_BITS = 23


def find_candidate_pairs(lines: DataFrame, edit_percent: int) -> DataFrame:
    """Return materialized (host, guest) ID pairs of candidate near-duplicates.

    ``lines`` is a materialized DataFrame of (id, length, line). A high-fanout line, which shares a
    segment with many others, is emitted with a null ``guest`` instead of being paired.
    Any two lines within ``edit_percent`` are either both high-fanout or emitted as a pair with the
    shorter line as ``host``. For lines of equal length, this holds in both orders.
    """
    spark = lines.sparkSession
    length_ranges = list(_plan_length_ranges(lines))
    if not length_ranges:
        return lines.selectExpr("id AS host", "id AS guest")

    def group_by_partition(packed_df: DataFrame, n_parts: int) -> GroupedData:
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(min(2 * n_cores, n_parts), n_parts // _PARTS_IN_TASK)
        return packed_df.repartition(n_tasks, "part").groupBy("part")

    def partition_anchors(
        rows: DataFrame, n_chars: int, longest: int, common: np.ndarray
    ) -> GroupedData:
        n_parts = math.ceil(n_chars / _PART_CHARS)
        pack = partial(_pack_anchors, edit_percent, longest, n_parts, common)
        return group_by_partition(rows.mapInArrow(pack, _ANCHORS), n_parts)

    def compute_votes(part: pa.Table) -> pa.Table:
        return _partition_votes(_match_anchors(part, edit_percent), n_vote_parts)

    total_chars = sum(n_chars for *_, n_chars in length_ranges)
    n_vote_parts = math.ceil(total_chars / (_PART_CHARS * _PARTS_IN_POLL))
    sample_df = lines.sample(min(_SAMPLE_CHARS / total_chars, 1.0), seed=0)
    sample_df = sample_df.repartition(
        _SAMPLE_CHARS // _BATCH_CHARS, F.shiftright("id", _PAGE_BITS)
    )
    sample_groups = partition_anchors(
        sample_df.sortWithinPartitions("id"), _SAMPLE_CHARS, 0, np.empty(0, np.uint32)
    )
    slot_rows = sample_groups.applyInArrow(
        _find_frequent_slots, "slots binary"
    ).collect()
    common = np.frombuffer(b"".join(row.slots for row in slot_rows), np.uint32)
    vote_dfs = []
    for shortest, longest, n_chars in length_ranges:
        length_filter = F.col("length").between(
            shortest, longest * (100 + edit_percent) // 100
        )
        anchor_groups = partition_anchors(
            lines.filter(length_filter), n_chars, longest, common
        )
        vote_dfs.append(store(anchor_groups.applyInArrow(compute_votes, _VOTES)))
    return store(
        group_by_partition(union_by_name(vote_dfs), n_vote_parts).applyInArrow(
            _filter_by_vote_count, _PAIRS
        )
    )


def _partition_votes(votes: np.ndarray, n_parts: int) -> pa.Table:
    """Hash-partition vote triples by (host, guest) so that each pair's votes are colocated."""
    hosts, guests, _ = votes.view(np.uint64).T
    counts, order = _partition_by_hash(mix64(mix64(hosts) + guests) >> 32, n_parts)
    nonempty_parts = np.flatnonzero(counts)
    packed = to_binary_array(
        votes.take(order, axis=0).ravel(),
        3 * lengths_to_offsets(counts[nonempty_parts]),
    )
    return pa.table({"part": nonempty_parts.astype(np.int32), "votes": packed})


def _filter_by_vote_count(part: pa.Table) -> pa.Table:
    triples = _column_bytes(part["votes"])[0].view(np.int64).reshape(-1, 3)
    hosts, guests, votes = triples.take(np.lexsort(triples.T[:2]), axis=0).T
    group_starts = find_group_offsets(hosts, guests)[:-1]
    selected = group_starts[np.add.reduceat(votes, group_starts) >= _VOTES_NEEDED]
    guests = guests[selected]
    return pa.table(
        {"host": hosts[selected], "guest": pa.array(guests, mask=guests == _NO_GUEST)}
    )


def _find_frequent_slots(part: pa.Table) -> pa.Table:
    """Return the frequent anchor hash prefixes, each packed with its count in the low byte."""
    anchors = raw_bytes(part["anchors"].combine_chunks())[0].view(np.uint64)
    hashes, counts = np.unique(
        (anchors >> _HASH_AT).astype(np.uint32), return_counts=True
    )
    slots = hashes >> 64 - _HASH_AT - _SLOT_BITS << 8 | counts.clip(max=255).astype(
        np.uint32
    )
    return pa.table({"slots": [slots[counts >= _COMMON].tobytes()]})


def _plan_length_ranges(lines: DataFrame) -> Iterator[tuple[int, int, int]]:
    """Yield (min length, max length, total characters) for ranges with similar amounts of text."""
    buckets = sorted(
        lines.groupBy(F.floor(F.ln("length") * _LENGTH_STEPS).alias("step"))
        .agg(F.min("length"), F.max("length"), F.sum("length"))
        .drop("step")
        .collect()
    )
    char_offsets = lengths_to_offsets([bucket[2] for bucket in buckets])
    n_passes = min(math.ceil(char_offsets[-1] / _PASS_CHARS), _MAX_PASSES)
    for _, bucket_ids in groupby(
        range(len(buckets)),
        lambda bucket: char_offsets[bucket] * n_passes // char_offsets[-1],
    ):
        min_lengths, max_lengths, n_chars = zip(
            *(buckets[bucket] for bucket in bucket_ids)
        )
        yield min_lengths[0], max_lengths[-1], sum(n_chars)


def _pack_anchors(
    edit_percent: int,
    longest: int,
    n_parts: int,
    common: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield packed anchors and their line IDs, one row per batch of lines and hash partition."""
    slot_counts = np.zeros(1 << _SLOT_BITS, np.uint8)
    np.maximum.at(slot_counts, common >> 8, common.astype(np.uint8))
    for page, rows in _split_into_pages(batches):
        blocks = _extract_line_anchors(
            rows, edit_percent, longest, slot_counts, n_parts
        )
        counts, anchors, line_ids = map(np.concatenate, zip(*blocks))
        counts = counts.reshape(-1, n_parts)
        nonempty_parts = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            {
                "part": nonempty_parts.astype(np.int32),
                "page": np.full(len(nonempty_parts), page),
                "anchors": _pack_by_partition(anchors, counts, nonempty_parts),
                "lines": _pack_by_partition(line_ids, counts, nonempty_parts),
            }
        )


def _pack_by_partition(
    values: np.ndarray, counts: np.ndarray, part_ids: np.ndarray
) -> pa.Array:
    """Pack ``values`` into one binary value for each partition in ``part_ids``.

    ``counts`` holds the lengths of consecutive runs of ``values``, indexed by (block, partition).
    """
    run_indices = np.arange(counts.size).reshape(counts.shape).T[part_ids].ravel()
    data, _ = raw_bytes(
        to_binary_array(values, lengths_to_offsets(counts.ravel())).take(run_indices)
    )
    return to_binary_array(
        data.view(values.dtype), lengths_to_offsets(counts.sum(axis=0)[part_ids])
    )


def _split_into_pages(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        pages = batch["id"].to_numpy() >> _PAGE_BITS
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(pages, prepend=-1)), len(pages)]
        ):
            rows = batch[start:stop]
            for chunk in runs(rows["length"].to_numpy(), _BATCH_CHARS):
                yield pages[start], rows[chunk]


def _extract_line_anchors(
    rows: pa.RecordBatch,
    edit_percent: int,
    longest: int,
    slot_counts: np.ndarray,
    n_parts: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (partition counts, anchors in partition order, page-local line IDs) for each block.

    Lines longer than ``longest`` are used only as probes and are not indexed.
    """

    def get_segment_size(length: np.ndarray) -> np.ndarray:
        max_size = 100 * length // (length * edit_percent + 100)
        size_with_spares = (
            100 * length // (length * edit_percent + 100 * (1 + _SPARE_SEGMENTS))
        )
        return np.maximum(size_with_spares, max_size.clip(1, _SELECTIVE_SIZE))

    texts = rows["line"].to_numpy(zero_copy_only=False)
    ids = rows["id"].to_numpy().astype(np.uint16)
    lengths = rows["length"].to_numpy().astype(np.int64)
    sizes = get_segment_size(lengths)
    min_probe_sizes = get_segment_size(lengths * 100 // (100 + edit_percent))
    n_segments = (lengths * edit_percent // 100 + 1) * (lengths <= longest)
    for size in range(min_probe_sizes.min(), sizes.max() + 1):
        selected = np.flatnonzero((min_probe_sizes <= size) & (size <= sizes))
        for block_slice, codes, offsets in iter_encoded_blocks(
            texts[selected].tolist()
        ):
            block_rows = selected[block_slice]
            n_indexed = n_segments[block_rows] * (sizes[block_rows] == size)
            anchors, partition_hashes, counts = _extract_block_anchors(
                codes, offsets, n_indexed, size, slot_counts
            )
            partition_counts, order = _partition_by_hash(partition_hashes, n_parts)
            yield partition_counts, anchors.take(order), ids[block_rows].repeat(
                counts
            ).take(order)


def _partition_by_hash(
    hashes: np.ndarray, n_parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-partition counts of 32-bit ``hashes`` and the indices that sort by partition."""
    index_bits = len(hashes).bit_length()
    dtype = np.min_scalar_type(n_parts << index_bits)
    keys = (hashes * np.uint64(n_parts) >> 32).astype(dtype) << index_bits
    keys |= np.arange(len(keys), dtype=dtype)
    keys.sort()
    offsets = np.searchsorted(keys, np.arange(n_parts + 1, dtype=dtype) << index_bits)
    return np.diff(offsets), (keys & (1 << index_bits) - 1).astype(np.int64)


def _extract_block_anchors(
    codes: np.ndarray,
    line_offsets: np.ndarray,
    n_segments: np.ndarray,
    size: int,
    slot_counts: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchors for segments of ``size``, their partition hashes and per-line counts."""
    lengths = np.diff(line_offsets)
    n_choices = _CHOICES if size >= 2 * _CHOICES else 1
    anchor_offsets = (
        _select_anchor_offsets(codes, size)
        if n_choices > 1
        else np.zeros(len(codes), np.uint8)
    )
    is_anchor = np.zeros(len(codes) + _CHOICES, bool)
    roles = np.zeros(len(codes), np.uint8)
    for choice in range(n_choices):
        is_anchor[choice : choice + len(codes)] |= anchor_offsets == choice
    is_anchor[(line_offsets[1:, None] - 1 - np.arange(size - n_choices)).ravel()] = (
        False
    )
    positions = np.flatnonzero(is_anchor[: len(codes)])
    counts = np.diff(np.searchsorted(positions, line_offsets))

    line_idx, segment_idx = ranges(
        np.zeros_like(lengths), lengths // size * (n_segments > 0)
    )
    starts = line_offsets.take(line_idx) + segment_idx * size
    offsets = anchor_offsets.take(starts)
    hashes = hash_substrings(
        codes, np.concatenate([positions, starts + offsets]), size - n_choices + 1
    )
    hashes, slots = (
        hashes[: len(positions)],
        hashes[len(positions) :] >> 64 - _SLOT_BITS,
    )
    frequencies = slot_counts.take(slots.view(np.int64))
    rarest_first = np.argsort(line_idx << 8 | frequencies, kind="stable")
    n_required = n_segments.take(line_idx)
    is_rare_spare = (segment_idx == n_required) & (frequencies.take(rarest_first) == 0)
    max_roles = np.full(len(lengths), _CHOICES + _ONE_IS_ENOUGH, np.uint8)
    max_roles[line_idx[is_rare_spare]] = _CHOICES
    selected = rarest_first[(segment_idx < n_required) | is_rare_spare]
    roles[(starts + offsets).take(selected)] = (
        max_roles.take(line_idx) - offsets
    ).take(selected)

    metadata = (
        _compute_checksums(codes, size).take(positions).astype(np.uint32) << _CHECKS_AT
    )
    metadata |= roles.take(positions)
    relative_positions = (positions - line_offsets[:-1].repeat(counts)) * (
        256 / lengths
    ).repeat(counts)
    metadata |= relative_positions.astype(np.int32).view(np.uint32) << _PLACE_AT
    length_bits = (np.log(lengths) * _LENGTH_STEPS).astype(np.uint64) << _LENGTH_AT
    anchors = hashes >> _HASH_AT << _HASH_AT | length_bits.repeat(counts) | metadata
    return anchors, hashes << 64 - _HASH_AT >> 32, counts


def _select_anchor_offsets(codes: np.ndarray, size: int) -> np.ndarray:
    """Return each substring's anchor offset.

    This is the position of its leftmost lowest-ranked trigram, modulo ``_CHOICES``.
    """
    window_size = min((size - 2) // _CHOICES * _CHOICES, _MAX_TRIGRAMS)
    padded = np.concatenate([codes, np.zeros(window_size + 1, np.uint16)])
    ranks = padded[:-2] * 40_503 + padded[1:-1] * 25_117 + padded[2:] * 56_431
    # The low bits store the offset of the minimum rank within the window.
    window_min = ranks & (1 << 16) - _MAX_TRIGRAMS
    covered = 1
    while step := min(covered, window_size - covered):
        window_min = np.minimum(window_min[:-step], window_min[step:] + step)
        covered = covered + step
    return window_min.astype(np.uint8) & _CHOICES - 1


def _compute_checksums(codes: np.ndarray, size: int) -> np.ndarray:
    """For each position, pack a 4-bit checksum of every substring that could be anchored there."""
    window = np.concatenate(
        [np.zeros(_CHOICES - 1, np.uint8), codes, np.zeros(2 * size, np.uint8)]
    )
    sums = np.zeros(len(codes) + _CHOICES - 1, np.uint8)
    width = 1
    while width <= size:
        if size & width:
            sums += window[size & width - 1 :][: len(sums)]
        window = window[:-width] + window[width:]
        width = 2 * width
    checksum_pairs = ((sums[:-1] & 15) + sums[1:] * 16).astype(np.uint16)
    return checksum_pairs[:-2] + checksum_pairs[2:] * 256


def _match_anchors(part: pa.Table, edit_percent: int) -> np.ndarray:
    """Join a partition's anchors to its indexed segments on hash and compatible line length.

    Each result row is a (host, guest, votes) triple.
    """
    max_bucket_gap = int(math.log1p(edit_percent / 100) * _LENGTH_STEPS) + 1
    anchors, line_ids = _prefilter_anchors(part, max_bucket_gap)
    indexed = np.flatnonzero(anchors & 7)
    segments = anchors[indexed]
    host_ids = line_ids[indexed]
    join_keys = (anchors.view(np.uint64) >> _LENGTH_AT).view(np.int64)
    segment_keys = join_keys[indexed]
    starts = np.searchsorted(
        segment_keys,
        join_keys - np.minimum(_extract_length_buckets(anchors), max_bucket_gap),
    )
    stops = np.searchsorted(segment_keys, join_keys, "right")
    fanout = stops - starts - (anchors & 7 > 0)

    is_hot_key = fanout > _MAX_MET
    start_counts, stop_counts = (
        np.bincount(bounds[is_hot_key], minlength=len(segment_keys) + 1)
        for bounds in (starts, stops)
    )
    high_fanout_ids = [
        line_ids[is_hot_key],
        host_ids[np.cumsum(start_counts - stop_counts)[:-1] > 0],
    ]
    pairs = [np.empty((3, 0), np.int64)]
    probes = np.flatnonzero((fanout > 0) & ~is_hot_key)
    for chunk in runs(fanout[probes], _MATCHES_AT_ONCE):
        range_idx, segment_idx = ranges(starts[probes[chunk]], stops[probes[chunk]])
        probe_idx = probes[chunk][range_idx]
        valid = (host_ids[segment_idx] != line_ids[probe_idx]) & _checksums_match(
            segments[segment_idx], anchors[probe_idx]
        )
        valid = np.flatnonzero(valid)
        valid = valid[
            _is_valid_shift(
                segments[segment_idx[valid]], anchors[probe_idx[valid]], edit_percent
            )
        ]
        range_idx = range_idx[valid]
        segment_idx = segment_idx[valid]
        probe_idx = probe_idx[valid]
        exceeds_limit = np.bincount(range_idx)[range_idx] > _MAX_FITTING
        high_fanout_ids += [
            host_ids[distinct(segment_idx[exceeds_limit])],
            line_ids[distinct(probe_idx[exceeds_limit])],
        ]
        segment_idx = segment_idx[~exceeds_limit]
        probe_idx = probe_idx[~exceeds_limit]
        votes = np.where(segments[segment_idx] & _ONE_IS_ENOUGH, _VOTES_NEEDED, 1)
        pairs.append(np.stack([host_ids[segment_idx], line_ids[probe_idx], votes]))
    high_fanout_ids = distinct(np.concatenate(high_fanout_ids))
    pairs = np.concatenate(pairs, axis=1)
    unpaired_votes = np.stack(
        np.broadcast_arrays(high_fanout_ids, _NO_GUEST, _VOTES_NEEDED)
    )
    return np.concatenate(
        [pairs.T[~np.isin(pairs[:2], high_fanout_ids).all(axis=0)], unpaired_votes.T]
    )


def _prefilter_anchors(
    part: pa.Table, max_bucket_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return anchors and line IDs sorted by hash and length, dropping most that cannot match.

    Anchors can match only within a run that has no gap larger than ``max_bucket_gap``. A run whose
    anchors all come from one line produces no pairs, however repetitive that line is.
    """
    data, offsets = _column_bytes(part["anchors"])
    order, continues_run = _find_anchor_runs(data.view(np.uint64), max_bucket_gap)
    row_indices = np.arange(len(part), dtype=np.min_scalar_type(len(part))).repeat(
        np.diff(offsets) // 8
    )
    pages = part["page"].to_numpy().take(row_indices.take(order))
    line_ids = pages << _PAGE_BITS | _column_bytes(part["lines"])[0].view(
        np.uint16
    ).take(order)
    run_ids = np.cumsum(~continues_run)
    has_multiple_lines = np.zeros(len(run_ids) + 1, bool)
    has_multiple_lines[run_ids[continues_run & (line_ids != np.roll(line_ids, 1))]] = (
        True
    )
    selected = np.flatnonzero(has_multiple_lines[run_ids])
    return data.view(np.int64)[order[selected]], line_ids[selected]


def _find_anchor_runs(
    anchors: np.ndarray, max_bucket_gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of anchors whose consecutive sorted keys differ by at most ``max_bucket_gap``.

    Returns the indices of those anchors in key order, and whether each one continues a run.
    Indices are packed into the low bits of the keys because a plain sort is fastest. Only that
    sort processes the whole partition at once.
    """
    index_mask = np.uint64((1 << _LENGTH_AT) - 1)
    if len(anchors) > index_mask:
        raise ValueError(
            f"A part holds at most {index_mask} anchors, and this has {len(anchors)}."
        )
    keys = anchors & ~index_mask
    continues_run = np.zeros(len(anchors) + 1, bool)
    chunks = list(pairwise([*range(0, len(keys), _MATCHES_AT_ONCE), len(keys)]))
    for start, stop in chunks:
        keys[start:stop] |= np.arange(start, stop, dtype=np.uint64)
    keys.sort()
    for start, stop in chunks:
        gaps = np.diff(keys[start : stop + 1] >> _LENGTH_AT)
        continues_run[start + 1 :][: len(gaps)] = gaps <= max_bucket_gap
    candidates = np.flatnonzero(continues_run[:-1] | continues_run[1:])
    return (keys.take(candidates) & index_mask).view(np.int64), continues_run.take(
        candidates
    )


def _column_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`raw_bytes` of a column, copying it only if it has multiple chunks."""
    return raw_bytes(
        column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    )


def _extract_length_buckets(anchors: np.ndarray) -> np.ndarray:
    return anchors >> _LENGTH_AT & (1 << _HASH_AT - _LENGTH_AT) - 1


def _checksums_match(segments: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Check each segment's checksum against that of the probe's substring at the same offset."""
    return (segments ^ probes) >> _CHECKS_AT + 4 * ((segments & 7) - 1) & 15 == 0


def _is_valid_shift(
    segments: np.ndarray, probes: np.ndarray, edit_percent: int
) -> np.ndarray:
    """Check whether each segment's position shift is possible within the edit budget.

    The edits before and after the segment must account for the length difference. The shift is
    therefore within half the number of edits of half that difference.
    """
    position = segments >> _PLACE_AT & 255
    log_length_ratio = (
        _extract_length_buckets(probes) - _extract_length_buckets(segments) + 1
    ) / _LENGTH_STEPS
    drift = log_length_ratio.clip(max=edit_percent / 100) * (
        abs(position - 127.5) + 0.5
    )
    return (
        abs(position - (probes >> _PLACE_AT & 255))
        <= 128 * edit_percent / 100 + drift + 1
    )
