"""Split Arrow batches into size-bounded blocks, and convert between Arrow and NumPy.

A task's working arrays are tens of times the size of its block. Texts are never truncated, so a
block exceeds the size limit only when a single text does.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the row count of a block of short texts.
_ROW_BYTES = 256
# Below this average group size, the overhead of one sort call per group outweighs the savings.
_LONG_RUN = 128


def runs(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total cost is at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + limit, "right"
                )
            )
            - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_texts_by_size(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    return runs(pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, max_bytes)


def iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield blocks of texts in order, replacing nulls with empty strings."""
    return (
        texts[block_slice].fill_null("") for block_slice in slice_texts_by_size(texts)
    )


def map_text_blocks(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column
) -> Column:
    """Apply ``func`` block by block as an Arrow UDF. It must return one value per text."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(block) for block in iter_text_blocks(texts)])

    return F.arrow_udf(apply_to_blocks, return_type)(text_col.cast("string"))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the group that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_group_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of groups of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sort_with_indices(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort 64-bit ``hashes`` in ascending order and return them with their original indices.

    Sorting keys that pack the leading hash bits with the index is several times faster than
    ``np.argsort``. The few hashes left out of order are then fixed cheaply by a merge sort.
    """
    if not len(hashes):
        return hashes, np.empty(0, np.int64)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = (hashes - hashes.min()).view(np.uint64)
    keys <<= 64 - max(int(keys.max()).bit_length(), 1)
    keys &= ~index_mask
    keys |= np.arange(len(hashes), dtype=np.min_scalar_type(len(hashes)))
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, order
    fixup_order = np.argsort(hashes, kind="stable")
    return hashes.take(fixup_order), order.take(fixup_order)


def ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Explode half-open integer ranges into parallel arrays of range indices and values."""
    offsets = lengths_to_offsets(stops - starts)
    range_indices = offsets_to_parent_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def segmented_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each group of ``values`` along the first axis. Empty groups sum to zero."""
    nonempty_groups = np.flatnonzero(np.diff(offsets))
    nonempty_sums = np.add.reduceat(values, offsets[nonempty_groups])
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), nonempty_sums.dtype)
    sums[nonempty_groups] = nonempty_sums
    return sums


def count_pairs(
    group_ids: np.ndarray, items: np.ndarray, n_items: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (group ID, item) pairs and their counts.

    Items must be less than ``n_items``. This is fastest when ``group_ids`` is in ascending order,
    because each group can then be sorted independently.
    """
    n_groups = int(group_ids.max(initial=0)) + 1
    key_dtype = np.min_scalar_type(n_groups * n_items)
    if len(items) >= _LONG_RUN * n_groups and (group_ids[1:] >= group_ids[:-1]).all():
        return _count_pairs_by_group(group_ids, items, key_dtype)
    keys = group_ids.astype(key_dtype) * key_dtype.type(n_items) + items.astype(
        key_dtype
    )
    keys, counts = np.unique(keys, return_counts=True)
    group_ids = keys // n_items
    return group_ids, keys - group_ids * n_items, counts


def _count_pairs_by_group(
    group_ids: np.ndarray, items: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, ...]:
    """Count pairs with per-group sorts, which do less work than a global sort and fit in cache."""
    items = items.astype(dtype)
    stops = np.searchsorted(
        group_ids, np.arange(int(group_ids[-1]) + 1, dtype=group_ids.dtype), "right"
    )
    for start, stop in pairwise([0, *stops.tolist()]):
        items[start:stop].sort()
    is_boundary = np.concatenate([[True], items[1:] != items[:-1], [True]])
    is_boundary[stops] = True
    offsets = np.flatnonzero(is_boundary)
    return (
        group_ids.take(offsets[:-1]).astype(dtype),
        items.take(offsets[:-1]),
        np.diff(offsets),
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    large_values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = large_values.buffers()
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    start = np.frombuffer(offsets_buffer, np.int64)[large_values.offset]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, without copying."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the offsets of its lists."""
    return values.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(values).to_numpy()
    )
