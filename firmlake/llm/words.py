"""Vectorized word splitting and hashing with NumPy. Words are delimited by ASCII whitespace."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash

from firmlake.llm.blocks import lengths_to_offsets, offsets_to_parent_indices, raw_bytes

WORD = r"[^\x20\x09-\x0D]+"
# Same seed as Spark's xxhash64, so that hashes match between Python and SQL.
HASH_SEED = 42

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = raw_bytes(texts)
        self.data = np.insert(data, text_offsets[1:], ord(" "))
        self.in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.lengths = self.ends - self.starts
        self.byte_bounds = text_offsets + np.arange(len(text_offsets))
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = offsets_to_parent_indices(self.bounds)

    def positions(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.owners)) - self.bounds[self.owners]

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated words and their offsets, each word including a trailing space."""
        mask = self.in_word.copy()
        mask[self.ends] = True
        data = self.data[mask]
        offsets = lengths_to_offsets(self.lengths + 1)
        data[offsets[1:] - 1] = ord(" ")
        return data, offsets

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word. Nearly all words fit the 16-byte fast path."""
        padded = np.concatenate([self.data, np.zeros(16, np.uint8)])
        windows = np.ndarray(len(self.data) + 9, "<u8", padded, strides=(1,))
        head = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        tail = (
            windows[self.starts + 8] & _LOW_BYTE_MASKS[np.clip(self.lengths - 8, 0, 8)]
        )
        hashes = combine_hashes(
            combine_hashes(mix64(head), tail), self.lengths.astype(np.uint64)
        )
        long_words = np.flatnonzero(self.lengths > 16)
        hashes[long_words] = xxh64_of_spans(
            self.data, self.starts[long_words], self.ends[long_words]
        )
        return hashes


def xxh64_of_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    spans = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = map(xxhash.xxh64_intdigest, spans, repeat(HASH_SEED))
    return np.fromiter(hashes, np.uint64, len(starts))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(prefix_hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash in ``prefix_hashes`` with the matching element of ``values``."""
    return mix64(prefix_hashes * np.uint64(31) + values)


def ngram_hashes(
    hashes: np.ndarray, positions: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the last item's index and the hash of each ``n``-gram within a single text."""
    ends = np.flatnonzero(positions >= n - 1)
    combined = hashes[ends]
    for lag in range(1, n):
        combined = combine_hashes(combined, hashes[ends - lag])
    return ends, combined
