"""Substring hashing over texts encoded as one byte per code point."""

from collections.abc import Iterator, Sequence

import numpy as np

from firmlake.llm.blocks import lengths_to_offsets, runs

_BLOCK_CHARS = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_lengths(texts: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, texts), np.int64, len(texts))


def iter_encoded_blocks(
    texts: Sequence[str],
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (slice, low byte of each code point, text offsets) for each block of whole texts.

    Low-byte collisions only add candidates, which are verified against the original lines.
    """
    lengths = text_lengths(texts)
    for block in runs(lengths + 16, _BLOCK_CHARS):
        codes = np.frombuffer("".join(texts[block]).encode("utf-32-le"), "<u4")
        yield block, codes.astype(np.uint8), lengths_to_offsets(lengths[block])


def hash_substrings(
    codes: np.ndarray, starts: np.ndarray | slice, size: int
) -> np.ndarray:
    """Hash the ``size`` bytes at each start offset, reading eight bytes at a time."""
    padded = np.concatenate([codes, np.zeros(size + 8, np.uint8)])
    windows = np.ndarray(len(codes) + size, "<u8", padded, strides=1).copy()
    hashes = np.uint64(0)
    for offset in range(0, size, 8):
        chunks = windows[offset:][starts]
        if size - offset < 8:
            chunks = chunks & np.uint64((1 << 8 * (size - offset)) - 1)
        hashes ^= hashes >> 32
        hashes += chunks
        hashes *= _HASH_MULTIPLIER
    return hashes


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``values``, which must be non-negative. Faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]
