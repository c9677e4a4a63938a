"""Edit distance checks for small limits, using the banded bit-vector algorithm (Hyyrö, 2003)."""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from firmlake.llm.blocks import lengths_to_offsets

# A whole number of bytes, leaving room for a carry bit.
_WORD_BITS = 56
_WORDS_AT_ONCE = 1 << 13
_CHARS_AT_ONCE = 1 << 22
_COLUMNS_AT_ONCE = 16
# Below this many pairs, aligning them individually is faster than vectorizing.
_FEW_PAIRS = 24
# With this few pairs left, a vectorized pass is inefficient, so obvious matches exit early.
_STRAGGLERS = 128
_PASSAGE = 8
_MAX_STRETCH = 64


def within_edits(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance, in code points, is at most ``limit``.

    Only the ``2 * limit + 1`` diagonals around the main diagonal affect the result. Each column of
    that band is stored as two bit vectors: the positive (``rises``) and negative (``falls``)
    vertical deltas. Each character's positions in the band are also a bit vector, shifted lazily.
    """
    shorter, longer = sorted(without_common_ends(first, second), key=len)
    if _is_within_greedy_bound(shorter, longer, limit):
        return True
    distance = len(longer) - len(shorter)
    band_mask = (1 << 2 * limit + 1) - 1
    final_diagonal = 1 << limit + distance
    falls = (1 << limit) - 1
    rises = band_mask ^ falls
    last_row_bit = 1 << 2 * limit
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(shorter)):
        if distance > limit:
            break
        if next_char := longer[column + limit : column + limit + 1]:
            mask, last_column = char_masks.get(next_char, (0, column))
            char_masks[next_char] = mask >> column - last_column | last_row_bit, column
        if column < 0:
            continue
        mask, last_column = char_masks.get(shorter[column], (0, column))
        matches = mask >> column - last_column
        diagonal_zero = (
            ((matches & rises) + rises) ^ rises | matches | falls
        ) & band_mask
        horizontal_rises = falls | ~(diagonal_zero | rises)
        rises = (
            rises & diagonal_zero | ~(diagonal_zero >> 1 | horizontal_rises)
        ) & band_mask
        falls = diagonal_zero >> 1 & horizontal_rises
        distance += not diagonal_zero & final_diagonal
    return distance <= limit


def _is_within_greedy_bound(first: str, second: str, limit: int) -> bool:
    """Return whether a greedy alignment on common substrings needs at most ``limit`` edits.

    This gives an upper bound on the distance, so only ``True`` is conclusive. It takes a few steps
    per mismatched region, regardless of the length of the common substrings.
    """
    first_pos = second_pos = 0
    while limit >= 0:
        prefix_len = _common_prefix_length(first, first_pos, second, second_pos)
        first_pos = first_pos + prefix_len
        second_pos = second_pos + prefix_len
        if max(len(first) - first_pos, len(second) - second_pos) <= limit:
            return True
        lookahead = min(limit, _MAX_STRETCH)
        for start in range(first_pos, min(first_pos + lookahead + 1, len(first))):
            match_pos = second.find(
                first[start : start + _PASSAGE],
                second_pos,
                second_pos + lookahead + _PASSAGE,
            )
            if match_pos >= 0:
                limit -= max(start - first_pos, match_pos - second_pos)
                first_pos, second_pos = start, match_pos
                break
        else:
            break
    return False


def _common_prefix_length(
    first: str, first_pos: int, second: str, second_pos: int
) -> int:
    """Return the common prefix length of ``first[first_pos:]`` and ``second[second_pos:]``."""
    max_len = min(len(first) - first_pos, len(second) - second_pos)
    prefix_len = 0
    step = 1
    while step <= max_len and second.startswith(
        first[first_pos : first_pos + step], second_pos
    ):
        prefix_len, step = step, step << 3
    while step := step >> 1:
        end = prefix_len + step
        if end <= max_len and second.startswith(
            first[first_pos + prefix_len : first_pos + end], second_pos + prefix_len
        ):
            prefix_len = end
    return prefix_len


def pairs_within_edits(
    texts: Sequence[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Run a vectorized :func:`within_edits` over many pairs, each with its own limit.

    The two rows of ``pairs`` hold indices into ``texts``. The second text of each pair must be at
    least as long as the first.
    """
    is_match = np.zeros(len(limits), bool)
    limit_order = np.argsort(limits, kind="stable")
    width_buckets = np.ceil(np.log2(limits[limit_order] // _WORD_BITS + 1))
    pending = [
        limit_order[width_buckets == bucket] for bucket in np.unique(width_buckets)
    ]
    while pending:
        batch = pending.pop()
        if len(batch) < _FEW_PAIRS:
            for i in batch:
                is_match[i] = within_edits(
                    texts[pairs[0, i]], texts[pairs[1, i]], int(limits[i])
                )
            continue
        text_indices, local_indices = np.unique(
            pairs[:, batch].ravel(), return_inverse=True
        )
        batch_texts = [texts[text_idx] for text_idx in text_indices.tolist()]
        n_words = int(limits[batch].max()) // _WORD_BITS + 1
        if (
            len(batch) * n_words > _WORDS_AT_ONCE
            or sum(map(len, batch_texts)) > _CHARS_AT_ONCE
        ):
            pending += np.array_split(batch, 2)
        else:
            is_match[batch] = _align_multiword_band(
                batch_texts, local_indices.reshape(2, -1), limits[batch], n_words
            )
    return is_match


def _align_multiword_band(
    texts: list[str], pairs: np.ndarray, limits: np.ndarray, n_words: int
) -> np.ndarray:
    """Run the bit-vector recurrence on word arrays, over the ``limit + 1`` feasible diagonals.

    Beyond the ends of a text the band reads adjacent texts, which cannot lower any path's cost.
    """
    padding = n_words * _WORD_BITS + _COLUMNS_AT_ONCE
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    codes = np.pad(codes.astype(np.min_scalar_type(codes.max(initial=0))), padding)
    offsets = padding + lengths_to_offsets([len(text) for text in texts])
    columns = offsets[pairs[0]]
    ends = offsets[pairs[0] + 1]
    length_diff = np.diff(offsets)[pairs[1]] - (ends - columns)
    edit_budget = limits - length_diff
    n_upper_diagonals = edit_budget.clip(0) // 2
    bit_offsets = _WORD_BITS * np.arange(n_words)[:, None]
    rows = offsets[pairs[1]] - n_upper_diagonals
    # The narrowest dtype that fits the band and a carry bit is the fastest.
    word_bits = min(int(limits.max()) + 1, _WORD_BITS)
    dtype = np.min_scalar_type(1 << word_bits)

    def build_low_mask(n_bits: np.ndarray) -> np.ndarray:
        return ((1 << (n_bits - bit_offsets).clip(0, word_bits)) - 1).astype(dtype)

    final_diagonal = build_low_mask(
        n_upper_diagonals + length_diff + 1
    ) ^ build_low_mask(n_upper_diagonals + length_diff)
    falls = build_low_mask(n_upper_diagonals)
    rises = falls ^ (1 << word_bits) - 1
    row_windows = sliding_window_view(
        codes, n_words * -(word_bits // -8) * 8 + _COLUMNS_AT_ONCE - 1
    )
    column_windows = sliding_window_view(codes, _COLUMNS_AT_ONCE)
    steps = np.arange(_COLUMNS_AT_ONCE)
    is_match, active, greedy_check_pending = (
        np.zeros(len(limits), bool),
        np.arange(len(limits)),
        True,
    )
    while len(active):
        if greedy_check_pending and len(active) <= _STRAGGLERS:
            sides = (
                [texts[text] for text in side] for side in pairs[:, active].tolist()
            )
            is_greedy_match = list(
                map(_is_within_greedy_bound, *sides, limits[active].tolist())
            )
            ends[is_greedy_match], greedy_check_pending = 0, False
        diagonal_zero = _build_match_masks(
            column_windows[columns], row_windows[rows], n_words, dtype
        )
        _advance(diagonal_zero, rises, falls, word_bits)
        diagonal_zero &= final_diagonal
        is_edit = ~diagonal_zero.any(axis=1) & (steps[:, None] < ends - columns)
        edit_budget -= is_edit.view(np.uint8).sum(axis=0, dtype=np.uint8)
        columns += _COLUMNS_AT_ONCE
        rows += _COLUMNS_AT_ONCE
        remaining = np.flatnonzero((edit_budget >= 0) & (columns < ends))
        if len(remaining) < len(active):
            is_match[active] = edit_budget >= 0
            state = (
                active,
                edit_budget,
                columns,
                ends,
                rows,
                rises,
                falls,
                final_diagonal,
            )
            active, edit_budget, columns, ends, rows, rises, falls, final_diagonal = (
                values.take(remaining, axis=-1) for values in state
            )
    return is_match


def _build_match_masks(
    columns: np.ndarray, rows: np.ndarray, n_words: int, kind: np.dtype
) -> np.ndarray:
    """Build masks shaped (column, word, pair), with a bit set per diagonal whose code points match.

    ``columns`` and ``rows`` hold a window of code points for each pair. They are transposed to make
    pairs the innermost axis, so every comparison runs on long, contiguous arrays.
    """
    columns = columns.T.copy()
    diagonals = sliding_window_view(rows.T.copy(), len(columns), axis=0).swapaxes(1, 2)
    mask_bytes = (diagonals[7::8] == columns).view(np.uint8)
    for bit in reversed(range(7)):
        mask_bytes += mask_bytes
        mask_bytes += (diagonals[bit::8] == columns).view(np.uint8)
    *low_bytes, high_byte = mask_bytes.reshape(n_words, -1, *columns.shape).transpose(
        1, 2, 0, 3
    )
    words = high_byte.astype(kind, order="C")
    for byte in reversed(low_bytes):
        words <<= 8
        words |= byte
    return words


def _advance(
    matches: np.ndarray, rises: np.ndarray, falls: np.ndarray, word_bits: int
) -> None:
    """Advance the band in place, overwriting ``matches`` with each column's diagonal-zero mask."""
    one, word_mask, width = (
        np.array(n, rises.dtype) for n in (1, (1 << word_bits) - 1, word_bits)
    )
    is_multiword = len(rises) > 1
    last_bit = np.array(width - one)
    for diagonal_zero in matches:
        sums = diagonal_zero & rises
        sums += rises
        while is_multiword and np.count_nonzero(carries := sums[:-1] >> width):
            sums &= word_mask
            sums[1:] += carries
        sums ^= rises
        diagonal_zero |= sums
        diagonal_zero |= falls
        diagonal_zero &= word_mask
        shifted_zero = diagonal_zero >> one
        if is_multiword:
            shifted_zero[:-1] |= (diagonal_zero[1:] & one) << last_bit
        horizontal_rises = diagonal_zero | rises
        horizontal_rises ^= word_mask
        horizontal_rises |= falls
        np.bitwise_and(shifted_zero, horizontal_rises, out=falls)
        horizontal_rises |= shifted_zero
        horizontal_rises ^= word_mask
        rises &= diagonal_zero
        rises |= horizontal_rises


def without_common_ends(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix from both texts, which preserves their edit distance."""
    for _ in range(2):
        prefix_len = _common_prefix_length(first, 0, second, 0)
        first = first[prefix_len:][::-1]
        second = second[prefix_len:][::-1]
    return first, second
