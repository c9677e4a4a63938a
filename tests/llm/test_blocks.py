from collections import Counter

import numpy as np
import pytest

from firmlake.llm.blocks import count_pairs


@pytest.mark.parametrize("ascending", [True, False])
@pytest.mark.parametrize("size", [0, 50, 50_000])
@pytest.mark.parametrize(
    ("dtype", "n_items"), [(np.uint8, 1), (np.uint8, 9), (np.int64, 1 << 40)]
)
def test_count_pairs_matches_counter_without_mutating_input(
    ascending, size, dtype, n_items
):
    rng = np.random.default_rng(size)
    owners = rng.choice([1, 2, 7, 255], size).astype(dtype)
    items = n_items - 1 - rng.integers(0, min(n_items, 300), size, np.uint64)
    if ascending:
        owners.sort()
    pairs = list(zip(owners.tolist(), items.tolist()))
    actual = zip(*(column.tolist() for column in count_pairs(owners, items, n_items)))
    assert list(actual) == [
        (*pair, count) for pair, count in sorted(Counter(pairs).items())
    ]
    assert list(zip(owners.tolist(), items.tolist())) == pairs
