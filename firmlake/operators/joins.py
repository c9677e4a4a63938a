"""Many-to-one joins that tolerate skewed join keys.

Adaptive query execution splits a skewed join partition only if both inputs come directly from a
shuffle. An aggregate on the join key hides its shuffle, leaving the hot key in a single task. These
joins use null-safe equality, which gives each side its own shuffle and keeps partitions splittable.
Spark still broadcasts the small side when its runtime size allows.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BLOOM_FILTER_WORDS = 1 << 19


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on the join key."""
    key_aliases = {name: f"_looked_up_{name}" for name in key}
    conditions = [f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()]
    if not nulls_match:
        conditions += [f"`{alias}` IS NOT NULL" for alias in key_aliases.values()]
    joined = rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def semi_join(rows: DataFrame, keys: DataFrame, nulls_match: bool = False) -> DataFrame:
    """Return the rows that match one of the distinct ``keys`` on all key columns."""
    return lookup_join(rows, keys, keys.columns, "left_semi", nulls_match)


def anti_join(rows: DataFrame, keys: DataFrame, nulls_match: bool = False) -> DataFrame:
    """Return the rows that match none of the distinct ``keys``."""
    return lookup_join(rows, keys, keys.columns, "left_anti", nulls_match)


def anti_join_large_keys(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Anti join materialized ``rows`` to large ``keys``, which may have duplicates. Nulls match.

    An anti join cannot broadcast its left side, so ``keys`` is first filtered to those in ``rows``.
    When ``rows`` is small, ``keys`` is then scanned but not shuffled.
    """
    matched_keys = semi_join(
        keys, rows.select(keys.columns), nulls_match=True
    ).distinct()
    return anti_join(rows, matched_keys, nulls_match=True)


def sieved(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Prefilter ``rows``, without shuffling them, by a Bloom filter on the integer ``column``.

    Returns every row whose value occurs in ``keys``, plus possible false positives. This keeps wide
    rows out of a join that would drop them. Each key sets one bit in a bounded-size bitmap that is
    safe to broadcast; a very large number of keys only raises the false positive rate.
    """
    return _join_bloom_filter(rows, keys, column, "left_semi")


def get_bloom_filter_misses(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Return the rows that :func:`sieved` drops, whose ``column`` is definitely not in ``keys``."""
    return _join_bloom_filter(rows, keys, column, "left_anti")


def _join_bloom_filter(
    rows: DataFrame, keys: DataFrame, column: str, how: str
) -> DataFrame:
    word_index = F.expr(f"pmod(shiftright(`{column}`, 6), {_BLOOM_FILTER_WORDS})")
    bit_mask = F.expr(f"shiftleft(1L, int(`{column}` & 63))")
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return rows.join(F.broadcast(bloom_filter), is_set, how)


def flag_matches(
    rows: DataFrame, keys: DataFrame, flag_col: str, nulls_match: bool = False
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for rows matching one of the distinct ``keys``."""
    joined = lookup_join(
        rows, keys.withColumn(flag_col, F.lit(True)), keys.columns, "left", nulls_match
    )
    return joined.withColumn(flag_col, F.col(flag_col).isNotNull())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
