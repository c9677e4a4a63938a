"""Deterministic deduplication by key, independent of input row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the ``key`` and ``order`` columns of each key's max row, plus aggregate ``totals``.

    Rows are compared lexicographically by ``order``, with nulls lowest. Null keys form a group.
    Using an aggregate instead of a window means each task shuffles one row per key, even under skew.
    Spark uses a sort aggregate, which is fastest with the highest-cardinality ``key`` column first.
    """
    max_row = F.max(F.struct(*order)).alias("_greatest")
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    return (
        rows.groupBy(*key).agg(max_row, *agg_exprs).select(*key, "_greatest.*", *totals)
    )
