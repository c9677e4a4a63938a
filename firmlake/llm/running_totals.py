"""Distributed running totals over a global ordering.

An unpartitioned window, or one over a heavily skewed key, would run in a single task. Instead, rows
are range-partitioned and summed within each partition, and only the partition totals are combined.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from firmlake.llm.tables import get_shuffle_partitions, store
from firmlake.operators.joins import lookup_join


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive running total for each named amount, within each ``group_by`` group.

    Nulls compare equal and sort first. ``order_by`` should be unique, since tied rows stay in the
    same partition but their order is nondeterministic. ``df`` is read twice.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    local_window = Window.partitionBy("_range", *group_by).orderBy(*order_by)
    local_sums = store(
        df.repartitionByRange(n_partitions, *group_by, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(n_partitions, "_range")
        .withColumns(
            {
                name: _exclusive_running_sum(amount, local_window)
                for name, amount in amounts.items()
            }
        )
    )
    offset_window = Window.partitionBy(*group_by or [F.lit(0)]).orderBy("_range")
    offset_cols = {
        f"_carried_{name}": _exclusive_running_sum(F.col(name), offset_window)
        for name in amounts
    }
    offsets = (
        local_sums.groupBy("_range", *group_by)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns({**offset_cols, "_turn": F.row_number().over(offset_window)})
        .filter("_turn > 1")
        .select("_range", *group_by, *offset_cols)
    )
    # Only a partition's first group can start in an earlier partition, so the broadcast table has
    # at most one row per partition.
    joined = lookup_join(
        local_sums, F.broadcast(offsets), ["_range", *group_by], nulls_match=True
    )
    totals = [
        (F.col(name) + F.zeroifnull(f"_carried_{name}")).alias(name) for name in amounts
    ]
    return joined.select(*df.columns, *totals)


def _exclusive_running_sum(amount: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(amount).over(cumulative_window) - amount
