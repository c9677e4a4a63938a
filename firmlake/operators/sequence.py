"""A skew-tolerant lag for keys whose history is too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlake.storage.scratch import Snapshot, materialize


def add_lag_column(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value_col: str,
    lag_col: str,
) -> DataFrame:
    """Add ``lag_col`` with the previous row's ``value_col``, or null for a key's first row.

    ``value_col`` must be non-null, and ``order`` should be unique within a key. Range partitioning
    keeps partitions evenly sized despite skew in key or time. The lag is computed within each
    partition, and only a key's first and last rows in each are shuffled to resolve the boundaries.
    """
    partition_window = Window.partitionBy(*key, "_stretch").orderBy(*order)
    key_window = Window.partitionBy(*key).orderBy(*order)
    window_exprs = {
        lag_col: F.lag(value_col).over(partition_window),
        "_last": F.lead(value_col).over(partition_window).isNull(),
    }
    # Materialize first, because range partitioning reads its input twice.
    with Snapshot(rows) as materialized:
        lagged = materialize(
            materialized.repartitionByRange(*key, *order)
            .withColumn("_stretch", F.spark_partition_id())
            .withColumns(window_exprs)
            .drop("_stretch")
        )
    is_first = F.col(lag_col).isNull()
    first_rows = (
        lagged.filter(is_first | F.col("_last"))
        .withColumns({"_first": is_first, lag_col: F.lag(value_col).over(key_window)})
        .filter("_first")
        .drop("_first")
    )
    return lagged.filter(~is_first).unionByName(first_rows).drop("_last")
