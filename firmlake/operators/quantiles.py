"""Exact quantiles per group, without fully sorting any group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join
from firmlake.storage.scratch import materialize

# A bin spans 0.025% of its values' magnitude, so a trillion-fold range needs about 113,000 bins.
_BINS_PER_LOG_UNIT = 4096


def compute_exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return the value at rank ``ceil(n * percent / 100)`` for each group and named percentile.

    ``value_col`` must be finite; null group keys form groups. A log-scale histogram identifies the
    bin containing each rank. Only the distinct values in those few bins are then sorted, so the
    input rows are scanned twice but never shuffled.
    """
    binned = rows.select(*group_cols, value_col, _bin(F.col(value_col)).alias("_bin"))
    bin_key = [*group_cols, "_bin"]
    target_bins = materialize(_locate_percentile_bins(binned, group_cols, percentiles))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*bin_key).orderBy(value_col)
    )
    percentile_exprs = [
        F.min(F.when(F.col("_reached") >= F.col(name), F.col(value_col))).alias(name)
        for name in percentiles
    ]
    return (
        lookup_join(binned, target_bins, bin_key, "inner", nulls_match=True)
        .groupBy(*bin_key, *percentiles, value_col)
        .count()
        .withColumn("_reached", cumulative_count)
        .groupBy(*group_cols)
        .agg(*percentile_exprs)
    )


def _bin(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)


def _locate_percentile_bins(
    binned: DataFrame, group_cols: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Return the bins that contain a requested percentile, with its rank within the bin."""

    def get_rank_in_bin(percent: int) -> Column:
        rank = F.expr(f"(_total * {percent:d} + 99) div 100 - _before")
        return F.when(rank.between(1, F.col("count")), rank)

    cumulative_window = Window.partitionBy(*group_cols).orderBy("_bin")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        binned.groupBy(*group_cols, "_bin")
        .count()
        .select(
            "*",
            F.sum("count").over(group_window).alias("_total"),
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_before"),
        )
        .select(
            *group_cols,
            "_bin",
            *(
                get_rank_in_bin(percent).alias(name)
                for name, percent in percentiles.items()
            ),
        )
        .dropna(how="all", subset=list(percentiles))
    )
