"""Tests that skewed keys are split or pre-aggregated so they do not overload a single task."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from firmlake.operators import merge
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import lookup_join
from firmlake.operators.quantiles import compute_exact_percentiles
from firmlake.operators.sequence import add_lag_column
from tests.support.tables import assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark, settings):
    """Return a DataFrame with a third of its rows on one key, and scale AQE thresholds to fit."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS k", "md5(string(id)) AS v"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_against_aggregate_uses_skew_join(skewed, how):
    joined_df = lookup_join(skewed, skewed.groupBy("k").count(), ["k"], how)
    assert "skew=true" in get_executed_plan(
        joined_df.groupBy("k").agg(F.max(F.struct(*joined_df.columns)))
    )


def test_upsert_uses_skew_join(skewed):
    source_df = greatest_per_key(skewed, ["k"], ["v"])
    assert "skew=true" in get_executed_plan(merge.upsert(skewed, source_df, ["k"]))


def test_greatest_per_key_uses_partial_aggregation(skewed):
    plan = get_executed_plan(greatest_per_key(skewed, ["k"], ["v"]))
    assert "partial_max" in plan and "Window" not in plan


def test_lag_matches_window_function_across_partition_boundaries(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(300).selectExpr(
        "nullif(id % 3, 0) AS k", "id * id AS t", "string(id) AS v"
    )
    expected_df = df.withColumn(
        "before", F.lag("v").over(Window.partitionBy("k").orderBy("t"))
    )
    assert_same_rows(add_lag_column(df, ["k"], ["t"], "v", "before"), expected_df)


def test_lag_splits_hot_key_even_with_identical_timestamps(spark, settings, written):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(4000).selectExpr("'hot' AS k", "0 AS t", "id")
    result_df = add_lag_column(df, ["k"], ["t", "id"], "id", "before")
    assert_same_rows(result_df.select("id", "before"), enumerate([None, *range(3999)]))
    partition_starts = sorted(row.id for row in written[-1].rows if row.before is None)
    assert (
        max(stop - start for start, stop in pairwise([*partition_starts, 4000])) < 1000
    )


def test_exact_percentiles(spark):
    rng = random.Random(5)
    groups = {
        "spread": [rng.choice([-1, 1]) * rng.lognormvariate(0, 30) for _ in range(700)],
        "one_bin": [1000 + rng.random() / 1e6 for _ in range(100)],
        "ties": rng.choices([-0.0, 0.0, 5e-324, 1.0, 1.7e308], k=201),
        None: [3.0],
    }
    percentiles = {"p1": 1, "p7": 7, "p50": 50, "p99": 99, "p100": 100}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g string, v double")
    result_df = compute_exact_percentiles(df, ["g"], "v", percentiles)
    expected = [
        (
            name,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for name, values in groups.items()
    ]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)
