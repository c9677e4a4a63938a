"""Approximate statistics and sampling. Sketches need one scan and shuffle only their state."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.entities import COMPANIES, PARTNERS
from firmlake.operators.joins import lookup_join
from firmlake.operators.quantiles import compute_exact_percentiles
from firmlake.storage.scratch import materialize

# 2^15 registers give a standard error of 0.6%.
HLL_PRECISION = 15

# A quantile's rank error is at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2000
CAPITAL_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, the count error is below 0.03% of the row count. Filtering at
# FREQUENT_KEY_MIN_SHARE therefore keeps every value with a share of 0.5% and none below 0.4%.
FREQUENT_KEY_COUNTERS = 10_000
FREQUENT_KEY_MIN_SHARE = 0.0045
_SKETCH_MERGE_PARTITIONS = 256

SAMPLE_PERCENT = 5


def estimate_distinct_counts(bronze_partners: DataFrame) -> DataFrame:
    """Estimate distinct company and document counts per shard, per month and overall."""
    source_columns = {"approx_companies": "cnpj", "approx_documents": "documento_socio"}

    def build_hll_sketch(column: str) -> Column:
        # Hash values first, because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
        )

    sketches = [
        build_hll_sketch(source).alias(name) for name, source in source_columns.items()
    ]
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in source_columns
    ]
    aggregations = [F.expr("coalesce(sum(n_rows), 0) AS n_rows"), *estimates]
    shard_key = ["ano_mes", "lote"]
    cleaned = PARTNERS.clean(bronze_partners)
    shard_sketches = cleaned.groupBy(*shard_key).agg(
        F.count("*").alias("n_rows"), *sketches
    )
    subtotals = shard_sketches.groupingSets([shard_key, ["ano_mes"]], *shard_key).agg(
        *aggregations
    )
    # Unlike a rollup, this produces a grand total row even for an empty table.
    return subtotals.unionByName(
        shard_sketches.agg(*aggregations), allowMissingColumns=True
    )


def estimate_capital_quantiles(bronze_companies: DataFrame) -> DataFrame:
    """Estimate capital quantiles per month and size class, over all bronze rows."""
    probabilities = list(CAPITAL_QUANTILES.values())
    quantiles = F.percentile_approx("capital_social", probabilities, QUANTILE_ACCURACY)
    return (
        COMPANIES.clean(bronze_companies)
        .groupBy("ano_mes", "cod_porte")
        .agg(
            F.count("capital_social").alias("n_values"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(CAPITAL_QUANTILES)
            ),
        )
        .filter("n_values > 0")
    )


def find_frequent_keys(
    bronze_partners: DataFrame, min_share: float = FREQUENT_KEY_MIN_SHARE
) -> DataFrame:
    """Find CNPJs and documents estimated to occur in at least ``min_share`` of partner rows."""
    key_values = PARTNERS.clean(bronze_partners).unpivot(
        [], ["cnpj", "documento_socio"], "column_name", "value"
    )
    # Merge the per-task sketches in two stages so that no single reducer receives all of them.
    sketches = (
        key_values.withColumn(
            "merger", F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS
        )
        .groupBy("column_name", "merger")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(value, {FREQUENT_KEY_COUNTERS})").alias(
                "sketch"
            ),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {FREQUENT_KEY_COUNTERS})").alias(
                "sketch"
            ),
        )
    )
    top_k = math.ceil(1 / min_share) + 1
    return (
        sketches.selectExpr("*", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(
            F.col("item").isNotNull() & (F.col("count") >= min_share * F.col("n_rows"))
        )
        .selectExpr("column_name", "item AS key_value", "count AS approx_rows")
    )


def draw_stratified_sample(
    companies: DataFrame, percent: int = SAMPLE_PERCENT, seed: int = 0
) -> DataFrame:
    """Sample ``percent`` of each size class, rounded up, using a hash of the CNPJ.

    The sample is deterministic for the same companies and seed, regardless of row order.
    """
    stratum_key = ["cod_porte"]
    sample_hash = F.xxhash64("cnpj", F.lit(seed)) / float(2**60)
    hashed = companies.filter("cnpj IS NOT NULL").withColumn("draw", sample_hash)
    stratum_sizes = hashed.groupBy(*stratum_key).agg(F.count("*").alias("class_size"))
    thresholds = compute_exact_percentiles(
        hashed, stratum_key, "draw", {"cut": percent}
    )
    strata = materialize(
        lookup_join(stratum_sizes, thresholds, stratum_key, nulls_match=True)
    )
    return (
        lookup_join(hashed, strata, stratum_key, "inner", nulls_match=True)
        .filter("draw <= cut")
        .select("cnpj", "cod_porte", "razao_social", "capital_social", "class_size")
    )
