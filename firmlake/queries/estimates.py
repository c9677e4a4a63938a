"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import estimates
from firmlake.sources.inputs import Inputs


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and document counts per shard, per month and overall."""
    return estimates.estimate_distinct_counts(Inputs(spark, data_dir)["bronze_socios"])


def approx_capital_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate capital quantiles per month and size class."""
    return estimates.estimate_capital_quantiles(
        Inputs(spark, data_dir)["bronze_empresas"]
    )


def frequent_partner_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the partner data: companies with many partners and placeholder documents."""
    return estimates.find_frequent_keys(Inputs(spark, data_dir)["bronze_socios"])


def stratified_company_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 5% audit sample of companies, stratified by size class."""
    return estimates.draw_stratified_sample(Inputs(spark, data_dir)["silver_empresas"])
