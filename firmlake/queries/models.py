"""Imputation, clustering and entity resolution jobs for the company registry."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import identity, models
from firmlake.sources.inputs import Inputs


def company_size_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a size class for every company, since the target flag depends on it."""
    predictions = models.impute_size_classes(*Inputs(spark, data_dir).silver())
    return predictions.selectExpr("cnpj", "split", "predicted AS predicted_porte")


def partner_type_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each partner as a company or a person based on the name."""
    return models.impute_partner_types(Inputs(spark, data_dir)["silver_socios"])


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies by capital and partner count."""
    return models.segment_companies(*Inputs(spark, data_dir).silver())


def partner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve partners to unique people or companies, handling masked documents and name typos."""
    tables = Inputs(spark, data_dir)
    return identity.resolve_partners(tables["bronze_socios"], tables["silver_socios"])
