"""Operators for merging a source with unique keys into a target with the same columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.operators.joins import lookup_join, anti_join


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``source`` into ``target``, like a SQL MERGE that updates and inserts all columns.

    Every matched target row takes the source row's values, so duplicate target rows are preserved.
    Keys containing nulls never match, and nothing is deleted. Two left joins are used instead of a
    full outer join, whose skewed partitions Spark cannot split.
    """
    columns = target.columns
    replacements = source.select(*key, F.struct(*columns).alias("_replacement"))
    updated_target = (
        lookup_join(target, replacements, key)
        .select(F.coalesce("_replacement", F.struct(*columns)).alias("_row"))
        .select("_row.*")
    )
    inserts = source.join(target.select(*key).distinct(), list(key), "left_anti")
    return updated_target.unionByName(inserts)


def replace_keys(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the source plus unmatched target rows. Null-safe matching makes this idempotent."""
    return anti_join(target, source.select(*key), nulls_match=True).unionByName(source)


def filter_new_or_newer_rows(
    target: DataFrame, source: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is new or whose ``order`` exceeds that key's target maximum."""
    target_max = target.groupBy(*key).agg(F.max(F.struct(*order)).alias("_standing"))
    is_newer = F.col("_standing").isNull() | (F.struct(*order) > F.col("_standing"))
    return (
        lookup_join(source, target_max, key, nulls_match=True)
        .filter(is_newer)
        .drop("_standing")
    )
