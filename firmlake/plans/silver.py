"""Silver: cleaned, typed rows, one per key, merged into tables partitioned by month."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from firmlake.entities import COMPANIES, PARTNERS, Entity
from firmlake.functions import clock
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import lookup_join, flag_matches, semi_join
from firmlake.storage.scratch import materialize
from firmlake.storage.table import Table

MERGE_ACTIONS = ("insert_null_key", "insert", "update", "same", "untouched")


def normalize(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Clean bronze rows and cast them to the silver schema, without deduplicating."""
    return entity.clean(bronze).select(entity.silver_schema.names)


def get_latest_records(
    entity: Entity, bronze: DataFrame, keys: DataFrame | None = None
) -> DataFrame:
    """Return the latest cleaned record per key, optionally restricted to ``keys``.

    The ``n_rows`` column holds each key's row count before deduplication.
    """
    cleaned = entity.clean(bronze)
    if keys is not None:
        cleaned = semi_join(cleaned, keys, nulls_match=True)
    latest = greatest_per_key(cleaned, entity.key, entity.recency, n_rows=F.count("*"))
    return latest.select(*entity.silver_schema.names, "n_rows")


def rejected_values(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return one row for each non-blank value in a numeric column that fails to parse."""

    def build_rejection(name: str) -> Column:
        raw = F.col(name)
        parse_failed = (F.trim(raw) != "") & entity.cleaned_columns[name].isNull()
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(parse_failed, raw).alias("raw_value"),
        )

    numeric_cols = [
        field.name for field in entity.fields if isinstance(field.dataType, NumericType)
    ]
    return bronze.select(
        F.lit(entity.bronze_name).alias("table_name"),
        F.inline(F.array(*map(build_rejection, numeric_cols))),
        "cnpj",
        "ano_mes",
        "lote",
    ).filter("raw_value IS NOT NULL")


def merge_month(
    table: Table,
    entity: Entity,
    bronze: DataFrame,
    run_month: str,
    load_time: datetime | None = None,
) -> None:
    """Upsert the latest bronze record per key, tagged with the run month and load time.

    As in SQL MERGE, a key containing a null never matches and is inserted on every run. Use
    :func:`backfill` when reruns must be idempotent.
    """
    audit_cols = {
        "ano_mes": F.lit(run_month),
        "data_carga": clock.timestamp_literal(load_time),
    }
    table.upsert(get_latest_records(entity, bronze).withColumns(audit_cols), entity.key)


def preview_merge(entity: Entity, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Dry-run :func:`merge_month` and return ``(action, n_rows)`` for each merge action."""
    values = F.struct(*entity.tie_breakers)
    source = materialize(
        get_latest_records(entity, bronze).select(*entity.key, values.alias("arriving"))
    )
    target_action = (
        F.when(F.col("arriving").isNull(), "untouched")
        .when(F.col("arriving") == values, "same")
        .otherwise("update")
    )
    insert_action = F.when(entity.has_null_key(), "insert_null_key").otherwise("insert")
    existing = lookup_join(silver, source, entity.key).select(
        target_action.alias("action")
    )
    existing_keys = silver.select(*entity.key).distinct()
    inserts = source.join(existing_keys, list(entity.key), "left_anti").select(
        insert_action
    )
    counts = [
        F.count_if(F.col("action") == action).alias(action) for action in MERGE_ACTIONS
    ]
    return existing.union(inserts).agg(*counts).unpivot([], None, "action", "n_rows")


def upsert_if_newer(table: Table, entity: Entity, bronze: DataFrame) -> None:
    """Upsert the latest record per key unless the table already has a newer one.

    Rows keep their original month and load time. The operation is idempotent and independent of
    arrival order. Companies with a null CNPJ are dropped. Partners with nulls in their key are
    kept, because gold still counts them.
    """
    source = get_latest_records(entity, bronze)
    if entity is COMPANIES:
        source = source.filter("cnpj IS NOT NULL")
    table.keep_newest(source, entity.key, entity.recency)


def backfill(
    table: Table, entity: Entity, bronze: DataFrame, months: Sequence[str] | None = None
) -> None:
    """Backfill the table from the given bronze ``months`` (default: all), leaving one row per key.

    A single pass is equivalent to upserting the months in chronological order. Rows keep their
    original month and load time, and key matching is null-safe. Only changed keys are written.
    """
    normalized = normalize(entity, bronze)
    month = F.col("ano_mes")
    source = (
        normalized if months is None else normalized.filter(month.isin(list(months)))
    )
    candidates = source.selectExpr("*", "true AS from_bronze", "false AS stored")
    if table.exists():
        # Existing rows that came from a later bronze month keep bronze precedence. Otherwise,
        # reprocessing an old month would overwrite newer rows.
        later_rows = normalized.filter(
            month > min(months) if months else F.lit(False)
        ).distinct()
        existing = flag_matches(
            table.read(), later_rows, "from_bronze", nulls_match=True
        )
        candidates = candidates.unionByName(existing.withColumn("stored", F.lit(True)))
    version = F.struct(*entity.recency)
    deduplicated = greatest_per_key(
        candidates,
        entity.key,
        ["from_bronze", *entity.recency],
        n_stored=F.count_if("stored"),
        stored_version=F.max(F.when(F.col("stored"), version)),
    )
    has_changed = (F.col("n_stored") != 1) | (F.col("stored_version") != version)
    table.replace_keys(deduplicated.filter(has_changed), entity.key)


def delete_departed_partners(table: Table, bronze: DataFrame) -> None:
    """Delete partners that are no longer listed for their company in the latest bronze month.

    A company absent from that month keeps all its partners, as its shard may not have arrived yet.
    """
    latest_snapshot = bronze.filter(
        F.col("ano_mes") == max(_collect_months(bronze), default=None)
    )
    keys = (
        PARTNERS.clean(latest_snapshot)
        .selectExpr(*PARTNERS.key, "true AS listed")
        .union(table.read().selectExpr(*PARTNERS.key, "false"))
        .groupBy(*PARTNERS.key)
        .agg(F.bool_or("listed").alias("listed"))
    )
    snapshot_companies = keys.filter("listed").select("cnpj").distinct()
    table.delete_keys(
        semi_join(keys.filter("NOT listed").drop("listed"), snapshot_companies)
    )


def _collect_months(df: DataFrame) -> list[str]:
    """Collect the distinct months, for use as filter literals that enable partition pruning."""
    return [row.ano_mes for row in df.select("ano_mes").distinct().collect()]
