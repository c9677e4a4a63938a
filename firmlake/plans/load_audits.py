"""Load audits: row counts, completeness checks and bronze-to-silver reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.entities import COMPANIES, ENTITIES, PARTNERS, Entity
from firmlake.functions import clock, names
from firmlake.operators.joins import lookup_join, union_by_name
from firmlake.session import overriding
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import materialize

SHORT_LOAD_THRESHOLD = 0.75

# With more than a few keys, object hash aggregation falls back to sorting for collect_set anyway,
# but then stores each key twice.
_SORT_AGGREGATE_CONF = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def count_rows_per_load(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return (table_name, ano_mes, lote, data_carga, n_rows) for each load in the bronze tables."""
    load_metadata = union_by_name(
        df.select(
            F.lit(entity.bronze_name).alias("table_name"),
            "ano_mes",
            "lote",
            "data_carga",
        )
        for entity, df in bronze.items()
    )
    return load_metadata.groupBy(load_metadata.columns).agg(
        F.count("*").alias("n_rows")
    )


def compute_shard_sizes(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Count rows and distinct raw CNPJs per month and shard of a bronze table."""
    return bronze.groupBy(
        F.lit(entity.bronze_name).alias("table_name"), "ano_mes", "lote"
    ).agg(F.count("*").alias("n_rows"), F.count_distinct("cnpj").alias("n_companies"))


def describe_loads(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each load's row count, local time, attempt number and late-arrival flag.

    A load is late if a newer month was loaded before it.
    """
    loads = materialize(count_rows_per_load(bronze))
    newer_months_window = (
        Window.partitionBy("table_name")
        .orderBy(F.desc("ano_mes"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    late_cutoffs = (
        loads.groupBy("table_name", "ano_mes")
        .agg(F.min("data_carga").alias("began"))
        .select(
            "table_name",
            "ano_mes",
            F.min("began").over(newer_months_window).alias("overtaken_at"),
        )
    )
    attempt_window = Window.partitionBy("table_name", "ano_mes", "lote").orderBy(
        "data_carga"
    )
    return lookup_join(loads, late_cutoffs, ["table_name", "ano_mes"]).select(
        *loads.columns,
        clock.format_local_timestamp(F.col("data_carga")).alias("local_time"),
        F.row_number().over(attempt_window).alias("attempt"),
        F.expr("(overtaken_at < data_carga) IS true").alias("is_late"),
    )


def find_short_loads(
    bronze: Mapping[Entity, DataFrame], threshold: float = SHORT_LOAD_THRESHOLD
) -> DataFrame:
    """Find loads with fewer rows than ``threshold`` times their shard's median across all months.

    These were probably truncated. ``was_rerun`` is true if the same shard and month were reloaded.
    """
    shard_window = Window.partitionBy("table_name", "lote")
    shard_month_window = Window.partitionBy("table_name", "lote", "ano_mes")
    load_stats = count_rows_per_load(bronze).select(
        "*",
        F.median("n_rows").over(shard_window).alias("usual_rows"),
        (F.col("data_carga") < F.max("data_carga").over(shard_month_window)).alias(
            "was_rerun"
        ),
    )
    return load_stats.filter(F.col("n_rows") < threshold * F.col("usual_rows"))


def check_shard_completeness(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return each table's latest load size and a completeness status per known month and shard."""

    def get_latest_row_count(entity: Entity) -> Column:
        entity_load_time = F.when(
            F.col("table_name") == entity.bronze_name, F.col("data_carga")
        )
        return F.coalesce(F.max_by("n_rows", entity_load_time), F.lit(0))

    loads = materialize(count_rows_per_load(bronze))
    all_months = loads.agg(F.collect_set("ano_mes")).scalar()
    expected_shards = (
        loads.select("lote").distinct().withColumn("ano_mes", F.explode(all_months))
    )
    has_companies = F.col("company_rows") > 0
    has_partners = F.col("partner_rows") > 0
    status = (
        F.when(has_companies & has_partners, "complete")
        .when(has_companies, "companies_only")
        .when(has_partners, "partners_only")
        .otherwise("missing")
    )
    return (
        loads.unionByName(expected_shards, allowMissingColumns=True)
        .groupBy("ano_mes", "lote")
        .agg(
            get_latest_row_count(COMPANIES).alias("company_rows"),
            get_latest_row_count(PARTNERS).alias("partner_rows"),
        )
        .withColumn("status", status)
    )


def profile_columns(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Count null, blank, garbled and distinct values per month and raw column."""
    unpivoted = bronze.unpivot("ano_mes", entity.fields.names, "column_name", "value")
    value = F.col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Pre-aggregate by value so that each distinct value is shuffled and evaluated only once.
    return (
        unpivoted.groupBy("ano_mes", "column_name", "value")
        .count()
        .groupBy(
            F.lit(entity.bronze_name).alias("table_name"), "ano_mes", "column_name"
        )
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(F.trim(value) == "").alias("n_blank"),
            count_rows_where(value.contains(names.REPLACEMENT_CHARACTER)).alias(
                "n_garbled"
            ),
            F.count(value).alias("n_distinct"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def reconcile(entity: Entity, bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Break down each shard's row count into null keys, existing keys, new keys and duplicates."""
    shard_cols = ["ano_mes", "lote"]
    row_counts = bronze.groupBy(
        F.lit(entity.bronze_name).alias("table_name"), *shard_cols
    ).agg(F.count("*").alias("n_rows"))
    key_counts = (
        _classify_distinct_keys(entity, bronze, silver)
        .groupBy(shard_cols)
        .agg(
            F.sum("n_unusable").alias("n_null_key"),
            F.count_if("known").alias("n_known"),
            F.count_if(F.expr("n_unusable = 0 AND NOT known")).alias("n_new"),
        )
    )
    counts = lookup_join(row_counts, key_counts, shard_cols, nulls_match=True)
    n_duplicates = F.expr("n_rows - n_null_key - n_known - n_new")
    with overriding(bronze.sparkSession, _SORT_AGGREGATE_CONF):
        return materialize(counts.withColumn("n_repeats", n_duplicates))


def _classify_distinct_keys(
    entity: Entity, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return (ano_mes, lote, known, n_unusable) for each distinct key in each shard.

    A single shuffle by key both deduplicates and matches against silver. Each task emits a key once
    with its set of shards, so even a hot key grows only with the number of shards. Keys containing
    a null are also grouped by shard, so their rows are counted per shard and never match silver.
    """
    shard = F.struct("ano_mes", "lote")
    bronze_keys = entity.clean(bronze).select(
        *entity.key,
        shard.alias("shard"),
        F.when(entity.has_null_key(), shard).alias("unusable_in"),
    )
    silver_keys = silver.select(*entity.key, F.lit(True).alias("stored"))
    return (
        bronze_keys.unionByName(silver_keys, allowMissingColumns=True)
        .groupBy(*entity.key, "unusable_in")
        .agg(
            F.collect_set("shard").alias("shards"),
            F.max("stored").isNotNull().alias("known"),
            F.count("unusable_in").alias("n_unusable"),
        )
        .select(F.inline("shards"), "known", "n_unusable")
    )


def build_inventory(lake: Lake) -> DataFrame:
    """Return row, distinct row and company counts and the last load time per table and month.

    Gold has a single summary row. Rows that differ only by shard count as duplicates.
    """

    def summarize_table(table_name: str, df: DataFrame) -> DataFrame:
        is_monthly = "ano_mes" in df.columns
        last_load = F.max("data_carga") if is_monthly else F.lit(None).cast("timestamp")
        table_stats = (
            df.groupBy(df.drop("lote").columns)
            .count()
            .groupBy(["ano_mes"] if is_monthly else [])
            .agg(
                F.zeroifnull(F.sum("count")).alias("n_rows"),
                F.count("*").alias("n_distinct_rows"),
                F.count_distinct("cnpj").alias("n_companies"),
                last_load.alias("last_load"),
            )
        )
        null_month_exprs = [] if is_monthly else ["string(NULL) AS ano_mes"]
        return table_stats.selectExpr(
            f"'{table_name}' AS table_name", *null_month_exprs, "*"
        )

    return union_by_name(
        summarize_table(name, table.read()) for name, table in lake.layers().items()
    )


def count_table_rows(lake: Lake) -> DataFrame:
    """Return (table_name, row_count) per table, excluding silver and gold rows with a null key part."""
    tables = {"gold": lake.gold.read().filter("cnpj IS NOT NULL")}
    for entity in ENTITIES:
        tables[entity.bronze_name] = lake.bronze(entity).read()
        tables[entity.silver_name] = (
            lake.silver(entity).read().filter(~entity.has_null_key())
        )
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
