"""End-to-end pipeline runs across the bronze, silver and gold layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firmlake import schemas
from firmlake.entities import COMPANIES, ENTITIES
from firmlake.plans import corrections, gold, journal, load_audits, monthly_load
from firmlake.queries.gold import export_target
from firmlake.queries.shared_sql import (
    NEWEST_COMPANIES_SQL,
    NEWEST_PARTNERS_SQL,
    build_gold_sql,
)
from firmlake.queries.silver import working_copy
from firmlake.session import run_concurrently
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import materialize


def monthly_load_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all accepted requests on top of existing silver data, then export and return gold."""
    tables = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    run_concurrently(spark, partial(working_copy, lake, tables), ENTITIES)
    database = export_target(spark, f"monthly load of {data_dir}")
    monthly_load.load_requests(lake, *tables.deliveries(), database)
    return lake.gold.read().filter("cnpj IS NOT NULL")


def monthly_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load between the two silver tables, resume it, and return table row counts."""
    tables = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    monthly_load.load_requests(
        lake, *tables.deliveries(), stop_after=COMPANIES.silver_name
    )
    monthly_load.resume(Lake(spark, lake.root), tables["zip_downloads"])
    return load_audits.count_table_rows(lake)


def lake_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of a new lake from bronze alone and return gold."""
    lake = Lake.fresh(spark)
    monthly_load.build_from_bronze(lake, Inputs(spark, data_dir).bronze())
    return lake.gold.read()


LAKE_FIRST_LOAD_SQL = build_gold_sql(NEWEST_COMPANIES_SQL, NEWEST_PARTNERS_SQL)


def reissued_archive_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the original archives, then their reissues, and return the new or changed gold rows."""
    tables = Inputs(spark, data_dir)
    lake = Lake.fresh(spark)
    run_concurrently(spark, partial(working_copy, lake, tables), ENTITIES)
    downloads = corrections.union_download_logs(
        tables["zip_downloads"], tables["zip_reissues"]
    )
    originals, reissues = corrections.split_originals_and_reissues(downloads)
    journal.register_load(lake, originals)
    monthly_load.run_pending_steps(lake, downloads)
    gold.rebuild(lake)
    gold_before = materialize(lake.gold.read())
    corrections.load_reissues(lake, reissues, downloads)
    return gold.diff_gold_tables(gold_before, lake.gold.read()).filter(
        "change != 'same'"
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest load of each bronze table and report the effect on each gold row."""
    bronze_dfs = Inputs(spark, data_dir).bronze()
    lake = Lake.fresh(spark)
    run_concurrently(
        spark, lambda entity: lake.bronze(entity).append(bronze_dfs[entity]), ENTITIES
    )
    monthly_load.build_from_bronze(
        lake, {entity: lake.bronze(entity).read() for entity in ENTITIES}
    )
    gold_before = materialize(lake.gold.read())
    latest_loads = (corrections.get_latest_load(lake, entity) for entity in ENTITIES)
    corrections.withdraw(lake, [load for load in latest_loads if load])
    cnpj, *measures = schemas.GOLD.names
    return gold.diff_gold_tables(gold_before, lake.gold.read()).select(
        cnpj, "change", *measures
    )


_WITHOUT_NEWEST_LOADS_SQL = ", ".join(f"""{entity.bronze_name} AS (
        FROM main.{entity.bronze_name}
        QUALIFY rank() OVER (ORDER BY ano_mes DESC, data_carga DESC, lote DESC) > 1
    )""" for entity in ENTITIES)

LOAD_ROLLBACK_SQL = f"""
    SELECT earlier.cnpj,
           CASE WHEN later.cnpj IS NULL THEN 'delete'
                WHEN earlier IS DISTINCT FROM later THEN 'update' ELSE 'same' END AS change,
           later.* EXCLUDE (cnpj)
    FROM ({LAKE_FIRST_LOAD_SQL}) AS earlier
    LEFT JOIN (WITH {_WITHOUT_NEWEST_LOADS_SQL} {LAKE_FIRST_LOAD_SQL}) AS later
        ON earlier.cnpj = later.cnpj
    WHERE earlier.cnpj IS NOT NULL
"""
