"""Queries that clean bronze data and merge it into silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from firmlake.entities import COMPANIES, ENTITIES, PARTNERS, Entity
from firmlake.operators.joins import union_by_name
from firmlake.plans import silver
from firmlake.queries.bronze import DEFAULT_MONTH
from firmlake.queries.shared_sql import (
    CLEAN_COMPANIES_SQL,
    CLEAN_PARTNERS_SQL,
    NEWEST_COMPANIES_SQL,
    NEWEST_PARTNERS_SQL,
    PARTNER_RECENCY_SQL,
)
from firmlake.sources.inputs import Inputs
from firmlake.storage.csv_file import export_sample
from firmlake.storage.lake import Lake
from firmlake.storage.table import Table


def working_copy(lake: Lake, tables: Inputs, entity: Entity) -> Table:
    """Copy the existing silver table into ``lake`` so that a job can safely modify it."""
    table = lake.silver(entity)
    table.append(tables[entity.silver_name])
    return table


def normalize_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze company records and cast them to their target types."""
    return silver.normalize(COMPANIES, Inputs(spark, data_dir)["bronze_empresas"])


NORMALIZE_COMPANIES_SQL = f"SELECT * EXCLUDE (lote, raw) FROM ({CLEAN_COMPANIES_SQL})"


def normalize_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bronze partner records and cast them to their target types."""
    return silver.normalize(PARTNERS, Inputs(spark, data_dir)["bronze_socios"])


NORMALIZE_PARTNERS_SQL = f"SELECT * EXCLUDE (lote, raw) FROM ({CLEAN_PARTNERS_SQL})"


def cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw values that cleaning converts to null, to avoid silent data loss."""
    tables = Inputs(spark, data_dir)
    rejected_df = union_by_name(
        silver.rejected_values(entity, tables[entity.bronze_name])
        for entity in ENTITIES
    )
    return Lake.fresh(spark).publish("quarantine/rejected_values", rejected_df)


CAST_REJECTS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, raw.{column} AS raw_value,
           raw.cnpj AS cnpj, ano_mes, lote
    FROM ({clean_sql}) WHERE {column} IS NULL AND trim(raw.{column}, ' ') <> ''
    """
    for table, clean_sql, column in [
        ("bronze_empresas", CLEAN_COMPANIES_SQL, "natureza_juridica"),
        ("bronze_empresas", CLEAN_COMPANIES_SQL, "qualificacao_responsavel"),
        ("bronze_empresas", CLEAN_COMPANIES_SQL, "capital_social"),
        ("bronze_socios", CLEAN_PARTNERS_SQL, "tipo_socio"),
    ]
)


def dedupe_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record and the source row count for each partner key."""
    return silver.get_latest_records(
        PARTNERS, Inputs(spark, data_dir)["bronze_socios"]
    ).drop("data_carga")


DEDUPE_PARTNERS_SQL = f"""
    SELECT * EXCLUDE (data_carga, lote, raw), count(*) OVER same_key AS n_rows
    FROM ({CLEAN_PARTNERS_SQL})
    WINDOW same_key AS (PARTITION BY cnpj, documento_socio, tipo_socio)
    QUALIFY row_number() OVER (same_key ORDER BY {PARTNER_RECENCY_SQL}) = 1
"""


def silver_companies_merge(
    spark: SparkSession, data_dir: str, run_month: str = DEFAULT_MONTH
) -> DataFrame:
    """Upsert the latest bronze record per company and return the silver table."""
    return _merge(Inputs(spark, data_dir), COMPANIES, run_month)


# In both merge queries, a null load timestamp is a placeholder for the run timestamp.
SILVER_COMPANIES_MERGE_SQL = f"""
    WITH winners AS (
        SELECT * REPLACE (NULL AS data_carga, '{DEFAULT_MONTH}' AS ano_mes)
        FROM ({NEWEST_COMPANIES_SQL})
    )
    SELECT * FROM silver_empresas ANTI JOIN winners USING (cnpj)
    UNION ALL SELECT * FROM winners
"""


def silver_partners_merge(
    spark: SparkSession, data_dir: str, run_month: str = DEFAULT_MONTH
) -> DataFrame:
    """Upsert the latest bronze record per partner key and return the silver table."""
    return _merge(Inputs(spark, data_dir), PARTNERS, run_month)


SILVER_PARTNERS_MERGE_SQL = f"""
    WITH winners AS (
        SELECT * REPLACE (NULL AS data_carga, '{DEFAULT_MONTH}' AS ano_mes)
        FROM ({NEWEST_PARTNERS_SQL})
    )
    SELECT * FROM silver_socios ANTI JOIN winners USING (cnpj, documento_socio, tipo_socio)
    UNION ALL
    SELECT winners.* FROM winners LEFT JOIN silver_socios USING (cnpj, documento_socio, tipo_socio)
"""


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the partner merge would insert, update or leave unchanged."""
    tables = Inputs(spark, data_dir)
    return silver.preview_merge(
        PARTNERS, tables["bronze_socios"], tables["silver_socios"]
    )


MERGE_PREVIEW_SQL = f"""
    WITH effects AS (
        SELECT CASE
            WHEN w.ano_mes IS NULL THEN 'untouched'
            WHEN w.cnpj IS NULL OR w.documento_socio IS NULL OR w.tipo_socio IS NULL
                THEN 'insert_null_key'
            WHEN t.ano_mes IS NULL THEN 'insert'
            WHEN w.nome_socio IS DISTINCT FROM t.nome_socio
              OR w.codigo_qualificacao_socio IS DISTINCT FROM t.codigo_qualificacao_socio
                THEN 'update'
            ELSE 'same' END AS effect
        FROM ({NEWEST_PARTNERS_SQL}) AS w
        FULL JOIN silver_socios AS t USING (cnpj, documento_socio, tipo_socio)
    )
    SELECT action, count(effect) AS n_rows
    FROM unnest({list(silver.MERGE_ACTIONS)}) AS actions(action)
    LEFT JOIN effects ON effect = action GROUP BY action
"""


def silver_partners_backfill(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Backfill silver partners from bronze for ``months`` (default: all), deduplicated by key."""
    tables = Inputs(spark, data_dir)
    table = working_copy(Lake.fresh(spark), tables, PARTNERS)
    silver.backfill(table, PARTNERS, tables["bronze_socios"], months)
    return table.read()


SILVER_PARTNERS_BACKFILL_SQL = f"""
    SELECT * EXCLUDE (layer) FROM (
        SELECT * EXCLUDE (lote, raw), 'bronze' AS layer FROM ({CLEAN_PARTNERS_SQL})
        UNION ALL SELECT *, 'silver' FROM silver_socios
    )
    QUALIFY row_number() OVER (
        PARTITION BY cnpj, documento_socio, tipo_socio ORDER BY layer, {PARTNER_RECENCY_SQL}
    ) = 1
"""


def silver_partners_sync_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete partners missing from the latest delivery and return the silver table.

    Only companies present in that delivery are affected.
    """
    tables = Inputs(spark, data_dir)
    table = working_copy(Lake.fresh(spark), tables, PARTNERS)
    silver.delete_departed_partners(table, tables["bronze_socios"])
    return table.read()


SILVER_PARTNERS_SYNC_DELETES_SQL = f"""
    WITH listed AS (
        SELECT * FROM ({CLEAN_PARTNERS_SQL})
        WHERE ano_mes = (SELECT max(ano_mes) FROM bronze_socios)
    )
    SELECT * FROM silver_socios AS s
    WHERE NOT EXISTS (FROM listed WHERE listed.cnpj = s.cnpj) OR EXISTS (
        FROM listed WHERE listed.cnpj = s.cnpj
          AND listed.documento_socio IS NOT DISTINCT FROM s.documento_socio
          AND listed.tipo_socio IS NOT DISTINCT FROM s.tipo_socio
    )
"""


def silver_sample_export(
    spark: SparkSession, data_dir: str, file_path: str | None = None
) -> DataFrame:
    """Export 500 silver partner rows to a single CSV file for inspection and return them."""
    file_path = file_path or Lake.fresh(spark).path("samples/silver_socios.csv")
    return export_sample(Inputs(spark, data_dir)["silver_socios"], file_path)


def _merge(tables: Inputs, entity: Entity, run_month: str) -> DataFrame:
    table = working_copy(Lake.fresh(tables.spark), tables, entity)
    silver.merge_month(table, entity, tables[entity.bronze_name], run_month)
    return table.read()
