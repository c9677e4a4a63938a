"""Streaming queries that process all available input and return their output tables.

Calling a function again with the same ``lake`` resumes its stream and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from firmlake.entities import COMPANIES, ENTITIES, PARTNERS
from firmlake.operators.joins import union_by_name
from firmlake.plans import load_audits
from firmlake.queries.shared_sql import (
    CLEAN_PARTNERS_SQL,
    FOREIGN_RULE_SQL,
    NEWEST_COMPANIES_SQL,
    NEWEST_PARTNERS_SQL,
    build_gold_sql,
)
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import Lake
from firmlake.streaming import layers, monitors


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest CSV lines into both bronze tables and return row and company counts per shard."""
    lake, lines = lake or Lake.fresh(spark), Inputs(spark, data_dir).stream("csv_lines")
    streams = {entity: layers.ingest_bronze(lake, entity, lines) for entity in ENTITIES}
    return union_by_name(
        load_audits.compute_shard_sizes(entity, stream.result())
        for entity, stream in streams.items()
    )


def stream_silver_companies(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert incoming bronze rows into the silver companies table."""
    bronze_stream = Inputs(spark, data_dir).stream("bronze_empresas")
    return layers.upsert_silver(
        lake or Lake.fresh(spark), COMPANIES, bronze_stream
    ).result()


STREAM_SILVER_COMPANIES_SQL = (
    f"SELECT * FROM ({NEWEST_COMPANIES_SQL}) WHERE cnpj IS NOT NULL"
)


def stream_silver_partners(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert incoming bronze rows into the silver partners table."""
    bronze_stream = Inputs(spark, data_dir).stream("bronze_socios")
    return layers.upsert_silver(
        lake or Lake.fresh(spark), PARTNERS, bronze_stream
    ).result()


STREAM_SILVER_PARTNERS_SQL = NEWEST_PARTNERS_SQL


def stream_gold_upkeep(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Update the gold table from incoming partner rows."""
    tables = Inputs(spark, data_dir)
    bronze_stream = tables.stream("bronze_socios")
    return layers.maintain_gold(
        lake or Lake.fresh(spark), *tables.silver(), bronze_stream
    ).result()


STREAM_GOLD_UPKEEP_SQL = build_gold_sql(
    companies="FROM silver_empresas WHERE cnpj IS NOT NULL",
    partners=f"FROM silver_socios UNION ALL BY NAME {CLEAN_PARTNERS_SQL}",
)


def stream_new_partners(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Emit one row for each incoming partner key that is not already in silver."""
    tables = Inputs(spark, data_dir)
    silver_df = tables["silver_socios"]
    bronze_stream = tables.stream("bronze_socios")
    return layers.append_new_partners(
        lake or Lake.fresh(spark), silver_df, bronze_stream
    ).result()


STREAM_NEW_PARTNERS_SQL = f"""
    SELECT DISTINCT cnpj, documento_socio, tipo_socio, {FOREIGN_RULE_SQL} IS NOT NULL AS is_foreign
    FROM ({CLEAN_PARTNERS_SQL}) ANTI JOIN silver_socios USING (cnpj, documento_socio, tipo_socio)
    WHERE cnpj IS NOT NULL AND documento_socio IS NOT NULL AND tipo_socio IS NOT NULL
"""


def stream_archive_discovery(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Track when each archive was first and last seen in incoming directory listings."""
    pages = Inputs(spark, data_dir).stream("index_pages")
    return monitors.discover_archives(lake or Lake.fresh(spark), pages).result()


def stream_download_monitor(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Aggregate hourly download volume and failures as downloads are logged."""
    downloads = Inputs(spark, data_dir).stream("zip_downloads")
    return monitors.monitor_downloads(lake or Lake.fresh(spark), downloads).result()


STREAM_DOWNLOAD_MONITOR_SQL = """
    SELECT time_bucket(INTERVAL 1 HOUR, downloaded_at) AS hour_start, count(*) AS n_downloads,
           count(*) - count(content) AS n_lost,
           coalesce(sum(octet_length(content)), 0)::BIGINT AS total_bytes
    FROM zip_downloads GROUP BY ALL
"""


def stream_request_fulfilment(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Join incoming load requests to the downloads that fulfil them within one hour."""
    tables = Inputs(spark, data_dir)
    requests = tables.stream("load_requests")
    downloads = tables.stream("zip_downloads")
    return monitors.match_requests(
        lake or Lake.fresh(spark), requests, downloads
    ).result()


STREAM_REQUEST_FULFILMENT_SQL = " UNION ALL ".join(f"""
    SELECT request_id, '{entity.kind}' AS kind, download_id,
           (epoch_us(downloaded_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
    FROM load_requests JOIN zip_downloads ON url = base_url || ano_mes || '/' || {entity.kind}_zip
    WHERE content IS NOT NULL
      AND downloaded_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
    """ for entity in ENTITIES)
