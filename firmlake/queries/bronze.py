"""Jobs that ingest, reload and read bronze tables."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.entities import COMPANIES, PARTNERS, Entity
from firmlake.plans import bronze
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import SHARD_PARTITION_COLUMNS, Lake

DEFAULT_MONTH = "2025-09"


def bronze_companies_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extracted company files into a new bronze table."""
    return _ingest(Inputs(spark, data_dir), COMPANIES)


def bronze_partners_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the extracted partner files into a new bronze table."""
    return _ingest(Inputs(spark, data_dir), PARTNERS)


def bronze_latin1_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest company downloads into a new bronze table, detecting each file's encoding."""
    df = bronze.read_rows_with_encoding_fallback(
        COMPANIES, Inputs(spark, data_dir)["zip_downloads"]
    )
    return Lake.fresh(spark).publish("bronze/empresas_by_archive", df)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write truncated CSV lines to a quarantine table."""
    malformed = bronze.malformed_lines(Inputs(spark, data_dir)["csv_lines"])
    return Lake.fresh(spark).publish("quarantine/malformed_lines", malformed)


def bronze_month_read(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """One month of companies, read back from a bronze table partitioned by month."""
    table = Lake.fresh(spark).bronze(COMPANIES)
    table.append(Inputs(spark, data_dir)["bronze_empresas"])
    return bronze.read_month(table, month)


BRONZE_MONTH_READ_SQL = (
    f"SELECT * FROM bronze_empresas WHERE ano_mes = '{DEFAULT_MONTH}'"
)


def bronze_shard_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each partner shard's first load to bronze, then overwrite shards that were rerun."""
    table = Lake.fresh(spark, bronze_partitions=SHARD_PARTITION_COLUMNS).bronze(
        PARTNERS
    )
    first_loads, reruns = bronze.split_first_loads_and_reruns(
        Inputs(spark, data_dir)["bronze_socios"]
    )
    table.append(first_loads)
    bronze.reload_shards(table, reruns)
    return table.read()


BRONZE_SHARD_RELOAD_SQL = """
    SELECT * FROM bronze_socios
    QUALIFY data_carga = max(data_carga) OVER (PARTITION BY ano_mes, lote)
"""


def _ingest(tables: Inputs, entity: Entity) -> DataFrame:
    table = Lake.fresh(tables.spark).bronze(entity)
    bronze.ingest_lines(table, entity, tables["csv_lines"])
    return table.read()
