"""Migration of a legacy lake stored in any table format that the Spark session can read.

A legacy lake has ``bronze/KIND`` and ``silver/KIND`` directories. Its tables have no shard column,
and their load time column is named ``dataCarga``. The legacy lake is never modified.
"""

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES
from firmlake.plans import gold
from firmlake.session import STRING_PARTITION_VALUES_CONF, overriding, run_concurrently
from firmlake.storage import files
from firmlake.storage.lake import Lake
from firmlake.storage.table import Table

LEGACY_LOAD_TIME_COLUMN = "dataCarga"
IMPORTED_SHARD = "imported"


class ImportRefused(ValueError):
    """Raised when the legacy lake is incomplete or the target lake is not empty."""


def import_lake(
    lake: Lake,
    legacy_root: str,
    legacy_format: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Copy bronze and silver as is into the empty ``lake``, verify row counts, and build gold.

    ``options`` are passed to the reader. Nothing is written unless all four legacy tables exist
    with all required columns. An interrupted import restarts from the beginning. Rerunning a
    completed import is a no-op, so it cannot overwrite later loads.
    """
    spark, legacy_root = lake.spark, legacy_root.rstrip("/")
    marker_dir = lake.path(
        f"control/imports/{hashlib.sha256(legacy_root.encode()).hexdigest()}"
    )
    markers = set(files.list_dir(spark, marker_dir))
    if "finished" in markers:
        return
    if not markers and any(table.exists() for table in lake.layers().values()):
        raise ImportRefused(f"{lake.root} is not empty.")
    legacy_dfs = {
        table: _read_legacy_table(
            table, f"{legacy_root}/{layer}/{entity.kind}", legacy_format, options or {}
        )
        for entity in ENTITIES
        for layer, table in [
            ("bronze", lake.bronze(entity)),
            ("silver", lake.silver(entity)),
        ]
    }
    files.touch(spark, f"{marker_dir}/begun")
    run_concurrently(
        spark,
        lambda table: _copy_and_verify_counts(legacy_dfs[table], table),
        list(legacy_dfs),
    )
    gold.rebuild(lake)
    files.touch(spark, f"{marker_dir}/finished")


def _read_legacy_table(
    table: Table, path: str, legacy_format: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a legacy table and conform it to the target table's schema."""
    spark = table.spark
    file_names = list(files.list_dir(spark, path))
    if not file_names:
        raise ImportRefused(f"There is no table at {path}.")
    if all(map(files.is_hidden, file_names)) and "_SUCCESS" in file_names:
        # An empty partitioned table has no data files to infer the schema from.
        return table.no_rows()
    with overriding(spark, STRING_PARTITION_VALUES_CONF):
        df = spark.read.load(path, legacy_format, **options)
    df = df.withColumnRenamed(LEGACY_LOAD_TIME_COLUMN, "data_carga")
    if "lote" not in df.columns:
        df = df.withColumn("lote", F.lit(IMPORTED_SHARD))
    if missing_cols := [name for name in table.schema.names if name not in df.columns]:
        raise ImportRefused(f"{path} lacks the columns {missing_cols}.")
    conformed = df.select(
        [F.col(field.name).cast(field.dataType) for field in table.schema]
    )
    return conformed.fillna("", ["ano_mes"])


def _copy_and_verify_counts(source: DataFrame, table: Table) -> None:
    table.overwrite(source)
    source_counts, target_counts = (
        dict(df.groupBy("ano_mes").count().collect()) for df in (source, table.read())
    )
    if source_counts != target_counts:
        raise RuntimeError(
            f"{table.path} holds {target_counts} rows by month, but the old table {source_counts}."
        )
