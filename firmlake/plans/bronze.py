"""Bronze layer: raw rows stored as strings, with their load timestamp, month and shard."""

import re
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES, Entity
from firmlake.functions import clock, delimited
from firmlake.operators.joins import semi_join, anti_join
from firmlake.plans import acquisition
from firmlake.sources import archives
from firmlake.sources.delimited import read_text_lines, parse_delimited_lines
from firmlake.storage.lake import SHARD_PARTITION_COLUMNS
from firmlake.storage.scratch import Snapshot, materialize
from firmlake.storage.table import Table

_MONTH_PARTITION_PATTERN = re.compile(r"(?P<table>.*)/ano_mes=(?P<month>[^/]+)/?")


def ingest_files(
    table: Table,
    entity: Entity,
    paths: Iterable[str | PathLike],
    ano_mes: str,
    lote: str,
    separator: str = delimited.SEPARATOR,
    encoding: str = archives.UTF8,
    load_time: datetime | None = None,
) -> None:
    """Append the headerless files of one month and shard to ``table``."""
    lines = read_text_lines(table.spark, paths, encoding).select("line")
    parsed = parse_delimited_lines(lines, entity.file_schema, separator)
    partition_values = {"ano_mes": F.lit(ano_mes), "lote": F.lit(lote)}
    append_load(table, parsed.withColumns(partition_values), load_time)


def ingest_archives(
    table: Table,
    entity: Entity,
    paths: Iterable[str | PathLike],
    ano_mes: str,
    lote: str,
    load_time: datetime | None = None,
) -> None:
    """Append the zipped files of one month and shard, decoded as UTF-8 with a Latin-1 fallback.

    Raises ``ValueError`` before loading anything if there are no archives or any is corrupt.
    """
    archive_files = archives.read_archive_files(
        table.spark, [str(path) for path in paths]
    )
    snapshot = Snapshot.counted(archives.list_members(archive_files))
    with snapshot as inspected:
        if not snapshot.count:
            raise ValueError("There are no archives to read.")
        if corrupt_archive := inspected.filter("members IS NULL").first():
            raise ValueError(f"{corrupt_archive.url} is damaged.")
        # Repartition for parallelism: the DataFrame is tiny, but each row expands to a full archive.
        lines = archives.read_lines(
            inspected.repartition(snapshot.count), latin1_fallback=True
        )
        partition_values = {"ano_mes": F.lit(ano_mes), "lote": F.lit(lote)}
        append_load(
            table,
            parse_delimited_lines(lines, entity.file_schema).withColumns(
                partition_values
            ),
            load_time,
        )


def ingest_folder(
    table: Table, entity: Entity, folder: str, load_time: datetime | None = None
) -> None:
    """Append multiple months and shards in one scan, from files in ``folder/ano_mes=M/lote=S/``."""
    lines = read_text_lines(table.spark, [folder])
    missing_partition_errors = {
        name: F.raise_error(f"A file in {folder} lies in no {name}= folder.").cast(
            "string"
        )
        for name in SHARD_PARTITION_COLUMNS
        if name not in lines.columns
    }
    partitioned_lines = lines.withColumns(missing_partition_errors).select(
        *SHARD_PARTITION_COLUMNS, "line"
    )
    append_load(
        table, parse_delimited_lines(partitioned_lines, entity.file_schema), load_time
    )


def ingest_lines(
    table: Table, entity: Entity, lines: DataFrame, load_time: datetime | None = None
) -> None:
    """Parse the entity's raw lines and append them, preserving each line's month and shard."""
    append_load(table, parse_lines(entity, lines), load_time)


def parse_lines(entity: Entity, lines: DataFrame) -> DataFrame:
    """Parse lines from the entity's files into string columns. Supports streaming DataFrames."""
    entity_lines = lines.filter(F.col("file_name").endswith(entity.file_suffix))
    return parse_delimited_lines(
        entity_lines.select("ano_mes", "lote", "line"), entity.file_schema
    )


def append_load(table: Table, df: DataFrame, load_time: datetime | None = None) -> None:
    """Append ``df`` as one load, keeping earlier loads.

    The table path may point to a month partition, such as ``empresas/ano_mes=2025-09``. Rows are
    then written to that partition, and a row from any other month fails the load.
    """
    timestamped = df.withColumn("data_carga", clock.timestamp_literal(load_time))
    if partition_match := _MONTH_PARTITION_PATTERN.fullmatch(table.path):
        month = F.col("ano_mes")
        wrong_month_error = F.raise_error(
            F.concat(F.lit(f"{table.path} cannot take rows of "), month)
        )
        validated_month = F.when(month == partition_match["month"], month).otherwise(
            wrong_month_error
        )
        timestamped = timestamped.withColumn("ano_mes", validated_month)
        table = replace(table, path=partition_match["table"])
    table.append(timestamped)


def read_month(table: Table, ano_mes: str) -> DataFrame:
    """Read one month of the table, using partition pruning to skip other months."""
    return table.read().filter(F.col("ano_mes") == ano_mes)


def reload_shards(table: Table, loads: DataFrame) -> None:
    """Overwrite only the (month, shard) partitions in ``loads``, each with its latest load."""
    if table.partition_by != SHARD_PARTITION_COLUMNS:
        raise ValueError(
            f"Reloading single shards needs a table partitioned by {SHARD_PARTITION_COLUMNS}."
        )
    with Snapshot(
        loads.groupBy(*SHARD_PARTITION_COLUMNS).agg(
            F.max("data_carga").alias("data_carga")
        )
    ) as latest_loads:
        table.replace_partitions(semi_join(loads, latest_loads))


def split_first_loads_and_reruns(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows from each shard's first load and rows from its later loads."""
    first_loads = materialize(
        df.groupBy(*SHARD_PARTITION_COLUMNS).agg(
            F.min("data_carga").alias("data_carga")
        )
    )
    return semi_join(df, first_loads), anti_join(df, first_loads)


def read_rows_with_encoding_fallback(entity: Entity, downloads: DataFrame) -> DataFrame:
    """Read the entity's rows from each URL's latest download, with ``url`` and ``encoding``.

    Archive members that are not valid UTF-8 are decoded as Latin-1 to preserve accents.
    """
    latest_downloads = materialize(acquisition.get_latest_downloads(downloads))
    lines = archives.read_lines(
        acquisition.join_download_content(latest_downloads, downloads),
        entity.file_suffix,
        latin1_fallback=True,
    )
    return parse_delimited_lines(
        lines.select("url", "encoding", "line"), entity.file_schema
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Return truncated lines that permissive parsing pads with nulls, each with a ``reason``."""
    line = F.col("line")
    n_expected_fields = F.coalesce(
        *(
            F.when(F.col("file_name").endswith(entity.file_suffix), len(entity.fields))
            for entity in ENTITIES
        )
    )
    n_fields = delimited.field_count(line)
    has_unclosed_quote = delimited.has_unclosed_quote(line)
    reason = F.when(has_unclosed_quote, "unclosed_quote").otherwise("too_few_fields")
    return (
        lines.filter(n_expected_fields.isNotNull() & ~delimited.is_blank(line))
        .filter(has_unclosed_quote | (n_fields < n_expected_fields))
        .select(
            "file_name",
            "line_no",
            reason.alias("reason"),
            n_fields.alias("n_fields"),
            "line",
        )
    )
