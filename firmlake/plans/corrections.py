"""Corrections to loaded data: ingest reissued archives and roll back bad loads.

Both operations update only the silver keys and gold rows affected by those loads.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES, Entity
from firmlake.functions import clock
from firmlake.operators.joins import union_by_name
from firmlake.plans import gold, journal, listings, monthly_load, silver
from firmlake.session import run_concurrently
from firmlake.sources import archives
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import Snapshot, materialize

_LOAD_COLUMNS = ("ano_mes", "lote", "data_carga")


@dataclass(frozen=True)
class BronzeLoad:
    """Identifies the rows one load wrote to one month and shard of a bronze table."""

    entity: Entity
    ano_mes: str
    lote: str
    time: datetime


def get_latest_load(lake: Lake, entity: Entity) -> BronzeLoad | None:
    """Return the latest load by month, then load time, then shard; None if the table is empty."""
    max_load_key = F.max(
        F.struct("ano_mes", F.unix_micros("data_carga").alias("micros"), "lote")
    )
    if latest := lake.bronze(entity).read().select(max_load_key).first()[0]:
        load_time = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=latest.micros
        )
        return BronzeLoad(entity, latest.ano_mes, latest.lote, load_time)
    return None


def withdraw(lake: Lake, loads: Sequence[BronzeLoad]) -> None:
    """Delete ``loads`` from bronze and roll back their changes to silver and gold.

    Each affected key reverts to its latest remaining bronze row from any month, or is deleted if
    none remains. Bronze is modified last because it identifies the affected keys. This makes the
    rollback idempotent, and an interrupted run can be completed by rerunning it.
    """

    def read_withdrawn_rows(entity: Entity) -> DataFrame:
        return lake.bronze(entity).read().filter(_belongs_to_loads(loads, entity))

    def restore_silver(entity: Entity) -> None:
        remaining = lake.bronze(entity).read().filter(~_belongs_to_loads(loads, entity))
        affected_keys = (
            entity.clean(read_withdrawn_rows(entity)).select(*entity.key).distinct()
        )
        with Snapshot(affected_keys) as keys:
            lake.silver(entity).restate(
                keys, silver.get_latest_records(entity, remaining, keys)
            )

    def delete_from_bronze(entity: Entity) -> None:
        lake.bronze(entity).delete_keys(
            read_withdrawn_rows(entity).select(*_LOAD_COLUMNS).distinct()
        )

    if entities := [
        entity for entity in ENTITIES if any(load.entity is entity for load in loads)
    ]:
        run_concurrently(lake.spark, restore_silver, entities)
        gold.recompute(
            lake,
            _get_company_keys(
                {entity: read_withdrawn_rows(entity) for entity in entities}
            ),
        )
        run_concurrently(lake.spark, delete_from_bronze, entities)


def union_download_logs(downloads: DataFrame, later_downloads: DataFrame) -> DataFrame:
    """Union two download logs, encoding the source log in the lowest bit of each new ID."""
    return union_by_name(
        download_log.withColumn(
            "download_id", F.shiftleft("download_id", 1) + source_index
        )
        for source_index, download_log in enumerate([downloads, later_downloads])
    )


def split_originals_and_reissues(
    download_log: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return each archive's first valid version, and its latest if the content differs.

    Expects the output of :func:`union_download_logs`. Versions are ordered by download time, then
    source log, then ID. Archives are inspected and hashed map-side, so no content is shuffled.
    """
    hashed = listings.parse_archive_urls(download_log).withColumn(
        "digest", F.sha2("content", 256)
    )
    version = F.expr(
        "struct(downloaded_at, download_id & 1, download_id, digest, members)"
    )
    archive_key = ["url", "kind", "ano_mes", "lote"]
    first_and_last = materialize(
        archives.list_members(hashed)
        .filter(F.array_size("members") > 0)
        .groupBy(*archive_key)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
    )
    changed = first_and_last.filter("first.digest != last.digest")
    return (
        first_and_last.select(*archive_key, "first.download_id", "first.members"),
        changed.select(*archive_key, "last.download_id", "last.members"),
    )


def load_reissues(lake: Lake, reissues: DataFrame, downloads: DataFrame) -> None:
    """Load reissued archives over their earlier versions and recompute the affected gold rows.

    Records missing from a reissue are not deleted.
    """
    journal.register_load(lake, reissues, reissue=True)
    monthly_load.run_pending_steps(lake, downloads)
    # Include all reissues, since a previous run may have stopped between silver and gold.
    is_reissued = F.col("data_carga").isin(journal.get_reissue_times(lake))
    reissued = {
        entity: lake.bronze(entity).read().filter(is_reissued) for entity in ENTITIES
    }
    gold.recompute(lake, _get_company_keys(reissued))


def _belongs_to_loads(loads: Sequence[BronzeLoad], entity: Entity) -> Column:
    predicate = F.lit(False)
    for load in loads:
        if load.entity is entity:
            matches_shard = (F.col("ano_mes") == load.ano_mes) & (
                F.col("lote") == load.lote
            )
            predicate |= matches_shard & (
                F.col("data_carga") == clock.timestamp_literal(load.time)
            )
    return predicate


def _get_company_keys(bronze_by_entity: Mapping[Entity, DataFrame]) -> DataFrame:
    return union_by_name(
        entity.clean(df).select("cnpj") for entity, df in bronze_by_entity.items()
    )
