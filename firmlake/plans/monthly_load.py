"""The monthly job: requests, archives, bronze, silver, gold and the database export.

The job is idempotent and can resume from any point. Each archive URL is ingested into bronze
exactly once, regardless of duplicate requests, restarts or request order. Only a load marked as a
reissue ingests the same URL again.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES, Entity
from firmlake.functions import clock
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import semi_join
from firmlake.plans import acquisition, bronze, gold, journal, listings, silver
from firmlake.plans.journal import Load
from firmlake.session import run_concurrently
from firmlake.sources import archives
from firmlake.sources.delimited import parse_delimited_lines
from firmlake.storage import scratch
from firmlake.storage.database import DatabaseTable
from firmlake.storage.lake import Lake

log = logging.getLogger(__name__)

STEPS = (
    *(entity.bronze_name for entity in ENTITIES),
    *(entity.silver_name for entity in ENTITIES),
)


class RequestRefused(ValueError):
    """Raised when the requested month or archive is not available."""


@scratch.cleaned_up()
def load_month(
    lake: Lake,
    site: str,
    ano_mes: str,
    company_shard: int | str,
    partner_shard: int | str,
    pages: DataFrame,
    downloads: DataFrame,
    database: DatabaseTable | None = None,
    reissue: bool = False,
) -> None:
    """Load one company shard and one partner shard of a month from ``site``.

    With ``reissue``, newer downloads of previously loaded archives supersede their old rows.
    Raises :class:`RequestRefused` before loading anything if the month or an archive is
    unavailable. The error message lists what is available.
    """
    request = build_month_request(
        lake.spark, site, ano_mes, company_shard, partner_shard
    )
    planned_requests = acquisition.plan_and_report_requests(
        lake, request, pages, downloads
    )
    if rejected := acquisition.get_rejected_requests(planned_requests).first():
        hint = (
            ""
            if rejected.available is None
            else f"; available: {rejected.available or 'nothing'}"
        )
        raise RequestRefused(f"{rejected.refusal} for {ano_mes} at {site}{hint}")
    journal.register_load(lake, _get_accepted_shards(planned_requests), reissue)
    resume(lake, downloads, database)


def build_month_request(
    spark: SparkSession,
    site: str,
    ano_mes: str,
    company_shard: int | str,
    partner_shard: int | str,
) -> DataFrame:
    """Build a DataFrame containing a single load request."""
    return spark.range(1, numPartitions=1).select(
        F.col("id").alias("request_id"),
        F.lit(f"{site.rstrip('/')}/").alias("base_url"),
        F.lit(ano_mes).alias("ano_mes"),
        F.lit(f"Empresas{company_shard}.zip").alias("empresas_zip"),
        F.lit(f"Socios{partner_shard}.zip").alias("socios_zip"),
        clock.timestamp_literal().alias("requested_at"),
    )


@scratch.cleaned_up()
def load_requests(
    lake: Lake,
    requests: DataFrame,
    pages: DataFrame,
    downloads: DataFrame,
    database: DatabaseTable | None = None,
    stop_after: str | None = None,
) -> None:
    """Load all accepted requests in one pass; rejected requests are reported and skipped.

    ``stop_after`` names one of ``STEPS`` after which to pause until the next run.
    """
    if stop_after not in (None, *STEPS):
        raise ValueError(f"stop_after must be one of {STEPS}, not {stop_after!r}.")
    planned_requests = acquisition.plan_and_report_requests(
        lake, requests, pages, downloads
    )
    journal.register_load(lake, _get_accepted_shards(planned_requests))
    resume(lake, downloads, database, stop_after)


def resume(
    lake: Lake,
    downloads: DataFrame,
    database: DatabaseTable | None = None,
    stop_after: str | None = None,
) -> None:
    """Run the pending steps in the lake's journal, then rebuild and export gold."""
    run_pending_steps(lake, downloads, stop_after)
    if not stop_after:
        publish_gold(lake, database)


def run_pending_steps(
    lake: Lake, downloads: DataFrame, stop_after: str | None = None
) -> None:
    """Run the pending bronze and silver steps for every load in the lake's journal."""
    selected_steps = STEPS[: STEPS.index(stop_after) + 1] if stop_after else STEPS
    for load in journal.list_loads(lake):
        if pending_steps := set(selected_steps) - load.markers():
            run_concurrently(
                lake.spark,
                partial(_run_entity_steps, load, pending_steps, downloads),
                ENTITIES,
            )
    for table_name in selected_steps:
        lake.layers()[table_name].create_if_absent()


def publish_gold(lake: Lake, database: DatabaseTable | None = None) -> None:
    """Rebuild gold from silver and overwrite the ``database`` table with it."""
    gold.rebuild(lake)
    if database is None:
        log.warning("No database is named, so %s was not exported", lake.gold.path)
    else:
        database.replace_rows(lake.gold.read())


def build_from_bronze(lake: Lake, bronze_dfs: Mapping[Entity, DataFrame]) -> None:
    """Create silver and gold from bronze alone, as on a first run or after a reset.

    Existing silver tables are upserted instead, so the operation is idempotent.
    """

    def build_silver(entity: Entity) -> None:
        latest_records = silver.get_latest_records(entity, bronze_dfs[entity])
        lake.silver(entity).replace_keys(latest_records, entity.key)

    run_concurrently(lake.spark, build_silver, ENTITIES)
    gold.rebuild(lake)


def _get_accepted_shards(planned_requests: DataFrame) -> DataFrame:
    """Return the archives of accepted requests, with ``lote`` parsed from each file name."""
    return acquisition.filter_accepted_requests(planned_requests).withColumn(
        "lote", listings.parse_shard_label()
    )


def _run_entity_steps(
    load: Load, due: set[str], downloads: DataFrame, entity: Entity
) -> None:
    """Run a load's pending bronze and silver steps for one entity."""
    if entity.bronze_name in due:
        _append_bronze(load, entity, downloads)
        load.mark(entity.bronze_name)
    if entity.silver_name in due:
        _merge_silver(load, entity)
        load.mark(entity.silver_name)


def _append_bronze(load: Load, entity: Entity, downloads: DataFrame) -> None:
    table = load.lake.bronze(entity)
    start_marker = f"{entity.bronze_name}_began"
    if start_marker in load.markers() and table.exists():
        # A previous run was interrupted during this step and may have committed some or all rows.
        load_key = table.spark.range(1).select(
            clock.timestamp_literal(load.time).alias("data_carga")
        )
        table.delete_keys(load_key)
    load.mark(start_marker)
    entity_archives = load.archives().filter(F.col("kind") == entity.kind)
    contents = acquisition.join_download_content(entity_archives, downloads)
    lines = archives.read_lines(
        contents.select("ano_mes", "lote", "members", "content")
    )
    bronze.append_load(
        table, parse_delimited_lines(lines, entity.file_schema), load.time
    )


def _merge_silver(load: Load, entity: Entity) -> None:
    """Upsert the latest record for each key in this load into silver.

    Rows from other loads are ranked too, so a late-arriving month cannot overwrite newer data.
    Within a month, ties are broken by value rather than load time, unless a load is a reissue.
    Other loads are filtered to this load's keys before grouping.
    """
    first_month = load.archives().orderBy("ano_mes").first().ano_mes
    recent_rows = entity.clean(
        load.lake.bronze(entity).read().filter(F.col("ano_mes") >= first_month)
    )
    load_time = F.col("data_carga")
    current_load_rows = recent_rows.filter(load_time == load.time)
    reissued_at = F.when(
        load_time.isin(journal.get_reissue_times(load.lake)), load_time
    )
    with scratch.Snapshot(current_load_rows.select(*entity.key).distinct()) as keys:
        other_load_rows = semi_join(
            recent_rows.filter(load_time != load.time), keys, nulls_match=True
        )
        latest_records = greatest_per_key(
            current_load_rows.unionByName(other_load_rows).withColumn(
                "reissued_at", reissued_at
            ),
            entity.key,
            ["ano_mes", "reissued_at", *entity.tie_breakers, "data_carga"],
        )
        load.lake.silver(entity).replace_keys(latest_records, entity.key)
