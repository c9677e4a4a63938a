"""Streaming jobs for the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.entities import PARTNERS, Entity
from firmlake.functions.documents import is_foreign
from firmlake.operators.joins import anti_join_large_keys, semi_join
from firmlake.plans import bronze, gold, silver
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import Snapshot
from firmlake.streaming.sinks import RunningStream, StreamJob


def ingest_bronze(
    lake: Lake, entity: Entity, lines_df: DataFrame, interval: str | None = None
) -> RunningStream:
    """Parse incoming lines and append them to the entity's bronze table, one load per batch."""
    bronze_df = bronze.parse_lines(entity, lines_df).withColumn(
        "data_carga", F.current_timestamp()
    )
    return StreamJob(lake, entity.bronze_name, lake.bronze(entity), interval).append(
        bronze_df
    )


def upsert_silver(
    lake: Lake, entity: Entity, bronze_df: DataFrame, interval: str | None = None
) -> RunningStream:
    """Upsert the latest row per key into silver. Late data never overwrites a newer month."""
    table = lake.silver(entity)
    job = StreamJob(lake, entity.silver_name, table, interval)
    return job.for_each_batch(
        bronze_df, lambda batch_df: silver.upsert_if_newer(table, entity, batch_df)
    )


def maintain_gold(
    lake: Lake,
    companies_df: DataFrame,
    partners_df: DataFrame,
    bronze_partners_df: DataFrame,
    interval: str | None = None,
) -> RunningStream:
    """Incrementally update gold from the static companies and partners plus streamed partners.

    Updating a distinct count requires the keys already counted, so streamed keys missing from
    ``partners_df`` are stored in a control table. Each batch recomputes only the affected companies.
    """
    static_keys_df = partners_df.select(*PARTNERS.key)
    streamed_keys_table = lake.table(
        "control/streamed_partner_keys", static_keys_df.schema
    )

    def read_partner_keys() -> DataFrame:
        return (
            static_keys_df.unionByName(streamed_keys_table.read())
            if streamed_keys_table.exists()
            else static_keys_df
        )

    def upsert_batch(batch_df: DataFrame) -> None:
        with _snapshot_new_keys(batch_df, static_keys_df) as new_keys_df:
            streamed_keys_table.append_new(new_keys_df, PARTNERS.key)
            cnpjs_df = new_keys_df.select("cnpj").distinct()
            updates_df = gold.build_company_flat(
                semi_join(companies_df, cnpjs_df),
                semi_join(read_partner_keys(), cnpjs_df),
            )
            lake.gold.replace_keys(updates_df, ["cnpj"])

    if not lake.gold.is_whole():
        lake.gold.overwrite(
            gold.build_company_flat(
                companies_df.filter("cnpj IS NOT NULL"), read_partner_keys()
            )
        )
    keys_df = PARTNERS.clean(bronze_partners_df).select(*PARTNERS.key)
    return StreamJob(lake, "gold", lake.gold, interval).for_each_batch(
        keys_df, upsert_batch
    )


def append_new_partners(
    lake: Lake,
    partners_df: DataFrame,
    bronze_partners_df: DataFrame,
    interval: str | None = None,
) -> RunningStream:
    """Append each streamed partnership missing from ``partners_df`` to ``gold/new_partners`` once.

    Rows are deduplicated against the target table. Unlike a streaming ``dropDuplicates``, this
    avoids unbounded state and partially deduplicates hot keys before the shuffle.
    """
    keys_df = PARTNERS.clean(bronze_partners_df).select(*PARTNERS.key)
    is_foreign_column = is_foreign(F.col("documento_socio"), F.col("tipo_socio")).alias(
        "is_foreign"
    )
    table = lake.table(
        "gold/new_partners", keys_df.select("*", is_foreign_column).schema
    )

    def append_batch(batch_df: DataFrame) -> None:
        with _snapshot_new_keys(
            batch_df.dropna(), partners_df.select(*PARTNERS.key)
        ) as new_keys_df:
            table.append_new(new_keys_df.select("*", is_foreign_column), PARTNERS.key)

    return StreamJob(lake, "new_partners", table, interval).for_each_batch(
        keys_df, append_batch
    )


def _snapshot_new_keys(batch_df: DataFrame, existing_keys_df: DataFrame) -> Snapshot:
    """Materialize the distinct batch keys that are missing from ``existing_keys_df``.

    The batch is materialized first so that the optimizer knows when it is small.
    """
    with Snapshot(batch_df.distinct()) as batch_keys_df:
        return Snapshot(anti_join_large_keys(existing_keys_df, batch_keys_df))
