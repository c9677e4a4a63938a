"""Streaming jobs that monitor the source sites, downloads and load requests."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.plans import acquisition, listings
from firmlake.storage.lake import MONTH_PARTITION_COLUMNS, Lake
from firmlake.streaming.sinks import RunningStream, StreamJob

MATCH_WINDOW = timedelta(hours=1)
SALT_BUCKETS = 3


def discover_archives(
    lake: Lake, pages_df: DataFrame, interval: str | None = None
) -> RunningStream:
    """Maintain a table of every archive ever listed, with its first-seen and last-seen times."""
    archives_df = listings.get_archive_first_last_seen(pages_df)
    table = lake.table(
        "monitoring/discovered_archives", archives_df.schema, MONTH_PARTITION_COLUMNS
    )
    return StreamJob(lake, "discovered_archives", table, interval).for_each_batch(
        archives_df,
        lambda updates_df: table.replace_keys(
            updates_df, ["base_url", "ano_mes", "file_name"]
        ),
        output_mode="update",
    )


def monitor_downloads(
    lake: Lake, downloads_df: DataFrame, interval: str | None = None
) -> RunningStream:
    """Maintain download, failure and byte counts per UTC hour. The table grows by one row an hour."""
    hourly_df = (
        downloads_df.groupBy(F.window("downloaded_at", "1 hour"))
        .agg(
            F.count("*").alias("n_downloads"),
            F.count_if(F.col("content").isNull()).alias("n_lost"),
            F.sum(F.coalesce(F.length("content"), F.lit(0))).alias("total_bytes"),
        )
        .selectExpr(
            "window.start AS hour_start", "n_downloads", "n_lost", "total_bytes"
        )
    )
    table = lake.table("monitoring/hourly_downloads", hourly_df.schema)
    job = StreamJob(lake, "hourly_downloads", table, interval)
    return job.for_each_batch(hourly_df, table.overwrite, output_mode="complete")


def match_requests(
    lake: Lake,
    requests_df: DataFrame,
    downloads_df: DataFrame,
    match_window: timedelta = MATCH_WINDOW,
    interval: str | None = None,
    salt_buckets: int = SALT_BUCKETS,
) -> RunningStream:
    """Join requests to successful downloads within ``match_window`` and append the matches.

    The join key includes a time bucket of that length. Each request is replicated to its own bucket
    and the next, so it is compared with only two buckets of a hot URL's downloads, and that URL's
    join state is spread across many tasks.

    Salting handles skew within a time bucket. Each side is hashed to one of ``salt_buckets`` salts,
    and both salts are part of the join key, at the cost of storing every row ``salt_buckets`` times.
    A restarted query must use the same ``match_window`` and ``salt_buckets``.
    """
    window_micros = match_window // timedelta(microseconds=1)
    time_buckets = F.expr(
        f"sequence(asked div {window_micros}, (asked + {window_micros}) div {window_micros})"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
    salted_requests_df = (
        acquisition.explode_requested_archives(requests_df)
        .selectExpr("request_id", "kind", "url", "unix_micros(requested_at) AS asked")
        .withColumn("slot", F.explode(time_buckets))
        .withColumn("request_lane", F.pmod(F.hash("request_id"), F.lit(salt_buckets)))
        .withColumn("download_lane", all_salts)
    )
    salted_downloads_df = (
        downloads_df.filter("content IS NOT NULL")
        .selectExpr("download_id", "url", "unix_micros(downloaded_at) AS arrived")
        .selectExpr("*", f"arrived div {window_micros} AS slot")
        .withColumn("request_lane", all_salts)
        .withColumn("download_lane", F.pmod(F.hash("download_id"), F.lit(salt_buckets)))
    )
    matches_df = (
        salted_requests_df.join(
            salted_downloads_df, ["url", "slot", "request_lane", "download_lane"]
        )
        .filter(f"arrived - asked BETWEEN 0 AND {window_micros}")
        .selectExpr(
            "request_id",
            "kind",
            "download_id",
            "(arrived - asked) div 1000000 AS wait_seconds",
        )
    )
    table = lake.table("monitoring/answered_requests", matches_df.schema)
    return StreamJob(lake, "answered_requests", table, interval).append(matches_df)
