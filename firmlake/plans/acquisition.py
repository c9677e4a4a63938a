"""Resolve load requests to verified archives, and audit the downloads."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import lookup_join, flag_matches, sieved, semi_join
from firmlake.plans import listings
from firmlake.sources import archives
from firmlake.storage.lake import Lake
from firmlake.storage.scratch import materialize

log = logging.getLogger(__name__)

REJECTED_REQUESTS_PATH = "control/refused_requests"


def validate_requests(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each request, plus the ``available`` choices if it fails.

    The month is checked first, then the company archive, then the partner archive. Names must
    match the site's current listings exactly.
    """
    months = listings.list_available_months(pages).groupBy("base_url")
    files = listings.list_available_archives(pages).groupBy("base_url", "ano_mes")
    names_by_kind = [
        _collect_sorted_list(
            F.when(F.col("kind") == entity.kind, F.col("file_name"))
        ).alias(entity.kind)
        for entity in ENTITIES
    ]
    with_months = lookup_join(
        requests,
        months.agg(_collect_sorted_list("ano_mes").alias("month")),
        ["base_url"],
    )
    with_choices = lookup_join(
        with_months, files.agg(*names_by_kind), ["base_url", "ano_mes"]
    )

    failure = F.coalesce(
        _validate_choice("ano_mes", "month"),
        *(_validate_choice(f"{entity.kind}_zip", entity.kind) for entity in ENTITIES),
    )
    return with_choices.withColumn("failure", failure).selectExpr(
        *requests.columns,
        "coalesce(failure.status, 'ok') AS status",
        "failure.available",
    )


def explode_requested_archives(requests: DataFrame) -> DataFrame:
    """Explode each request into its two archives, with ``kind``, ``file_name`` and ``url``."""
    archive_structs = [
        F.struct(
            F.lit(entity.kind).alias("kind"),
            F.col(f"{entity.kind}_zip").alias("file_name"),
        )
        for entity in ENTITIES
    ]
    return (
        requests.select("*", F.inline(F.array(archive_structs)))
        .drop(*(f"{entity.kind}_zip" for entity in ENTITIES))
        .withColumn("url", listings.build_archive_url("file_name"))
    )


def get_latest_downloads(downloads: DataFrame) -> DataFrame:
    """Return (url, download_id) for the latest download of each URL, without reading content."""
    latest = greatest_per_key(downloads, ["url"], ["downloaded_at", "download_id"])
    return latest.drop("downloaded_at")


def join_download_content(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join the downloaded ``content`` to ``selected``, which must be unique on ``download_id``."""
    return _read_selected_downloads(selected, downloads).join(selected, "download_id")


def join_archive_members(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Join each archive's ``members`` to ``selected``, which must be unique on ``download_id``.

    Archives are inspected in the scan stage, before the join.
    """
    return archives.list_members(_read_selected_downloads(selected, downloads)).join(
        selected, "download_id"
    )


def plan_requests(
    requests: DataFrame, pages: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return one row per request and kind, with the matching download and its ``members``.

    ``refusal`` is null if the request is accepted: it is valid, and the latest downloads of both
    its archives are readable and non-empty. Otherwise both rows carry the first rejection reason.
    """
    requested_urls = explode_requested_archives(requests).select("url").distinct()
    selected = materialize(
        get_latest_downloads(downloads).join(requested_urls, "url", "left_semi")
    )
    inspected = join_archive_members(selected, downloads)
    error_suffix = (
        F.when(F.col("download_id").isNull(), "_not_downloaded")
        .when(F.col("members").isNull(), "_unreadable")
        .when(F.size("members") == 0, "_empty")
    )
    first_error = F.min(F.concat("kind", error_suffix)).over(
        Window.partitionBy("request_id")
    )
    requested_archives = lookup_join(
        explode_requested_archives(validate_requests(requests, pages)),
        inspected,
        ["url"],
    )
    return requested_archives.withColumn(
        "refusal", F.coalesce(F.nullif("status", F.lit("ok")), first_error)
    )


def get_rejected_requests(planned: DataFrame) -> DataFrame:
    """Return (request_id, base_url, ano_mes, refusal, available), once per rejected request."""
    rejected = planned.filter(
        F.col("refusal").isNotNull() & (F.col("kind") == ENTITIES[0].kind)
    )
    return rejected.select("request_id", "base_url", "ano_mes", "refusal", "available")


def plan_and_report_requests(
    lake: Lake, requests: DataFrame, pages: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Materialize the request plan, publish rejected requests to the lake and log their counts."""
    planned = materialize(plan_requests(requests, pages, downloads))
    rejected = lake.publish(REJECTED_REQUESTS_PATH, get_rejected_requests(planned))
    for reason, n_requests in sorted(rejected.groupBy("refusal").count().collect()):
        log.warning(
            "Refused %d requests as %s; see %s",
            n_requests,
            reason,
            lake.path(REJECTED_REQUESTS_PATH),
        )
    return planned


def filter_accepted_requests(planned: DataFrame) -> DataFrame:
    return planned.filter("refusal IS NULL")


def list_accepted_members(planned: DataFrame) -> DataFrame:
    """Return (request_id, kind, member, download_id, n_bytes) per file of each accepted request."""
    files = filter_accepted_requests(planned).select("*", F.inline("members"))
    return files.select("request_id", "kind", "member", "download_id", "n_bytes")


def check_download_health(downloads: DataFrame) -> DataFrame:
    """Classify each download as 'lost', 'damaged', 'empty', 'not_utf8' or 'ok', with its sizes."""
    with_size = downloads.selectExpr(
        "download_id", "bigint(length(content)) AS zip_bytes", "content"
    )
    status = (
        F.when(F.col("zip_bytes").isNull(), "lost")
        .when(F.col("members").isNull(), "damaged")
        .when(F.size("members") == 0, "empty")
        .when(F.array_contains("members.is_utf8", False), "not_utf8")
        .otherwise("ok")
    )
    unpacked_bytes = F.aggregate(
        "members.n_bytes", F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    classified = archives.list_members(with_size).select(
        "download_id",
        status.alias("status"),
        "zip_bytes",
        F.array_size("members").cast("long").alias("n_members"),
        unpacked_bytes.alias("unpacked_bytes"),
    )
    return flag_matches(
        classified, get_latest_downloads(downloads).select("download_id"), "is_latest"
    )


def find_reissued_archives(downloads: DataFrame) -> DataFrame:
    """Find URLs whose first and last readable downloads differ, counting added and removed lines.

    The monthly job loads each URL once, so it may have loaded a stale version. Retries and archives
    with the same lines repackaged or reordered do not count as reissues.
    """
    repeated_urls = downloads.groupBy("url").count().filter("count > 1").select("url")
    download_order = F.struct("downloaded_at", "download_id")
    versions = materialize(
        join_archive_members(
            materialize(semi_join(downloads.drop("content"), repeated_urls)), downloads
        )
        .filter("members IS NOT NULL")
        .groupBy("url")
        .agg(
            F.min_by("download_id", download_order).alias("first_download_id"),
            F.max_by("download_id", download_order).alias("last_download_id"),
        )
        .filter("first_download_id != last_download_id")
    )
    downloads_with_sign = versions.selectExpr(
        "url",
        "stack(2, first_download_id, -1, last_download_id, 1) AS (download_id, sign)",
    )
    line_diffs = (
        archives.read_lines(
            join_download_content(downloads_with_sign, downloads), latin1_fallback=True
        )
        .groupBy("url", "line")
        .agg(F.sum("sign").alias("gain"))
        .filter("gain != 0")
        .groupBy("url")
        .agg(
            F.expr("sum(greatest(gain, 0)) AS n_lines_added"),
            F.expr("sum(greatest(-gain, 0)) AS n_lines_removed"),
        )
    )
    return versions.join(line_diffs, "url")


def find_pending_archives(
    pages: DataFrame, downloads: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return listed archives not yet downloaded, with their request count and first request time."""
    archive_key = ["base_url", "ano_mes", "file_name", "kind"]
    downloaded_urls = downloads.filter("content IS NOT NULL").select("url").distinct()
    request_stats = (
        explode_requested_archives(requests)
        .groupBy(*archive_key)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    return (
        listings.list_available_archives(pages)
        .withColumn("url", listings.build_archive_url("file_name"))
        .join(downloaded_urls, "url", "left_anti")
        .join(request_stats, archive_key, "left")
        .selectExpr(
            *archive_key, "coalesce(n_requests, 0) AS n_requests", "first_requested_at"
        )
    )


def _read_selected_downloads(selected: DataFrame, downloads: DataFrame) -> DataFrame:
    """Prefilter to the selected downloads at scan time to avoid shuffling unneeded content.

    The ID range predicate lets the scan skip the files of older downloads entirely.
    """
    min_id, max_id = selected.select(F.min("download_id"), F.max("download_id")).first()
    in_range = downloads.filter(F.col("download_id").between(min_id, max_id))
    return sieved(in_range.select("download_id", "content"), selected, "download_id")


def _collect_sorted_list(values: Column | str) -> Column:
    return F.sort_array(F.collect_list(values))


def _validate_choice(value_col: str, choices_col: str) -> Column:
    """Return (status, available) if ``value_col`` is not in the ``choices_col`` array, else null."""
    is_listed = F.array_contains(choices_col, F.col(value_col)).eqNullSafe(True)
    status = F.lit(f"{choices_col}_missing").alias("status")
    return F.when(
        ~is_listed, F.struct(status, F.concat_ws(", ", choices_col).alias("available"))
    )
