"""Parse fetched directory listings to find the archives available on each source site.

A site's root page links to month directories, and a month page links to that month's archives.
Every per-page group below is bounded by the size of one page.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlake.entities import ENTITIES
from firmlake.functions import addresses, markup
from firmlake.operators.dedupe import greatest_per_key
from firmlake.operators.joins import sieved
from firmlake.operators.sequence import add_lag_column

_MONTH_PAGE_PATTERN = r"(?s)^(.*/)(\d{4}-\d{2})/\z"
_MONTH_LINK_PATTERN = r"(\d{4}-\d{2})/*+\z"
_ARCHIVE_URL_PATTERN = r"/(\d{4}-\d{2})/([^/]*+)\z"
_PARENT_LINK = "../"


def extract_page_links(url: Column, html: Column) -> Column:
    """Return a page's links as absolute URLs in document order, excluding the parent link."""
    return addresses.resolve_urls(
        url, F.array_remove(markup.extract_anchor_hrefs(html), _PARENT_LINK)
    )


def parse_archive_kind(file_name: Column) -> Column:
    """'empresas' or 'socios' for a name like 'Empresas1.zip', in any letter case; else null."""
    return F.coalesce(
        *(
            F.when(
                file_name.rlike(rf"(?iu)^{entity.kind}[\p{{L}}\p{{N}}_-]*+\.zip\z"),
                entity.kind,
            )
            for entity in ENTITIES
        )
    )


def build_archive_url(file_name_col: str) -> Column:
    """Build the URL of the file named in ``file_name_col``; null if any component is null."""
    return F.concat("base_url", "ano_mes", F.lit("/"), file_name_col)


def parse_shard_label() -> Column:
    """What ``file_name`` holds between its ``kind`` and its ending: '1' for 'Empresas1.zip'."""
    return F.regexp_replace(
        F.substr("file_name", F.length("kind") + 1), r"(?i)\.zip\z", ""
    )


def parse_archive_urls(df: DataFrame) -> DataFrame:
    """Keep rows whose ``url`` points to an archive, adding ano_mes, file_name, kind and lote."""
    url_parts = {
        "ano_mes": F.regexp_extract("url", _ARCHIVE_URL_PATTERN, 1),
        "file_name": F.regexp_extract("url", _ARCHIVE_URL_PATTERN, 2),
    }
    return _filter_archives(df.withColumns(url_parts)).withColumn(
        "lote", parse_shard_label()
    )


def extract_all_links(pages: DataFrame) -> DataFrame:
    """Return (fetch_id, position, link) for every link in every successful fetch."""
    indexed_links = _filter_successful_fetches(pages).select(
        "fetch_id", F.posexplode(_links_expr()).alias("index", "link")
    )
    return indexed_links.selectExpr("fetch_id", "index + 1 AS position", "link")


def list_available_months(pages: DataFrame) -> DataFrame:
    """Return (base_url, ano_mes, month_rank) for the months on each site's latest root page."""
    root_pages = _get_latest_fetches(
        _filter_successful_fetches(pages).filter(
            ~F.col("url").rlike(_MONTH_PAGE_PATTERN)
        ),
        ["url"],
    )
    month_matches = F.transform(
        _links_expr(), lambda link: F.regexp_extract(link, _MONTH_LINK_PATTERN, 1)
    )
    months = F.sort_array(F.array_distinct(F.array_remove(month_matches, "")))
    return root_pages.select(
        "url", F.posexplode(months).alias("index", "ano_mes")
    ).selectExpr("url AS base_url", "ano_mes", "index + 1 AS month_rank")


def list_available_archives(pages: DataFrame) -> DataFrame:
    """Return (base_url, ano_mes, file_name, kind, n_links) per archive on the latest month pages."""
    return (
        _get_latest_fetches(
            _filter_month_pages(pages), ["base_url", "ano_mes"], carrying=("url",)
        )
        .select("base_url", "ano_mes", F.explode(_file_names_expr()).alias("file_name"))
        .transform(_filter_archives)
        .groupBy("base_url", "ano_mes", "file_name", "kind")
        .agg(F.count("*").alias("n_links"))
    )


def get_archive_first_last_seen(pages: DataFrame) -> DataFrame:
    """Return when each archive was first and last listed across all fetches. Supports streaming."""
    file_name = F.explode(F.array_distinct(_file_names_expr())).alias("file_name")
    return (
        _filter_month_pages(pages)
        .select("base_url", "ano_mes", "fetched_at", file_name)
        .transform(_filter_archives)
        .groupBy("base_url", "ano_mes", "file_name", "kind")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_fetches"),
        )
    )


def diff_consecutive_fetches(pages: DataFrame) -> DataFrame:
    """Return (fetch_id, link, url, fetched_at, change) for zip links added or removed per fetch."""
    zip_links = F.filter(_links_expr(), lambda link: link.rlike(r"(?i)\.zip\z"))
    fetches = _filter_successful_fetches(pages).select(
        "url", "fetched_at", "fetch_id", F.coalesce(zip_links, F.array()).alias("zips")
    )
    return (
        add_lag_column(fetches, ["url"], ["fetched_at", "fetch_id"], "zips", "before")
        .filter("before IS NOT NULL")
        .selectExpr(
            "*",
            "array_except(zips, before) AS added",
            "array_except(before, zips) AS removed",
        )
        .unpivot(
            ["fetch_id", "url", "fetched_at"], ["added", "removed"], "change", "links"
        )
        .select(
            "fetch_id", F.explode("links").alias("link"), "url", "fetched_at", "change"
        )
    )


def _filter_successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.filter("http_status = 200")


def _filter_month_pages(pages: DataFrame) -> DataFrame:
    url_parts = {
        "base_url": F.regexp_extract("url", _MONTH_PAGE_PATTERN, 1),
        "ano_mes": F.regexp_extract("url", _MONTH_PAGE_PATTERN, 2),
    }
    return (
        _filter_successful_fetches(pages)
        .filter(F.col("url").rlike(_MONTH_PAGE_PATTERN))
        .withColumns(url_parts)
    )


def _get_latest_fetches(
    pages: DataFrame, key_cols: list[str], carrying: tuple[str, ...] = ()
) -> DataFrame:
    """Return the latest fetch of each page.

    The first pass excludes the HTML so that stale pages are filtered out without being sorted.
    This pre-filter may let a few stale fetches through, which the second pass removes.
    """
    order_cols = ["fetched_at", "fetch_id"]
    candidates = sieved(
        pages, greatest_per_key(pages, key_cols, order_cols), "fetch_id"
    )
    return greatest_per_key(candidates, key_cols, [*order_cols, "html", *carrying])


@cache
def _links_expr() -> Column:
    """Return the page links expression, cached because building it takes hundreds of JVM calls."""
    return extract_page_links(F.col("url"), F.col("html"))


def _file_names_expr() -> Column:
    return F.transform(_links_expr(), addresses.file_name)


def _filter_archives(files: DataFrame) -> DataFrame:
    return files.withColumn("kind", parse_archive_kind(F.col("file_name"))).filter(
        "kind IS NOT NULL"
    )
