"""Jobs that catalog source site listings and check load requests and downloads against them."""

from pyspark.sql import DataFrame, SparkSession

from firmlake.plans import acquisition, listings
from firmlake.sources import archives
from firmlake.sources.inputs import Inputs
from firmlake.storage.lake import Lake


def index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the fetched directory listings as absolute URLs."""
    return listings.extract_all_links(Inputs(spark, data_dir)["index_pages"])


def available_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month directories currently available on each site."""
    return listings.list_available_months(Inputs(spark, data_dir)["index_pages"])


def archive_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the company and partner archives currently available, by site and month."""
    return listings.list_available_archives(Inputs(spark, data_dir)["index_pages"])


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives added or removed between consecutive fetches of a listing."""
    return listings.diff_consecutive_fetches(Inputs(spark, data_dir)["index_pages"])


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate load requests against the published listings and report available alternatives."""
    tables = Inputs(spark, data_dir)
    validated = acquisition.validate_requests(
        tables["load_requests"], tables["index_pages"]
    )
    return validated.select("request_id", "status", "available")


def source_acquisition(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extracted files for each accepted request and report rejected requests."""
    request_plan = acquisition.plan_and_report_requests(
        Lake.fresh(spark), *Inputs(spark, data_dir).deliveries()
    )
    return acquisition.list_accepted_members(request_plan)


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text lines of every file in each valid downloaded archive."""
    downloads = Inputs(spark, data_dir)["zip_downloads"].select(
        "download_id", "content"
    )
    return archives.read_lines(downloads).drop("encoding")


def archive_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which downloads are missing, corrupt, empty or not UTF-8."""
    return acquisition.check_download_health(Inputs(spark, data_dir)["zip_downloads"])


def reissued_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archives whose content changed between downloads, so earlier loads may be stale."""
    return acquisition.find_reissued_archives(Inputs(spark, data_dir)["zip_downloads"])


def archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List published archives pending download and the requests waiting on them."""
    tables = Inputs(spark, data_dir)
    return acquisition.find_pending_archives(
        tables["index_pages"], tables["zip_downloads"], tables["load_requests"]
    )
