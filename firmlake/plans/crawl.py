"""Fetch requested listings and archives from the source sites into the lake's raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.plans import acquisition
from firmlake.sources.web import WebClient
from firmlake.storage.lake import Lake


def fetch_requested_archives(
    lake: Lake, requests: DataFrame, client: WebClient, reissue: bool = False
) -> None:
    """Fetch the requested listing pages, then download missing archives for valid requests.

    Missing or corrupt archives are downloaded again; intact ones only if ``reissue`` is set.
    """
    listing_urls = F.array("base_url", F.concat("base_url", "ano_mes", F.lit("/")))
    lake.pages.append(
        client.fetch_pages(requests.select(F.explode(listing_urls).alias("url")))
    )
    lake.downloads.create_if_absent()
    planned = acquisition.plan_requests(
        requests, lake.pages.read(), lake.downloads.read()
    )
    valid = planned.filter("status = 'ok'")
    lake.downloads.append(
        client.download(valid if reissue else valid.filter("members IS NULL"))
    )
