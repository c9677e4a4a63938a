from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from firmlake.functions import addresses, markup
from firmlake.queries import listings
from tests.support import brute_force
from tests.support.tables import assert_same_rows, get_executed_plan, read_table

# Examples from RFC 3986, section 5.4, plus a few that must not be normalized.
BASE_URL = "http://a/b/c/d;p?q"
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": BASE_URL,
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g/../h": "http://a/b/c/h",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/./x": "http://a/b/c/g#s/./x",
    "./x//y?": "http://a/b/c/x//y?",
    "HTTP://X/É %41": "HTTP://X/É %41",
}


def test_url_resolution_follows_rfc_3986(spark):
    resolved_df = spark.range(1).select(
        addresses.resolve_urls(F.lit(BASE_URL), F.lit(list(RESOLVED_URLS)))
    )
    assert dict(zip(RESOLVED_URLS, resolved_df.first()[0])) == RESOLVED_URLS


def test_adds_slash_when_base_url_has_no_path(spark):
    resolved_col = addresses.resolve_urls(F.lit("https://a?x/y"), F.lit(["g"]))
    assert spark.range(1).select(resolved_col).first()[0] == ["https://a/g"]


@pytest.mark.parametrize(
    ("page", "hrefs"),
    [
        ("<a href>x</a><a href=a href=b><a/href='c'/>", ["", "a", "c"]),
        ("""<a x="href='no'" href="it's"><a href='"'>""", ["it's", '"']),
        ("<!--><a href=a><!-- <a href=b>", ["a"]),
        ("<SCRIPT src=x><a href=a></Script ><scripted><a href=b>", ["b"]),
        ("<a href='?a&copy=1&copy;&copy &nosuch;&'>", ["?a&copy=1©© &nosuch;&"]),
        ("<a href='&amp;lt;&apos;&period;&#65&#x1F600;&#x80;'>", ["&lt;'.A😀€"]),
        ("<a href='&#0;&#xD800;&#99999999999;&#xFFFFFFFFF;'>", ["�" * 4]),
        ("<a href='&#;&#x;'>", ["&#;&#x;"]),
        ("<a " + "x=y " * 20_000 + "href=a><!--" + "-" * 200_000 + "-->", ["a"]),
    ],
    ids=range(9),
)
def test_href_extraction_matches_browser_parsing(spark, page, hrefs):
    assert (
        spark.range(1).select(markup.extract_anchor_hrefs(F.lit(page))).first()[0]
        == hrefs
    )


def test_index_links_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_executed_plan(listings.index_links(spark, sample_dir))
    assert "Python" not in plan and "Exchange" not in plan


def test_index_links(spark, data_dir):
    expected = [
        (page["fetch_id"], position, link)
        for page in brute_force.read_successful_fetches(data_dir)
        for position, link in enumerate(brute_force.links(page), 1)
    ]
    assert_same_rows(listings.index_links(spark, data_dir), expected)


def test_available_months(spark, data_dir):
    expected = [
        (site, month, rank)
        for site, months in brute_force.get_months_by_site(data_dir).items()
        for rank, month in enumerate(sorted(months), 1)
    ]
    assert_same_rows(listings.available_months(spark, data_dir), expected)


def test_archive_catalog(spark, data_dir):
    expected = [
        (*archive, n_links)
        for archive, n_links in brute_force.catalog(data_dir).items()
    ]
    assert_same_rows(listings.archive_catalog(spark, data_dir), expected)


def test_listing_changes(spark, data_dir):
    expected, previous_links = [], {}
    for page in brute_force.read_successful_fetches(data_dir):
        url = page["url"]
        zip_links = {
            link for link in brute_force.links(page) if link.lower().endswith(".zip")
        }
        for link in zip_links ^ previous_links.get(url, zip_links):
            change = "added" if link in zip_links else "removed"
            expected.append((page["fetch_id"], link, url, page["fetched_at"], change))
        previous_links[url] = zip_links
    assert_same_rows(listings.listing_changes(spark, data_dir), expected)


def test_request_validation(spark, data_dir):
    expected = [
        (row["request_id"], *status_fields)
        for row, *status_fields in brute_force.get_request_statuses(data_dir)
    ]
    assert_same_rows(listings.request_validation(spark, data_dir), expected)


def test_archive_backlog(spark, data_dir):
    downloads = read_table(data_dir, "zip_downloads")
    downloaded_urls = {row["url"] for row in downloads if row["content"] is not None}
    request_times = defaultdict(list)
    for row in read_table(data_dir, "load_requests"):
        for kind in brute_force.KINDS:
            archive = row["base_url"], row["ano_mes"], row[f"{kind}_zip"], kind
            request_times[archive].append(row["requested_at"])
    expected = [
        (
            *archive,
            len(request_times[archive]),
            min(request_times[archive], default=None),
        )
        for archive in brute_force.catalog(data_dir)
        if "{}{}/{}".format(*archive) not in downloaded_urls
    ]
    assert_same_rows(listings.archive_backlog(spark, data_dir), expected)
