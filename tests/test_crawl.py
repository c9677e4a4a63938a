import io
import urllib.error
from pathlib import Path

import pytest

from firmlake.plans import crawl, monthly_load
from firmlake.sources.web import WebClient
from tests.support.odd_tables import zipped
from tests.support.tables import assert_same_rows

SITE = "https://register.example/"


@pytest.fixture
def site(tmp_path):
    """Create a fake site on disk so the tests do not need an HTTP server."""
    folder = tmp_path / "site"
    (folder / "2025-11").mkdir(parents=True)
    (folder / "index").write_bytes('<a href="2025-11/">março'.encode("latin-1"))
    (folder / "2025-11/index").write_text(
        '<a href="Empresas1.zip"><a href="Socios2.zip">'
    )
    (folder / "2025-11/Empresas1.zip").write_bytes(
        zipped([("E", "1;acme;2062;49;1,00;03")])
    )
    return folder


@pytest.fixture
def client(site):
    def open_url(request, timeout):
        path = Path(site, request.full_url.removeprefix(SITE))
        if not path.exists():
            raise urllib.error.HTTPError(request.full_url, 404, "Not Found", {}, None)
        response = io.BytesIO((path / "index" if path.is_dir() else path).read_bytes())
        response.status = 200
        return response

    return WebClient(connections=2, open_url=open_url)


@pytest.fixture
def fetch_and_load(spark, lake, client):
    def run(reissue=False):
        request_args = SITE, "2025-11", 1, 2
        crawl.fetch_requested_archives(
            lake,
            monthly_load.build_month_request(spark, *request_args),
            client,
            reissue,
        )
        crawl_dfs = lake.pages.read(), lake.downloads.read()
        monthly_load.load_month(lake, *request_args, *crawl_dfs, reissue=reissue)

    return run


def test_refetches_only_failed_downloads(lake, site, fetch_and_load):
    with pytest.raises(monthly_load.RequestRefused, match="socios_unreadable"):
        fetch_and_load()
    (site / "2025-11/Socios2.zip").write_bytes(
        zipped([("S", "1;2;a;11;49\n1;2;b;***999999**;49")])
    )
    fetch_and_load()
    assert_same_rows(lake.gold.read(), [("1", 2, True, True)])
    file_names_df = lake.downloads.read().selectExpr("substring_index(url, '/', -1)")
    assert_same_rows(
        file_names_df, [("Empresas1.zip",), ("Socios2.zip",), ("Socios2.zip",)]
    )


def test_reissue_updates_corrected_rows(lake, site, fetch_and_load):
    (site / "2025-11/Socios2.zip").write_bytes(
        zipped([("S", "1;2;a;11;49\n1;2;b;22;49")])
    )
    fetch_and_load()
    assert_same_rows(lake.gold.read(), [("1", 2, False, True)])
    (site / "2025-11/Empresas1.zip").write_bytes(
        zipped([("E", "1;acme;2062;49;1,00;01")])
    )
    fetch_and_load(reissue=True)
    assert_same_rows(lake.gold.read(), [("1", 2, False, False)])


def test_invalid_request_downloads_no_archives(spark, lake, client):
    crawl.fetch_requested_archives(
        lake, monthly_load.build_month_request(spark, SITE, "2025-11", 1, 9), client
    )
    assert lake.pages.read().count() == 2 and lake.downloads.read().isEmpty()


@pytest.mark.parametrize(
    ("error", "status", "n_attempts"),
    [
        (TimeoutError(), None, 3),
        (urllib.error.HTTPError(SITE, 503, "", {}, None), 503, 3),
        (urllib.error.HTTPError(SITE, 404, "", {}, None), 404, 1),
    ],
)
def test_retries_only_transient_errors(error, status, n_attempts):
    requested_urls = []

    def open_url(request, timeout):
        requested_urls.append(request.full_url)
        raise error

    client = WebClient(retries=2, backoff_seconds=0, open_url=open_url)
    assert client.get(f"{SITE}revisão 1%20.zip") == (status, None)
    assert requested_urls == [f"{SITE}revis%C3%A3o%201%20.zip"] * n_attempts


def test_local_files_cannot_be_fetched(site):
    assert WebClient().get((site / "index").as_uri()) == (None, None)
