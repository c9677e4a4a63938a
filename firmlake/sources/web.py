"""HTTP client that fetches directory listings and archives on the executors.

Fetches are non-deterministic, so write the result to storage before using it.
"""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Transient failures: no response, rate limiting and server errors.
RETRY_STATUSES = (None, 429, 500, 502, 503, 504)

_RESPONSE_SCHEMA = pa.schema(
    [
        ("url", pa.string()),
        ("answered_at", pa.timestamp("us", "UTC")),
        ("status", pa.int32()),
        ("body", pa.binary()),
    ]
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class WebClient:
    """HTTP client with retries. ``connections`` limits concurrent requests across the cluster."""

    connections: int = 16
    timeout_seconds: float = 60
    retries: int = 4
    backoff_seconds: float = 1.5
    open_url: Callable = urllib.request.urlopen

    def fetch_pages(self, urls: DataFrame) -> DataFrame:
        """Fetch each distinct ``url`` as a row of the index pages table."""
        return self._get_all(urls).selectExpr(
            "xxhash64(url, answered_at) AS fetch_id",
            "url",
            "answered_at AS fetched_at",
            "status AS http_status",
            "coalesce(try_validate_utf8(string(body)), decode(body, 'ISO-8859-1')) AS html",
        )

    def download(self, urls: DataFrame) -> DataFrame:
        """Fetch each distinct ``url`` as a downloads table row, with null content on failure."""
        return self._get_all(urls).selectExpr(
            "xxhash64(url, answered_at) AS download_id",
            "url",
            "answered_at AS downloaded_at",
            "body AS content",
        )

    def get(self, url: str) -> tuple[int | None, bytes | None]:
        """Return the HTTP status and body, retrying transient errors with exponential backoff."""
        # URLs come from table data, so allow only HTTP(S) to block access to executor-local files.
        if not url.lower().startswith(("http://", "https://")):
            return None, None
        status, body = self._get_once(url)
        for attempt in range(self.retries):
            if status not in RETRY_STATUSES:
                break
            time.sleep(self.backoff_seconds * 2**attempt)
            status, body = self._get_once(url)
        return status, body

    def _get_once(self, url: str) -> tuple[int | None, bytes | None]:
        try:
            encoded_url = urllib.parse.quote(url, safe=_URL_SAFE_CHARS)
            request = urllib.request.Request(
                encoded_url, headers={"User-Agent": "firmlake"}
            )
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    def _get_all(self, urls: DataFrame) -> DataFrame:
        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for url in batch["url"].to_pylist():
                    status, body = self.get(url)
                    yield pa.record_batch(
                        [[url], [datetime.now(UTC)], [status], [body]], _RESPONSE_SCHEMA
                    )

        distinct_urls = urls.select("url").where("url IS NOT NULL").distinct()
        partitioned_urls = distinct_urls.repartition(self.connections, "url")
        return partitioned_urls.mapInArrow(
            fetch_batches, from_arrow_schema(_RESPONSE_SCHEMA)
        )
