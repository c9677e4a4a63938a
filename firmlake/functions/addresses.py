"""URL resolution per RFC 3986, with no further normalization.

Spark's ``parse_url`` rejects URLs containing spaces, which do occur in directory listings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"[a-zA-Z][a-zA-Z0-9+.-]*+:"
_ORIGIN = rf"^(?:{_SCHEME})?+(?://[^/?#]*+)?+"


def resolve_urls(base_url: Column, hrefs: Column) -> Column:
    """Resolve each element of ``hrefs`` against ``base_url`` to get an absolute URL."""
    return F.transform(
        F.transform(hrefs, lambda href: _join_url(base_url, href)), _remove_dot_segments
    )


def file_name(address: Column) -> Column:
    """Return the last non-empty segment of the URL path, or an empty string if there is none."""
    return F.substring_index(F.rtrim(_extract_path(address), F.lit("/")), "/", -1)


def _extract_path(address: Column) -> Column:
    return F.regexp_extract(address, rf"{_ORIGIN}([^?#]*+)", 1)


def _join_url(base_url: Column, href: Column) -> Column:
    def extract_prefix(pattern: str) -> Column:
        return F.regexp_extract(base_url, pattern, 0)

    prefix = (
        F.when(href == "", base_url)
        .when(href.startswith("//"), extract_prefix(f"^{_SCHEME}"))
        .when(href.startswith("/"), extract_prefix(_ORIGIN))
        .when(href.startswith("?"), extract_prefix("^[^?#]*+"))
        .when(href.startswith("#"), extract_prefix("^[^#]*+"))
        .when(href.rlike(f"^{_SCHEME}"), "")
        .otherwise(F.concat(extract_prefix(rf"{_ORIGIN}(?:[^?#]*(?=/))?"), F.lit("/")))
    )
    return F.concat(prefix, href)


def _remove_dot_segments(address: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "/.", acc)
            .when(segment == "/..", F.regexp_replace(acc, r"/?[^/]*+\z", ""))
            .otherwise(F.concat(acc, segment))
        )

    # A path ending in '.' or '..' refers to a directory, so it keeps a trailing slash.
    path = F.regexp_replace(_extract_path(address), r"/\.\.?\z", "$0/")
    segments = F.regexp_extract_all(path, F.lit("/?[^/]*+"), 0)
    normalized_url = F.concat(
        F.regexp_extract(address, _ORIGIN, 0),
        F.aggregate(segments, F.lit(""), apply_segment),
        F.regexp_extract(address, "(?s)[?#].*", 0),
    )
    return F.when(address.contains("/."), normalized_url).otherwise(address)
