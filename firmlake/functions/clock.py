"""Timestamp expressions that are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time zone of the registry's operators.
REGISTRY_TIMEZONE = "America/Sao_Paulo"


def timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return ``timestamp`` (default: now) as a literal, so retried tasks write the same value."""
    return F.lit((timestamp or datetime.now()).astimezone())


def format_local_timestamp(
    timestamp: Column, timezone: str = REGISTRY_TIMEZONE
) -> Column:
    """Format the timestamp as local time in ``timezone``, e.g. '2025-09-30 21:05:09'."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_ts = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    local_ts = F.convert_timezone(F.lit("UTC"), F.lit(timezone), utc_ts)
    return F.substring_index(local_ts.cast("string"), ".", 1)
