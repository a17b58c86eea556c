"""Date and timestamp expressions in UTC, independent of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    month,
    pmod,
    timestamp_micros,
    unix_micros,
    year,
)

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def parse_utc_timestamp(iso_string: str) -> Column:
    """Parse an ISO 8601 string into a timestamp literal, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(iso_string)
    return lit(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
    )


def utc_day_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to midnight UTC."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(MICROS_PER_DAY)))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of ``timestamp`` as a yyyyMM integer, such as 202603."""
    utc_date = date_from_unix_date(
        (unix_micros(utc_day_start(timestamp)) / MICROS_PER_DAY).cast("int")
    )
    return year(utc_date) * 100 + month(utc_date)
