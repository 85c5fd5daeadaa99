"""UTC date and time arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def period_start(
    timestamp: Column | str, seconds: int, periods_back: int = 0
) -> Column:
    """Floor a timestamp to an epoch-aligned period of ``seconds``, then subtract ``periods_back`` periods."""
    return F.timestamp_seconds(
        (F.floor(F.unix_seconds(timestamp) / seconds) - periods_back) * seconds
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)
