"""Strict casts from strings. Each accepts one exact format and returns null for anything else instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc_timestamp(text: Column) -> Column:
    """Parse a valid timestamp like ``1977-02-03T17:41:56Z``, with up to six fractional digits, from year 1 onward."""
    is_well_formed = text.rlike(
        r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(\.\d{1,6})?Z\z"
    )
    return F.when(is_well_formed, text.try_cast("timestamp"))


def to_degrees(text: Column, limit: int) -> Column:
    """Parse degrees in plain decimal notation, with an absolute value of at most ``limit``."""
    degrees = text.try_cast("double")
    # A value just above the limit can round to the limit as a double, so the regex rejects it.
    is_well_formed = text.rlike(rf"\A[+-]?(?!0*+{limit}\.0*+[1-9])\d++(\.\d++)?\z")
    return F.when(is_well_formed & (F.abs(degrees) <= limit), degrees)


def to_offset_minutes(text: Column) -> Column:
    """Convert a UTC offset such as ``+5:30`` or ``-0:30`` to minutes. The hour part must be at most 14."""
    hours = F.abs(F.substring_index(text, ":", 1).try_cast("int"))
    minutes = F.substring_index(text, ":", -1).try_cast("int")
    sign = F.when(text.startswith("-"), -1).otherwise(1)
    return F.when(
        text.rlike(r"\A[+-]?(0?\d|1[0-4]):[0-5]\d\z"), sign * (hours * 60 + minutes)
    )


def to_month(text: Column) -> Column:
    """Extract the leading ``YYYY-MM`` from a date string."""
    return F.when(text.rlike(r"\A\d{4}-(0[1-9]|1[0-2])"), F.substring(text, 1, 7))
