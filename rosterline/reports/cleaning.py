"""Type casting and normalization of string values, with one output row per ``record_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.casts import to_degrees, to_utc_timestamp, to_offset_minutes
from rosterline.functions.profile import normalize_email, normalize_phone


def cast_values(people: DataFrame) -> DataFrame:
    """Cast dates, coordinates and the UTC offset from strings. ``failed_casts`` counts the values that became null."""
    source_columns = [
        "dob_date",
        "registered_date",
        "latitude",
        "longitude",
        "timezone_offset",
    ]
    typed_columns = {
        "born_at": to_utc_timestamp(F.trim("dob_date")),
        "registered_at": to_utc_timestamp(F.trim("registered_date")),
        "latitude": to_degrees(F.trim("latitude"), 90),
        "longitude": to_degrees(F.trim("longitude"), 180),
        "utc_offset_minutes": to_offset_minutes(F.trim("timezone_offset")),
    }
    return (
        people.withColumn("present", F.expr(_count_non_null(source_columns)))
        .withColumns(typed_columns)
        .selectExpr(
            "record_id",
            *typed_columns,
            f"present - ({_count_non_null(list(typed_columns))}) AS failed_casts",
        )
        .dropDuplicates(["record_id"])
    )


def normalize_contacts(people: DataFrame, nationalities: DataFrame) -> DataFrame:
    """Lowercase emails and convert phone numbers to international format. Malformed values become null.

    National numbers are prefixed with the ``dial_code`` of the record's nationality.
    """
    dial_codes = nationalities.selectExpr("nat AS known_nat", "dial_code")
    return (
        people.join(dial_codes, F.upper("nat") == F.col("known_nat"), "left")
        .select(
            "record_id",
            normalize_email(F.col("email")).alias("email"),
            *(
                normalize_phone(F.col(name), F.col("dial_code")).alias(name)
                for name in ("phone", "cell")
            ),
        )
        .distinct()
    )


def _count_non_null(columns: list[str]) -> str:
    return " + ".join(f"CAST({name} IS NOT NULL AS INT)" for name in columns)
