"""Reports on accounts that share a username, an address, or a birth date and a similar name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import normalize_name, null_if_empty
from rosterline.operators.latest import get_latest_accounts
from rosterline.operators.similarity import find_similar_pairs


def find_shared_usernames(people: DataFrame) -> DataFrame:
    """Find usernames used by multiple accounts, ignoring case and padding, and the first account to use each."""
    username_usage = (
        people.filter("login_uuid IS NOT NULL AND trim(login_username) <> ''")
        .select("login_username", "login_uuid", "fetched_at", "record_id")
        .distinct()
        .groupBy("login_username", "login_uuid")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("min(struct(fetched_at, record_id)) AS since"),
        )
    )
    return (
        username_usage.groupBy(normalize_name("login_username").alias("username"))
        .agg(
            F.count_distinct("login_uuid").alias("accounts"),
            F.sum("records").alias("records"),
            F.count_distinct("login_username").alias("spellings"),
            F.min_by("login_uuid", "since").alias("first_uuid"),
        )
        .filter("accounts > 1")
    )


def find_shared_addresses(people: DataFrame) -> DataFrame:
    """Find complete addresses currently shared by multiple accounts. A single surname suggests a household."""
    address_columns = ["country", "postcode", "street_name", "street_number"]
    return (
        get_latest_accounts(people, *address_columns, "name_last")
        .withColumns(
            {
                name: normalize_name(name)
                for name in ("country", "postcode", "street_name", "name_last")
            }
        )
        .dropna(subset=address_columns)
        .groupBy(*address_columns)
        .agg(
            F.count("*").alias("accounts"),
            F.count_distinct("name_last").alias("surnames"),
            F.min("login_uuid").alias("first_uuid"),
        )
        .filter("accounts > 1")
    )


def find_likely_duplicates(people: DataFrame) -> DataFrame:
    """Find all account pairs with the same birth date and full names within an edit distance of two."""
    accounts = get_latest_accounts(
        people, "name_first", "name_last", "dob_date"
    ).select(
        F.col("login_uuid").alias("id"),
        null_if_empty(F.substring("dob_date", 1, 10)).alias("block"),
        F.concat(
            normalize_name("name_first"), F.lit(" "), normalize_name("name_last")
        ).alias("text"),
    )
    return find_similar_pairs(accounts.dropna()).toDF(
        "left_uuid", "right_uuid", "birthday", "edits"
    )
