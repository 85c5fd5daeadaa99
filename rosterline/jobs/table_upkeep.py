"""Maintenance jobs that clean up after plain appends to ``users``, ``addresses``, ``logins`` and ``contacts``."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.joins import join_lookup
from rosterline.operators.latest import get_latest_per_key
from rosterline.operators.reshape import select_table_columns
from rosterline.person import PERSON
from rosterline.session import cached
from rosterline.sinks.warehouse import Replace, Warehouse

log = logging.getLogger(__name__)

# Audit columns record what the last job run did to a row. They are not part of the row's data.
_AUDIT_COLUMNS = ("action", "repaired")


def deduplicate_tables(
    warehouse: Warehouse, tables: Iterable[str] = tuple(PERSON.tables)
) -> dict[str, int]:
    """Deduplicate the tables in one atomic commit and return the number of rows removed from each.

    The ``copies`` column tracks how many times each row was loaded, accumulated across runs.
    """
    table_dfs = {table: warehouse.read(table).drop(*_AUDIT_COLUMNS) for table in tables}
    counts_before = {table: sum(warehouse.rows_per_write(table)) for table in table_dfs}
    counts_after = warehouse.commit(
        {
            table: Replace(_deduplicate_with_counts(df))
            for table, df in table_dfs.items()
        }
    )
    removed_counts = {
        table: counts_before[table] - counts_after[table] for table in table_dfs
    }
    log.info("removed %s", removed_counts)
    return removed_counts


def mend_street_numbers(warehouse: Warehouse) -> int:
    """Repair street numbers stored as float strings: ``123.0`` becomes ``123`` and ``nan`` becomes null.

    The ``repaired`` column flags the rows changed by this run. Returns the table's row count, which is unchanged.
    """
    original = F.col("street_number")
    cleaned = F.regexp_replace(
        F.nullif(original, F.lit("nan")), r"\A(-?\d++)\.0\z", "$1"
    )
    columns = {"street_number": cleaned, "repaired": ~cleaned.eqNullSafe(original)}
    addresses = warehouse.read("addresses").withColumns(columns)
    return warehouse.commit({"addresses": Replace(addresses)})["addresses"]


def merge_users(people: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Upsert the latest record for each username into ``users`` and return the row count per action.

    All rows of an existing username are replaced by one row ('updated'), and new usernames are added ('inserted').
    Other rows are unchanged ('kept'). The ``action`` column records the outcome of the most recent merge.
    """
    users = warehouse.read("users").drop("action")
    value_columns = [name for name in PERSON.tables["users"] if name != "username"]
    incoming = select_table_columns(
        people, PERSON, "users", keep=["fetched_at", "record_id"]
    )
    with cached(get_latest_per_key(incoming, "username", value_columns)) as latest:
        existing_usernames = users.select(
            "username", F.lit("updated").alias("action")
        ).distinct()
        upserts = latest.join(existing_usernames, "username", "left").fillna(
            "inserted", "action"
        )
        unchanged = join_lookup(
            users, latest.select("username"), ["username"], "left_anti"
        ).withColumn("action", F.lit("kept"))
        warehouse.commit(
            {"users": Replace(unchanged.unionByName(upserts, allowMissingColumns=True))}
        )

    observed_counts = dict(warehouse.read("users").groupBy("action").count().collect())
    action_counts = {
        action: observed_counts.get(action, 0)
        for action in ("inserted", "updated", "kept")
    }
    log.info("merged users: %s", action_counts)
    return action_counts


def link_contacts(people: DataFrame, warehouse: Warehouse) -> int:
    """Backfill ``login_uuid`` in ``contacts`` where exactly one account has ever had the same phone and cell pair.

    ``candidates`` counts the matching accounts. The key stays null if there is no match, the match is ambiguous, or
    both numbers are null.
    """
    account_lookup = (
        people.filter(
            "login_uuid IS NOT NULL AND (phone IS NOT NULL OR cell IS NOT NULL)"
        )
        .select("phone", "cell", "login_uuid")
        .distinct()
        .groupBy("phone", "cell")
        .agg(
            F.expr("count(*) AS candidates"),
            F.expr("IF(count(*) = 1, min(login_uuid), NULL) AS login_uuid"),
        )
    )
    contacts = warehouse.read("contacts").drop("candidates", "login_uuid")
    linked = join_lookup(contacts, account_lookup, ["phone", "cell"]).fillna(
        0, "candidates"
    )
    return warehouse.commit({"contacts": Replace(linked)})["contacts"]


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    copies = F.coalesce("copies", F.lit(1)) if "copies" in df.columns else F.lit(1)
    return df.groupBy(*df.drop("copies").columns).agg(F.sum(copies).alias("copies"))
