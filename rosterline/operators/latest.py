"""Deduplicate repeated fetches. The latest record has the greatest ``fetched_at``, with ties broken by ``record_id``.

Uses aggregates rather than window functions: each task reduces its rows for a hot key to one before the shuffle, and
duplicate deliveries do not affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: str, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per non-null ``key``: its latest record's ``columns`` and ``aggregates`` over all its records."""
    latest = F.max_by(F.struct(*columns), F.struct("fetched_at", "record_id")).alias(
        "_latest"
    )
    aggregated_df = df.filter(F.isnotnull(key)).groupBy(key).agg(latest, *aggregates)
    return aggregated_df.select("*", "_latest.*").drop("_latest")


def get_latest_accounts(people_df: DataFrame, *columns: str) -> DataFrame:
    """Return the ``columns`` of the latest record for each account (``login_uuid``)."""
    return get_latest_per_key(people_df, "login_uuid", columns)


def timestamped_value(column: str) -> Column:
    """Return a struct whose maximum holds the column's latest non-null, non-empty ``value``."""
    return F.expr(
        f"IF({column} <> '', struct(fetched_at, record_id, {column} AS value), NULL)"
    )
