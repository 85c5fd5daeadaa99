"""Streaming jobs for nested person records, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import micros_between, period_start
from rosterline.operators.latest import timestamped_value
from rosterline.operators.reshape import flatten, select_table_columns
from rosterline.person import PERSON
from rosterline.session import cached
from rosterline.sinks import IncrementId
from rosterline.sinks.warehouse import Append, Replace, Warehouse
from rosterline.streaming.increments import (
    EVENT_DATE,
    MergedTable,
    apply_increments,
    unseen_rows,
)

USERS_TABLE = "user_records"
INTAKE_TABLE = "hourly_intake"
LATE_TABLE = "late_records"
COUNTED_TABLE = "counted_records"

_CONTACT_COLUMNS = ["email", "phone", "cell"]


def append_users_once(
    records: DataFrame, warehouse: Warehouse, progress: str, every: str | None = None
) -> None:
    """Append the ``users`` columns, deduplicated by ``record_id`` no matter how late a duplicate arrives."""

    def append_increment(increment: DataFrame, load_id: IncrementId) -> None:
        with unseen_rows(
            increment, warehouse, USERS_TABLE, ["record_id"], "fetched_at"
        ) as new_df:
            warehouse.commit({USERS_TABLE: Append(new_df, EVENT_DATE)}, load_id)

    metadata_columns = ["record_id", "fetched_at"]
    users = select_table_columns(
        flatten(records, PERSON, metadata_columns),
        PERSON,
        "users",
        keep=metadata_columns,
    )
    apply_increments(users, warehouse, progress, append_increment, every)


def _get_latest_contacts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("login_uuid").agg(
        *(F.max(name).alias(name) for name in _CONTACT_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


CONTACTS = MergedTable("account_contacts", _get_latest_contacts)


def track_contacts(
    records: DataFrame, warehouse: Warehouse, progress: str, every: str | None = None
) -> None:
    """Upsert each account's latest non-empty email, phone and cell. Read the result with :func:`read_contacts`.

    Each value is stored with its record's timestamp and ID, so a late record can fill in a missing value but never
    overwrites a newer one.
    """
    people = flatten(records, PERSON, ["record_id", "fetched_at"]).filter(
        "login_uuid IS NOT NULL"
    )
    contact_updates = people.select(
        "login_uuid",
        *(timestamped_value(name).alias(name) for name in _CONTACT_COLUMNS),
        F.col("fetched_at").alias("first_seen"),
        F.col("fetched_at").alias("last_seen"),
    )

    def merge_increment(increment: DataFrame, load_id: IncrementId) -> None:
        CONTACTS.merge(increment, warehouse, load_id)

    apply_increments(contact_updates, warehouse, progress, merge_increment, every)


def read_contacts(warehouse: Warehouse) -> DataFrame:
    """Return the contact details maintained by :func:`track_contacts`, one row per account."""
    value_exprs = [f"{name}.value AS {name}" for name in _CONTACT_COLUMNS]
    return CONTACTS.read(warehouse).selectExpr(
        "login_uuid", *value_exprs, "first_seen", "last_seen"
    )


def monitor_intake(
    records: DataFrame,
    warehouse: Warehouse,
    progress: str,
    every: str | None = None,
    late_minutes: int = 60,
) -> None:
    """Track on-time and late record counts and the maximum ingestion delay per UTC hour of ``fetched_at``.

    Records that land more than ``late_minutes`` after being fetched are also written in full to the late table, once.
    """
    delay_micros = micros_between("fetched_at", "landed_at")
    is_late = delay_micros > late_minutes * 60_000_000
    metric_columns = [
        period_start("fetched_at", 3600).alias("window_start"),
        (~is_late).cast("bigint").alias("on_time_records"),
        is_late.cast("bigint").alias("late_records"),
        F.floor(delay_micros.cast("decimal(20, 0)") / 1_000_000)
        .cast("bigint")
        .alias("max_delay_seconds"),
    ]

    def update_metrics(increment: DataFrame, load_id: IncrementId) -> None:
        with unseen_rows(
            increment, warehouse, COUNTED_TABLE, ["record_id"], "fetched_at"
        ) as new_df, cached(new_df):
            new_metrics = new_df.select(*metric_columns)
            hourly_metrics = (
                new_metrics.unionByName(warehouse.read(INTAKE_TABLE, like=new_metrics))
                .groupBy("window_start")
                .agg(
                    F.sum("on_time_records").alias("on_time_records"),
                    F.sum("late_records").alias("late_records"),
                    F.max("max_delay_seconds").alias("max_delay_seconds"),
                )
            )
            changes = {
                COUNTED_TABLE: Append(
                    new_df.select("record_id", EVENT_DATE), EVENT_DATE
                ),
                LATE_TABLE: Append(new_df.filter(is_late).select("late_record.*")),
                INTAKE_TABLE: Replace(hourly_metrics),
            }
            warehouse.commit(changes, load_id)

    # Only late records carry their full payload through the deduplication shuffle.
    late_record = F.when(is_late, F.struct(*records.columns)).alias("late_record")
    arrivals = records.select("record_id", "fetched_at", "landed_at", late_record)
    apply_increments(arrivals, warehouse, progress, update_metrics, every)
