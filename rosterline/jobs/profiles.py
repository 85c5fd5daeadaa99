"""Build the current profile and address history tables from all fetched records of each account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import utc_date
from rosterline.operators.joins import join_lookup
from rosterline.operators.latest import get_latest_per_key
from rosterline.operators.reshape import select_table_columns
from rosterline.operators.sequences import Lead, Lag, RunningSum, with_sequence_columns
from rosterline.person import PERSON
from rosterline.session import IntermediateStore
from rosterline.sinks.warehouse import Append, Replace, Warehouse

CURRENT_PROFILES_TABLE = "current_profiles"
ADDRESS_HISTORY_TABLE = "address_history"
ADDRESS_SIGHTINGS_TABLE = "address_sightings"

_ADDRESS_COLUMNS = [
    "street_number",
    "street_name",
    "city",
    "state",
    "country",
    "postcode",
]


def write_current_profiles(people: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the current profiles with each account's latest record, first/last seen times and record count."""
    records = select_table_columns(
        people,
        PERSON,
        "users",
        "addresses",
        "contacts",
        keep=["login_uuid", "fetched_at", "record_id"],
    )
    agg_exprs = [
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    ]
    latest = get_latest_per_key(
        records,
        "login_uuid",
        records.drop("login_uuid", "fetched_at").columns,
        *agg_exprs,
    )
    # The distinct count requires a shuffle by record; computing it separately shuffles only the two ID columns.
    record_counts = people.groupBy("login_uuid").agg(
        F.count_distinct("record_id").alias("sightings")
    )
    profiles = latest.join(record_counts, "login_uuid")
    leading_columns = ["login_uuid", "record_id", "sightings"]
    return warehouse.commit(
        {
            CURRENT_PROFILES_TABLE: Replace(
                profiles.select(
                    *leading_columns, *profiles.drop(*leading_columns).columns
                )
            )
        }
    )[CURRENT_PROFILES_TABLE]


def merge_address_history(
    people: DataFrame, warehouse: Warehouse, load_id: str | None = None
) -> None:
    """Merge a batch of records, including late-arriving ones, into the SCD Type 2 address history.

    A version is valid from the first fetch of an address until the first fetch of a different one. A late record can
    split a version, and the history alone cannot tell where the second part starts. All address observations are
    therefore retained, and versions for the batch's accounts are recomputed from the batch's earliest date onward.
    Redelivered records leave the history unchanged.
    """
    incoming = (
        people.filter("login_uuid IS NOT NULL")
        .dropna("all", subset=_ADDRESS_COLUMNS)
        .select(
            "login_uuid",
            F.col("fetched_at").alias("valid_from"),
            "record_id",
            *_ADDRESS_COLUMNS,
        )
        .withColumn("run_date", utc_date("valid_from"))
    )
    with IntermediateStore(people.sparkSession) as scratch:
        if warehouse.has_table(ADDRESS_HISTORY_TABLE):
            history = _merge_history(
                incoming,
                warehouse.read(ADDRESS_HISTORY_TABLE),
                warehouse.read(ADDRESS_SIGHTINGS_TABLE),
                scratch,
            )
        else:
            history = _build_address_versions(incoming)
        warehouse.commit(
            {
                ADDRESS_SIGHTINGS_TABLE: Append(incoming),
                ADDRESS_HISTORY_TABLE: Replace(history),
            },
            load_id,
        )


def _merge_history(
    incoming: DataFrame,
    history: DataFrame,
    observations: DataFrame,
    scratch: IntermediateStore,
) -> DataFrame:
    (min_date,) = incoming.agg(F.min("run_date")).first()
    # Parquet statistics let the scan skip older observations. The versions derived from them are used instead.
    recent = observations.filter(F.col("run_date") >= min_date)
    version_starts = history.withColumns(
        {"record_id": F.lit(0), "run_date": utc_date("valid_from")}
    )
    existing = recent.unionByName(
        version_starts.filter(F.col("run_date") < min_date).select(
            *observations.columns
        )
    )

    affected_accounts = scratch.store(incoming.select("login_uuid").distinct())
    affected_observations = scratch.store(
        join_lookup(existing, affected_accounts, ["login_uuid"], "left_semi")
    )
    unchanged_history = join_lookup(
        history, affected_accounts, ["login_uuid"], "left_anti"
    )
    return unchanged_history.unionByName(
        _build_address_versions(affected_observations.unionByName(incoming))
    )


def _build_address_versions(observations: DataFrame) -> DataFrame:
    partition_by = ["login_uuid"]
    order_by = ["valid_from"]
    timeline = observations.groupBy(*partition_by, *order_by).agg(
        F.max_by(F.struct(*_ADDRESS_COLUMNS), "record_id").alias("address")
    )
    with_previous = with_sequence_columns(
        timeline,
        partition_by,
        order_by,
        {"before": Lag(F.col("address"))},
        measured_on=observations,
    )
    changes = with_previous.filter("NOT address <=> before").drop("before")
    version_columns = {
        "number": RunningSum(F.lit(1)),
        "valid_to": Lead(F.col("valid_from")),
    }
    return with_sequence_columns(
        changes, partition_by, order_by, version_columns, measured_on=observations
    ).selectExpr(
        "login_uuid",
        "CAST(number AS INT) AS version_no",
        "address.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
