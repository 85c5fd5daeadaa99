"""Maintenance plans that update stored tables or derive new ones. They work on copies and return the results."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.time import utc_date
from rosterline.jobs import (
    exports,
    flat_table,
    identity,
    privacy,
    profiles,
    table_upkeep,
)
from rosterline.jobs.flat_table import NewField
from rosterline.operators.envelopes import diagnose_objects
from rosterline.operators.joins import count_by_key
from rosterline.operators.reshape import union_tables
from rosterline.person import PERSON
from rosterline.plans.workspace import create_scratch_warehouse
from rosterline.session import scratch_folder
from rosterline.sources.dataset import Dataset


def reparse_with_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the district and consent columns to the flat table and backfill them from the raw zone."""
    new_columns = {
        "district": NewField("location.district", "string"),
        "consent_mail": NewField("consent.mail", "boolean"),
        "consent_channels": NewField("consent.channels", "array_length"),
    }
    objects = Dataset(spark, data_dir).documents()
    warehouse = create_scratch_warehouse(spark)
    flat_table.append_objects(objects, warehouse)
    flat_table.add_fields(objects, warehouse, new_columns)
    return warehouse.read(flat_table.FLAT_TABLE).select(
        "object_id", "pos", "login_username", *new_columns
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 6, 8),
    last: date = date(2025, 6, 21),
) -> DataFrame:
    """Backfill a date range in a table missing its late records, and return row counts per date before and after."""
    people = Dataset(spark, data_dir).people()
    warehouse = create_scratch_warehouse(spark)
    flat_table.append_by_date(
        people.filter(utc_date("landed_at") == utc_date("fetched_at")), warehouse
    )
    before_backfill = warehouse.read(flat_table.BY_DATE_TABLE)
    flat_table.backfill(people, warehouse, first, last)
    count_inputs = {
        "delivered": people.withColumn("run_date", utc_date("fetched_at")),
        "rows_before": before_backfill,
        "rows_after": warehouse.read(flat_table.BY_DATE_TABLE),
    }
    in_range = F.col("run_date").between(first, last).alias("in_range")
    return count_by_key(count_inputs, ["run_date"]).select(
        "run_date", in_range, "rows_before", "rows_after"
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the person records into ``users`` by username and return each row with its merge action."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset.loaded_tables("users"))
    table_upkeep.merge_users(dataset.people(), warehouse)
    return warehouse.read("users")


def dedupe_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the four tables and return each remaining row with its original number of copies."""
    tables = Dataset(spark, data_dir).loaded_tables()
    warehouse = create_scratch_warehouse(spark, tables)
    table_upkeep.deduplicate_tables(warehouse)
    return union_tables({table: warehouse.read(table) for table in tables}).selectExpr(
        "* EXCEPT (copies)", "copies"
    )


def repair_street_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair street numbers that were stored as ``123.0`` or ``nan``."""
    warehouse = create_scratch_warehouse(
        spark, Dataset(spark, data_dir).loaded_tables("addresses")
    )
    table_upkeep.mend_street_numbers(warehouse)
    return warehouse.read("addresses")


def relink_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an account key to each ``contacts`` row whose phone numbers match exactly one account."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, dataset.loaded_tables("contacts"))
    table_upkeep.link_contacts(dataset.people(), warehouse)
    return warehouse.read("contacts")


def erase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests to the person records and ``users``, and return deletion counts per request."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(
        spark,
        {
            privacy.RECORDS_TABLE: dataset.table("person_records"),
            **dataset.loaded_tables("users"),
        },
    )
    privacy.erase(dataset.table("erasure_requests"), warehouse)
    return warehouse.read(privacy.ERASURES_TABLE)


def erase_from_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw zone with erasure requests applied, and return removed and retained record counts per object."""
    dataset = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "erased")
    requests = dataset.table("erasure_requests")
    objects = privacy.erase_from_documents(
        requests, dataset.documents(), f"{folder}/raw", f"{folder}/review"
    )
    diagnostics = diagnose_objects(
        objects.select("object_id", "records_removed", "payload"), PERSON
    )
    return diagnostics.selectExpr(
        "object_id",
        "records_removed",
        "records AS records_kept",
        "records_removed IS NULL AS under_review",
    )


def masked_export(
    spark: SparkSession, data_dir: str, secret: str = "export-1:"
) -> DataFrame:
    """Export pseudonymized accounts with generalized attributes. Pass your own ``secret`` in production."""
    return exports.export_masked(
        Dataset(spark, data_dir).people(), scratch_folder(spark, "export"), secret
    )


def current_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current row per account, with when and how often it was seen."""
    warehouse = create_scratch_warehouse(spark)
    profiles.write_current_profiles(Dataset(spark, data_dir).people(), warehouse)
    return warehouse.read(profiles.CURRENT_PROFILES_TABLE)


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a versioned address history per account, merging the records in two batches split by landing time."""
    people = Dataset(spark, data_dir).people()
    warehouse = create_scratch_warehouse(spark)
    landed_seconds = F.unix_seconds("landed_at")
    (cutoff,) = people.agg((F.min(landed_seconds) + F.max(landed_seconds)) / 2).first()
    profiles.merge_address_history(people.filter(landed_seconds <= cutoff), warehouse)
    profiles.merge_address_history(people.filter(landed_seconds > cutoff), warehouse)
    return warehouse.read(profiles.ADDRESS_HISTORY_TABLE)


def golden_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one master record per person, using the latest usable value of each field across their accounts."""
    warehouse = create_scratch_warehouse(spark)
    identity.write_master_records(Dataset(spark, data_dir).people(), warehouse)
    return warehouse.read(identity.MASTER_TABLE)
