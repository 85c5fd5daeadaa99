"""Plans that inspect, copy or repair raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.json import json_type
from rosterline.jobs import raw_upkeep
from rosterline.operators import envelopes
from rosterline.operators.misfits import find_schema_violations
from rosterline.operators.reshape import flatten
from rosterline.person import PERSON
from rosterline.plans.workspace import create_scratch_warehouse
from rosterline.reports import raw_data
from rosterline.session import scratch_folder
from rosterline.sources.dataset import Dataset


def validate_raw_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw object can be loaded, with the rejection reason if not."""
    return envelopes.diagnose_objects(
        Dataset(spark, data_dir).documents().select("object_id", "payload"), PERSON
    )


def unnest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode envelopes into one row per element with its JSON text, type and key count, regardless of schema."""
    elements = envelopes.explode_envelopes(
        Dataset(spark, data_dir).documents(), PERSON.records_key
    )
    element_type = json_type(F.col("record_json")).alias("json_type")
    return elements.select("object_id", "pos", element_type, "key_count", "record_json")


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every value that violates the person schema, by object, position and path."""
    objects = Dataset(spark, data_dir).documents().select("object_id", "payload")
    return find_schema_violations(
        envelopes.read_invalid_records(objects, PERSON), PERSON.schema
    )


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected records whose integers arrived as strings or whole-number floats, and return each outcome."""
    warehouse = create_scratch_warehouse(spark)
    raw_upkeep.repair_records(Dataset(spark, data_dir).documents(), warehouse)
    repaired = flatten(
        warehouse.read(raw_upkeep.REPAIRED_TABLE), PERSON, ["object_id", "pos"]
    ).selectExpr(
        "object_id",
        "pos",
        "true AS repaired",
        "street_number",
        "dob_age",
        "registered_age",
    )
    quarantined = warehouse.read(raw_upkeep.QUARANTINE_TABLE).selectExpr(
        "object_id", "pos", "false AS repaired"
    )
    return repaired.unionByName(quarantined, allowMissingColumns=True)


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch of person records as a JSON envelope that the load job can read back."""
    records = Dataset(spark, data_dir).table("person_records")
    return raw_upkeep.write_envelopes(records, scratch_folder(spark, "envelopes"))


def compact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw objects into a few large files per run date and return each stored object's size and checksum."""
    compacted = raw_upkeep.compact(
        Dataset(spark, data_dir).table("raw_objects"), scratch_folder(spark, "packed")
    )
    return compacted.selectExpr(
        "object_id",
        "object_key",
        "key_time",
        "run_date",
        "CAST(length(payload) AS BIGINT) AS size_bytes",
        "sha2(payload, 256) AS payload_sha256",
    )


def redact_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the raw zone without passwords, salts or hashes, and return the redacted documents."""
    redacted = raw_upkeep.write_redacted_copy(
        Dataset(spark, data_dir).documents(), scratch_folder(spark, "shareable")
    )
    return redacted.selectExpr(
        "object_id", "shared", "keys_removed", "CAST(payload AS STRING) AS body"
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON paths and types observed in the service's payloads, and when each was first seen."""
    return raw_data.detect_schema_drift(Dataset(spark, data_dir).documents())


def landing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the volume landed per day, including days with no data."""
    return raw_data.summarize_daily_volume(
        Dataset(spark, data_dir).table("raw_objects")
    )


def reconcile_raw_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw records missing from ``users``, and ``users`` rows with no matching raw record."""
    dataset = Dataset(spark, data_dir)
    return raw_data.reconcile(dataset.documents(), dataset.table("db_users"), "users")
