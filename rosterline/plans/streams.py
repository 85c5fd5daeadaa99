"""Plans that replay tables through a streaming job, stopping and restarting the job between input batches.

A replay copies its input tables, so it is given only the columns that the job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.plans.workspace import create_scratch_warehouse
from rosterline.session import scratch_folder
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset
from rosterline.streaming import fetches, records
from rosterline.streaming.increments import EVENT_DATE
from rosterline.streaming.loads import load_new_objects
from rosterline.streaming.replay import replay


def incremental_load_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each raw object exactly once as it lands, and return the records rejoined from the four tables."""
    join_keys = ["object_id", "pos"]
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = scratch_folder(spark, "progress")
    for source in replay(raw_objects=Dataset(spark, data_dir).documents()):
        objects = raw_zone.stream(spark, source.path("raw_objects"))
        load_new_objects(objects, warehouse, checkpoint_dir, keys=join_keys)
    # Rerunning with no new files is a no-op.
    load_new_objects(objects, warehouse, checkpoint_dir, keys=join_keys)

    joined = warehouse.read("users").drop("username")
    for table in ("logins", "addresses", "contacts"):
        joined = joined.join(warehouse.read(table), join_keys)
    return joined


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of records and append them to a users table."""
    columns = [
        "record_id",
        "fetched_at",
        "gender",
        "name",
        "email",
        "struct(login.username) AS login",
    ]
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = scratch_folder(spark, "progress")
    for source in replay(
        person_records=Dataset(spark, data_dir)
        .table("person_records")
        .selectExpr(*columns)
    ):
        records.append_users_once(
            source.stream("person_records"), warehouse, checkpoint_dir
        )
    return warehouse.read(records.USERS_TABLE).drop(EVENT_DATE)


def stream_contact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each account's last known email and phone numbers, handling missing values, duplicates and late data."""
    columns = [
        "record_id",
        "fetched_at",
        "email",
        "phone",
        "cell",
        "struct(login.uuid) AS login",
    ]
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = scratch_folder(spark, "progress")
    for source in replay(
        person_records=Dataset(spark, data_dir)
        .table("person_records")
        .selectExpr(*columns)
    ):
        records.track_contacts(
            source.stream("person_records"), warehouse, checkpoint_dir
        )
    return records.read_contacts(warehouse)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record counts and landing delay per hour, tracking late records separately."""
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = scratch_folder(spark, "progress")
    for source in replay(
        person_records=Dataset(spark, data_dir).table("person_records")
    ):
        records.monitor_intake(
            source.stream("person_records"), warehouse, checkpoint_dir
        )
    return warehouse.read(records.INTAKE_TABLE)


def stream_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join requests to their responses and flag those with no successful response within 15 minutes."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = scratch_folder(spark, "progress")
    requests = dataset.table("api_requests")
    responses = dataset.table("api_responses").drop("body")
    for source in replay(api_requests=requests, api_responses=responses):
        fetches.match_answers(
            source.stream("api_requests"),
            source.stream("api_responses"),
            warehouse,
            checkpoint_dir,
        )
    return fetches.read_matches(warehouse)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each one-hour sliding window in which at least half of the fetch attempts failed."""
    warehouse = create_scratch_warehouse(spark)
    checkpoint_dir = scratch_folder(spark, "progress")
    for source in replay(
        api_responses=Dataset(spark, data_dir).documents("api_responses")
    ):
        fetches.watch_failures(
            source.stream("api_responses"), warehouse, checkpoint_dir
        )
    return warehouse.read(fetches.ALERTS_TABLE)
