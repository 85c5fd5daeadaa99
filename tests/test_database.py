"""Tests for the JDBC sink, using the embedded Derby database bundled with Spark."""

import json

import pytest
from pyspark.sql import DataFrameWriter

from rosterline.jobs.ingest import IngestJob
from rosterline.person import PERSON
from rosterline.plans.workspace import embedded_database, typed_column
from rosterline.sources.dataset import Dataset
from rosterline.sources.service import RecordedService
from tests import made_up
from tests.support import collect_sorted_values


@pytest.fixture
def database(spark):
    with embedded_database(spark, PERSON) as db:
        yield db


@pytest.fixture
def records(spark):
    # The password is a dummy test value.
    rows = [
        made_up.make_person(
            1, phone="", cell="😀" * 40_000, street_number=1, login_password="hunter"
        ),
        made_up.make_person(2, phone="'); DROP TABLE users; --"),
    ]
    return made_up.make_df(spark, "person_records", rows)


def count_table_rows(database):
    return [database.read(table).count() for table in PERSON.tables]


def staging_tables(database):
    return [
        name
        for name in collect_sorted_values(database.read("sys.systables"), "tablename")
        if name.startswith("STAGING")
    ]


def test_rows_staged_twice_by_task_retry_are_loaded_once(spark, database, monkeypatch):
    original_jdbc, calls = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, *args, **kwargs):
        original_jdbc(writer, *args, **kwargs)
        if not calls:
            original_jdbc(writer, *args, **{**kwargs, "mode": "append"})
        calls.append(args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    assert database.append(
        {"logins": spark.range(3).selectExpr("string(id) AS username")}
    ) == {"logins": 3}
    assert collect_sorted_values(database.read("logins"), "username") == ["0", "1", "2"]
    assert staging_tables(database) == []


def test_ingest_job_loads_tables_and_rejected_objects_idempotently(
    spark, database, feed, tmp_path
):
    database.execute(
        "CREATE TABLE rejected_objects (object_id BIGINT, object_key CLOB, status CLOB)"
    )
    dataset = Dataset(spark, feed)
    service = RecordedService(dataset.table("api_responses"))
    job = IngestJob(
        service, f"{tmp_path}/raw", database, f"{tmp_path}/state", retry_pause_seconds=0
    )
    for _ in range(2):
        job.run(dataset.table("api_requests"))
    assert count_table_rows(database) == [1, 1, 1, 1]
    assert database.read("rejected_objects").collect() == [
        (3, "requests/3.json", "no_results")
    ]


@pytest.fixture
def typed_database(spark):
    with embedded_database(spark, PERSON, typed_column) as db:
        yield db


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError):
        database.append({"users; DROP TABLE logins": spark.range(1)})
