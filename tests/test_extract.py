"""Tests for the extract job and its API service. No test opens a connection; all hosts and responses are fake."""

import time
import urllib.error
import uuid
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rosterline.jobs.extract import (
    ExtractReport,
    with_record_count,
    extract,
    plan_requests,
    read_failures,
)
from rosterline.plans import extraction
from rosterline.reports import losses
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset
from rosterline.sources.http import Reply
from rosterline.sources.service import LiveService, RecordedService
from tests import made_up
from tests.support import (
    data_files,
    executed_plan,
    read_stored_rows,
    collect_sorted_values,
)


def make_requests_df(spark, *paths, first_id=0):
    rows = [
        {
            "request_id": request_id,
            "url": f"https://service.test/{path}",
            "scheduled_at": made_up.at(hours=23 + request_id),
        }
        for request_id, path in enumerate(paths, first_id)
    ]
    return made_up.make_df(spark, "api_requests", rows)


@pytest.fixture
def calls(tmp_path):
    """Return a directory where Spark tasks write one marker file per API call."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


@pytest.fixture
def service(calls):
    def transport(url, timeout_seconds):
        assert timeout_seconds == 10
        path = url.rpartition("/")[2]
        (calls / f"{path}.{uuid.uuid4().hex}").touch()
        if path == "slow":
            raise urllib.error.URLError(TimeoutError())
        if path == "down" or (
            path == "flaky" and len(list(calls.glob("flaky.*"))) == 1
        ):
            raise ConnectionRefusedError()
        bodies = {
            "html": "<html>",
            "null": "null",
            "misfit": '{"results": [{"picture": 404, "login": "guest"}]}',
        }
        return (
            Reply(404, None)
            if path == "gone"
            else Reply(200, bodies.get(path, f'{{ "unknown": "é {path}" }}'))
        )

    return LiveService(tasks=2, retry_pause_seconds=0, transport=transport)


def count_calls(calls):
    return Counter(file.stem for file in calls.iterdir())


def test_payloads_land_unmodified_and_failures_are_counted(
    spark, tmp_path, service, calls
):
    paths = ["good", "misfit", "gone", "down", "slow", "html", "null"]
    zone = str(tmp_path / "raw")
    failure_log = str(tmp_path / "failed")

    assert extract(
        make_requests_df(spark, *paths), zone, service, failure_log=failure_log
    ) == ExtractReport(7, 0, 5, 2)

    assert count_calls(calls) == Counter(paths)
    landed_rows = raw_zone.read(spark, zone).sort("object_id").collect()
    assert [(row.run_date, bytes(row.payload).decode()) for row in landed_rows] == [
        (date(2025, 6, 5), '{ "unknown": "é good" }'),
        (date(2025, 6, 6), '{"results": [{"picture": 404, "login": "guest"}]}'),
    ]
    outcomes = [
        row.outcome
        for row in read_failures(spark, failure_log).sort("request_id").collect()
    ]
    assert outcomes == [
        "http_error",
        "connection_error",
        "timeout",
        "no_payload",
        "no_payload",
    ]


def test_retries_only_failed_requests(spark, tmp_path, service, calls):
    report = extract(
        make_requests_df(spark, "good", "flaky", "down"),
        str(tmp_path / "raw"),
        service,
        attempts=2,
    )
    assert report == ExtractReport(3, 0, 1, 2)
    assert count_calls(calls) == {"good": 1, "flaky": 2, "down": 2}


def test_rerun_keeps_existing_files_and_sends_only_new_requests(
    spark, tmp_path, service, calls
):
    zone = str(tmp_path / "raw")
    failure_log = str(tmp_path / "failed")
    extract(
        make_requests_df(spark, "good", "down"), zone, service, failure_log=failure_log
    )
    existing_files = data_files(zone)
    report = extract(
        make_requests_df(spark, "good", "down", "new"),
        zone,
        service,
        failure_log=failure_log,
    )
    assert report == ExtractReport(3, 2, 0, 1)
    assert count_calls(calls) == {"good": 1, "down": 1, "new": 1}
    assert existing_files < data_files(zone)
    assert collect_sorted_values(raw_zone.read(spark, zone), "object_id") == [0, 2]


def test_write_error_fails_job(spark, tmp_path, service):
    (tmp_path / "file").touch()
    with pytest.raises(Py4JJavaError):
        extract(
            make_requests_df(spark, "good"), str(tmp_path / "file" / "raw"), service
        )


def test_live_extract_requests_100_records_per_url(spark, data_dirs, monkeypatch):
    def transport(url, _):
        return (
            Reply(200, "{}")
            if url.endswith(("?results=100", "&results=100"))
            else Reply(400, None)
        )

    monkeypatch.setattr(
        extraction, "LiveService", lambda: LiveService(transport=transport)
    )
    outcomes = collect_sorted_values(
        extraction.live_api_extract(spark, data_dirs["sample"]), "outcome"
    )
    assert outcomes == ["landed"] * len(
        read_stored_rows(data_dirs["sample"], "api_requests")
    )


def test_with_record_count_preserves_other_query_parameters(spark):
    requests_df = with_record_count(
        make_requests_df(spark, "a", "b?results=3&page=2", "c?max_results=5#top"), 50
    )
    assert [
        url.rpartition("/")[2] for url in collect_sorted_values(requests_df, "url")
    ] == [
        "a?results=50",
        "b?page=2&results=50",
        "c?max_results=5&results=50",
    ]


def test_planned_request_ids_are_deterministic_and_unique_across_dates(spark):
    def get_request_ids(day):
        return set(
            collect_sorted_values(
                plan_requests(spark, "https://service.test", date(2025, 6, day), 3),
                "request_id",
            )
        )

    assert (
        get_request_ids(1) == get_request_ids(1)
        and len(get_request_ids(1) | get_request_ids(2)) == 6
    )


def test_each_recorded_body_is_read_once_and_shuffled_once(
    spark, feed, tmp_path, as_if_large
):
    dataset = Dataset(spark, feed)
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(body):
        read_count.add(1)
        return body

    service = RecordedService(
        dataset.table("api_responses").withColumn("body", count_reads("body"))
    )
    extract(
        dataset.table("api_requests"),
        str(tmp_path / "raw"),
        service,
        failure_log=str(tmp_path / "failed"),
    )
    assert read_count.value == 3

    plan = executed_plan(service.call(dataset.table("api_requests"), 1))
    assert plan.count("Exchange") == 2 and plan.count("FileScan") == 2


def test_host_rate_limit_applies_across_tasks(spark, tmp_path, calls):
    def transport(url, _):
        (calls / f"{time.time()}").touch()
        return Reply(200, "{}")

    throttled_service = LiveService(tasks=2, calls_per_second=20, transport=transport)
    assert (
        extract(
            make_requests_df(spark, *"abcdefghijklmnopqrstuv"),
            str(tmp_path / "raw"),
            throttled_service,
        ).landed
        == 22
    )
    call_times = [float(file.name) for file in calls.iterdir()]
    assert max(call_times) - min(call_times) > 0.9


def test_backfill_requests_can_be_extracted_into_same_zone(spark, feed, tmp_path):
    dataset = Dataset(spark, feed)
    output_paths = {
        "zone": str(tmp_path / "raw"),
        "failure_log": str(tmp_path / "failed"),
    }
    requests_df = with_record_count(dataset.table("api_requests"), 3)
    responses_df = dataset.table("api_responses")
    extract(requests_df, service=RecordedService(responses_df), **output_paths)

    backfill_df = losses.build_backfill_requests(
        losses.compute_request_yields(requests_df, responses_df)
    )
    echo_service = LiveService(
        tasks=1, transport=lambda url, _: Reply(200, url.rpartition("=")[2])
    )
    assert extract(backfill_df, service=echo_service, **output_paths) == ExtractReport(
        3, 0, 0, 3
    )
    assert extract(backfill_df, service=echo_service, **output_paths) == ExtractReport(
        3, 3, 0, 0
    )
    next_day_df = raw_zone.read(spark, output_paths["zone"]).filter(
        F.col("run_date") == date(2025, 6, 6)
    )
    assert collect_sorted_values(next_day_df, "payload") == [b"2", b"2", b"3"]
