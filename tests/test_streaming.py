"""Tests for streaming restarts, micro-batch replays and varying batch boundaries. All rows are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from queue import Queue

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rosterline import plans
from rosterline.plans import streams
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset
from rosterline.streaming import fetches, increments, loads, records
from rosterline.streaming.loads import load_new_objects
from rosterline.streaming.replay import replay
from tests.made_up import START, at, make_envelope, make_df, make_raw_object
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    collect_sorted_values,
)

STREAM_PLANS = [
    name
    for name, plan in plans.catalog().items()
    if plan.__module__ == streams.__name__
]


@pytest.mark.parametrize("name", STREAM_PLANS)
def test_results_are_unaffected_by_post_commit_crashes_and_batch_boundaries(
    spark, data_dirs, monkeypatch, name
):
    def crash_and_restart(stream, target, progress, apply, every):
        def commit_and_crash(batch_df, load_id):
            apply(batch_df, load_id)
            raise OSError("lost before the progress was saved")

        try:
            increments.apply_increments(stream, target, progress, commit_and_crash)
        except StreamingQueryException:
            crashes.append(name)
        increments.apply_increments(
            stream, Warehouse(spark, target.root), progress, apply
        )

    crashes = []
    for module in (fetches, loads, records):
        monkeypatch.setattr(module, "apply_increments", crash_and_restart)
    monkeypatch.setattr(streams, "replay", partial(replay, deliveries=3))
    data_dir = data_dirs["awkward"]
    assert_matches_sql(
        plans.catalog()[name](spark, data_dir), plans.expected_sql(name), data_dir
    )
    assert len(crashes) == 3


def test_loads_only_new_raw_zone_files(spark, tmp_path, warehouse):
    zone_dir = str(tmp_path / "raw")
    checkpoint_dir = str(tmp_path / "progress")

    def land_and_load(*payloads):
        if payloads:
            objects_df = make_df(
                spark,
                "raw_objects",
                [make_raw_object(i, payload) for i, payload in enumerate(payloads)],
            )
            raw_zone.land(objects_df.withColumn("run_date", F.current_date()), zone_dir)
        reports = load_new_objects(
            raw_zone.stream(spark, zone_dir), warehouse, checkpoint_dir
        )
        return [(report.rows_added["users"], report.rejected) for report in reports]

    assert land_and_load(make_envelope("a@x"), "{") == [(1, {"not_json": 1})]
    assert land_and_load() == []
    assert land_and_load(make_envelope("b@x", "b@x")) == [(2, {})]
    assert collect_sorted_values(warehouse.read("users"), "email") == [
        "a@x",
        "b@x",
        "b@x",
    ]


def test_two_streams_can_write_to_same_sink(spark, tmp_path, warehouse):
    for name in ("east", "west"):
        objects_df = make_df(
            spark, "raw_objects", [make_raw_object(1, make_envelope(f"{name}@x"))]
        )
        raw_zone.land(raw_zone.with_run_date(objects_df), str(tmp_path / name))
        load_new_objects(
            raw_zone.stream(spark, str(tmp_path / name)),
            warehouse,
            str(tmp_path / f"{name}-progress"),
        )
    assert collect_sorted_values(warehouse.read("users"), "email") == [
        "east@x",
        "west@x",
    ]


def test_micro_batches_use_adaptive_query_execution(
    spark, data_dirs, tmp_path, warehouse
):
    def record_aqe_setting(batch_df, _):
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    aqe_settings = []
    for source in replay(
        api_requests=Dataset(spark, data_dirs["awkward"]).table("api_requests")
    ):
        increments.apply_increments(
            source.stream("api_requests"),
            warehouse,
            str(tmp_path / "progress"),
            record_aqe_setting,
        )
    assert aqe_settings == ["true", "true"]


def test_late_records_are_quarantined_once_despite_checkpoint_loss(
    spark, data_dirs, tmp_path, warehouse
):
    records_df = Dataset(spark, data_dirs["awkward"]).table("person_records")
    for i, source in enumerate(replay(person_records=records_df)):
        records.monitor_intake(
            source.stream("person_records"), warehouse, str(tmp_path / f"progress-{i}")
        )
    late_df = records_df.filter(
        "unix_micros(landed_at) - unix_micros(fetched_at) > 3600e6"
    ).distinct()
    row_json_expr = "to_json(struct(*)) AS row"
    assert_same_rows(
        collect_rows(warehouse.read(records.LATE_TABLE).selectExpr(row_json_expr)),
        collect_rows(late_df.selectExpr(row_json_expr)),
    )


def test_early_response_is_buffered_until_request_arrives(spark, tmp_path, warehouse):
    def append_and_match(**rows_by_table):
        for table in ("api_requests", "api_responses"):
            make_df(spark, table, rows_by_table.get(table, [])).write.parquet(
                f"{tmp_path}/{table}.parquet", "append"
            )
        stream_dfs = [
            Dataset(spark, str(tmp_path)).stream(table)
            for table in ("api_requests", "api_responses")
        ]
        fetches.match_answers(*stream_dfs, warehouse, str(tmp_path / "progress"))
        return (
            collect_sorted_values(fetches.read_matches(warehouse), "attempt"),
            fetches.read_unmatched_responses(warehouse).count(),
        )

    def make_response_rows(attempt, minutes):
        return [
            {
                "request_id": 1,
                "attempt": attempt,
                "answered_at": at(minutes=minutes),
                "http_status": 200,
            }
        ]

    assert append_and_match(api_responses=make_response_rows(2, 6)) == ([], 1)
    assert append_and_match(
        api_requests=[
            {"request_id": 1, "url": "https://service.test", "scheduled_at": START}
        ]
    ) == ([2], 0)
    assert append_and_match(api_responses=make_response_rows(1, 1)) == ([1], 0)


def test_small_micro_batches_do_not_rewrite_large_table(spark, warehouse):
    table = increments.MergedTable(
        "highest", lambda df: df.groupBy("id").agg(F.max("value").alias("value"))
    )

    def merge_range(start, end, value):
        table.merge(
            spark.range(start, end).withColumn("value", F.lit(value)), warehouse
        )
        row_counts = [
            sum(warehouse.rows_per_write(name))
            for name in (table.name, table.side_table)
        ]
        return row_counts, dict(
            table.read(warehouse).groupBy("value").count().collect()
        )

    assert merge_range(0, 1000, 1) == ([1000, 0], {1: 1000})
    files_before = warehouse.read(table.name).inputFiles()
    assert merge_range(0, 40, 3) == ([1000, 40], {1: 960, 3: 40})
    warehouse.compact(table.side_table)
    assert merge_range(20, 60, 2) == ([1000, 80], {1: 940, 2: 20, 3: 40})
    assert warehouse.read(table.name).inputFiles() == files_before
    assert merge_range(980, 1020, 0) == ([1020, 0], {0: 20, 1: 940, 2: 20, 3: 40})


@pytest.mark.parametrize(
    ("name", "module", "table"),
    [
        ("stream_contact_upsert", records, "CONTACTS"),
        ("stream_request_answers", fetches, "MATCHES"),
    ],
)
def test_merge_on_read_matches_expected_results(
    spark, data_dirs, monkeypatch, name, module, table
):
    monkeypatch.setattr(module, table, replace(getattr(module, table), rewrite_at=100))
    monkeypatch.setattr(streams, "replay", partial(replay, deliveries=3))
    data_dir = data_dirs["awkward"]
    assert_matches_sql(
        plans.catalog()[name](spark, data_dir), plans.expected_sql(name), data_dir
    )


def test_streaming_handles_duplicate_json_keys_like_batch(spark, tmp_path, warehouse):
    payload = '{"results": [{"dob": "overruled", "dob": null, "email": "a@x"}]}'
    (source,) = replay(
        deliveries=1,
        raw_objects=make_df(spark, "raw_objects", [make_raw_object(1, payload)]),
    )
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    load_new_objects(
        source.stream("raw_objects"), warehouse, str(tmp_path / "progress")
    )
    assert collect_sorted_values(warehouse.read("users"), "email") == ["a@x"]


def test_long_running_job_processes_new_files_until_stopped(spark, tmp_path, warehouse):
    sources = replay(
        api_requests=make_df(
            spark, "api_requests", [{"request_id": n} for n in range(4)]
        ).coalesce(1)
    )
    stream_df = next(sources).stream("api_requests")
    batch_sizes = Queue()

    def record_batch_size(batch_df, _):
        batch_sizes.put(batch_df.count())

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            increments.apply_increments,
            stream_df,
            warehouse,
            str(tmp_path / "progress"),
            record_batch_size,
            "1 second",
        )
        try:
            assert batch_sizes.get(timeout=120) == 2
            next(sources)
            assert batch_sizes.get(timeout=120) == 2 and not future.done()
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result() is None
