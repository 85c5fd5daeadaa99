"""Tests for incremental loads from a folder of standalone documents. All documents are synthetic."""

import json
import os

import pytest

from rosterline.jobs.folder_load import FolderLoader
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources import raw_zone
from tests.made_up import make_envelope, make_df, make_raw_object
from tests.support import executed_plan, collect_sorted_values


@pytest.fixture
def zone(tmp_path):
    (tmp_path / "raw").mkdir()
    return tmp_path / "raw"


@pytest.fixture
def job(spark, zone, tmp_path, warehouse):
    return FolderLoader(
        spark, str(zone), warehouse, str(tmp_path / "progress"), keys=["object_key"]
    )


def test_each_file_is_processed_once_regardless_of_name_or_mtime(job, zone, warehouse):
    (zone / "people 2025-06-02 02:42:14.json").write_text(make_envelope("a@x", "a@x"))
    (zone / "nothing").touch()
    job.run()
    (zone / "odd [1] 100%+é*").write_text(make_envelope("b@x"))
    (zone / "old.html").write_text("<html>")
    os.utime(zone / "old.html", (0, 0))
    job.run()

    assert job.run() == []
    outcomes_df = job.outcomes(warehouse).selectExpr(
        "substring_index(object_key, '/', -1)", "* EXCEPT (object_key)"
    )
    assert sorted(row[:4] for row in outcomes_df.collect()) == [
        ("nothing", 1, "empty", 0),
        ("odd [1] 100%+é*", 2, "loaded", 1),
        ("old.html", 2, "not_json", 0),
        ("people 2025-06-02 02:42:14.json", 1, "loaded", 2),
    ]


def test_next_run_recovers_from_failure_before_commit(
    job, zone, warehouse, monkeypatch
):
    def raise_storage_error(*args, **kwargs):
        raise OSError("storage is away")

    (zone / "first.json").write_text(make_envelope("a@x"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", raise_storage_error)
        job.run()
    (zone / "second.jsonl").write_text(
        f"{make_envelope('b@x')}\n{make_envelope('c@x')}"
    )

    assert [report.rows_added["users"] for report in job.run()] == [1, 2]
    assert collect_sorted_values(warehouse.read("users"), "email") == [
        "a@x",
        "b@x",
        "c@x",
    ]


def test_two_folders_load_into_same_warehouse(spark, tmp_path, warehouse):
    for name in ("east", "west"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "people 2025-06-02 02:42:14.json").write_text(
            make_envelope(f"{name}@x")
        )
        FolderLoader(
            spark, str(tmp_path / name), warehouse, str(tmp_path / f"{name}-progress")
        ).run()
    assert collect_sorted_values(warehouse.read("users"), "email") == [
        "east@x",
        "west@x",
    ]


def test_missing_folder_fails_run(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        FolderLoader(
            spark, str(tmp_path / "nowhere"), warehouse, str(tmp_path / "progress")
        ).run()


def test_large_files_are_spread_across_partitions(spark, zone):
    sizes = (
        [8 << 20] * 12
        + [100] * 200 * spark.sparkContext.defaultParallelism
        + [20_000, 300_000, 0]
    )
    for index, size in enumerate(sizes):
        (zone / f"{index}.json").write_bytes(b" " * size)

    files_df = raw_zone.loose_files(spark, str(zone)).rows()
    for objects_df in (raw_zone.read(spark, str(zone)), raw_zone.read_loose(files_df)):
        sizes_pdf = objects_df.selectExpr(
            "spark_partition_id() AS task", "length(payload) AS bytes"
        ).toPandas()
        assert sorted(sizes_pdf["bytes"]) == sorted(sizes)
        assert sizes_pdf.groupby("task")["bytes"].sum().max() <= 64 << 20


def test_files_of_all_sizes_are_read_in_one_scan(spark, zone):
    for size in (0, 100, 20_000, 300_000):
        (zone / f"{size}.json").write_bytes(b" " * size)

    files_df = raw_zone.loose_files(spark, str(zone)).rows()
    for objects_df in (raw_zone.read(spark, str(zone)), raw_zone.read_loose(files_df)):
        assert executed_plan(objects_df).count("content:binary") == 1
        assert objects_df.dtypes == spark.createDataFrame([], raw_zone.SCHEMA).dtypes
        assert objects_df.sparkSession is spark
    assert not [
        key
        for key in spark.conf.getAll
        if key.startswith(("spark.sql.files.", "spark.sql.hive."))
    ]


def test_empty_files_are_found_without_extra_scan_or_shuffle(spark, zone):
    sizes = {
        "full": 2,
        "nothing": 0,
        "02:42:14 [1] 100%+é*": 0,
        "lines.jsonl": 0,
        "day=1/nothing": 0,
        "day=1/full": 1,
    }
    (zone / "day=1").mkdir()
    for name, size in (sizes | {"_SUCCESS": 0, ".unfinished": 0}).items():
        (zone / name).write_bytes(b" " * size)

    files_df = raw_zone.loose_files(spark, str(zone)).rows()
    for objects_df in (raw_zone.read(spark, str(zone)), raw_zone.read_loose(files_df)):
        actual = [
            (row.object_key.removeprefix(f"file:{zone}/"), len(row.payload))
            for row in objects_df.collect()
        ]
        assert sorted(actual) == sorted(sizes.items())
        plan = executed_plan(objects_df)
        assert plan.count("FileScan binaryFile") == 1 and "Exchange" not in plan


def test_only_requested_standalone_files_are_reported_as_empty(spark, zone):
    for name in ("asked", "other", "packed.parquet"):
        (zone / name).touch()

    requested_df = (
        raw_zone.loose_files(spark, str(zone)).rows().where("object_key LIKE '%/asked'")
    )
    assert collect_sorted_values(raw_zone.read_loose(requested_df), "object_key") == [
        f"file:{zone}/asked"
    ]
    assert collect_sorted_values(raw_zone.read(spark, str(zone)), "object_key") == [
        f"file:{zone}/asked",
        f"file:{zone}/other",
    ]


def test_sizes_are_reported_without_reading_standalone_documents(spark, zone):
    def read_sizes():
        return raw_zone.read(spark, str(zone), with_sizes=True).select("size_bytes")

    raw_zone.land(
        raw_zone.with_run_date(
            make_df(spark, "raw_objects", [make_raw_object(1, "1")])
        ),
        str(zone),
    )
    assert collect_sorted_values(read_sizes(), "size_bytes") == [1]

    for name, content in {
        "nothing": b"",
        "broken": b"\xff\xfe",
        "lines.jsonl": '"é"\n\n12345'.encode(),
    }.items():
        (zone / name).write_bytes(content)
    assert collect_sorted_values(read_sizes(), "size_bytes") == [0, 1, 2, 4, 5]
    assert "content:binary" not in executed_plan(read_sizes())


def test_distinct_and_row_counts_share_one_scan(job, zone, warehouse):
    def get_outcomes():
        outcomes_df = job.outcomes(warehouse, distinct=("logins", "username"))
        return outcomes_df.select(
            "status", "users_rows", "logins_rows", "distinct_values"
        )

    (zone / "nothing").touch()
    job.run()
    assert get_outcomes().collect() == [("empty", 0, 0, 0)]

    for name, usernames in {
        "mixed": ["ada", "ada", "Ada", "", None],
        "nameless": [None],
        "no_one": [],
    }.items():
        (zone / name).write_text(
            json.dumps(
                {
                    "results": [
                        {"login": {"username": username}} for username in usernames
                    ]
                }
            )
        )
    job.run()
    expected = [
        ("empty", 0, 0, 0),
        ("loaded", 0, 0, 0),
        ("loaded", 1, 1, 0),
        ("loaded", 5, 5, 3),
    ]
    assert sorted(get_outcomes().collect()) == expected
    # One scan each for the four tables, the rejected objects and the file listing.
    assert executed_plan(get_outcomes()).count("FileScan parquet") == 6
