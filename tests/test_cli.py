"""End-to-end tests for every CLI command. All people, passwords and API responses are synthetic."""

from argparse import Namespace
from datetime import date

import pytest

from rosterline import cli
from rosterline.cli.options import resolve_target
from rosterline.jobs import flat_table
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset
from rosterline.streaming import records
from tests.support import data_files, collect_sorted_values


def test_extract_load_and_ingest_commands(spark, feed, tmp_path, capsys):
    source_args = f"--requests {feed}/api_requests.parquet --recorded {feed}/api_responses.parquet"
    cli.main(f"extract {source_args} --zone {tmp_path}/raw --attempts 2".split())
    cli.main(f"load --zone {tmp_path}/raw --warehouse {tmp_path}/loaded".split())
    path_args = f"--zone {tmp_path}/daily --warehouse {tmp_path}/ingested --state {tmp_path}/state"
    cli.main(f"ingest {source_args} {path_args}".split())
    assert "failed=0, landed=3" in capsys.readouterr().out
    assert collect_sorted_values(
        Warehouse(spark, f"{tmp_path}/loaded").read("users"), "email"
    ) == ["a@x", "retry@x"]
    assert collect_sorted_values(
        Warehouse(spark, f"{tmp_path}/ingested").read("users"), "email"
    ) == ["a@x"]


def test_backfill_and_run_commands(spark, feed, tmp_path):
    cli.main(
        f"backfill 2025-06-06 2025-06-07 --data {feed} --warehouse {tmp_path}/flat".split()
    )
    cli.main(f"run flatten_people --data {feed} --output {tmp_path}/result".split())
    assert collect_sorted_values(
        Warehouse(spark, f"{tmp_path}/flat").read(flat_table.BY_DATE_TABLE), "record_id"
    ) == [2]
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/result"), "record_id"
    ) == [1, 2]


@pytest.fixture
def zone(tmp_path):
    """Create a raw zone with one document per file and the storage timestamp in each file name."""
    (tmp_path / "raw").mkdir()
    text = '{"results": [{"email": "gone@x"}, {"email": "a@x", "login": {"password": "hunter"}}]}'
    for time in ("02:42:14.817700", "03:00:00"):
        (tmp_path / "raw" / f"people2025-06-02 {time}.json").write_text(text)
    return str(tmp_path / "raw")


@pytest.mark.parametrize(
    ("policy", "rows"), [("quarantine", 4), ("daily-batches", 4), ("new-content", 2)]
)
def test_load_with_command_applies_policy(spark, zone, warehouse, policy, rows):
    cli.main(f"load-with {policy} --zone {zone} --warehouse {warehouse.root}".split())
    assert Warehouse(spark, warehouse.root).read("users").count() == rows


def test_load_folder_command_is_idempotent(spark, zone, warehouse, tmp_path):
    for _ in range(2):
        cli.main(
            f"load-folder --zone {zone} --warehouse {warehouse.root} --progress {tmp_path}/progress".split()
        )
    assert Warehouse(spark, warehouse.root).read("users").count() == 4


def test_compact_erase_raw_and_redact_commands(spark, feed, zone, tmp_path):
    cli.main(
        f"compact --zone {zone} --to {tmp_path}/packed --key-prefix file:{zone}/people".split()
    )
    cli.main(
        f"erase-raw --data {feed} --zone {tmp_path}/packed --to {tmp_path}/erased".split()
    )
    cli.main(f"redact --zone {tmp_path}/erased --to {tmp_path}/copy".split())
    assert (
        collect_sorted_values(raw_zone.read(spark, f"{tmp_path}/erased"), "run_date")
        == [date(2025, 6, 2)] * 2
    )
    redacted_df = raw_zone.read(spark, f"{tmp_path}/copy/shared=true")
    assert (
        collect_sorted_values(redacted_df, "payload")
        == [b'{"results":[{"email":"a@x","login":{}}]}'] * 2
    )


def test_import_dedupe_and_erase_commands(spark, feed, warehouse, capsys):
    path_args = f"--data {feed} --warehouse {warehouse.root}"
    cli.main(
        f"import person_records db_users db_addresses db_logins db_contacts {path_args}".split()
    )
    cli.main(f"dedupe --warehouse {warehouse.root}".split())
    cli.main(f"erase {path_args}".split())
    assert collect_sorted_values(
        Warehouse(spark, warehouse.root).read("users"), "email"
    ) == ["twice@x"]
    assert f"{warehouse.root}/person_records/_segment=" in capsys.readouterr().out


def test_tidy_command_lists_obsolete_directories_without_deleting_them(
    spark, warehouse, capsys
):
    for _ in range(2):
        warehouse.append({"numbers": spark.range(2)})
    old_files = data_files(warehouse.root)
    cli.main(f"tidy numbers --warehouse {warehouse.root}".split())
    assert set(capsys.readouterr().out.split()) == {
        str(file.parent) for file in old_files
    }
    assert old_files < data_files(warehouse.root)
    assert collect_sorted_values(
        Warehouse(spark, warehouse.root).read("numbers"), "id"
    ) == [0, 0, 1, 1]


def test_stream_command_resumes_from_checkpoint(spark, feed, tmp_path, warehouse):
    for _ in range(2):
        Dataset(spark, feed).table("person_records").write.parquet(
            f"{tmp_path}/person_records.parquet", "append"
        )
        cli.main(
            f"stream users --data {tmp_path} --warehouse {warehouse.root} --progress {tmp_path}/progress".split()
        )
    assert collect_sorted_values(
        Warehouse(spark, warehouse.root).read(records.USERS_TABLE), "record_id"
    ) == [1, 2]


def test_jdbc_url_is_built_from_environment_variables(spark, monkeypatch):
    for key, value in {
        "HOST": "db.test",
        "DBNAME": "people",
        "USER": "loader",
        "PASSWORD": "hunter",
    }.items():
        monkeypatch.setenv(f"POSTGRES_{key}", value)
    monkeypatch.delenv("POSTGRES_PORT", raising=False)
    assert (
        resolve_target(spark, Namespace(warehouse=None)).url
        == "jdbc:postgresql://db.test:5432/people"
    )
