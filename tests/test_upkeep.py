"""Tests for the stored output and idempotency of maintenance jobs. All people and passwords are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterline.functions.time import utc_date
from rosterline.jobs import flat_table, identity, profiles, raw_upkeep, table_upkeep
from rosterline.operators.reshape import to_envelopes
from rosterline.person import PERSON
from rosterline.plans import expected_sql
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset
from tests.made_up import (
    START,
    at,
    make_envelope,
    make_flat_people_df,
    make_df,
    make_person,
    make_raw_object,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_files,
    executed_plan,
    collect_rows,
    collect_sorted_values,
)


@pytest.fixture
def data(spark, data_dirs):
    return Dataset(spark, data_dirs["awkward"])


def test_repeated_user_upsert_leaves_values_unchanged(data, warehouse):
    warehouse.append(data.loaded_tables("users"))
    first_counts = table_upkeep.merge_users(data.people(), warehouse)
    merged_rows = collect_rows(warehouse.read("users").drop("action"))
    second_counts = table_upkeep.merge_users(data.people(), warehouse)
    assert second_counts == {
        "inserted": 0,
        "updated": first_counts["inserted"] + first_counts["updated"],
        "kept": first_counts["kept"],
    }
    assert_same_rows(collect_rows(warehouse.read("users").drop("action")), merged_rows)


def test_deduplication_reports_counts_and_is_idempotent(data, warehouse):
    tables = data.loaded_tables()
    warehouse.append(tables)
    duplicate_counts = {
        name: df.count() - df.distinct().count() for name, df in tables.items()
    }
    assert table_upkeep.deduplicate_tables(warehouse) == duplicate_counts
    deduplicated_rows = collect_rows(warehouse.read("logins"))
    assert table_upkeep.deduplicate_tables(warehouse) == dict.fromkeys(tables, 0)
    assert_same_rows(collect_rows(warehouse.read("logins")), deduplicated_rows)


def test_row_reloaded_after_merge_is_deduplicated(spark, warehouse):
    tables = {"users": make_df(spark, "db_users", [{"email": "a@x"}])}
    warehouse.append(tables)
    table_upkeep.merge_users(make_flat_people_df(spark, []), warehouse)
    warehouse.append(tables)
    assert table_upkeep.deduplicate_tables(warehouse, tables) == {"users": 1}


def test_street_number_repair_finds_nothing_to_fix_on_rerun(data, warehouse):
    (row_count,) = warehouse.append(data.loaded_tables("addresses")).values()
    assert [table_upkeep.mend_street_numbers(warehouse) for _ in range(2)] == [
        row_count,
        row_count,
    ]
    assert warehouse.read("addresses").filter("repaired").isEmpty()


def test_backfill_overwrites_only_target_dates_and_is_idempotent(spark, warehouse):
    flat_table.append_by_date(
        make_flat_people_df(
            spark, [make_person(day, at(days=day)) for day in range(3)]
        ),
        warehouse,
    )
    untouched_files = warehouse.read(
        flat_table.BY_DATE_TABLE, [date(2025, 6, 5)]
    ).inputFiles()
    boundary_rows = [
        make_person(10, at(days=1, microseconds=-1)),
        *[make_person(11, at(days=1))] * 2,
        make_person(12, at(days=3)),
    ]
    for _ in range(2):
        assert (
            flat_table.backfill(
                make_flat_people_df(spark, boundary_rows),
                warehouse,
                date(2025, 6, 6),
                date(2025, 6, 7),
            )
            == 1
        )
        assert collect_sorted_values(
            warehouse.read(flat_table.BY_DATE_TABLE), "record_id"
        ) == [0, 11]
    assert (
        warehouse.read(flat_table.BY_DATE_TABLE, [date(2025, 6, 5)]).inputFiles()
        == untouched_files
    )


def test_adding_fields_preserves_existing_rows_and_columns(data, warehouse):
    objects_df = data.table("raw_objects")
    flat_table.append_objects(objects_df, warehouse)
    rows_before = collect_rows(warehouse.read(flat_table.FLAT_TABLE))
    new_columns = {"mail": flat_table.NewField("consent.mail", "boolean")}
    flat_table.add_fields(objects_df.filter("object_id < 5"), warehouse, new_columns)
    assert_same_rows(
        collect_rows(warehouse.read(flat_table.FLAT_TABLE).drop("mail")), rows_before
    )
    assert collect_sorted_values(
        warehouse.read(flat_table.FLAT_TABLE).filter("mail"), "object_id"
    ) == [2]


def test_late_record_splits_address_version(spark, warehouse):
    def merge_batch(*observations):
        rows = [
            make_person(day, at(days=day), login_uuid=login_uuid, city=city)
            for login_uuid, day, city in observations
        ]
        profiles.merge_address_history(make_flat_people_df(spark, rows), warehouse)
        history_df = warehouse.read(profiles.ADDRESS_HISTORY_TABLE).sort(
            "login_uuid", "version_no"
        )
        return [
            (row["city"], (row["valid_from"] - START).days, row["is_current"])
            for row in collect_rows(history_df)
        ]

    assert merge_batch(("a", 0, "Old"), ("a", 9, "Old"), ("b", 1, "Far")) == [
        ("Old", 0, True),
        ("Far", 1, True),
    ]
    for _ in range(2):
        assert merge_batch(("a", 4, "New")) == [
            ("Old", 0, False),
            ("New", 4, False),
            ("Old", 9, True),
            ("Far", 1, True),
        ]


def test_address_history_is_independent_of_batch_order(data, warehouse):
    people_df = data.people().withColumn("day", F.dayofmonth(utc_date("fetched_at")))
    for batch_filter in (
        "day < 17 AND pos > 0",
        "day > 21",
        "day < 10 AND pos = 0",
        "day BETWEEN 10 AND 21",
        "false",
    ):
        profiles.merge_address_history(people_df.filter(batch_filter), warehouse)
    assert_matches_sql(
        warehouse.read(profiles.ADDRESS_HISTORY_TABLE),
        expected_sql("address_history"),
        data.folder,
    )


def test_master_record_counts_match_cluster_mapping(data, warehouse):
    identity.write_master_records(data.people(), warehouse)
    cluster_sizes_df = (
        warehouse.read(identity.CLUSTERS_TABLE)
        .groupBy("cluster_id")
        .agg(F.count("*").alias("records"))
    )
    assert_same_rows(
        collect_rows(cluster_sizes_df),
        collect_rows(
            warehouse.read(identity.MASTER_TABLE).select("cluster_id", "records")
        ),
    )


def test_compaction_writes_one_file_per_run_date(data, tmp_path):
    compacted_df = raw_upkeep.compact(
        data.table("raw_objects").repartition(7), str(tmp_path / "packed")
    )
    assert (
        len(data_files(tmp_path)) == compacted_df.select("run_date").distinct().count()
    )


def test_compaction_preserves_run_date_of_response_stored_after_midnight(
    spark, tmp_path
):
    objects_df = make_df(spark, "raw_objects", [make_raw_object(1, "{}", at(days=1))])
    compacted_df = raw_upkeep.compact(
        objects_df.withColumn("run_date", F.lit(START.date())), str(tmp_path / "packed")
    )
    assert collect_sorted_values(compacted_df, "run_date") == [START.date()]


def test_compaction_detects_duplicated_object(data, tmp_path, monkeypatch):
    def land_with_duplicate(df, zone, **kwargs):
        return original_land(df.union(df.limit(1)), zone, **kwargs)

    original_land = raw_zone.land
    monkeypatch.setattr(raw_zone, "land", land_with_duplicate)
    with pytest.raises(RuntimeError, match="same objects"):
        raw_upkeep.compact(data.table("raw_objects"), str(tmp_path / "packed"))


def test_builds_one_envelope_per_batch_with_single_shuffle(spark):
    rows = [
        make_person(-1, batch_id=1),
        *(make_person(i, batch_id=77, email=str(i)) for i in range(3_000)),
    ]
    envelopes_df = to_envelopes(make_df(spark, "person_records", rows * 2), PERSON)

    plan = executed_plan(envelopes_df)
    assert plan.count("Exchange") == 1 and "Window" not in plan
    small_batch, large_batch = sorted(envelopes_df.collect())
    assert (small_batch.batch_id, small_batch.records, large_batch.records) == (
        1,
        1,
        3_000,
    )
    assert [
        record["email"] for record in json.loads(large_batch.body)["results"]
    ] == list(map(str, range(3_000)))


def test_oversized_batch_error_includes_batch_id(spark, tmp_path, monkeypatch):
    def simulate_buffer_overflow(df, model):
        return df.select(
            F.raise_error("cannot grow the buffer").cast("string").alias("body")
        )

    monkeypatch.setattr(raw_upkeep, "to_envelopes", simulate_buffer_overflow)
    monkeypatch.setattr(raw_upkeep, "MAX_VALUE_BYTES", 5_000)
    records_df = make_df(
        spark,
        "person_records",
        [make_person(1, batch_id=1), make_person(2, batch_id=77, email="x" * 5_000)],
    )
    with pytest.raises(ValueError, match="batch 77"):
        raw_upkeep.write_envelopes(records_df, str(tmp_path / "envelopes"))
    assert not (tmp_path / "envelopes").exists()
