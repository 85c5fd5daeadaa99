"""Tests for multi-table Parquet transactions: atomic commits, replays, conflicts and cleanup."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem
from rosterline.session import run_concurrently
from rosterline.sinks import IncrementId
from rosterline.sinks.warehouse import Append, CommitConflict, Replace, Warehouse
from tests.support import data_files, executed_plan, collect_sorted_values


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def with_parity(df):
    return df.withColumn("parity", F.col("id") % 2)


def test_append_writes_all_tables_and_returns_row_counts(spark, warehouse):
    assert warehouse.append({"a": spark.range(3), "b": spark.range(0)}) == {
        "a": 3,
        "b": 0,
    }
    assert warehouse.append({"a": spark.range(2), "b": spark.range(1)}) == {
        "a": 2,
        "b": 1,
    }
    assert collect_sorted_values(reopen_warehouse(warehouse).read("a"), "id") == [
        0,
        0,
        1,
        1,
        2,
    ]
    assert collect_sorted_values(reopen_warehouse(warehouse).read("b"), "id") == [0]


def test_failed_write_raises_and_rolls_back(spark, warehouse):
    tables = dict.fromkeys("abcd", spark.range(2))
    warehouse.append(tables)
    files_before = data_files(warehouse.root)

    failing_df = spark.range(2).selectExpr(
        "IF(id = 1, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.append(tables | {"d": failing_df}, "x")

    assert data_files(warehouse.root) == files_before
    assert [reopen_warehouse(warehouse).read(table).count() for table in tables] == [
        2,
        2,
        2,
        2,
    ]
    assert warehouse.append(tables, "x") == dict.fromkeys(tables, 2)


def test_load_ids_persist_across_restarts(spark, warehouse):
    warehouse.append({"a": spark.range(2)}, "monday")
    assert reopen_warehouse(warehouse).append({"a": spark.range(2)}, "monday") == {
        "a": 0
    }
    assert reopen_warehouse(warehouse).append({"a": spark.range(2)}, "tuesday") == {
        "a": 2
    }
    assert reopen_warehouse(warehouse).read("a").count() == 4


def test_staged_rows_are_invisible_and_failed_check_aborts_commit(spark, warehouse):
    warehouse.append({"a": spark.range(1)})

    def reject_commit(staged_tables):
        raise ValueError(
            f"{staged_tables['a'].count()} staged, {reopen_warehouse(warehouse).read('a').count()} visible"
        )

    with pytest.raises(ValueError, match="6 staged, 1 visible"):
        warehouse.commit({"a": Append(spark.range(5))}, check=reject_commit)
    assert reopen_warehouse(warehouse).read("a").count() == 1


def test_replace_conflicts_with_concurrent_append(spark, warehouse):
    warehouse.append({"a": spark.range(1)})
    rewritten_df = warehouse.read("a").distinct()
    reopen_warehouse(warehouse).append({"a": spark.range(5, 7)})
    with pytest.raises(CommitConflict):
        warehouse.commit({"a": Replace(rewritten_df)})
    assert collect_sorted_values(warehouse.read("a"), "id") == [0, 5, 6]


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    warehouse.commit({"a": Append(with_parity(spark.range(4)), "parity")})
    even_files = warehouse.read("a", [0]).inputFiles()

    warehouse.commit({"a": Replace(with_parity(spark.range(9, 10)), "parity", [1])})
    assert collect_sorted_values(warehouse.read("a"), "id") == [0, 2, 9]
    assert warehouse.read("a", [0]).inputFiles() == even_files
    assert "PartitionFilters: [isnotnull(parity" in executed_plan(
        warehouse.read("a").filter("parity = 1")
    )

    warehouse.commit({"a": Replace(with_parity(spark.range(0)), "parity", [0, 1])})
    assert warehouse.read("a").collect() == []


@pytest.mark.parametrize(
    "change",
    [
        lambda df: Replace(df, "parity", [1]),
        lambda df: Append(df),
        lambda df: Append(df.withColumn("extra", F.lit(1)), "parity"),
        lambda df: Append(df.withColumn("id", F.lit("text")), "parity"),
    ],
    ids=[
        "outside its partitions",
        "other partitioning",
        "unknown column",
        "other type",
    ],
)
def test_rejects_schema_and_partition_mismatches(spark, warehouse, change):
    df = with_parity(spark.range(4))
    warehouse.commit({"a": Append(df, "parity")})
    with pytest.raises(ValueError):
        warehouse.commit({"a": change(df)})
    assert reopen_warehouse(warehouse).read("a").count() == 4


def test_append_fills_missing_columns_with_null(spark, warehouse):
    warehouse.append({"a": spark.range(1).withColumn("note", F.lit("x"))})
    warehouse.append({"a": spark.range(1)})
    assert collect_sorted_values(warehouse.read("a"), "note") == ["x", None]


def test_purge_deletes_only_files_from_current_run(spark, warehouse):
    reopen_warehouse(warehouse).append({"a": spark.range(1)})
    previous_run_files = data_files(warehouse.root)
    warehouse.refresh()
    warehouse.append({"a": spark.range(1)})
    current_run_files = data_files(warehouse.root) - previous_run_files
    warehouse.commit({"a": Replace(spark.range(7, 8))})

    assert set(map(Path, warehouse.purge())) == {
        file.parent for file in previous_run_files
    }
    assert previous_run_files <= data_files(
        warehouse.root
    ) and not current_run_files & data_files(warehouse.root)
    assert collect_sorted_values(warehouse.read("a"), "id") == [7]


def test_purge_deletes_only_replaced_partition(spark, warehouse):
    warehouse.commit({"a": Append(with_parity(spark.range(4)), "parity")})
    warehouse.commit({"a": Replace(with_parity(spark.range(9, 10)), "parity", [1])})
    assert warehouse.purge() == []
    assert collect_sorted_values(
        spark.read.parquet(*map(str, data_files(warehouse.root))), "id"
    ) == [0, 2, 9]


def test_caller_supplied_path_cannot_be_removed(spark, tmp_path):
    with pytest.raises(PermissionError):
        FileSystem(spark, str(tmp_path)).remove(str(tmp_path))
    assert tmp_path.exists()


def test_concurrent_appends_both_commit(spark, warehouse):
    reopen_warehouse(warehouse).append({"a": spark.range(1)}, "east")
    warehouse.append({"a": spark.range(5, 6)}, "west")
    assert collect_sorted_values(reopen_warehouse(warehouse).read("a"), "id") == [0, 5]
    assert reopen_warehouse(warehouse).has_load("east") and reopen_warehouse(
        warehouse
    ).has_load("west")


def test_concurrent_writers_do_not_lose_commits(spark, warehouse):
    def commit_repeatedly(writer_id):
        writer_warehouse = reopen_warehouse(warehouse)
        for i in range(15):
            writer_warehouse.commit({}, f"{writer_id}-{i}")

    run_concurrently(spark, commit_repeatedly, range(8))
    warehouse.refresh()
    assert all(
        warehouse.has_load(f"{writer_id}-{i}")
        for writer_id in range(8)
        for i in range(15)
    )


def test_concurrent_append_with_same_load_id_conflicts(spark, warehouse):
    reopen_warehouse(warehouse).append({"a": spark.range(1)}, "monday")
    files_before = data_files(warehouse.root)
    with pytest.raises(CommitConflict):
        warehouse.append({"a": spark.range(1)}, "monday")
    assert data_files(warehouse.root) == files_before


def test_append_based_on_stale_read_conflicts(spark, warehouse):
    new_rows_df = spark.range(3).subtract(warehouse.read("a", like=spark.range(0)))
    reopen_warehouse(warehouse).append({"a": spark.range(1)})
    with pytest.raises(CommitConflict):
        warehouse.append({"a": new_rows_df})


def test_commit_file_size_does_not_grow_with_micro_batch_count(warehouse):
    for batch_id in range(10, 50):
        warehouse.commit({}, IncrementId("feed", batch_id))
        assert reopen_warehouse(warehouse).has_load(IncrementId("feed", batch_id))
    assert reopen_warehouse(warehouse).has_load(IncrementId("feed", 20))
    assert not reopen_warehouse(warehouse).has_load(IncrementId("feed", 50))
    assert not reopen_warehouse(warehouse).has_load(IncrementId("other", 0))
    commit_files = sorted(Path(warehouse.root, "_commits").glob("*/commit.json"))
    assert commit_files[-1].stat().st_size == commit_files[10].stat().st_size


def test_compaction_preserves_rows_and_reduces_file_count(spark, warehouse):
    for i in range(3):
        warehouse.append({"a": spark.range(2 * i, 2 * i + 2)})
    assert (warehouse.rows_per_write("a"), warehouse.compact("a")) == ([2, 2, 2], 6)
    assert collect_sorted_values(warehouse.read("a"), "id") == list(range(6))
    assert len(warehouse.read("a").inputFiles()) == 1


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(LookupError):
        warehouse.read("nowhere")
