"""Tests for writing the flat table partitioned by date. All person records are synthetic."""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterline.functions.time import utc_date
from rosterline.jobs import flat_table
from rosterline.operators.by_date import distinct_by_date
from rosterline.session import setting, write_counted
from tests.support import assert_same_rows, data_files, executed_plan, collect_rows

FIRST, LAST = date(1970, 1, 1), date(1970, 1, 10)


@pytest.fixture
def small_tasks(spark):
    """Lower the advisory partition size to about 1,000 rows per task."""
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "40k"):
        yield


def people(
    spark, num_rows, record_id="id", day="record_id % 10", email="string(record_id)"
):
    records_df = spark.range(num_rows).selectExpr("id", f"{record_id} AS record_id")
    return records_df.selectExpr(
        "record_id",
        f"timestamp_seconds(({day}) * 86400) AS fetched_at",
        f"{email} AS email",
    )


def with_run_date(df):
    return df.withColumn("run_date", utc_date("fetched_at"))


def test_writes_one_file_per_date_with_single_shuffle(spark, warehouse, monkeypatch):
    shuffle_counts = []

    def spy_write_counted(df, write):
        shuffle_counts.append(executed_plan(df).count("- Exchange "))
        return write_counted(df, write)

    monkeypatch.setattr("rosterline.sinks.warehouse.write_counted", spy_write_counted)
    duplicated_df = people(spark, 2000, record_id="id DIV 2")
    assert (
        flat_table.append_by_date(duplicated_df, warehouse)
        == flat_table.backfill(duplicated_df, warehouse, FIRST, LAST)
        == 1000
    )
    assert shuffle_counts == [1, 1]
    assert len(warehouse.read(flat_table.BY_DATE_TABLE).inputFiles()) == 10


@pytest.mark.parametrize("count", [0, 200, 30_000])
def test_removes_only_exact_duplicates_including_rows_with_nulls(
    spark, warehouse, small_tasks, count
):
    df = people(
        spark,
        count,
        "nullif(id % 5, 0)",
        "nullif(id % 4, 0)",
        "array('a@x', '', NULL)[int(id % 3)]",
    )
    assert flat_table.append_by_date(df, warehouse) == min(count, 60)
    assert_same_rows(
        collect_rows(warehouse.read(flat_table.BY_DATE_TABLE)),
        collect_rows(with_run_date(df.distinct())),
    )


def test_large_date_partition_is_split_into_evenly_sized_files(
    spark, warehouse, small_tasks
):
    flat_table.append_by_date(
        people(spark, 14_500, day="IF(id < 10000, 0, 1 + id % 9)"), warehouse
    )
    files = data_files(warehouse.root)
    assert sorted(Counter(file.parent.name for file in files).values()) == [1] * 9 + [
        10
    ]
    assert max(pq.read_metadata(file).num_rows for file in files) < 1200


def test_hot_key_is_deduplicated_before_shuffle(spark, small_tasks):
    df = with_run_date(people(spark, 15_000, record_id="IF(id % 3 = 0, 7, id)"))
    deduplicated_df = distinct_by_date(df, "record_id")
    assert_same_rows(collect_rows(deduplicated_df), collect_rows(df.distinct()))
    assert (
        "HashAggregate" in executed_plan(deduplicated_df).rpartition("- Exchange ")[2]
    )
    dates_per_partition_df = deduplicated_df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("run_date").alias("dates")
    )
    assert {row.dates for row in dates_per_partition_df.collect()} == {1}
