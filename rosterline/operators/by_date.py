"""Deduplicate and repartition rows for a date-partitioned table in a single shuffle."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.schemas import quoted

# Each date's rows are counted in hash buckets by key. A bucket that exceeds the mean by this fraction of the target
# partition size indicates skew from a heavily duplicated row.
_BUCKETS = 64
_SKEW_THRESHOLD = 0.25


def distinct_by_date(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of ``df`` in partitions of bounded size, each holding a single ``run_date``.

    ``key`` is a high-cardinality column used to spread a large date over several partitions and colocate duplicates.
    Rows that share a key but differ in other columns are all kept. Sizing the partitions reads only the key and date.
    """
    day = F.coalesce(F.unix_date("run_date"), F.lit(0))
    # Safe to collect: there is only one row per calendar date.
    date_stats = _compute_date_stats(df, day, key).collect()
    if skewed_days := [row.day for row in date_stats if row.has_hot_row]:
        # Partial aggregation drops duplicates map-side, before the shuffle can send them all to one task.
        df = df.filter(~day.isin(skewed_days)).union(
            df.filter(day.isin(skewed_days)).distinct()
        )

    def lookup_by_day(values: list[int]) -> Column:
        return F.map_from_arrays(
            F.lit([row.day for row in date_stats]), F.lit(values)
        ).cast("map<int, int>")[day]

    partition_counts = [row.tasks for row in date_stats]
    *partition_offsets, num_partitions = accumulate(partition_counts, initial=0)
    assigned_df = df.withColumn(
        "_task",
        lookup_by_day(partition_offsets)
        + F.pmod(F.hash(key), lookup_by_day(partition_counts)),
    )
    # Unlike an aggregate, a window needs no memory beyond the sort that the date-partitioned write already requires.
    dedup_window = Window.partitionBy(
        "run_date", key, *map(quoted, assigned_df.drop("run_date", key).columns)
    ).orderBy(key)
    numbered_df = assigned_df.repartitionById(num_partitions or 1, "_task").withColumn(
        "_copy", F.row_number().over(dedup_window)
    )
    return numbered_df.filter("_copy = 1").drop("_task", "_copy")


def _compute_date_stats(df: DataFrame, day: Column, key: str) -> DataFrame:
    """Return the required partition count (``tasks``) and a skew flag (``has_hot_row``) for each ``day``."""
    rows_per_partition = _estimate_rows_per_partition(df)
    bucket_counts = df.groupBy(day.alias("day"), F.pmod(F.hash(key), _BUCKETS)).count()
    return bucket_counts.groupBy("day").agg(
        F.ceil(F.sum("count") / rows_per_partition).alias("tasks"),
        (
            F.max("count") - F.sum("count") / _BUCKETS
            > _SKEW_THRESHOLD * rows_per_partition
        ).alias("has_hot_row"),
    )


def _estimate_rows_per_partition(df: DataFrame) -> int:
    """Estimate how many rows fit in the session's advisory partition size, using Spark's default row size."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    partition_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    return max(1, partition_bytes // df._jdf.schema().defaultSize())
