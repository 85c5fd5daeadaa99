"""Replay stored tables through a streaming job to backfill its output or to test it."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem
from rosterline.session import run_concurrently, scratch_folder
from rosterline.sources.dataset import Dataset


def replay(deliveries: int = 2, **tables: DataFrame) -> Iterator[Dataset]:
    """Copy the tables unchanged to a new directory in ``deliveries`` batches, yielding the dataset after each batch.

    A job rerun on the dataset's streams with the same progress directory reads only the new batch, as after a restart.
    Rows are assigned round-robin, so each batch spans the full time range and duplicates can land in different batches.
    """
    spark = next(iter(tables.values())).sparkSession
    replay_dir = scratch_folder(spark, "replay")
    fs = FileSystem(spark, replay_dir)
    inbox = Dataset(spark, f"{replay_dir}/inbox")

    def stage_table(name: str) -> None:
        batched_df = tables[name].withColumn(
            "delivery", F.monotonically_increasing_id() % deliveries
        )
        batched_df.write.parquet(f"{replay_dir}/pending/{name}", partitionBy="delivery")

    run_concurrently(spark, stage_table, tables)
    for batch_id in range(deliveries):
        for name, df in tables.items():
            partition_path = f"{replay_dir}/pending/{name}/delivery={batch_id}"
            if not fs.exists(partition_path):
                df.limit(0).write.parquet(partition_path)
            fs.move(partition_path, f"{inbox.path(name)}/delivery={batch_id}")
        yield inbox
