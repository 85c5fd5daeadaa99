"""Utilities for the caller's Spark session: shared scratch space, caching and concurrent actions."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem

Key = TypeVar("Key")
Result = TypeVar("Result")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


class IntermediateStore:
    """Context manager that stores a job's intermediate results in shared scratch space and deletes them on exit."""

    def __init__(self, spark: SparkSession):
        self._root = _scratch_root(spark)
        self._files = FileSystem(spark, self._root)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> IntermediateStore:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet, clean up the upstream shuffle files and return a DataFrame that reads the output.

        This truncates the lineage, and the result survives executor loss. It also gives Spark an accurate size for
        planning broadcast joins.
        """
        spark = rows.sparkSession
        path = self._files.new_path(self._root, prefix="intermediate-")
        try:
            with setting(
                spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
            ):
                rows.write.parquet(path)
        except BaseException:
            self._files.remove(path)
            raise
        self._files.remove(path, at_exit=True)
        stored_df = spark.read.schema(rows.schema).parquet(path)
        self._folders[stored_df] = path
        return stored_df

    def release(self, *stored_dfs: DataFrame) -> None:
        """Delete the files backing DataFrames returned by :meth:`store`. Call only after all reads have finished."""
        for rows in stored_dfs:
            self._files.remove(self._folders.pop(rows))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with :class:`IntermediateStore`, keeping the files for the caller until the session ends."""
    return IntermediateStore(rows.sparkSession).store(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for repeated reads within a ``with`` block and unpersist on exit.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    # By default a cached plan keeps every shuffle partition, however small, and each would become an output file.
    with setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()


def write_counted(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run ``write`` and return the number of rows written, without a second pass over the data."""
    observation = Observation()
    write(rows.observe(observation, F.expr("count(*) AS rows")))
    return observation.get.get("rows", 0)


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run one Spark action per key concurrently. If any fails, raise after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), key)
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_single_process(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or _local_scratch_root()).rstrip("/")


@functools.cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='rosterline-')}"
