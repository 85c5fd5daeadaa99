"""Partition sizing to balance parsing work when documents are stored in too few or too many files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterline.filesystem import FileSystem

_MIN_REPARTITION_BYTES = 1 << 20
_TASK_BYTES = 128 << 20
_TASK_FILES = 5_000
_LOOSE_TASK_BYTES = 64 << 20


def repartition_for_parsing(documents: DataFrame, path: str) -> DataFrame:
    """Repartition ``documents`` across all cores if their source ``path`` has fewer files or row groups than cores.

    Parsing JSON costs far more than reading it, so the shuffle is worthwhile. Larger inputs keep their input splits.
    """
    spark = documents.sparkSession
    cores = spark.sparkContext.defaultParallelism
    file_count, total_bytes = FileSystem(spark, path).usage(path)
    too_few_splits = (
        file_count < cores
        and _MIN_REPARTITION_BYTES < total_bytes < cores * _TASK_BYTES
    )
    return documents.repartition(cores) if too_few_splits else documents


def task_count(file_count: int) -> int:
    """Return the task count for processing ``file_count`` paths without opening the files, at thousands per task."""
    return file_count // _TASK_FILES + 1


def scan_with_bounded_partitions(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Build a whole-file ``scan`` with many files per partition and a bounded partition size.

    Spark packs files into partitions by their listed size plus a 4 MB open cost, which would produce one task and one
    output file per 32 input files. A scan always takes this cost from the session that created it, so it is created
    in a clone of ``spark`` with a lower open cost. Downstream operations use the configuration of ``spark`` itself.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    max_partition_bytes = min(spark._jconf.filesMaxPartitionBytes(), _LOOSE_TASK_BYTES)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes", max_partition_bytes // _TASK_FILES
    )
    # Disable the file listing cache: its entries would outlive the scan, and no other scan can reuse them.
    scan_session.conf.set("spark.sql.hive.filesourcePartitionFileCacheSize", 0)
    relation = scan(scan_session)._jdf.logicalPlan().relation()
    return DataFrame(spark._jsparkSession.baseRelationToDataFrame(relation), spark)
