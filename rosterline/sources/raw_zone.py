"""The raw zone: unmodified payloads with their id, key and timestamp.

This library packs many objects into each Parquet file, under ``run_date=YYYY-MM-DD`` partitions. It also reads loose
(non-Parquet) files, which may be mixed with those: one document per line for ``.jsonl`` and ``.txt``, and one per file
otherwise. Only names that start with ``_`` or ``.`` are skipped, as Spark uses them for markers and in-progress files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem
from rosterline.functions.json import allow_duplicate_keys
from rosterline.functions.time import utc_date
from rosterline.session import write_counted
from rosterline.sources import FILE_STREAM_OPTIONS
from rosterline.sources.listing import (
    RAW_LOCAL_FS_OPTIONS,
    FileListing,
    decoded,
    scan,
    scan_each,
)
from rosterline.sources.spreading import (
    scan_with_bounded_partitions,
    repartition_for_parsing,
)

SCHEMA = "object_id bigint, object_key string, stored_at timestamp, payload binary, attempt int, run_date date"

_PACKED_READ_OPTIONS = {
    "pathGlobFilter": "*.parquet",
    "ignoreInvalidPartitionPaths": "true",
    **RAW_LOCAL_FS_OPTIONS,
}
_PACKED_FILE_PATTERN = r"\.parquet\z"
_LINE_DELIMITED_FILE_PATTERN = r"(?i)\.(jsonl|txt)\z"


def with_run_date(objects: DataFrame) -> DataFrame:
    """Fill a missing or null ``run_date`` with the UTC date of ``stored_at``."""
    existing_cols = ["run_date"] if "run_date" in objects.columns else []
    return objects.withColumn(
        "run_date", F.coalesce(*existing_cols, utc_date("stored_at"))
    )


def land(
    objects: DataFrame, zone: str, mode: str = "append", regroup: bool = True
) -> int:
    """Write raw objects to a zone, partitioned by their ``run_date`` column, and return the row count.

    ``regroup`` rebalances them into evenly sized files. Without it, each task writes one file per date it has rows for.
    """
    objects = objects.hint("rebalance", "run_date") if regroup else objects
    return write_counted(
        objects, lambda df: df.write.parquet(zone, mode, "run_date", compression="zstd")
    )


def read_packed(spark: SparkSession, zone: str) -> DataFrame:
    """Read the objects written to a zone by :func:`land`. Filtering on ``run_date`` prunes partitions."""
    allow_duplicate_keys(spark)
    return spark.read.load(zone, "parquet", SCHEMA, **_PACKED_READ_OPTIONS)


def read(spark: SparkSession, zone: str, with_sizes: bool = False) -> DataFrame:
    """Read all objects in a zone, packed or loose. Raises ``FileNotFoundError`` if the zone is missing.

    A loose document uses its path as its key, a hash of the key as its id, and the file's modification time as
    ``stored_at``. Spark does not report a modification time for empty files, so they get the current timestamp.

    ``with_sizes`` adds each payload's length as ``size_bytes``. Single-document files are not opened to compute it.
    """
    all_files_df = _scan_all_files(spark, zone)
    full_listing = FileListing.of_scan(all_files_df)
    loose_listing = full_listing.without(_PACKED_FILE_PATTERN)
    if not loose_listing:
        packed_df = repartition_for_parsing(read_packed(spark, zone), zone)
        return _with_size_bytes(packed_df) if with_sizes else packed_df
    objects = _read_loose_objects(all_files_df, partial(scan, spark, zone, "text"))
    if len(loose_listing) < len(full_listing):
        objects = objects.unionByName(_with_size_bytes(read_packed(spark, zone)))
    return objects if with_sizes else objects.drop("size_bytes")


def loose_files(spark: SparkSession, zone: str) -> FileListing:
    """List the non-Parquet files in a zone. Raises ``FileNotFoundError`` if the zone is missing."""
    return FileListing.of_scan(_scan_all_files(spark, zone)).without(
        _PACKED_FILE_PATTERN
    )


def read_loose(files: DataFrame) -> DataFrame:
    """Read the objects from a subset of :func:`loose_files`, given as paths in the ``object_key`` column."""
    spark = files.sparkSession
    binary_df = scan_with_bounded_partitions(
        spark, partial(scan_each, files=files, source="binaryFile")
    )
    scan_text = partial(
        scan_each,
        spark,
        files.filter(F.col("object_key").rlike(_LINE_DELIMITED_FILE_PATTERN)),
        "text",
    )
    return _read_loose_objects(binary_df, scan_text).drop("size_bytes")


def stream(spark: SparkSession, zone: str) -> DataFrame:
    """Read a zone's packed objects as a stream. Loose files are ingested by ``jobs.folder_load``."""
    allow_duplicate_keys(spark)
    return spark.readStream.options(**FILE_STREAM_OPTIONS).load(
        zone, "parquet", SCHEMA, **_PACKED_READ_OPTIONS
    )


def _scan_all_files(spark: SparkSession, zone: str) -> DataFrame:
    if not FileSystem(spark, zone).exists(zone):
        raise FileNotFoundError(f"no raw zone at {zone}")
    return scan_with_bounded_partitions(
        spark, partial(scan, folder=zone, source="binaryFile")
    )


def _read_loose_objects(
    files: DataFrame, scan_text: Callable[[], DataFrame]
) -> DataFrame:
    """Read the loose objects in the binary scan ``files``. ``scan_text`` must cover all its line-delimited files.

    File name filters are pushed down to the file listing, so no file is opened in the wrong format.
    """
    allow_duplicate_keys(files.sparkSession)
    name = F.col("_metadata.file_name")
    path = decoded(F.col("_metadata.file_path"))
    loose_listing = FileListing.of_scan(files).without(_PACKED_FILE_PATTERN)
    line_file_count = len(loose_listing) - len(
        loose_listing.without(_LINE_DELIMITED_FILE_PATTERN)
    )
    documents = files.filter(
        ~name.rlike(_PACKED_FILE_PATTERN) & ~name.rlike(_LINE_DELIMITED_FILE_PATTERN)
    )
    objects = _to_raw_objects(
        documents, path, F.col("content"), F.col("modificationTime"), F.col("length")
    )

    # Scans skip zero-byte files, but they must be reported like any other malformed object. No files are opened here.
    empty_files = FileListing.skipped_by(files).without(_PACKED_FILE_PATTERN).rows()
    objects = objects.unionByName(
        _to_raw_objects(
            empty_files, F.col("object_key"), F.lit(b""), F.current_timestamp()
        )
    )
    if not line_file_count:
        return objects
    lines = scan_text().filter(
        name.rlike(_LINE_DELIMITED_FILE_PATTERN) & (F.col("value") != "")
    )
    key = F.concat(path, F.lit("#"), F.md5("value"))
    return objects.unionByName(
        _to_raw_objects(
            lines, key, F.col("value"), F.col("_metadata.file_modification_time")
        )
    )


def _to_raw_objects(
    df: DataFrame,
    key: Column,
    payload: Column,
    stored_at: Column,
    size: Column | None = None,
) -> DataFrame:
    return df.select(
        F.xxhash64(key).alias("object_id"),
        key.alias("object_key"),
        stored_at.alias("stored_at"),
        payload.cast("binary").alias("payload"),
        F.lit(None).cast("int").alias("attempt"),
        utc_date(stored_at).alias("run_date"),
        (F.octet_length(payload) if size is None else size)
        .cast("bigint")
        .alias("size_bytes"),
    )


def _with_size_bytes(packed_df: DataFrame) -> DataFrame:
    return packed_df.withColumn("size_bytes", F.octet_length("payload").cast("bigint"))
