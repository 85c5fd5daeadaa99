"""Maintenance jobs that compact, redact, repair or export raw data without modifying the source."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions import json
from rosterline.functions.casts import to_utc_timestamp
from rosterline.functions.time import utc_date
from rosterline.model import RecordModel
from rosterline.operators.envelopes import read_invalid_records
from rosterline.operators.joins import compare_counts
from rosterline.operators.misfits import repair_integers
from rosterline.operators.reshape import to_envelopes
from rosterline.operators.trees import redact
from rosterline.person import PERSON, SECRET_KEYS
from rosterline.session import cached, materialize
from rosterline.sinks.warehouse import Replace, Warehouse
from rosterline.sources import raw_zone

log = logging.getLogger(__name__)

REPAIRED_TABLE = "repaired_records"
QUARANTINE_TABLE = "quarantined_records"

# Prefix that precedes the timestamp in a timestamped object key.
KEY_PREFIX = "raw_data/people_data"

# Maximum size of a single value in Spark.
MAX_VALUE_BYTES = 2**31 - 16


def compact(
    objects: DataFrame, destination: str, key_prefix: str = KEY_PREFIX
) -> DataFrame:
    """Compact raw objects into large files in a new zone, preserving payload bytes, and return that zone's rows.

    ``key_time`` is the UTC timestamp parsed from keys like ``PREFIX2025-06-02 02:42:14.817700.json`` (fractional seconds
    are optional). Objects are partitioned by its date, falling back to the existing run date, then to the date of
    ``stored_at``. Raises if the source and the copy differ in the row count for any ID, key and payload.
    """
    key_pattern = rf"\A{re.escape(key_prefix)}(\d{{4}}-\d\d-\d\d) (\d\d:\d\d:\d\d(?:\.\d{{6}})?)\.json\z"
    iso_time = F.regexp_replace(
        F.regexp_extract("object_key", key_pattern, 0), key_pattern, "$1T$2Z"
    )
    dated = raw_zone.with_run_date(objects).withColumn(
        "key_time", to_utc_timestamp(iso_time)
    )
    dated = dated.withColumn("run_date", F.coalesce(utc_date("key_time"), "run_date"))
    count = raw_zone.land(dated, destination, mode="errorifexists")

    compacted = objects.sparkSession.read.schema(dated.schema).parquet(destination)
    compare_columns = [
        "object_id",
        F.xxhash64("object_key", "payload").alias("checksum"),
    ]
    if not compare_counts(
        {
            "source": objects.select(*compare_columns),
            "copy": compacted.select(*compare_columns),
        }
    ).isEmpty():
        raise RuntimeError(
            f"{destination} does not hold the same objects as its source"
        )
    log.info("packed %d objects", count)
    return compacted


def write_redacted_copy(
    objects: DataFrame, destination: str, secret_keys: Collection[str] = SECRET_KEYS
) -> DataFrame:
    """Write the documents to a new directory with secrets redacted, and return the written rows.

    ``DESTINATION/shared=true`` is a raw zone of the redacted documents. Objects that are not valid UTF-8 JSON cannot be
    redacted and are listed under ``DESTINATION/shared=false`` without their payloads.
    """
    redacted = redact(
        objects.select("object_id", "object_key", "stored_at", "payload"), secret_keys
    )
    redacted = redacted.withColumns(
        {"payload": F.col("body").cast("binary"), "shared": F.isnotnull("body")}
    ).drop("body")
    redacted.write.parquet(destination, partitionBy="shared", compression="zstd")
    return objects.sparkSession.read.schema(redacted.schema).parquet(destination)


def repair_records(
    objects: DataFrame, warehouse: Warehouse, model: RecordModel = PERSON
) -> dict[str, int]:
    """Repair records that were rejected only because an integer was encoded as ``"41"`` or ``41.0``.

    Repaired records are written in the typed, nested form that ``load_records`` expects. Other invalid records are
    quarantined with their original JSON. Each run overwrites both tables and returns their row counts.
    """
    with cached(
        repair_integers(
            read_invalid_records(objects.select("object_id", "payload"), model),
            model.schema,
        )
    ) as records:
        log.info("%d records do not fit", records.count())
        return warehouse.commit(
            {
                REPAIRED_TABLE: Replace(
                    records.filter("record IS NOT NULL").select(
                        "object_id", "pos", "record.*"
                    )
                ),
                QUARANTINE_TABLE: Replace(
                    records.filter("record IS NULL").select(
                        "object_id", "pos", "record_json"
                    )
                ),
            }
        )


def write_envelopes(
    records: DataFrame, destination: str, model: RecordModel = PERSON
) -> DataFrame:
    """Write each batch of typed records as one line of UTF-8 JSON, and return the documents by ``batch_id``.

    The new directory can be loaded as a raw zone. Batches are never split: if one exceeds Spark's maximum value size,
    nothing is written and the error identifies the batch.
    """
    try:
        envelopes = materialize(to_envelopes(records, model))
    except (Py4JJavaError, PySparkException) as error:
        sizes = records.select(
            "batch_id",
            "record_id",
            F.octet_length(json.encode(F.struct(*model.schema.names))),
        )
        per_batch = (
            sizes.toDF("batch_id", "record_id", "size").distinct().groupBy("batch_id")
        )
        if (
            oversized_batch := per_batch.agg(F.sum("size").alias("size"))
            .filter(F.col("size") > MAX_VALUE_BYTES)
            .first()
        ):
            raise ValueError(
                "batch {} has {} bytes, too many for one document".format(
                    *oversized_batch
                )
            ) from error
        raise
    envelopes.select("body").write.text(destination)
    return envelopes
