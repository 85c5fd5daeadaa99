"""Stored input tables: a directory with one ``NAME.parquet`` file or subdirectory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.functions.json import allow_duplicate_keys
from rosterline.operators.reshape import flatten
from rosterline.person import PERSON
from rosterline.sources import FILE_STREAM_OPTIONS
from rosterline.sources.spreading import repartition_for_parsing

DELIVERY_COLUMNS = ("record_id", "batch_id", "pos", "fetched_at", "landed_at")

_PERSON_FIELDS = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in PERSON.schema
)
SCHEMAS = {
    "api_requests": "request_id bigint, url string, scheduled_at timestamp",
    "api_responses": "request_id bigint, attempt int, answered_at timestamp, wait_ms int, http_status int, body string",
    "raw_objects": "object_id bigint, object_key string, stored_at timestamp, payload binary",
    "person_records": (
        f"record_id bigint, batch_id bigint, pos int, fetched_at timestamp, landed_at timestamp, {_PERSON_FIELDS}"
    ),
    "nat_codes": "nat string, country string, dial_code string, postcode_shape string",
    "match_labels": "pair_id bigint, left_record_id bigint, right_record_id bigint, is_match boolean",
    "erasure_requests": "erasure_id bigint, email string, received_at timestamp",
    "events": "event_id bigint, event_type string, props string",
    **{
        f"db_{table}": ", ".join(f"{name} string" for name in columns)
        for table, columns in PERSON.tables.items()
    },
}


class Dataset:
    """Reads the tables in a directory with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        allow_duplicate_keys(spark)
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table directory as a stream, picking up new files recursively."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **FILE_STREAM_OPTIONS
        )
        return reader.parquet(self.path(name), recursiveFileLookup=True)

    def documents(self, name: str = "raw_objects") -> DataFrame:
        """Read a table of JSON documents, repartitioned if needed so that parsing uses all cores."""
        return repartition_for_parsing(self.table(name), self.path(name))

    def people(self) -> DataFrame:
        """Read ``person_records`` as the flattened person table. Unused nested fields are pruned from the scan."""
        return flatten(self.table("person_records"), PERSON, keep=DELIVERY_COLUMNS)

    def loaded_tables(self, *names: str) -> dict[str, DataFrame]:
        """Read the previously loaded rows of the given target tables (default: all four)."""
        return {name: self.table(f"db_{name}") for name in names or PERSON.tables}
