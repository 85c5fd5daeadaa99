"""Load, backfill and add columns to the flat table, which has one column per leaf field."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from rosterline.functions import variants
from rosterline.functions.time import utc_date
from rosterline.model import RecordModel
from rosterline.operators.by_date import distinct_by_date
from rosterline.operators.envelopes import (
    read_valid_records_single_pass,
    read_valid_records,
)
from rosterline.operators.reshape import flatten
from rosterline.person import PERSON
from rosterline.sinks.warehouse import Append, Replace, Warehouse

FLAT_TABLE = "flat_people"
BY_DATE_TABLE = "people_by_date"


class _IncompleteLoadError(Exception):
    """Aborts a commit that is missing records from documents that exceed Spark's parser limits."""


@dataclass(frozen=True)
class NewField:
    """A field at a dotted ``path`` in the record. Its value is null unless it has the expected JSON type."""

    path: str
    kind: Literal["string", "boolean", "array_length"]

    def read(self, record: Column) -> Column:
        """Extract the value from a struct that holds the record's top-level fields as variants."""
        root_field, _, nested_path = self.path.partition(".")
        value = variants.get_field(record[root_field], nested_path)
        if self.kind == "array_length":
            return F.array_size(value.try_cast("array<variant>"))
        return F.when(
            F.schema_of_variant(value) == self.kind.upper(), value.try_cast(self.kind)
        )


def append_objects(
    objects: DataFrame,
    warehouse: Warehouse,
    model: RecordModel = PERSON,
    table: str = FLAT_TABLE,
) -> int:
    """Flatten and append the records of valid objects, keyed by ``object_id`` and ``pos``."""
    objects = objects.select("object_id", "payload")
    skipped_metrics = Observation()

    def build_changes(records: DataFrame) -> dict[str, Append]:
        return {
            table: Append(
                flatten(records, model, ["object_id", "pos"], within="record")
            )
        }

    def check_complete(_: object) -> None:
        if skipped_metrics.get.get("count"):
            raise _IncompleteLoadError

    try:
        return warehouse.commit(
            build_changes(
                read_valid_records_single_pass(objects, model, skipped_metrics)
            ),
            check=check_complete,
        )[table]
    except _IncompleteLoadError:
        return warehouse.commit(build_changes(read_valid_records(objects, model)))[
            table
        ]


def add_fields(
    objects: DataFrame,
    warehouse: Warehouse,
    new_columns: Mapping[str, NewField],
    table: str = FLAT_TABLE,
    records_key: str = PERSON.records_key,
) -> int:
    """Add columns to a table loaded by :func:`append_objects`, reading their values from the raw objects.

    Existing rows and other columns are preserved. Rows whose source object no longer exists get nulls.
    """
    root_fields = sorted(
        {field.path.partition(".")[0] for field in new_columns.values()}
    )
    variant_model = RecordModel(
        StructType([StructField(name, VariantType()) for name in root_fields]),
        {},
        {},
        records_key,
    )
    values = read_valid_records(
        objects.select("object_id", "payload"), variant_model
    ).select(
        "object_id",
        "pos",
        *(
            field.read(F.col("record")).alias(name)
            for name, field in new_columns.items()
        ),
    )
    values = values.dropna("all", subset=list(new_columns))
    updated = (
        warehouse.read(table)
        .drop(*new_columns)
        .join(values, ["object_id", "pos"], "left")
    )
    return warehouse.commit({table: Replace(updated)})[table]


def append_by_date(
    people: DataFrame, warehouse: Warehouse, table: str = BY_DATE_TABLE
) -> int:
    """Deduplicate flat rows and append them, partitioned by ``run_date`` (the UTC date of ``fetched_at``)."""
    return warehouse.commit(
        {table: Append(_deduplicate_with_run_date(people), "run_date", regroup=False)}
    )[table]


def backfill(
    people: DataFrame,
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    table: str = BY_DATE_TABLE,
) -> int:
    """Overwrite the partitions from ``start_date`` to ``end_date``, inclusive, with their rows in ``people``.

    Late-arriving rows are included. Other partitions are neither read nor written, and the backfill is idempotent.
    """
    if end_date < start_date:
        raise ValueError("the range ends before it starts")
    dates = [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]
    start_ts = datetime.combine(start_date, time(), UTC)
    in_range = people.filter(
        (F.col("fetched_at") >= start_ts)
        & (F.col("fetched_at") < start_ts + timedelta(len(dates)))
    )
    return warehouse.commit(
        {
            table: Replace(
                _deduplicate_with_run_date(in_range), "run_date", dates, regroup=False
            )
        }
    )[table]


def _deduplicate_with_run_date(people: DataFrame) -> DataFrame:
    return distinct_by_date(
        people.withColumn("run_date", utc_date("fetched_at")), "record_id"
    )
