"""Raw zone reports: data volume, schema drift and reconciliation against the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.time import utc_date
from rosterline.model import RecordModel
from rosterline.operators.envelopes import read_valid_records
from rosterline.operators.joins import compare_counts
from rosterline.operators.reshape import flatten, select_table_columns
from rosterline.operators.trees import profile_json_paths
from rosterline.person import PERSON
from rosterline.schemas import iter_fields


def summarize_daily_volume(raw_objects: DataFrame) -> DataFrame:
    """Count objects and bytes stored per UTC date, filling in missing dates between the first and the last.

    ``week_mean`` is the mean object count over up to seven preceding dates. The windows process one row per date.
    """
    date_window = Window.orderBy("stored_date")
    return (
        raw_objects.groupBy(utc_date("stored_at").alias("landed"))
        .agg(
            F.count("*").alias("objects"),
            F.sum(F.length("payload")).alias("total_bytes"),
        )
        .withColumn(
            "quiet_until",
            F.expr("coalesce(lead(landed) OVER (ORDER BY landed) - 1, landed)"),
        )
        .selectExpr(
            "*",
            "posexplode(sequence(0, datediff(quiet_until, landed))) AS (days_since_landing, _)",
        )
        .selectExpr(
            "landed + days_since_landing AS stored_date",
            "IF(days_since_landing = 0, objects, 0) AS objects",
            "IF(days_since_landing = 0, total_bytes, 0) AS total_bytes",
            "days_since_landing > 0 AS missed",
            "days_since_landing",
        )
        .withColumn("week_mean", F.avg("objects").over(date_window.rowsBetween(-7, -1)))
    )


def detect_schema_drift(
    raw_objects: DataFrame, model: RecordModel = PERSON
) -> DataFrame:
    """List every observed path and JSON type, and when it was seen. Paths not ``declared`` are dropped on load."""
    is_declared = (
        F.col("path")
        .isin([path for path, _ in iter_fields(model.schema)])
        .alias("declared")
    )
    path_stats = profile_json_paths(raw_objects, model.records_key)
    return path_stats.select(
        "path",
        "json_type",
        is_declared,
        "occurrences",
        "objects",
        "first_seen",
        "last_seen",
    )


def reconcile(
    raw_objects: DataFrame,
    loaded_rows: DataFrame,
    table: str,
    model: RecordModel = PERSON,
) -> DataFrame:
    """Return the rows whose count in the loaded table differs from the count expected from the raw objects."""
    model = model.for_tables()
    flat_records = flatten(
        read_valid_records(raw_objects.select("payload"), model), model, within="record"
    )
    mismatch_type = "CASE WHEN table_count = 0 THEN 'not_loaded' WHEN raw_count = 0 THEN 'no_source' ELSE 'count_differs' END"
    mismatches = compare_counts(
        {
            "raw_count": select_table_columns(flat_records, model, table),
            "table_count": loaded_rows,
        }
    )
    return mismatches.withColumn("verdict", F.expr(mismatch_type))
