"""Streaming jobs that monitor API requests and their fetch attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import period_start
from rosterline.functions.web import SUCCESS, attempt_outcome
from rosterline.operators.joins import join_lookup
from rosterline.sinks import IncrementId
from rosterline.sinks.warehouse import Append, Replace, Warehouse
from rosterline.streaming.increments import (
    EVENT_DATE,
    MergedTable,
    apply_increments,
    unseen_rows,
)

ALERTS_TABLE = "failure_windows"
COUNTED_TABLE = "counted_attempts"

_SLIDE_SECONDS = 15 * 60
_SLIDES_PER_WINDOW = 4


def _merge_matches(events: DataFrame) -> DataFrame:
    """Reduce request, response and already matched rows to one row per request, plus any unmatched responses."""
    request_windows = (
        events.filter("scheduled_at IS NOT NULL")
        .select("request_id", "scheduled_at", "deadline")
        .distinct()
    )
    joined_df = join_lookup(
        events.select("request_id", "answer"), request_windows, ["request_id"]
    )
    is_eligible = (
        "scheduled_at IS NULL OR answer.answered_at BETWEEN scheduled_at AND deadline"
    )
    return (
        joined_df.groupBy(
            "request_id",
            "scheduled_at",
            "deadline",
            F.expr("IF(scheduled_at IS NULL, answer, NULL)"),
        )
        .agg(F.expr(f"min(answer) FILTER (WHERE {is_eligible}) AS answer"))
        .select(*events.columns)
    )


MATCHES = MergedTable("request_answers", _merge_matches)


def match_answers(
    requests: DataFrame,
    responses: DataFrame,
    warehouse: Warehouse,
    progress: str,
    every: str | None = None,
    deadline_minutes: int = 15,
) -> None:
    """Match each request to its earliest 2xx response within ``deadline_minutes`` after its scheduled time.

    Either stream may lag by any amount: a response that arrives before its request is buffered in the table. Read
    the result with :func:`read_matches`.
    """
    deadline = F.timestamp_micros(
        F.unix_micros("scheduled_at") + deadline_minutes * 60_000_000
    )
    request_windows = requests.select(
        "request_id", "scheduled_at", deadline.alias("deadline")
    )
    ok_responses = responses.filter("http_status BETWEEN 200 AND 299").selectExpr(
        "request_id", "struct(answered_at, attempt) AS answer"
    )

    def merge_batch(increment: DataFrame, load_id: IncrementId) -> None:
        MATCHES.merge(increment, warehouse, load_id)

    apply_increments(
        request_windows.unionByName(ok_responses, allowMissingColumns=True),
        warehouse,
        progress,
        merge_batch,
        every,
    )


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Return one row per request, with an ``in_time`` flag and the matched response's attempt and timestamp."""
    requests = MATCHES.read(warehouse).filter("scheduled_at IS NOT NULL")
    return requests.selectExpr(
        "request_id",
        "scheduled_at",
        "answer IS NOT NULL AS in_time",
        "answer.attempt",
        "answer.answered_at",
    )


def read_unmatched_responses(warehouse: Warehouse) -> DataFrame:
    """Return the 2xx responses whose request has not arrived yet."""
    return (
        MATCHES.read(warehouse)
        .filter("scheduled_at IS NULL")
        .select("request_id", "answer.*")
    )


def watch_failures(
    responses: DataFrame,
    warehouse: Warehouse,
    progress: str,
    every: str | None = None,
    min_failures: int = 3,
) -> None:
    """Count attempts and failures in one-hour windows that slide every 15 minutes.

    A window has ``alert`` set while it has at least ``min_failures`` failures and a failure rate of at least 50%.
    Late-arriving attempts update their windows, however old those are.
    """
    window_starts = F.array(
        *(
            period_start("answered_at", _SLIDE_SECONDS, offset)
            for offset in range(_SLIDES_PER_WINDOW)
        )
    )
    keys = ["request_id", "attempt"]

    def update_counts(increment: DataFrame, load_id: IncrementId) -> None:
        with unseen_rows(
            increment, warehouse, COUNTED_TABLE, keys, "answered_at"
        ) as new_df:
            delta_df = new_df.select(
                F.explode(window_starts).alias("window_start"),
                F.expr("1L AS attempts"),
                "failures",
            )
            window_counts = (
                delta_df.unionByName(
                    warehouse.read(ALERTS_TABLE, like=delta_df).drop("alert")
                )
                .groupBy("window_start")
                .agg(
                    F.sum("attempts").alias("attempts"),
                    F.sum("failures").alias("failures"),
                )
                .withColumn(
                    "alert",
                    F.expr(
                        f"failures >= {min_failures:d} AND 2 * failures >= attempts"
                    ),
                )
            )
            changes = {
                COUNTED_TABLE: Append(new_df.select(*keys, EVENT_DATE), EVENT_DATE),
                ALERTS_TABLE: Replace(window_counts),
            }
            warehouse.commit(changes, load_id)

    failure_flag = (attempt_outcome() != SUCCESS).cast("bigint").alias("failures")
    apply_increments(
        responses.select(*keys, "answered_at", failure_flag),
        warehouse,
        progress,
        update_counts,
        every,
    )
