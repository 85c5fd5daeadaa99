"""Extract job: call the service for each planned request and write the payloads to the raw zone."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem
from rosterline.functions.time import utc_date
from rosterline.functions.web import SUCCESS, set_url_int_param
from rosterline.session import IntermediateStore, write_counted
from rosterline.sources import raw_zone
from rosterline.sources.service import Service

log = logging.getLogger(__name__)

RECORDS_PER_REQUEST = 100

_FAILURE_SCHEMA = (
    "request_id bigint, run_date date, attempt int, outcome string, http_status int"
)


@dataclass(frozen=True)
class ExtractReport:
    """Request counts. ``requested`` is the total; ``skipped`` counts requests completed by an earlier run."""

    requested: int
    skipped: int
    failed: int
    landed: int


def plan_requests(
    spark: SparkSession, url: str, run_date: date, num_requests: int = 1
) -> DataFrame:
    """Build ``num_requests`` requests to ``url`` for ``run_date``. IDs derive from the date, so this is idempotent."""
    return spark.range(num_requests).select(
        (F.col("id") + int(f"{run_date:%Y%m%d}") * 10**10).alias("request_id"),
        F.lit(url).alias("url"),
        F.lit(datetime.combine(run_date, time(), UTC)).alias("scheduled_at"),
    )


def with_record_count(
    requests: DataFrame, record_count: int = RECORDS_PER_REQUEST
) -> DataFrame:
    """Set the ``results`` query parameter of each ``url`` to ``record_count``."""
    return requests.withColumn(
        "url", set_url_int_param(F.col("url"), "results", record_count)
    )


def extract(
    requests: DataFrame,
    zone: str,
    service: Service,
    *,
    failure_log: str | None = None,
    attempts: int = 1,
) -> ExtractReport:
    """Fetch each request and write its full payload to the raw zone, partitioned by scheduled UTC date.

    A failed request writes no payload and does not fail the job, but write errors are raised. Requests already in the
    raw zone or the failure log are skipped, so rerunning an interrupted extract resumes it.

    Response bodies are validated once and not repartitioned, so each task writes one file per date in its partition.
    After extracting many dates at once, use ``compact`` to merge the small files.

    Args:
        requests: rows with ``request_id`` (used as the raw object ID), ``url`` and ``scheduled_at``.
        zone: raw zone directory. Existing files are preserved.
        failure_log: directory for requests whose final attempt failed.
        attempts: maximum number of attempts per request. Only failed requests are retried.
    """
    if attempts < 1:
        raise ValueError("attempts must be at least 1")
    planned = requests.select(
        "request_id", "url", utc_date("scheduled_at").alias("run_date")
    )
    requested, min_date, max_date = planned.agg(
        F.count("*"), F.min("run_date"), F.max("run_date")
    ).first()
    pending, failed, landed = planned, 0, 0
    with IntermediateStore(requests.sparkSession) as scratch:
        if completed_by_path := _read_completed_requests(
            requests.sparkSession, zone, failure_log
        ):
            completed = reduce(
                DataFrame.unionByName, completed_by_path.values()
            ).filter(F.col("run_date").between(min_date, max_date))
            # Materialize the pending requests, because this job is about to modify the directories they derive from.
            pending = scratch.store(planned.join(completed, "request_id", "left_anti"))

        if zone not in completed_by_path or not pending.isEmpty():
            successes, failures = _fetch(pending, service, attempts, scratch)
            # Log failures first so they are not retried when resuming after a failed raw zone write.
            failed = _log_failures(failures, failure_log)
            landed = raw_zone.land(_to_raw_objects(successes), zone, regroup=False)

    report = ExtractReport(requested, requested - failed - landed, failed, landed)
    log.info("%s", report)
    return report


def read_failures(spark: SparkSession, failure_log: str) -> DataFrame:
    """Read permanently failed requests, with the number, ``outcome`` and HTTP status of their final attempt."""
    return spark.read.schema(_FAILURE_SCHEMA).parquet(failure_log)


def _read_completed_requests(
    spark: SparkSession, zone: str, failure_log: str | None
) -> dict[str, DataFrame]:
    """Map each existing output directory to the ``request_id`` and ``run_date`` of the requests it contains."""
    completed_by_path = {}
    if FileSystem(spark, zone).exists(zone):
        completed_by_path[zone] = raw_zone.read_packed(spark, zone).selectExpr(
            "object_id AS request_id", "run_date"
        )
    if failure_log and FileSystem(spark, failure_log).exists(failure_log):
        completed_by_path[failure_log] = read_failures(spark, failure_log).select(
            "request_id", "run_date"
        )
    return completed_by_path


def _fetch(
    requests: DataFrame, service: Service, attempts: int, scratch: IntermediateStore
) -> tuple[DataFrame, DataFrame]:
    """Call the service with retries and return each request's final attempt, split into successes and failures."""
    successes, failures = [], requests
    for attempt in range(1, attempts + 1):
        responses = service.call(failures.select(*requests.columns), attempt)
        responses = scratch.store(responses).withColumn("attempt", F.lit(attempt))
        successes.append(responses.filter(F.col("outcome") == SUCCESS))
        failures = responses.filter(F.col("outcome") != SUCCESS)
    return reduce(DataFrame.unionByName, successes), failures


def _to_raw_objects(successes: DataFrame) -> DataFrame:
    return successes.selectExpr(
        "request_id AS object_id",
        "concat('requests/', request_id, '.json') AS object_key",
        "answered_at AS stored_at",
        "CAST(body AS BINARY) AS payload",
        "attempt",
        "run_date",
    )


def _log_failures(responses: DataFrame, failure_log: str | None) -> int:
    if failure_log is None:
        return responses.count()
    failures = responses.select(
        "request_id", "run_date", "attempt", "outcome", "http_status"
    ).hint("rebalance")
    return write_counted(failures, lambda df: df.write.parquet(failure_log, "append"))
