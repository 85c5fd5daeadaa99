"""Service health reports built from the planned ``requests`` and the ``responses`` log. Log rows are deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import array_length
from rosterline.functions.time import utc_date
from rosterline.functions.web import (
    SUCCESS,
    TIMEOUT_MS,
    attempt_outcome,
    get_url_int_param,
    url_host,
)
from rosterline.operators.sequences import RunningSum, with_sequence_columns
from rosterline.session import materialize

_OUTCOME_COLUMNS = {
    SUCCESS: "successes",
    "timeout": "timeouts",
    "connection_error": "connection_errors",
    "http_error": "http_errors",
    "no_payload": "no_payload",
}


def summarize_daily_health(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize attempt outcomes, retries and latency per UTC response date and host."""
    return (
        _get_attempts(
            requests, responses, attempt_outcome().alias("outcome"), "wait_ms"
        )
        .groupBy(utc_date("answered_at").alias("answer_date"), "host")
        .agg(
            F.expr("count(*) AS attempts"),
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS {name}")
                for outcome, name in _OUTCOME_COLUMNS.items()
            ),
            F.expr("count_if(attempt > 1) AS retries"),
            F.expr("avg(wait_ms) AS mean_wait_ms"),
            F.expr("max(wait_ms) AS max_wait_ms"),
        )
    )


def detect_outages(
    requests: DataFrame, responses: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find and number each host's outages (at least ``min_failures`` consecutive failures), with recovery times.

    Attempts are grouped by the number of preceding successes, which is the same for consecutive failures and the
    success that ends them.
    """
    succeeded = (attempt_outcome() == SUCCESS).cast("int").alias("succeeded")
    attempts = materialize(
        _get_attempts(requests, responses, succeeded).filter("host IS NOT NULL")
    )
    order_by = ["answered_at", "request_id", "attempt"]
    outages = (
        with_sequence_columns(
            attempts, ["host"], order_by, {"successes": RunningSum(F.col("succeeded"))}
        )
        .groupBy("host", F.expr("successes - succeeded AS run"))
        .agg(
            F.expr("min(answered_at) AS started_at"),
            F.expr("max(answered_at) FILTER (WHERE succeeded = 0) AS ended_at"),
            F.expr("count_if(succeeded = 0) AS failures"),
            F.expr("max(answered_at) FILTER (WHERE succeeded = 1) AS recovered_at"),
        )
        .filter(F.col("failures") >= min_failures)
    )
    numbered = with_sequence_columns(
        materialize(outages), ["host"], ["run"], {"outage_no": RunningSum(F.lit(1))}
    )
    return numbered.select(
        "host", "outage_no", "started_at", "ended_at", "failures", "recovered_at"
    )


def find_record_count_mismatches(
    requests: DataFrame, responses: DataFrame, records_key: str = "results"
) -> DataFrame:
    """Find successful attempts whose ``records_key`` array length differs from the URL parameter of the same name."""
    requested_counts = requests.select(
        "request_id", get_url_int_param(F.col("url"), records_key).alias("asked")
    ).dropna()
    # Exploding a null or single-element array keeps only successes and prevents filter pushdown from reparsing bodies.
    received_count_array = F.when(
        attempt_outcome() == SUCCESS, F.array(array_length(F.col("body"), records_key))
    )
    return (
        responses.select(
            "request_id", "attempt", F.explode(received_count_array).alias("received")
        )
        .distinct()
        .join(requested_counts, "request_id")
        .filter("NOT received <=> asked")
        .selectExpr(
            "request_id",
            "attempt",
            "asked",
            "received",
            "asked - coalesce(received, 0) AS shortfall",
        )
    )


def estimate_wait_quantiles(
    requests: DataFrame, responses: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 latency per host, with a relative rank error of at most ``1 / accuracy``."""
    return (
        _get_attempts(requests, responses.filter("wait_ms IS NOT NULL"), "wait_ms")
        .groupBy("host")
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr(f"count_if(wait_ms > {TIMEOUT_MS}) AS over_timeout"),
            F.percentile_approx("wait_ms", [0.5, 0.9, 0.99], accuracy).alias("waits"),
        )
        .selectExpr(
            "* EXCEPT (waits)",
            "waits[0] AS p50_ms",
            "waits[1] AS p90_ms",
            "waits[2] AS p99_ms",
        )
    )


def _get_attempts(
    requests: DataFrame, responses: DataFrame, *measures: Column | str
) -> DataFrame:
    """Return distinct attempts with ``measures`` and the request's ``host``. Bodies are dropped before any shuffle."""
    hosts = requests.select("request_id", url_host(F.col("url")).alias("host"))
    attempts = responses.select(
        "request_id", "attempt", "answered_at", *measures
    ).distinct()
    return attempts.join(hosts, "request_id", "left")
