"""Web service source: call the service live from the executors, or replay a log of its responses."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from http.client import HTTPException
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.web import TIMEOUT_MS, attempt_outcome
from rosterline.sources.http import Client, RateLimiter, Reply, millis_since

Transport = Callable[[str, float], Reply]

_RESPONSE_DDL = "answered_at timestamp, wait_ms int, http_status int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "answered_at": pa.timestamp("us", "UTC"),
        "wait_ms": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_MAX_BUFFERED_RESPONSES = 256
_REQUESTS_PER_TASK = 2_000


class Service(Protocol):
    def call(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Attempt each request once, adding ``answered_at``, ``wait_ms``, ``http_status``, ``body`` and ``outcome``.

        A failed request yields a row with nulls instead of raising. Materialize the result before using it:
        recomputing it may call the service again and return different person records.
        """


@dataclass(frozen=True)
class LiveService:
    """Calls each request's ``url`` from the executors, reusing connections within each task.

    Attributes:
        tasks: number of tasks making requests, to limit the load on the service. By default the whole cluster is
            used, with tasks small enough to retry cheaply.
        calls_per_task: maximum number of concurrent requests per task.
        calls_per_second: per-host rate limit across all tasks. Unlimited by default.
        body_seconds: time limit for reading a response body. A slower one counts as a timeout and is discarded.
        retry_pause_seconds: delay before failed requests are retried.
        transport: replaces the HTTP client. Makes one request, given the URL and the timeout in seconds.
    """

    tasks: int | None = None
    calls_per_task: int = 8
    calls_per_second: float | None = None
    body_seconds: float = 60
    retry_pause_seconds: float = 300
    transport: Transport | None = None

    def call(self, requests: DataFrame, attempt: int) -> DataFrame:
        num_requests = requests.count()
        cores = requests.sparkSession.sparkContext.defaultParallelism
        if attempt > 1 and num_requests:
            time.sleep(self.retry_pause_seconds)
        # The rate limit is split across tasks, so the task count must not exceed the number that run concurrently.
        num_tasks = self.tasks or (
            cores
            if self.calls_per_second
            else max(cores, num_requests // _REQUESTS_PER_TASK)
        )
        fetch_batches = partial(
            self._answer_batches,
            calls_per_second=(self.calls_per_second or math.inf) / num_tasks,
        )
        repartitioned_df = requests.repartition(num_tasks, "request_id")
        responses = repartitioned_df.mapInArrow(
            fetch_batches, f"{requests.schema.toDDL()}, {_RESPONSE_DDL}"
        )
        return responses.withColumn("outcome", attempt_outcome())

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch], calls_per_second: float
    ) -> Iterator[pa.RecordBatch]:
        with closing(Client(self.body_seconds)) as client, ThreadPoolExecutor(
            self.calls_per_task
        ) as pool:
            fetch = partial(
                _fetch_response,
                transport=self.transport or client.get,
                pace=RateLimiter(calls_per_second),
            )
            for batch in batches:
                for offset in range(0, batch.num_rows, _MAX_BUFFERED_RESPONSES):
                    requests = batch.slice(offset, _MAX_BUFFERED_RESPONSES)
                    responses = pa.RecordBatch.from_pylist(
                        list(pool.map(fetch, requests["url"].to_pylist())),
                        _RESPONSE_ARROW_SCHEMA,
                    )
                    yield pa.record_batch(
                        requests.columns + responses.columns,
                        names=requests.column_names + _RESPONSE_ARROW_SCHEMA.names,
                    )


@dataclass(frozen=True)
class RecordedService:
    """Serves responses from a log of earlier attempts, for replays and dry runs. Log rows are deduplicated."""

    responses: DataFrame

    def call(self, requests: DataFrame, attempt: int) -> DataFrame:
        responses = self.responses.filter(F.col("attempt") == attempt).select(
            "request_id", *_RESPONSE_ARROW_SCHEMA.names
        )
        # Deduplication and the join share one shuffle on request_id. Only deduplicated responses are classified.
        classified_df = responses.dropDuplicates(["request_id"]).withColumn(
            "outcome", attempt_outcome()
        )
        return requests.join(classified_df, "request_id", "left").fillna(
            "no_answer", "outcome"
        )


def _fetch_response(url: str, transport: Transport, pace: RateLimiter) -> dict:
    try:
        pace.wait(url)
        start_time = time.monotonic()
        response = transport(url, TIMEOUT_MS / 1000)
    except (OSError, ValueError, HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", error), TimeoutError)
        response = Reply(
            None,
            None,
            max(millis_since(start_time), TIMEOUT_MS + 1) if timed_out else None,
        )
    return {"answered_at": datetime.now(UTC), **response._asdict()}
