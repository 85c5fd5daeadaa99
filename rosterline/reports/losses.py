"""Reports on where requested records are lost in the pipeline, and backfill requests to replace them.

Failed calls, incomplete responses and rejected documents raise no exceptions, so they only show up in record counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import validate_array_elements
from rosterline.functions.time import utc_date
from rosterline.functions.web import (
    SUCCESS,
    attempt_outcome,
    get_url_int_param,
    url_host,
    set_url_int_param,
)
from rosterline.model import RecordModel
from rosterline.person import PERSON


def compute_request_yields(
    requests: DataFrame, responses: DataFrame, model: RecordModel = PERSON
) -> DataFrame:
    """Return the requests whose URL specifies a record count, with ``asked``, ``received`` and ``loadable`` added.

    Counts come from the first successful attempt; ``received`` is null if there is none. Its records are ``loadable``
    only if all of them match the schema. Response bodies are validated map-side and never shuffled.
    """
    response_counts = (
        responses.filter(attempt_outcome() == SUCCESS)
        .withColumn(
            "fits",
            validate_array_elements(F.col("body"), model.records_key, model.schema),
        )
        .selectExpr(
            "request_id",
            "attempt",
            "coalesce(array_size(fits), 0) AS received",
            "IF(array_contains(fits, false), 0, coalesce(array_size(fits), 0)) AS loadable",
        )
        .groupBy("request_id")
        .agg(
            F.min_by("received", "attempt").alias("received"),
            F.min_by("loadable", "attempt").alias("loadable"),
        )
    )
    requested_counts = requests.withColumn(
        "asked", get_url_int_param(F.col("url"), model.records_key)
    ).filter("asked IS NOT NULL")
    return requested_counts.join(response_counts, "request_id", "left").fillna(
        0, "loadable"
    )


def summarize_daily_losses(request_yields: DataFrame) -> DataFrame:
    """Sum requested, lost (by cause) and loadable records per run date and host from :func:`compute_request_yields`.

    ``asked + surplus`` equals ``lost_to_failures + never_sent + rejected + loadable``.
    """
    return request_yields.groupBy(
        utc_date("scheduled_at").alias("run_date"), url_host(F.col("url")).alias("host")
    ).agg(
        F.expr("sum(asked) AS asked"),
        F.expr("sum(greatest(received - asked, 0)) AS surplus"),
        F.expr("sum(IF(received IS NULL, asked, 0)) AS lost_to_failures"),
        F.expr("sum(greatest(asked - received, 0)) AS never_sent"),
        F.expr("sum(coalesce(received, 0) - loadable) AS rejected"),
        F.expr("sum(loadable) AS loadable"),
    )


def build_backfill_requests(
    request_yields: DataFrame,
    delay: timedelta = timedelta(days=1),
    model: RecordModel = PERSON,
) -> DataFrame:
    """Build a backfill request for the ``missing`` records of each request with too few loadable records.

    The result can be passed directly to the extract step. Each backfill is scheduled ``delay`` after the original
    request (``makes_up_for``). Its ID is a negative hash of the original ID, so replanning causes no duplicate calls.
    """
    incomplete_requests = request_yields.withColumn(
        "missing", F.expr("asked - loadable")
    ).filter("missing > 0")
    return incomplete_requests.select(
        F.expr(
            "-1 - CAST(conv(left(md5(CAST(request_id AS STRING)), 15), 16, 10) AS BIGINT) AS request_id"
        ),
        set_url_int_param(F.col("url"), model.records_key, F.col("missing")).alias(
            "url"
        ),
        F.timestamp_micros(
            F.unix_micros("scheduled_at") + delay // timedelta(microseconds=1)
        ).alias("scheduled_at"),
        F.col("request_id").alias("makes_up_for"),
        "missing",
    )
