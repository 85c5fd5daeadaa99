"""URL parsing and HTTP response classification."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.functions.json import is_json, json_type, may_exceed_limits

TIMEOUT_MS = 10_000
SUCCESS = "success"


def url_host(url: Column) -> Column:
    """Extract the lowercased text after the first ``://`` up to a ``/`` or ``?``; null if there is no ``://``."""
    return F.when(
        url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/?]*+)", 1))
    )


def get_url_int_param(url: Column, parameter: str) -> Column:
    """Return a query parameter's first value that consists of one to nine digits, as an integer."""
    query = F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1)
    return F.regexp_extract(
        query, rf"(?:\A|&){re.escape(parameter)}=(\d{{1,9}})(?:&|\z)", 1
    ).try_cast("int")


def set_url_int_param(url: Column, parameter: str, value: Column | int) -> Column:
    """Set a query parameter in ``url`` to ``value``, preserving other parameters and dropping the fragment."""
    pairs = F.split(F.regexp_extract(url, r"\A[^?#]*+\?([^#]*+)", 1), "&")
    other_pairs = F.filter(
        pairs, lambda pair: ~F.substring_index(pair, "=", 1).isin("", parameter)
    )
    query = F.concat_ws(
        "&", other_pairs, F.concat(F.lit(f"{parameter}="), F.lit(value))
    )
    return F.concat(F.regexp_extract(url, r"\A[^?#]*+", 0), F.lit("?"), query)


def attempt_outcome(timeout_ms: int = TIMEOUT_MS) -> Column:
    """Classify a request attempt from its ``wait_ms``, ``http_status`` and ``body`` columns.

    Any JSON body except ``null`` counts as a success, including error payloads, because the load step validates
    content. A body that may be JSON exceeding Spark's parser limits also counts, since the load step parses it exactly.
    """
    body = F.col("body")
    return (
        F.when(F.col("wait_ms") > timeout_ms, "timeout")
        .when(F.isnull("http_status"), "connection_error")
        .when(F.col("http_status").between(400, 599), "http_error")
        .when(
            (is_json(body) | may_exceed_limits(body)) & (json_type(body) != "null"),
            SUCCESS,
        )
        .otherwise("no_payload")
    )
