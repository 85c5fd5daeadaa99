"""Operators that traverse or modify arbitrary JSON. SQL expressions cannot, so these run in Python on Arrow batches."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.json import NUMBER_KEY, restore_numbers, utf8_text
from rosterline.operators import outsized
from rosterline.session import materialize, setting

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_PROFILE_BATCH_BYTES = 4 << 20
_PROFILE_BATCH_PATHS = 10_000


def redact(objects: DataFrame, secret_keys: Collection[str]) -> DataFrame:
    """Remove ``secret_keys`` from each JSON ``payload``, replacing that column with ``body`` and ``keys_removed``.

    Keys are matched at any depth, ignoring ASCII case. Both columns are null if the payload is not valid UTF-8 JSON,
    since it cannot be checked for secrets.
    """
    lowercase_keys = frozenset(key.lower() for key in secret_keys)

    @F.arrow_udf("keys_removed bigint, body string")
    def redact_udf(documents: pa.Array) -> pa.Array:
        redacted = [
            _remove_keys(text, lowercase_keys) for text in documents.to_pylist()
        ]
        return pa.array(
            redacted, pa.struct([("keys_removed", pa.int64()), ("body", pa.string())])
        )

    return (
        objects.withColumn("cleaned", redact_udf(utf8_text(F.col("payload"))))
        .withColumns(
            {
                "keys_removed": F.col("cleaned.keys_removed"),
                "body": restore_numbers(F.col("cleaned.body")),
            }
        )
        .drop("payload", "cleaned")
    )


def without_elements(payload: Column, positions: Column, records_key: str) -> Column:
    """Remove the elements at ``positions`` from an envelope's records array, preserving all other values."""

    @F.arrow_udf("string")
    def remove_elements_udf(payloads: pa.Array, drop_positions: pa.Array) -> pa.Array:
        pairs = zip(payloads.to_pylist(), drop_positions.to_pylist())
        return pa.array(
            [
                text and _remove_positions(text, set(idxs), records_key)
                for text, idxs in pairs
            ],
            pa.string(),
        )

    return restore_numbers(remove_elements_udf(payload.cast("string"), positions)).cast(
        "binary"
    )


def profile_json_paths(objects: DataFrame, records_key: str) -> DataFrame:
    """Profile each dotted ``path`` and ``json_type`` in the raw records, traversing nested objects but not arrays.

    Returns the number of ``occurrences``, the number of raw ``objects`` containing them, and the minimum and maximum
    ``stored_at`` of those objects as ``first_seen`` and ``last_seen``.

    The result is materialized eagerly so that Python receives only a few megabytes of payloads at a time, regardless
    of the session's Arrow batch size.
    """
    count_paths = partial(_count_paths_per_object, records_key=records_key)
    path_stats = (
        objects.select("stored_at", "payload")
        .mapInArrow(
            count_paths,
            "stored_at timestamp, path string, json_type string, occurrences bigint",
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("objects"),
            F.min("stored_at").alias("first_seen"),
            F.max("stored_at").alias("last_seen"),
        )
    )
    with setting(
        objects.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(_PROFILE_BATCH_BYTES),
    ):
        return materialize(path_stats)


def _count_paths_per_object(
    batches: Iterator[pa.RecordBatch], records_key: str
) -> Iterator[pa.RecordBatch]:
    """Parse one payload at a time and yield the path counts in small batches as the buffer fills."""
    for batch in batches:
        buffer = []
        for row, payload in enumerate(batch["payload"]):
            counts = _count_paths(payload.as_py(), records_key)
            buffer += [
                (row, path, _JSON_TYPES[value_type], count)
                for (path, value_type), count in counts.items()
            ]
            if len(buffer) >= _PROFILE_BATCH_PATHS:
                yield _to_record_batch(buffer, batch["stored_at"])
                buffer = []
        if buffer:
            yield _to_record_batch(buffer, batch["stored_at"])


def _to_record_batch(
    path_counts: list[tuple[int, str, str, int]], stored_at: pa.Array
) -> pa.RecordBatch:
    row_indices, paths, json_types, counts = zip(*path_counts)
    paths = pa.array([path.encode(errors="replace") for path in paths], pa.string())
    columns = [
        stored_at.take(list(row_indices)),
        paths,
        pa.array(json_types),
        pa.array(counts),
    ]
    return pa.record_batch(
        columns, names=["stored_at", "path", "json_type", "occurrences"]
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json(text: str) -> object:
    """Parse strict JSON, wrapping floats so that :func:`restore_numbers` can restore their original literals."""
    return json.loads(
        text,
        parse_constant=_reject_constant,
        parse_float=lambda number: {NUMBER_KEY: number},
    )


def _serialize_json(document: object) -> str:
    return json.dumps(document, separators=(",", ":"))


def _remove_positions(text: str, positions: set[int], records_key: str) -> str:
    try:
        document = _parse_json(text)
    except (ValueError, RecursionError):
        return outsized.remove_elements(text, records_key, positions)
    document[records_key] = [
        element
        for pos, element in enumerate(document[records_key])
        if pos not in positions
    ]
    return _serialize_json(document)


def _remove_keys(
    text: str | None, secret_keys: frozenset[str]
) -> tuple[int | None, str | None]:
    try:
        document = _parse_json(text or "")
    except (ValueError, RecursionError):
        return None, None
    removed_count, stack = 0, [[document]]
    while stack:
        node = stack.pop()
        if isinstance(node, dict):
            for key in [
                key for key in node if key.lower() in secret_keys and key.isascii()
            ]:
                del node[key]
                removed_count += 1
            node = node.values()
        stack += [child for child in node if isinstance(child, (dict, list))]
    return removed_count, _serialize_json(document)


def _count_paths(payload: bytes, records_key: str) -> Counter[tuple[str, type]]:
    try:
        document = json.loads(
            payload.decode(), parse_constant=_reject_constant, parse_int=float
        )
    except (ValueError, RecursionError):
        return Counter()
    records = document.get(records_key) if isinstance(document, dict) else None
    stack = (
        [("", record) for record in records if isinstance(record, dict)]
        if isinstance(records, list)
        else []
    )
    path_types = []
    while stack:
        prefix, node = stack.pop()
        for key, value in node.items():
            path_types.append((prefix + key, type(value)))
            if isinstance(value, dict):
                stack.append((f"{prefix}{key}.", value))
    return Counter(path_types)
