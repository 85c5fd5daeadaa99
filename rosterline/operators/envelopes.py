"""Parse and validate records from stored JSON envelopes.

Every operator takes raw objects (rows with a binary ``payload``) and passes their other columns through. None of them
triggers a shuffle. A valid envelope is parsed once, in the JVM; only invalid ones are inspected further for the cause.

Documents that exceed the limits of Spark's parser fall back to an exact reader, so validation results are consistent
across operators. Jobs that cache their rows detect these documents during the scan, through :func:`fully_read`. Lazy
operators detect them in a quick preliminary pass. If there are none, the query plan contains no Python UDFs.

Parse expressions are passed directly to ``posexplode``. With a named column instead, Spark would push down a filter
for empty arrays and parse everything again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rosterline.functions import json
from rosterline.model import RecordModel
from rosterline.operators import outsized
from rosterline.schemas import prune_unconstrained_fields
from rosterline.session import cached, materialize

VALID = "valid"
BAD_RECORDS = "bad_records"
BAD_RECORD = "bad_record"
WHOLE_OBJECT = -1

_OVERSIZED = "outsized"


class EnvelopeReader:
    """Builds column expressions that parse ``objects``. Array results are null for objects with no records array."""

    def __init__(self, objects: DataFrame, records_key: str, schema: StructType):
        self.objects = objects
        self.records_key = records_key
        self.schema = schema
        self.carried = [name for name in objects.columns if name != "payload"]

    def records(self) -> Column:
        """Return the typed records, or null if any record does not match the schema."""
        envelope = json.parse(
            _bounded_payload_text(),
            StructType().add(self.records_key, ArrayType(self.schema)),
        )
        return _records_if_all_valid(envelope[self.records_key])

    def verdicts(self) -> Column:
        """Return a boolean array indicating whether each element matches the schema."""
        return json.validate_array_elements(
            _bounded_payload_text(), self.records_key, self.schema
        )

    def elements(self) -> Column:
        """Return each element's JSON ``text`` in a struct accepted by :meth:`record` and :meth:`key_count`."""
        texts = json.array_elements(_bounded_payload_text(), self.records_key)
        return F.transform(texts, lambda text: F.struct(text.alias("text")))

    def record(self, element: Column) -> Column:
        return json.parse(element.text, self.schema)

    def key_count(self, element: Column) -> Column:
        return F.array_size(F.array_distinct(F.json_object_keys(element.text)))

    def why_unreadable(self) -> Column:
        return (
            F.when(F.length("payload") == 0, "empty")
            .when(F.isnull(_payload_text()), "not_utf8")
            .when(json.may_exceed_limits(_payload_text()), _OVERSIZED)
            .when(F.isnull(json.decode(_payload_text())), "not_json")
            .otherwise("no_results")
        )


class ExactEnvelopeReader(EnvelopeReader):
    """Fallback reader for documents of any size or structure. Payloads must be valid UTF-8."""

    def __init__(self, objects: DataFrame, records_key: str, schema: StructType):
        super().__init__(objects, records_key, schema)
        self.objects = objects.withColumn(
            "_read",
            F.explode(
                F.array(outsized.parse_envelope(_payload_text(), records_key, schema))
            ),
        )

    def records(self) -> Column:
        return _records_if_all_valid(F.transform(self.elements(), self.record))

    def verdicts(self) -> Column:
        return F.transform(
            self.elements(), lambda element: F.isnotnull(self.record(element))
        )

    def elements(self) -> Column:
        return F.col("_read.elements")

    def record(self, element: Column) -> Column:
        return outsized.to_typed_record(element, self.schema)

    def key_count(self, element: Column) -> Column:
        return element.key_count

    def why_unreadable(self) -> Column:
        return F.when(F.col("_read.is_json"), "no_results").otherwise("not_json")


Operator = Callable[[EnvelopeReader], DataFrame]


@contextmanager
def fully_read(
    objects: DataFrame, records_key: str, schema: StructType, operator: Operator
) -> Iterator[DataFrame]:
    """Apply ``operator`` to all objects in a single scan and yield the cached result.

    For each object its reader cannot validate, the operator must emit one row with the payload in ``outsized``.
    """
    reader = EnvelopeReader(objects, records_key, schema)
    with cached(operator(reader)) as result_df:
        oversized_df = result_df.filter(F.isnotnull(_OVERSIZED)).select(
            *reader.carried, F.col(_OVERSIZED).alias("payload")
        )
        if not oversized_df.count():
            yield result_df.drop(_OVERSIZED)
            return
        with cached(
            operator(ExactEnvelopeReader(oversized_df, records_key, schema))
        ) as fallback_df:
            yield result_df.filter(F.isnull(_OVERSIZED)).unionByName(fallback_df).drop(
                _OVERSIZED
            )


def validate_objects(reader: EnvelopeReader) -> DataFrame:
    """Return each object's ``status`` and, if it is 'valid', its typed ``records``. Use with :func:`fully_read`.

    The status is the first match among 'empty', 'not_utf8', 'not_json', 'no_results' (no array under the records
    key), 'bad_records' (an element does not match the schema) and 'valid'.
    """
    status = (
        F.when(F.isnotnull("records"), VALID)
        .when(F.isnotnull(reader.verdicts()), BAD_RECORDS)
        .otherwise(reader.why_unreadable())
    )
    validated_df = reader.objects.withColumn("records", reader.records()).withColumn(
        "status", status
    )
    return validated_df.select(
        *reader.carried, "status", "records", _payload_if_oversized("status", "payload")
    )


def validate_elements(reader: EnvelopeReader) -> DataFrame:
    """Validate each element separately, so an invalid one does not reject the rest. Use with :func:`fully_read`.

    Valid elements have a ``record``. Invalid ones have a ``reason`` and their JSON text as binary ``content``. An
    object with no records array produces one row at ``pos`` -1, with its status and payload.
    """
    null = F.lit(None)

    def build_entry(record: Column, reason: Column, content: Column) -> Column:
        return F.struct(
            record.alias("record"), reason.alias("reason"), content.alias("content")
        )

    def validate_element(element: Column) -> Column:
        rejected_entry = build_entry(
            null, F.lit(BAD_RECORD), element.text.cast("binary")
        )
        return json.let(
            reader.record(element),
            lambda record: F.when(F.isnull(record), rejected_entry).otherwise(
                build_entry(record, null, null)
            ),
        )

    entries = F.coalesce(
        F.transform(reader.records(), lambda record: build_entry(record, null, null)),
        F.transform(reader.elements(), validate_element),
        F.array(build_entry(null, reader.why_unreadable(), F.col("payload"))),
    )
    return (
        reader.objects.select(
            *reader.carried, F.posexplode(entries).alias("pos", "entry")
        )
        .selectExpr(
            *reader.carried,
            f"IF(entry.reason <> '{BAD_RECORD}', {WHOLE_OBJECT}, pos) AS pos",
            "entry.*",
        )
        .select("*", _payload_if_oversized("reason", "content"))
    )


def diagnose_objects(objects: DataFrame, model: RecordModel) -> DataFrame:
    """Return each object's ``status``, ``records``, ``bad_records`` and ``first_bad_pos`` without extracting values."""

    def summarize(reader: EnvelopeReader) -> DataFrame:
        status = F.when(F.isnull("fits"), reader.why_unreadable())
        status = status.when(F.array_contains("fits", False), BAD_RECORDS).otherwise(
            VALID
        )
        validated_df = reader.objects.withColumn("fits", reader.verdicts()).withColumn(
            "status", status
        )
        return validated_df.select(
            *reader.carried,
            "status",
            F.expr("array_size(fits) AS records"),
            F.expr("array_size(array_remove(fits, true)) AS bad_records"),
            F.expr(
                "CAST(nullif(array_position(fits, false), 0) - 1 AS INT) AS first_bad_pos"
            ),
            _payload_if_oversized("status", "payload"),
        )

    with fully_read(
        objects, model.records_key, prune_unconstrained_fields(model.schema), summarize
    ) as summary_df:
        return materialize(summary_df)


def read_valid_records(objects: DataFrame, model: RecordModel) -> DataFrame:
    """Return one row per ``record`` of each valid object, with its index ``pos``. Invalid objects are skipped."""

    def explode_records(reader: EnvelopeReader) -> DataFrame:
        return reader.objects.select(
            *reader.carried, F.posexplode(reader.records()).alias("pos", "record")
        )

    return _read_lazily(objects, model.records_key, model.schema, explode_records)


def read_valid_records_single_pass(
    objects: DataFrame, model: RecordModel, observation: Observation
) -> DataFrame:
    """Single-scan version of :func:`read_valid_records`, for writers that can retry.

    Documents that need the exact reader are skipped. After the write, ``observation`` reports their ``count``.
    """
    reader = EnvelopeReader(objects, model.records_key, model.schema)
    parsed_df = objects.withColumn("records", reader.records())
    flagged_df = parsed_df.withColumn(
        _OVERSIZED, F.isnull("records") & json.may_exceed_limits(_payload_text())
    ).drop("payload")
    observed_df = flagged_df.observe(observation, F.count_if(_OVERSIZED).alias("count"))
    return observed_df.select(
        *reader.carried, F.posexplode("records").alias("pos", "record")
    )


def explode_envelopes(objects: DataFrame, records_key: str) -> DataFrame:
    """Return one row per envelope element, valid or not, with ``pos``, ``key_count`` and ``record_json``."""

    def explode_elements(reader: EnvelopeReader) -> DataFrame:
        exploded_df = reader.objects.select(
            *reader.carried, F.posexplode(reader.elements()).alias("pos", "element")
        )
        element_columns = {
            "key_count": reader.key_count(F.col("element")),
            "record_json": F.col("element.text"),
        }
        return exploded_df.withColumns(element_columns).drop("element")

    return _read_lazily(objects, records_key, StructType(), explode_elements)


def read_invalid_records(objects: DataFrame, model: RecordModel) -> DataFrame:
    """Return the ``pos`` and ``record_json`` of each element that does not match the schema."""

    def explode_invalid_records(reader: EnvelopeReader) -> DataFrame:
        def get_invalid_texts(valid_flags: Column) -> Column:
            invalid_texts = F.zip_with(
                valid_flags,
                reader.elements(),
                lambda is_valid, element: F.when(~is_valid, element.text),
            )
            return F.when(F.array_contains(valid_flags, False), invalid_texts)

        elements = F.posexplode(json.let(reader.verdicts(), get_invalid_texts)).alias(
            "pos", "record_json"
        )
        return reader.objects.select(*reader.carried, elements).filter(
            "record_json IS NOT NULL"
        )

    return _read_lazily(
        objects,
        model.records_key,
        prune_unconstrained_fields(model.schema),
        explode_invalid_records,
    )


def _read_lazily(
    objects: DataFrame, records_key: str, schema: StructType, operator: Operator
) -> DataFrame:
    is_oversized = json.may_exceed_limits(_payload_text())
    if not objects.filter(is_oversized).count():
        return operator(EnvelopeReader(objects, records_key, schema))
    regular_df = operator(
        EnvelopeReader(objects.filter(~is_oversized), records_key, schema)
    )
    return regular_df.unionByName(
        operator(ExactEnvelopeReader(objects.filter(is_oversized), records_key, schema))
    )


def _payload_text() -> Column:
    return json.utf8_text(F.col("payload"))


def _bounded_payload_text() -> Column:
    return json.bounded_utf8_text(F.col("payload"))


def _records_if_all_valid(records: Column) -> Column:
    return json.let(records, lambda array: F.when(F.forall(array, F.isnotnull), array))


def _payload_if_oversized(status_column: str, payload_column: str) -> Column:
    return F.when(F.col(status_column) == _OVERSIZED, F.col(payload_column)).alias(
        _OVERSIZED
    )
