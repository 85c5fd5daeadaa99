"""Column expressions for strict JSON parsing.

Spark's parsers are lenient in ways that hide malformed documents: they ignore text after the first value, reformat
numbers, and handle duplicate keys inconsistently. This module enforces one set of rules: a document is exactly one JSON
value, numbers keep their original formatting, and the last value of a duplicate key wins. Invalid input returns null.

Nearly every document needs only a single ``from_json`` pass. Documents that it rejects, or whose numbers it would
reformat, fall back to variant decoding, which is slower but can represent any JSON.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    StringType,
    StructField,
    StructType,
)

from rosterline.functions import variants
from rosterline.schemas import prune_unconstrained_fields, with_variants

# Each document is parsed inside an array, followed by this sentinel. The sentinel is the second element only if the
# document is exactly one complete value. It is random to avoid collisions with document content.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# Wrapping a number as {NUMBER_KEY: "1.50"} preserves its formatting during parsing.
NUMBER_KEY = f"number_{secrets.token_hex(8)}"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": f"corrupt_{secrets.token_hex(8)}",
}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_SHORT_INTEGER = r"(?:0|-?[1-9]\d{0,17}+)(?![\d.eE])"

# A decimal whose text round-trips through a double: 1.5 and 41.0, but not 1.50, 1e2 or 0.0005.
_PLAIN_FRACTION = r"-?(?!0\.000)\d{1,7}+\.(?:0|\d{0,7}[1-9])(?![\deE])"

# Any other number in a value position. A false positive inside a string costs time but does not affect the result.
_NON_CANONICAL_NUMBER = rf"[:,\[][ \t\r\n]*(?=[-0-9][-+.eE0-9]*+[ \t\r\n,}}\]])(?!{_SHORT_INTEGER}|{_PLAIN_FRACTION})"

# Spark's parser allows at most 20 million characters per string, 50,000 per key and 1,000 per number, and 1,000
# nesting levels, of which this module uses up to three.
_MAX_STRING_BYTES = 20_000_000
_MAX_KEY_LENGTH = 50_000
_LONG_NUMBER = r"(?<![-+.eE0-9])[-+.eE0-9]{1000}"
_MAX_NESTING_DEPTH = 997
_INVALID_UNQUOTED_CHAR = r"[^-+.0-9Eaeflnrstu\[\]{}:, \t\r\n]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def encode(value: Column) -> Column:
    """Serialize a nested value to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure a session to decode documents with duplicate keys, which Spark rejects by default.

    :func:`decode` sets this on the active session. Sources set it on their own session, from which streams inherit it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode(text: Column, path: str = "", data_type: str = "variant") -> Column:
    """Decode a document, or the value at a dotted ``path`` in it, as ``data_type`` (variant by default)."""
    allow_duplicate_keys(SparkSession.active())

    def unwrap_document(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "string") == _END_SENTINEL
        return F.when(
            is_single_value, variants.get_field(pair, path, data_type, root="$[0]")
        )

    return let(
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))),
        unwrap_document,
    )


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON value. Never returns null."""
    return F.isnotnull(_parse_strict(text, StructType())) | F.isnotnull(decode(text))


def may_exceed_limits(text: Column) -> Column:
    """Return whether ``text`` might be rejected solely for exceeding parser limits. Never returns null.

    True if the text exceeds the maximum string size. Also true if strict parsing fails even though it contains only
    valid JSON characters with balanced brackets, and it has a very long string or number or very deep nesting.
    """

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + F.when(bracket.isin("[", "{"), 1).otherwise(-1)
        return F.array(depth, F.greatest(acc[1], depth))

    def looks_like_oversized_json(document: Column, without_strings: Column) -> Column:
        strings = F.regexp_extract_all(document, F.lit(_STRING), 0)
        has_long_token = without_strings.rlike(_LONG_NUMBER) | F.exists(
            strings, lambda s: F.octet_length(s) > _MAX_KEY_LENGTH
        )
        brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)
        return ~without_strings.rlike(_INVALID_UNQUOTED_CHAR) & F.aggregate(
            brackets,
            F.lit([0, 0]),
            track_depth,
            lambda acc: (acc[0] == 0)
            & ((acc[1] > _MAX_NESTING_DEPTH) | has_long_token),
        )

    def check_limits(document: Column) -> Column:
        looks_oversized = let(
            F.regexp_replace(document, _STRING, ""),
            lambda x: looks_like_oversized_json(document, x),
        )
        return (F.octet_length(document) > _MAX_STRING_BYTES) | (
            F.isnull(_parse_strict(document, StructType())) & looks_oversized
        )

    return F.coalesce(let(text, check_limits), F.lit(False))


def bounded_utf8_text(payload: Column) -> Column:
    """Decode like :func:`utf8_text`, but also return null if the payload exceeds the parser's string size limit."""
    return F.when(F.length(payload) <= _MAX_STRING_BYTES, utf8_text(payload))


def json_type(text: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'. Assumes ``text`` is valid JSON."""
    type_map_sql = """map('{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')"""
    first_char = F.substring(F.btrim(text, F.lit(" \t\r\n")), 1, 1)
    return F.when(
        F.isnotnull(text),
        F.coalesce(F.try_element_at(F.expr(type_map_sql), first_char), F.lit("number")),
    )


def parse(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct, returning null unless every value conforms to ``schema``.

    Missing keys become null and unknown keys are ignored. A string field accepts any value as its JSON text.
    """

    def parse_document(document: Column) -> Column:
        fast_path = F.when(
            ~document.rlike(_NON_CANONICAL_NUMBER), _parse_strict(document, schema)
        )
        # A rejected document may still match the schema if a duplicate key overrides the invalid value.
        fallback = F.when(
            let(decode(document), lambda x: variants.is_valid_record(x, schema)),
            _normalize_and_parse(document, schema),
        )
        return F.coalesce(
            let(fast_path, lambda x: x.dropFields(_END_SENTINEL)), fallback
        )

    return let(text, parse_document)


def validate_array_elements(text: Column, key: str, schema: StructType) -> Column:
    """Return whether each element of the array at top-level ``key`` matches ``schema``; null if there is no array."""
    parsed_elements = _parse_strict(
        text, StructType().add(key, ArrayType(prune_unconstrained_fields(schema)))
    )[key]
    return F.coalesce(
        F.transform(parsed_elements, F.isnotnull),
        F.transform(
            decode(text, key, "array<variant>"),
            lambda element: variants.is_valid_record(element, schema),
        ),
    )


def array_length(text: Column, key: str) -> Column:
    """Return the length of the array at top-level ``key``; null if there is no array."""
    return F.array_size(validate_array_elements(text, key, StructType()))


def array_elements(text: Column, key: str) -> Column:
    """Return the JSON text of each element of the array at top-level ``key``; null if there is no array."""

    def get_raw_elements(document: Column) -> Column:
        """Return each element's original text, except that strings are unquoted and JSON null becomes SQL null."""
        return F.from_json(
            document, StructType().add(key, ArrayType(StringType())), _STRICT_OPTIONS
        )[key]

    def restore_element(raw_text: Column, value: Column) -> Column:
        needs_encoding = variants.type_name(value).isin("string", "null")
        return F.when(needs_encoding, F.to_json(value)).otherwise(
            restore_numbers(raw_text)
        )

    def extract_via_variant(wrapped: Column) -> Column:
        return F.zip_with(
            get_raw_elements(wrapped),
            decode(wrapped, key, "array<variant>"),
            restore_element,
        )

    def extract_elements(document: Column) -> Column:
        objects = _parse_strict(
            document, StructType().add(key, ArrayType(StructType()))
        )[key]
        use_fast_path = F.forall(objects, F.isnotnull) & ~document.rlike(
            _NON_CANONICAL_NUMBER
        )
        fallback = F.when(
            ~may_exceed_limits(document),
            let(_wrap_numbers(document), extract_via_variant),
        )
        return F.when(use_fast_path, get_raw_elements(document)).otherwise(fallback)

    return let(text, extract_elements)


def restore_numbers(text: Column) -> Column:
    """Unwrap each ``NUMBER_KEY`` object to its original number, including those escaped inside a string."""
    wrapper_pattern = rf'\{{\\?"{NUMBER_KEY}\\?":\\?"([^"\\]++)\\?"\}}'
    return let(
        text,
        lambda x: F.when(
            x.contains(NUMBER_KEY), F.regexp_replace(x, wrapper_pattern, "$1")
        ).otherwise(x),
    )


def _wrap_numbers(text: Column) -> Column:
    """Wrap all numbers except short integers in ``NUMBER_KEY`` objects."""
    next_number_pattern = rf'\G((?:{_STRING}|[^"\d-]++|{_SHORT_INTEGER})*+)({_NUMBER})'
    return F.regexp_replace(text, next_number_pattern, f'$1{{"{NUMBER_KEY}":"$2"}}')


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse in one strict ``from_json`` pass, returning null on any error. The struct has an extra sentinel field."""
    corrupt_record_col = _STRICT_OPTIONS["columnNameOfCorruptRecord"]
    element_schema = StructType([*schema, StructField(_END_SENTINEL, BooleanType())])
    wrapped = F.concat(
        F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )

    def unwrap_document(parsed: Column) -> Column:
        pair = parsed[_END_SENTINEL]
        return F.when(
            F.isnull(parsed[corrupt_record_col]) & F.get(pair, 1)[_END_SENTINEL],
            F.get(pair, 0),
        )

    wrapper_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(element_schema))
        .add(corrupt_record_col, StringType())
    )
    return let(F.from_json(wrapped, wrapper_schema, _STRICT_OPTIONS), unwrap_document)


def _normalize_and_parse(text: Column, schema: StructType) -> Column:
    """Parse a schema-valid document after deduplicating its keys and casting values in string fields to strings."""
    variant_schema = with_variants(
        schema, instead_of=lambda leaf: not isinstance(leaf, StringType)
    )
    normalized = restore_numbers(
        F.to_json(decode(_wrap_numbers(text)).try_cast(variant_schema))
    )
    return F.from_json(normalized, schema, _STRICT_OPTIONS)
