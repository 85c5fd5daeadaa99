"""Fallback parsing for the rare documents that exceed the limits of Spark's JSON parser.

Spark rejects deep nesting and very long numbers, keys and strings, even though they are valid JSON. This module
parses such documents with a strict Python parser that has no such limits. Each record is pruned to the fields in its
schema and passed back to Spark, so it is validated by the same rules as any other record.
"""

from __future__ import annotations

import json
import re
from collections.abc import Collection
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from rosterline.functions.json import let, parse

# JSON token patterns.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
_TOKEN = re.compile(rf"[ \t\r\n]*+({STRING}|{_NUMBER}|true|false|null|[][{{}}:,])")

# Characters that can start a JSON value; 0 represents any number or literal.
_VALUE_START_CHARS = '"{[0'

_PARSED_ENVELOPE_SCHEMA = "is_json boolean, elements array<struct<text: string, key_count: int, stub: string, strings: array<string>>>"


@dataclass
class JsonNode:
    """A JSON value stored as offsets into ``document``. Objects and arrays hold their children in ``members``."""

    document: str
    start: int
    end: int
    members: dict[str, JsonNode] | list[JsonNode] | None

    def text(self) -> str:
        return self.document[self.start : self.end]

    def as_string(self) -> str | None:
        """Return the value as a string field: decoded if it is a string, None if null, otherwise raw JSON text."""
        text = self.text()
        return (
            unquoted(text) if text.startswith('"') else None if text == "null" else text
        )

    def at(self, *keys: str) -> JsonNode | None:
        node = self
        for key in keys:
            node = (
                node.members.get(key)
                if node and isinstance(node.members, dict)
                else None
            )
        return node

    def elements(self, key: str) -> list[JsonNode] | None:
        """Return the elements of the array under ``key``, or None if there is no such array."""
        array = self.at(key)
        return array.members if array and isinstance(array.members, list) else None


def unquoted(string: str) -> str:
    """Decode a JSON string literal. Unpaired surrogates become question marks, as they do in Spark."""
    return json.loads(string).encode(errors="replace").decode()


def read(document: str) -> JsonNode | None:
    """Parse strict JSON and return the root node, or None if it is invalid. Duplicate keys keep their last value."""
    stack = [JsonNode(document, 0, 0, [])]
    expected = _VALUE_START_CHARS
    key = None
    end = 0
    while token := _TOKEN.match(document, end):
        start, end = token.span(1)
        token_type = document[start] if document[start] in '"{}[]:,' else "0"
        siblings = stack[-1].members
        if token_type not in expected:
            return None
        if token_type in ":,":
            expected = (
                '"'
                if token_type == "," and isinstance(siblings, dict)
                else _VALUE_START_CHARS
            )
            continue
        if token_type == '"' and isinstance(siblings, dict) and key is None:
            key, expected = json.loads(token[1]), ":"
            continue

        node = JsonNode(document, start, end, {"{": {}, "[": []}.get(token_type))
        if token_type in "}]":
            stack.pop().end = end
        elif isinstance(siblings, dict):
            siblings[key], key = node, None
        else:
            siblings.append(node)
        if token_type in "{[":
            stack.append(node)
            expected = '"}' if token_type == "{" else _VALUE_START_CHARS + "]"
        else:
            expected = (
                ""
                if len(stack) == 1
                else ",}" if isinstance(stack[-1].members, dict) else ",]"
            )
    return None if expected or document[end:].strip(" \t\r\n") else stack[0].members[0]


def parse_envelope(text: Column, records_key: str, schema: StructType) -> Column:
    """Parse a document into a struct with ``is_json`` and the ``elements`` of its records array, if any.

    Each element has its ``text``, its ``key_count`` if it is an object, and the fields :func:`to_typed_record` needs.
    """

    def serialize_element(element: JsonNode) -> tuple:
        strings: list[str | None] = []
        key_count = len(element.members) if isinstance(element.members, dict) else None
        return element.text(), key_count, _build_stub(element, schema, strings), strings

    def parse_document(document: str) -> tuple:
        root = read(document)
        elements = root and root.elements(records_key)
        return root is not None, (
            None if elements is None else list(map(serialize_element, elements))
        )

    return_type = to_arrow_type(StructType.fromDDL(_PARSED_ENVELOPE_SCHEMA))

    @F.arrow_udf(_PARSED_ENVELOPE_SCHEMA)
    def read_outsized(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document.as_py()) for document in documents], return_type
        )

    return read_outsized(text)


def to_typed_record(element: Column, schema: StructType) -> Column:
    """Convert an element from :func:`parse_envelope` to a typed record, or null if it does not match the schema."""
    return let(
        parse(element.stub, schema),
        lambda record: _restore_strings(record, schema, element.strings),
    )


def remove_elements(document: str, records_key: str, positions: Collection[int]) -> str:
    """Remove the elements at ``positions`` from an envelope, preserving the original text of all other values."""
    array = read(document).at(records_key)
    remaining_json = ",".join(
        element.text()
        for pos, element in enumerate(array.members)
        if pos not in positions
    )
    return f"{document[: array.start]}[{remaining_json}]{document[array.end :]}"


def _build_stub(node: JsonNode, data_type: DataType, strings: list[str | None]) -> str:
    """Serialize ``node`` pruned to ``data_type``. String fields are moved to ``strings`` and replaced by indexes."""
    if isinstance(data_type, StringType):
        strings.append(node.as_string())
        return str(len(strings) - 1)
    if isinstance(data_type, StructType) and isinstance(node.members, dict):
        present_fields = [field for field in data_type if field.name in node.members]
        pairs = (
            f"{json.dumps(f.name)}:{_build_stub(node.members[f.name], f.dataType, strings)}"
            for f in present_fields
        )
        return "{" + ",".join(pairs) + "}"
    if isinstance(data_type, ArrayType) and isinstance(node.members, list):
        return (
            "["
            + ",".join(
                _build_stub(element, data_type.elementType, strings)
                for element in node.members
            )
            + "]"
        )
    return node.text()


def _restore_strings(value: Column, data_type: DataType, strings: Column) -> Column:
    if isinstance(data_type, StringType):
        return F.get(strings, value.cast("int"))
    if isinstance(data_type, StructType) and len(data_type):
        fields = (
            _restore_strings(value[field.name], field.dataType, strings).alias(
                field.name
            )
            for field in data_type
        )
        return F.when(F.isnotnull(value), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _restore_strings(element, data_type.elementType, strings),
        )
    return value
