"""Pure-Python reference implementation of raw document validation, for tests to compare against."""

import json
from decimal import Decimal

from pyspark.sql.types import IntegerType, StructType

from rosterline.person import PERSON

NOT_JSON = object()


class Fraction(Decimal):
    """A JSON number with a decimal point or exponent. Preserves the original literal in ``text``."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


def parse(payload: bytes | str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        text = payload.decode() if isinstance(payload, bytes) else payload
        return json.loads(text, parse_float=Fraction, parse_constant=reject_constant)
    except ValueError:
        return NOT_JSON


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def to_strict_comparable(value):
    """Convert a value so that equality also requires matching JSON types and numeric literals."""
    if isinstance(value, dict):
        return {key: to_strict_comparable(member) for key, member in value.items()}
    if isinstance(value, list):
        return [to_strict_comparable(element) for element in value]
    return json_type(value), getattr(value, "text", value)


def elements(payload: bytes) -> list | None:
    document = parse(payload)
    results = document.get("results") if isinstance(document, dict) else None
    return results if isinstance(results, list) else None


def violations(value, kind=PERSON.schema, path="$") -> list[tuple[str, str, str]]:
    if value is None and path != "$":
        return []
    if isinstance(kind, IntegerType):
        return (
            []
            if type(value) is int and -(2**31) <= value < 2**31
            else [(path, "int", json_type(value))]
        )
    if not isinstance(kind, StructType):
        return []
    if not isinstance(value, dict):
        return [(path, "object", json_type(value))]
    prefix = "" if path == "$" else f"{path}."
    return [
        err
        for field in kind
        for err in violations(
            value.get(field.name), field.dataType, prefix + field.name
        )
    ]


def status(payload: bytes) -> str:
    if not payload:
        return "empty"
    if payload.decode(errors="ignore").encode() != payload:
        return "not_utf8"
    if parse(payload) is NOT_JSON:
        return "not_json"
    if elements(payload) is None:
        return "no_results"
    return "bad_records" if any(map(violations, elements(payload))) else "valid"


def value_at(record, path: str):
    for key in path.split("."):
        record = record.get(key) if isinstance(record, dict) else None
    return record
