"""Field access and schema validation for JSON decoded as Spark's ``variant`` type.

Paths use dot notation. An empty path refers to the value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from rosterline.schemas import prune_unconstrained_fields, iter_fields


def get_field(
    value: Column, path: str, data_type: str = "variant", root: str = "$"
) -> Column:
    """Return the value at ``path`` cast to ``data_type``; null if it is missing or the cast fails."""
    return F.try_variant_get(
        value, root + "".join(f'["{key}"]' for key in path.split(".") if key), data_type
    )


def is_object(value: Column, path: str = "") -> Column:
    """Return whether the value at ``path`` is an object. Never returns null."""
    return F.isnotnull(get_field(value, path, "struct<>"))


def is_null(value: Column) -> Column:
    """Return whether ``value`` is SQL null or JSON null."""
    return F.nvl2(value, F.is_variant_null(value), F.lit(True))


def type_name(value: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null for a missing value."""
    inferred_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(inferred_type.startswith("ARRAY"), "array")
        .when(inferred_type.isin("STRING", "BOOLEAN"), F.lower(inferred_type))
        .when(inferred_type == "VOID", "null")
        .when(F.isnotnull(value), "number")
    )


def is_valid_record(value: Column, schema: StructType) -> Column:
    """Return whether ``value`` is an object that conforms to ``schema``. Never returns null."""
    return F.array_min(F.array(is_object(value), *field_checks(value, schema).values()))


def field_checks(record: Column, schema: StructType) -> dict[str, Column]:
    """Build a type check on ``record`` for each constrained field in ``schema``, keyed by field path.

    Null and missing values always pass. A struct only has to be an object, since its fields are checked separately.
    """
    return {
        path: _is_valid_field(record, path, data_type)
        for path, data_type in iter_fields(prune_unconstrained_fields(schema))
    }


def _is_valid_field(value: Column, path: str, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        is_valid = is_object(value, path)
    elif isinstance(data_type, ArrayType):
        is_valid = F.forall(
            get_field(value, path, "array<variant>"),
            lambda element: _is_valid_element(element, data_type.elementType),
        )
    elif isinstance(data_type, IntegralType):
        # A cast alone would also accept "7", 7.0 and true.
        is_integer_literal = F.schema_of_variant(get_field(value, path)) == "BIGINT"
        is_valid = is_integer_literal & F.isnotnull(
            get_field(value, path, data_type.simpleString())
        )
    else:
        is_valid = F.isnotnull(
            F.get(
                F.from_json(
                    F.to_json(F.array(get_field(value, path))), ArrayType(data_type)
                ),
                0,
            )
        )
    return F.when(is_valid, True).otherwise(is_null(get_field(value, path)))


def _is_valid_element(element: Column, data_type: DataType) -> Column:
    return (
        is_valid_record(element, data_type) | is_null(element)
        if isinstance(data_type, StructType)
        else _is_valid_field(element, "", data_type)
    )
