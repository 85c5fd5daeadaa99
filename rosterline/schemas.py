"""Utilities for traversing and simplifying nested schemas."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator

from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def iter_fields(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the dotted path and type of every field, with each struct before its nested fields."""
    for field in schema:
        yield prefix + field.name, field.dataType
        if isinstance(field.dataType, StructType):
            yield from iter_fields(field.dataType, f"{prefix}{field.name}.")


def get_leaf_types(schema: StructType) -> dict[str, DataType]:
    """Return the type of every non-struct field, keyed by dotted path."""
    return {
        path: data_type
        for path, data_type in iter_fields(schema)
        if not isinstance(data_type, StructType)
    }


def prune_unconstrained_fields(
    data_type: DataType, keep: Collection[str] = ()
) -> DataType:
    """Return ``data_type`` without its string and variant fields, except those at the dotted paths in ``keep``.

    These fields accept any value, so exactly the same records match the pruned schema.
    """
    if isinstance(data_type, ArrayType):
        return ArrayType(prune_unconstrained_fields(data_type.elementType, keep))
    if not isinstance(data_type, StructType):
        return data_type
    pruned_schema = StructType()
    for field in data_type:
        if field.name in keep:
            pruned_schema.add(field)
        elif not isinstance(field.dataType, (StringType, VariantType)):
            nested_paths = [
                path.partition(".")[2]
                for path in keep
                if path.startswith(f"{field.name}.")
            ]
            pruned_schema.add(
                field.name, prune_unconstrained_fields(field.dataType, nested_paths)
            )
    return pruned_schema


def with_variants(
    data_type: DataType, instead_of: Callable[[DataType], bool]
) -> DataType:
    """Replace leaf types that match the ``instead_of`` predicate with ``VariantType``, which accepts any JSON value."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, with_variants(field.dataType, instead_of))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(with_variants(data_type.elementType, instead_of))
    return VariantType() if instead_of(data_type) else data_type


def quoted(path: str) -> str:
    """Quote a dotted path for Spark SQL, so keys such as ``from`` or ``zip-code`` are valid identifiers."""
    return ".".join("`" + key.replace("`", "``") + "`" for key in path.split("."))
