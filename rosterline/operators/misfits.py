"""Diagnose and repair schema violations. Both operators take rows with JSON text in ``record_json``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StructType

from rosterline.functions import json, variants
from rosterline.schemas import iter_fields, with_variants


def find_schema_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per ``schema`` violation, with its ``path``, the ``expected`` type and the JSON type ``found``.

    The root path is ``$``. Fields nested under an invalid value are not reported, and values are never included.
    """
    record = F.col("record")
    types_by_path = {"": schema, **dict(iter_fields(schema))}
    checks = [
        F.struct(
            F.lit(path or "$").alias("path"),
            F.lit(
                "object"
                if isinstance(types_by_path[path], StructType)
                else types_by_path[path].simpleString()
            ).alias("expected"),
            F.when(~is_valid, variants.get_field(record, path)).alias("offender"),
        )
        for path, is_valid in {
            "": variants.is_object(record),
            **variants.field_checks(record, schema),
        }.items()
    ]
    return (
        df.withColumn("record", json.decode(F.col("record_json")))
        .select(*df.drop("record_json").columns, F.inline(F.array(*checks)))
        .filter("offender IS NOT NULL")
        .withColumn("found", variants.type_name(F.col("offender")))
        .drop("offender")
    )


def repair_integers(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed ``record``, coercing integers sent as ``"41"`` or ``41.0``. It is null if other violations remain."""
    repaired, is_valid = _repair_value(F.col("sent"), schema)
    return (
        df.withColumn(
            "sent", json.parse(F.col("record_json"), _with_variant_integers(schema))
        )
        .withColumn("record", F.when(is_valid, repaired))
        .drop("sent")
    )


def _with_variant_integers(data_type: DataType) -> DataType:
    return with_variants(
        data_type, instead_of=lambda leaf: isinstance(leaf, IntegerType)
    )


def _repair_value(raw: Column, data_type: DataType) -> tuple[Column, Column]:
    """Return ``raw`` with its variants coerced to integers, and whether all of them were null or coercible."""
    if isinstance(data_type, IntegerType):
        coerced = _coerce_integer(raw)
        return coerced, variants.is_null(raw) | F.isnotnull(coerced)
    if isinstance(data_type, ArrayType):
        return (
            F.transform(
                raw, lambda element: _repair_value(element, data_type.elementType)[0]
            ),
            F.isnull(raw)
            | F.forall(
                raw, lambda element: _repair_value(element, data_type.elementType)[1]
            ),
        )
    repaired, is_valid = raw, F.lit(True)
    for field in data_type if isinstance(data_type, StructType) else ():
        if _with_variant_integers(field.dataType) != field.dataType:
            value, is_field_valid = _repair_value(raw[field.name], field.dataType)
            repaired = repaired.withField(f"`{field.name}`", value)
            is_valid = is_valid & is_field_valid
    return repaired, is_valid


def _coerce_integer(value: Column) -> Column:
    variant_type = F.schema_of_variant(value)
    integer = value.try_cast("int")
    is_digits = (variant_type == "STRING") & value.try_cast("string").rlike(
        r"\A\d{1,9}\z"
    )
    # The decimal cast catches fractions beyond double precision; the double cast catches those below decimal scale.
    is_integral = (value.try_cast("decimal(38, 28)") == integer) & (
        value.try_cast("double") == integer
    )
    return F.when(
        is_digits | (variant_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)") & is_integral),
        integer,
    )
