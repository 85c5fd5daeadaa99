"""Tests for the load jobs and the raw zone. All person records, passwords and malformed documents are synthetic."""

import json
import logging

import pytest
from pyspark.sql.types import StringType, StructType
from rosterline.operators.envelopes import read_valid_records
from rosterline.operators.misfits import repair_integers, find_schema_violations
from rosterline.operators.reshape import flatten, select_table_columns
from rosterline.person import PERSON, SECRET_KEYS
from rosterline.schemas import iter_fields
from rosterline.sources.dataset import Dataset
from tests.made_up import at, make_envelope, make_df, make_raw_object
from tests.support import executed_plan, collect_rows, collect_sorted_values

BAD_AGE = '{"results": [{"email": "neighbour@x"}, {"email": "private@x", "dob": {"age": 41.0}}]}'


def make_objects_df(spark, *payloads):
    return make_df(
        spark,
        "raw_objects",
        [
            make_raw_object(object_id, payload)
            for object_id, payload in enumerate(payloads)
        ],
    )


def test_parsing_and_splitting_use_no_shuffle_or_python_udf(spark, data_dirs):
    records_df = read_valid_records(
        Dataset(spark, data_dirs["sample"]).table("raw_objects"), PERSON
    )
    plan = executed_plan(
        select_table_columns(
            flatten(records_df, PERSON, within="record"), PERSON, "users"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan and "Filter " not in plan
    assert "ReadSchema: struct<payload:binary>" in plan


def test_load_schema_includes_all_non_string_fields_and_excludes_secrets():
    load_fields = dict(iter_fields(PERSON.for_tables().schema))
    assert {
        path
        for path, data_type in iter_fields(PERSON.schema)
        if not isinstance(data_type, StringType)
    } <= set(load_fields)
    assert not {path.rpartition(".")[2] for path in load_fields} & SECRET_KEYS


def test_integers_are_validated_and_repaired_inside_arrays(spark):
    schema = StructType.fromDDL("lines array<struct<count: int>>")
    json_records = [
        '{"lines": [{"count": "2"}, null, {"count": 3.0}]}',
        '{"lines": [{"count": "x"}]}',
        '{"lines": [{}]}',
    ]
    df = spark.createDataFrame(enumerate(json_records), "line int, record_json string")
    assert collect_sorted_values(find_schema_violations(df, schema), "line") == [0, 1]
    assert [
        row["record"] for row in collect_rows(repair_integers(df, schema).sort("line"))
    ] == [
        {"lines": [{"count": 2}, None, {"count": 3}]},
        None,
        {"lines": [{"count": None}]},
    ]
