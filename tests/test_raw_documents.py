"""Check the raw JSON plans against a Python reference implementation that processes one document at a time."""

import random
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterline.functions import json
from rosterline.person import PERSON, SECRET_KEYS
from rosterline.plans import raw_data
from rosterline.schemas import iter_fields
from rosterline.sources.dataset import Dataset
from tests import json_rules as rules
from tests import made_up
from tests.support import assert_same_rows, collect_rows, read_stored_rows

# Synthetic documents that lenient JSON parsers handle incorrectly.
EDGE_CASE_DOCUMENTS = [
    '{"results": []}{}',
    '{"results": []}, {"results": []}',
    '{"results": []}]} tail',
    '{"results": [{}],}',
    '{"results": [{"nat": NaN}]}',
    '{"results": [{"extra": Infinity}]}',
    '{"results": [{"nat": 01}]}',
    '{"results": [{"nat": 1.}]}',
    '{"results": [{"nat": 1.5.5}]}',
    '{"results": [{1.5: "nat"}]}',
    '{"results": [{"extra": "raw\ttab"}]}',
    '{"results": [{"extra": "\\x"}]}',
    '{"results": [] /* note */}',
    '﻿{"results": []}',
    '\x0b{"results": []}',
    '{"results": 5, "results": [{"nat": "last"}]}',
    '{"results": {"results": [{}]}, "results": [{"nat": "last"}, 1]}',
    '{"results": [{}], "results": 5}',
    '{"results": [{}], "results": null}',
    '{"results": [{"dob": {"age": "x", "age": 5}, "name": 1, "name": {"last": 2.50}}]}',
    '{"results": [{"dob": {"age": 5, "age": 5.0}}]}',
    '{"results": [{"name": {"first": "a"}, "name": {"last": "b"}}]}',
    '{"results": [{"name": {"first": "a"}, "name": "b"}]}',
    '{"r\\u0065sults": [{"dob": {"\\u0061ge": 7.0}}]}',
    '{"results": [{"phone": 0.0005, "cell": 1E2, "nat": 12345678.50, "email": '
    + "1234567890" * 4
    + "12}]}",
    '{"results": [{"phone": ":1.50", "cell": "\\"cell\\":1.50,", "nat": {"w": 1.5, "x": [true, null]}}]}',
    '{"results": [{"dob": {"age": 41.0}, "extra": [1e999, 0.12345678901234567890123456789012345678901, -0.0]}, 2.0]}',
    '{"results": [{"dob": {"age": 4.1e1}}, {"dob": {"age": 1e-40}}, {"dob": {"age": 2147483648.0}}]}',
    '{"results": [{"dob": {"age": "41.0"}}, {"dob": {"age": "007"}},'
    ' {"dob": {"age": "7\\n"}}, {"dob": {"age": -3.0}}]}',
    '{"results": [{"dob": {"age": -2147483648}, "nat": "\\ud83d\\ude00 \\u0000",'
    ' "name.first": "dotted", "": {"": 1}}]}',
    '{"PassWord": {"salt": 1}, "list": [[{"MD5": null, "keep": "password"}]], "ſalt": 1, "results": [{"corrupt": 1}]}',
    '"password"',
    '{"results": [{"extra": ' + '{"sha1": 1, "deep": ' * 200 + "1" + "}" * 200 + "}]}",
    '{"results": [{"nat": "' + '\\"1.5' * 50_000 + '", "cell": 1.50}, 1]}',
]


def random_documents(count: int) -> list[str]:
    """Generate randomly structured envelopes with duplicate keys, corrupting about a third at one position."""
    rng = random.Random(11)
    keys = [
        "name",
        "first",
        "location",
        "street",
        "number",
        "dob",
        "age",
        "email",
        "login",
        "Salt",
        "x",
    ]
    scalars = ["null", "null", "7", "7", "-1.50", "7.0", "2147483648", "true"]
    scalars += ['"7"', '""', '"{}"', '"é\\n"', "[]", "[1, {}]"]

    def random_value(depth):
        if depth and (depth > 2 or rng.random() < 0.4):
            return rng.choice(scalars)
        return (
            "{"
            + ", ".join(
                f'"{rng.choice(keys)}" : {random_value(depth + 1)}'
                for _ in range(rng.randrange(4))
            )
            + "}"
        )

    def corrupt(text):
        pos = rng.randrange(len(text))
        return (
            text[:pos]
            + rng.choice(["", *'{}[],:"\\ 1e.'])
            + text[pos + rng.randrange(2) :]
        )

    documents = [
        '{"results": ['
        + ",".join(random_value(0) for _ in range(rng.randrange(3)))
        + "]}"
        for _ in range(count)
    ]
    return [corrupt(text) if rng.random() < 0.33 else text for text in documents]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty", "traps"])
def zone(request, data_dirs, tmp_path_factory):
    if request.param != "traps":
        return data_dirs[request.param]
    documents = EDGE_CASE_DOCUMENTS + random_documents(3000)
    objects = [
        made_up.make_raw_object(i, text, made_up.at(minutes=i))
        for i, text in enumerate(documents)
    ]
    return made_up.write_tables(tmp_path_factory.mktemp("traps"), raw_objects=objects)


def _read_payloads(data_dir):
    return {
        row["object_id"]: row["payload"]
        for row in read_stored_rows(data_dir, "raw_objects")
    }


def _read_elements(data_dir):
    return {
        (object_id, pos): element
        for object_id, payload in _read_payloads(data_dir).items()
        for pos, element in enumerate(rules.elements(payload) or [])
    }


def test_validation_reports_status_and_counts(spark, zone):
    expected = []
    for object_id, payload in _read_payloads(zone).items():
        elements = rules.elements(payload)
        invalid_positions = [
            pos
            for pos, element in enumerate(elements or [])
            if rules.violations(element)
        ]
        counts = (
            (None, None, None)
            if elements is None
            else (
                len(elements),
                len(invalid_positions),
                min(invalid_positions, default=None),
            )
        )
        row = {"object_id": object_id, "status": rules.status(payload)}
        expected.append(
            row | dict(zip(["records", "bad_records", "first_bad_pos"], counts))
        )
    assert_same_rows(collect_rows(raw_data.validate_raw_objects(spark, zone)), expected)


def test_is_json_and_array_length_match_reference(spark, zone):
    text_col = json.utf8_text(F.col("payload"))
    objects_df = Dataset(spark, zone).table("raw_objects")
    result_df = objects_df.select(
        "payload", json.is_json(text_col), json.array_length(text_col, "results")
    )
    for payload, is_json, length in result_df.collect():
        elements = rules.elements(bytes(payload))
        assert is_json == (rules.parse(bytes(payload)) is not rules.NOT_JSON), payload
        assert length == (None if elements is None else len(elements)), payload


def test_unnest_preserves_every_element_exactly(spark, zone):
    elements = _read_elements(zone)
    rows = collect_rows(raw_data.unnest_results(spark, zone))
    assert sorted((row["object_id"], row["pos"]) for row in rows) == sorted(elements)
    for row in rows:
        element = elements[row["object_id"], row["pos"]]
        assert rules.to_strict_comparable(
            rules.parse(row["record_json"])
        ) == rules.to_strict_comparable(element)
        assert row["json_type"] == rules.json_type(element)
        assert row["key_count"] == (len(element) if isinstance(element, dict) else None)


def test_reports_all_schema_violations(spark, zone):
    expected = [
        (*record_key, *violation)
        for record_key, element in _read_elements(zone).items()
        for violation in rules.violations(element)
    ]
    assert sorted(
        map(tuple, raw_data.schema_violations(spark, zone).collect())
    ) == sorted(expected)


def test_numbers_in_string_fields_preserve_formatting(spark):
    rng = random.Random(3)
    numbers = [
        f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randrange(10))}.{rng.randrange(10**scale):0{scale}}"
        for scale in rng.choices(range(1, 11), k=50_000)
    ]
    record_col = json.parse(F.format_string('{"phone": %s}', "value"), PERSON.schema)
    assert (
        spark.createDataFrame(numbers, "string")
        .filter(~record_col["phone"].eqNullSafe(F.col("value")))
        .collect()
        == []
    )


@pytest.mark.parametrize(
    "neighbour", ["1", "1.50"], ids=["in one pass", "read exactly"]
)
@pytest.mark.parametrize(
    ("kind", "fitting", "value", "misfit"),
    [
        ("bigint", "1234567890123", 1234567890123, "1.0"),
        ("decimal(4, 1)", "12.5", Decimal("12.5"), "12345.5"),
        ("date", '"2025-01-02"', date(2025, 1, 2), '"soon"'),
        ("map<string, int>", '{"a": 1}', {"a": 1}, '{"a": "x"}'),
        ("array<array<double>>", "[[1.5], [2], null]", [[1.5], [2.0], None], '[["x"]]'),
    ],
)
def test_other_field_types_accept_only_compatible_values(
    spark, neighbour, kind, fitting, value, misfit
):
    documents = [
        f'{{"field": {literal}, "other": {neighbour}}}'
        for literal in (fitting, "null", misfit)
    ]
    record_col = json.parse(F.col("value"), StructType.fromDDL(f"field {kind}"))
    parsed_df = (
        spark.createDataFrame(documents, "string").coalesce(1).select(record_col)
    )
    assert [row[0] for row in parsed_df.collect()] == [(value,), (None,), None]


def test_repairs_only_misformatted_integers(spark, zone):
    def coerce_to_int(value):
        is_digit_string = isinstance(value, str) and re.fullmatch("[0-9]{1,9}", value)
        is_int32 = (
            rules.json_type(value) == "number"
            and -(2**31) <= value < 2**31
            and value == int(value)
        )
        return int(value) if is_digit_string or is_int32 else None

    expected = []
    for record_key, element in _read_elements(zone).items():
        if violations := rules.violations(element):
            paths = ("location.street.number", "dob.age", "registered.age")
            numbers = {
                path: coerce_to_int(rules.value_at(element, path)) for path in paths
            }
            repaired = all(numbers.get(path) is not None for path, _, _ in violations)
            expected.append(
                (
                    *record_key,
                    repaired,
                    *(number if repaired else None for number in numbers.values()),
                )
            )
    assert sorted(
        map(tuple, raw_data.repair_rejected_records(spark, zone).collect())
    ) == sorted(expected)


def test_redaction_removes_only_secret_keys(spark, zone):
    def redact(value, removed_keys):
        if isinstance(value, list):
            return [redact(element, removed_keys) for element in value]
        if not isinstance(value, dict):
            return value
        secret_keys = [
            key for key in value if key.encode().lower().decode() in SECRET_KEYS
        ]
        removed_keys += secret_keys
        return {
            key: redact(member, removed_keys)
            for key, member in value.items()
            if key not in secret_keys
        }

    payloads = _read_payloads(zone)
    rows = collect_rows(raw_data.redact_raw_zone(spark, zone))
    assert sorted(row["object_id"] for row in rows) == sorted(payloads)
    for row in rows:
        document, removed_keys = rules.parse(payloads[row["object_id"]]), []
        if document is rules.NOT_JSON:
            assert (row["shared"], row["keys_removed"], row["body"]) == (
                False,
                None,
                None,
            )
        else:
            assert rules.to_strict_comparable(
                rules.parse(row["body"])
            ) == rules.to_strict_comparable(redact(document, removed_keys))
            assert (row["shared"], row["keys_removed"]) == (True, len(removed_keys))


def test_drift_report_counts_every_path(spark, zone):
    def visit(node, prefix, object_id):
        for key, value in node.items():
            ids_by_path_and_type[prefix + key, rules.json_type(value)].append(object_id)
            if isinstance(value, dict):
                visit(value, f"{prefix}{key}.", object_id)

    ids_by_path_and_type = defaultdict(list)
    for (object_id, _), element in _read_elements(zone).items():
        if isinstance(element, dict):
            visit(element, "", object_id)
    stored_at = {
        row["object_id"]: row["stored_at"]
        for row in read_stored_rows(zone, "raw_objects")
    }
    expected = [
        {
            "path": path,
            "json_type": json_type,
            "declared": path in dict(iter_fields(PERSON.schema)),
            "occurrences": len(ids),
            "objects": len(set(ids)),
            "first_seen": min(map(stored_at.get, ids)),
            "last_seen": max(map(stored_at.get, ids)),
        }
        for (path, json_type), ids in ids_by_path_and_type.items()
    ]
    assert_same_rows(collect_rows(raw_data.schema_drift_report(spark, zone)), expected)


def test_envelopes_round_trip_all_records_in_order(spark, data_dir):
    batches = defaultdict(dict)
    for row in read_stored_rows(data_dir, "person_records"):
        batches[row["batch_id"]][row["pos"], row["record_id"]] = row
    rows = collect_rows(raw_data.encode_envelopes(spark, data_dir))
    assert sorted(row["batch_id"] for row in rows) == sorted(batches)
    for row in rows:
        batch = [record for _, record in sorted(batches[row["batch_id"]].items())]
        records = [
            {name: record[name] for name in PERSON.schema.names} for record in batch
        ]
        assert rules.parse(row["body"]) == {"results": records}
        assert (row["records"], row["fetched_at"]) == (
            len(batch),
            min(record["fetched_at"] for record in batch),
        )
