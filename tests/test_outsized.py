"""Test that all jobs handle valid JSON exceeding Spark's parser limits consistently. All documents are synthetic."""

import pytest

from rosterline.functions.web import SUCCESS, attempt_outcome
from rosterline.jobs import flat_table, privacy
from rosterline.operators import envelopes, outsized
from rosterline.person import PERSON
from rosterline.sources.dataset import Dataset
from tests import json_rules as rules
from tests import made_up
from tests.support import assert_same_rows, collect_rows, collect_sorted_values
from tests.test_raw_documents import EDGE_CASE_DOCUMENTS, random_documents

LONG = "x" * 20_100_000
EXTREME_MEMBERS = [
    '"extra": ' + "[" * 1_100 + "]" * 1_100,
    '"extra": ' + '{"a":' * 30_000 + "1" + "}" * 30_000,
    '"phone": ' + "7" * 5_000,
    '"' + "k" * 51_000 + '": 1',
    f'"phone": "{LONG}"',
    f'"extra": "{LONG}"',
]
SOUND = range(0, 6)
SPOILED = range(6, 12)
CUT_OFF = range(12, 18)
ORDINARY = 18


@pytest.fixture(scope="module")
def objects(spark, tmp_path_factory):
    prefixes = [
        '{"results": [{"email": "gone@x"}, {"email": "stays@x", ' + member
        for member in EXTREME_MEMBERS
    ]
    payloads = [
        prefix + suffix
        for suffix in ("}]}", '}, {"dob": {"age": 7.0}}]}', "}]")
        for prefix in prefixes
    ]
    rows = [
        made_up.make_raw_object(object_id, payload)
        for object_id, payload in enumerate(
            [*payloads, made_up.make_envelope("a@x", "b@x")]
        )
    ]
    return Dataset(
        spark,
        made_up.write_tables(tmp_path_factory.mktemp("outsized"), raw_objects=rows),
    ).documents()


def test_flat_table_loads_records_from_oversized_documents_once(objects, warehouse):
    assert (
        flat_table.append_objects(objects.filter("length(payload) < 1e6"), warehouse)
        == 10
    )
    assert collect_sorted_values(
        warehouse.read(flat_table.FLAT_TABLE).filter("pos = 1"), "object_id"
    ) == [0, 1, 2, 3, ORDINARY]


def test_extract_accepts_oversized_documents(objects):
    responses_df = objects.selectExpr(
        "object_id", "0 AS wait_ms", "200 AS http_status", "string(payload) AS body"
    )
    landed_df = responses_df.filter("length(body) < 1e6").filter(
        attempt_outcome() == SUCCESS
    )
    assert collect_sorted_values(landed_df, "object_id") == [
        *SOUND[:4],
        *SPOILED[:4],
        ORDINARY,
    ]


def test_erasure_removes_records_from_oversized_documents(spark, objects, tmp_path):
    requests_df = made_up.make_df(
        spark, "erasure_requests", [{"erasure_id": 1, "email": "gone@x"}]
    )
    redacted_df = privacy.erase_from_documents(
        requests_df, objects, str(tmp_path / "raw"), str(tmp_path / "review")
    )

    actual_df = redacted_df.selectExpr(
        "object_id",
        "records_removed",
        "contains(payload, 'gone@x')",
        "contains(payload, 'stays')",
    )
    expected = [(object_id, 1, False, True) for object_id in [*SOUND, *SPOILED]]
    expected += [(object_id, None, True, True) for object_id in CUT_OFF]
    assert sorted(actual_df.collect()) == [*expected, (ORDINARY, 0, False, False)]


def test_exact_reader_accepts_only_strict_json():
    for payload in EDGE_CASE_DOCUMENTS + random_documents(3_000):
        assert (outsized.read(payload) is None) == (
            rules.parse(payload) is rules.NOT_JSON
        ), payload


def test_default_and_exact_readers_agree_on_normal_sized_documents(spark):
    rows = [
        made_up.make_raw_object(object_id, payload)
        for object_id, payload in enumerate(
            EDGE_CASE_DOCUMENTS + random_documents(1_000)
        )
    ]
    objects_df = made_up.make_df(spark, "raw_objects", rows)
    columns = [
        "object_id",
        "pos",
        "reason",
        "record.dob.age",
        "record.phone",
        "record.email IS NULL AS no_email",
    ]
    default_rows, exact_rows = (
        collect_rows(
            envelopes.validate_elements(
                reader(objects_df, "results", PERSON.schema)
            ).selectExpr(*columns)
        )
        for reader in (envelopes.EnvelopeReader, envelopes.ExactEnvelopeReader)
    )
    assert_same_rows(exact_rows, default_rows)
