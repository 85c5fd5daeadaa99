"""Check reports on small inputs against hand-computed results. All people, passwords and hosts are synthetic."""

import hashlib
import logging
from datetime import UTC, date, datetime

import pytest

from rosterline.jobs.exports import export_masked
from rosterline.learning.evaluation import report_accuracy
from rosterline.plans import models
from rosterline.reports import cleaning, fetching, losses, quality
from tests.made_up import (
    START,
    at,
    make_envelope,
    make_flat_people_df,
    make_df,
    make_person,
)
from tests.support import collect_rows

DAY = START.date()


def collect_sorted_tuples(df, *sort_cols):
    return [tuple(row.values()) for row in collect_rows(df.sort(*sort_cols))]


def make_response(request_id, body, attempt=1, status=200, minute=0):
    metadata = {
        "request_id": request_id,
        "attempt": attempt,
        "answered_at": at(minutes=minute),
    }
    return metadata | {"http_status": status, "body": body}


def make_requests_df(spark, *urls):
    rows = [
        {"request_id": request_id, "url": url, "scheduled_at": START}
        for request_id, url in enumerate(urls)
    ]
    return make_df(spark, "api_requests", rows)


@pytest.fixture
def nationalities(spark):
    return make_df(
        spark,
        "nat_codes",
        [{"nat": "XA", "dial_code": "801", "postcode_shape": "A9.B1"}],
    )


@pytest.fixture
def yields(spark):
    responses = [
        make_response(0, None, status=500),
        make_response(1, None, status=500),
        make_response(1, make_envelope("a"), attempt=2),
        make_response(2, make_envelope("a", "b", "c", "d")),
        make_response(3, '{"results": [{}, {}, 7]}'),
    ]
    requests_df = make_requests_df(
        spark, *["https://A.test/?results=3&page=1"] * 4, "https://a.test/"
    )
    return losses.compute_request_yields(
        requests_df, make_df(spark, "api_responses", responses * 2)
    )


def test_daily_losses_account_for_all_requested_records(yields):
    assert collect_rows(losses.summarize_daily_losses(yields)) == [
        {"run_date": DAY, "host": "a.test", "asked": 12, "surplus": 1}
        | {"lost_to_failures": 3, "never_sent": 2, "rejected": 3, "loadable": 5}
    ]


def test_backfill_requests_cover_missing_records(yields):
    assert collect_sorted_tuples(
        losses.build_backfill_requests(yields).drop("request_id"), "makes_up_for"
    ) == [
        (
            f"https://A.test/?page=1&results={missing_count}",
            at(days=1),
            request_id,
            missing_count,
        )
        for request_id, missing_count in [(0, 3), (1, 2), (3, 3)]
    ]


def test_outage_requires_three_consecutive_failures(spark):
    statuses = [500, 500, 200, 404, 500, 503, 200, 200, 500, 500, 500, 500]
    responses = [
        make_response(i, "{}", status=status, minute=i)
        for i, status in enumerate(statuses)
    ]
    outages_df = fetching.detect_outages(
        make_requests_df(spark, *["https://a.test"] * 12),
        make_df(spark, "api_responses", responses * 2),
    )
    assert collect_sorted_tuples(outages_df, "outage_no") == [
        ("a.test", 1, at(minutes=3), at(minutes=5), 3, at(minutes=6)),
        ("a.test", 2, at(minutes=8), at(minutes=11), 4, None),
    ]


def test_distribution_drift_is_measured_against_all_prior_days(spark):
    nats_by_day = ["AAAB", "AB", "CC"]
    rows = [
        make_person(10 * day + n, at(days=day), nat=nat)
        for day, nats in enumerate(nats_by_day)
        for n, nat in enumerate(nats)
    ]
    drift_rows = [
        row
        for row in collect_sorted_tuples(
            quality.compute_distribution_drift(make_flat_people_df(spark, rows)),
            "run_date",
        )
        if "nat" in row
    ]
    assert [(row[0], row[-1]) for row in drift_rows] == [
        (DAY, None),
        (date(2025, 6, 6), 0.25),
        (date(2025, 6, 7), 1.0),
    ]


def test_postcode_must_match_country_format(spark, nationalities):
    postcodes = [
        "Z0.B1",
        "z0.B1",
        "Z0xB1",
        "Z0.C1",
        "Z0.B2",
        "Z٣.B1",
        "Z0.B1\n",
        "",
        None,
    ]
    people_df = make_flat_people_df(
        spark,
        [make_person(n, nat="XA", postcode=code) for n, code in enumerate(postcodes)],
    )
    violations_df = quality.count_rule_violations(people_df, nationalities).filter(
        "rule_name = 'postcode_shape'"
    )
    assert violations_df.collect() == [(DAY, "postcode_shape", 9, 8, 1)]


def test_credential_check_uses_latest_record(spark):
    valid_hashes = {
        f"login_{algorithm}": hashlib.new(algorithm, b"huntersalt").hexdigest()
        for algorithm in ("md5", "sha1", "sha256")
    }
    rows = [
        make_person(
            1, login_uuid="a", login_password="older", login_salt="salt", **valid_hashes
        ),
        make_person(
            2,
            at(days=1),
            login_uuid="a",
            login_password="hunter",
            login_salt="salt",
            **valid_hashes,
        ),
        make_person(
            3,
            login_uuid="b",
            login_password="hunter",
            login_salt="other",
            login_md5=valid_hashes["login_md5"],
        ),
        make_person(4, login_uuid="c"),
    ]
    assert collect_sorted_tuples(
        quality.check_credentials(make_flat_people_df(spark, rows)), "login_uuid"
    ) == [
        ("a", True, True, True, 1),
        ("b", False, None, None, 1),
        ("c", None, None, None, None),
    ]


def test_export_suppresses_attributes_of_small_groups(spark, tmp_path):
    rows = [
        make_person(age, login_uuid=str(age), nat="XA", gender="f", dob_age=age)
        for age in (30, 39, 40)
    ]
    exported_df = export_masked(
        make_flat_people_df(spark, rows * 2),
        str(tmp_path / "export"),
        "key:",
        min_group=2,
    )
    assert {row[0]: row[1:] for row in exported_df.collect()} == {
        hashlib.sha256(b"key:30").hexdigest(): ("XA", "f", 30, False),
        hashlib.sha256(b"key:39").hexdigest(): ("XA", "f", 30, False),
        hashlib.sha256(b"key:40").hexdigest(): (None, None, None, True),
    }


def test_casts_strings_and_counts_failures(spark):
    rows = [
        make_person(
            1,
            dob_date=" 2004-02-29T23:59:59.5Z",
            latitude="-90",
            longitude="+7.25",
            timezone_offset="-3:30",
        ),
        make_person(
            2,
            dob_date="2003-02-29T10:00:00Z",
            registered_date="",
            latitude="90.1",
            longitude="1e2",
        ),
    ]
    assert collect_sorted_tuples(
        cleaning.cast_values(make_flat_people_df(spark, rows)), "record_id"
    ) == [
        (
            1,
            datetime(2004, 2, 29, 23, 59, 59, 500_000, UTC),
            None,
            -90.0,
            7.25,
            -210,
            0,
        ),
        (2, None, None, None, None, None, 4),
    ]


def test_normalizes_emails_and_phone_numbers(spark, nationalities):
    rows = [
        make_person(
            1,
            nat="xa",
            email=" Ada@X.test ",
            phone="(0174) 644-7967",
            cell="0049 174.6447",
        ),
        make_person(2, nat="ZZ", email="a@b@c", phone="0174 6447967", cell="+12"),
    ]
    assert collect_sorted_tuples(
        cleaning.normalize_contacts(make_flat_people_df(spark, rows), nationalities),
        "record_id",
    ) == [
        (1, "ada@x.test", "+8011746447967", "+491746447"),
        (2, None, None, None),
    ]


def test_accuracy_uses_only_labeled_held_out_rows(spark):
    rows = [(True, "a", "a"), (True, "a", "b"), (True, "a", None), (True, "b", "b")]
    rows += [(True, None, "a"), (False, "a", "a")]
    predictions_df = spark.createDataFrame(
        rows, "held_out boolean, truth string, guess string"
    )
    assert report_accuracy(predictions_df, "truth", "guess") == 0.5
    assert (
        report_accuracy(predictions_df.filter("NOT held_out"), "truth", "guess") is None
    )


@pytest.mark.parametrize(
    "plan", [models.learned_record_matching, models.impute_country]
)
def test_ml_plans_log_held_out_accuracy(spark, data_dirs, caplog, plan):
    with caplog.at_level(logging.INFO, "rosterline.learning.evaluation"):
        plan(spark, data_dirs["awkward"])
    ((_, row_count, accuracy),) = (
        record.args for record in caplog.records if "held-out" in record.msg
    )
    assert row_count > 0 and 0 <= accuracy <= 1
