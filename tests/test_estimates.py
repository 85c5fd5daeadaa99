"""Compare sketch estimates and column profiles with exact counts computed in Python."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta

from pyspark.sql import functions as F

from rosterline.person import PERSON
from rosterline.plans import analysis, extraction
from rosterline.reports import accounts, quality
from tests.json_rules import value_at
from tests.support import collect_rows, read_stored_rows


def test_column_profile_is_exact(spark, data_dir):
    records = {
        row["record_id"]: row for row in read_stored_rows(data_dir, "person_records")
    }.values()
    expected = []
    for path in PERSON.columns.values():
        counts = Counter(
            str(value)
            for record in records
            if (value := value_at(record, path)) is not None
        )
        length_bounds = min(map(len, counts), default=None), max(
            map(len, counts), default=None
        )
        null_count = len(records) - counts.total()
        expected.append(
            (
                path,
                len(records),
                null_count,
                counts[""],
                len(counts),
                *length_bounds,
                max(counts.values(), default=0),
            )
        )
    assert sorted(
        map(tuple, analysis.column_profile(spark, data_dir).collect())
    ) == sorted(expected)


def test_distinct_account_estimates_are_within_five_percent(spark, data_dir):
    accounts_by_date = defaultdict(list)
    for record in read_stored_rows(data_dir, "person_records"):
        accounts_by_date[record["fetched_at"].date()].append(
            value_at(record, "login.uuid")
        )
    rows = collect_rows(analysis.approx_distinct_accounts(spark, data_dir))
    assert sorted(row["run_date"] for row in rows) == sorted(accounts_by_date)
    for row in rows:
        assert row["delivered_rows"] == len(accounts_by_date[row["run_date"]])
        for column, days in {
            "day_accounts": 1,
            "week_accounts": 7,
            "total_accounts": 10_000,
        }.items():
            dates = [
                day
                for day in accounts_by_date
                if row["run_date"] - timedelta(days) < day <= row["run_date"]
            ]
            exact_count = len(
                {account for day in dates for account in accounts_by_date[day]} - {None}
            )
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def test_sketches_merge_across_large_and_late_batches(spark):
    def make_sketches(start, end, account_expr="string(id)", day=0):
        columns = [
            f"{account_expr} AS login_uuid",
            f"timestamp_seconds({day} * 86400) AS fetched_at",
        ]
        return accounts.build_daily_sketches(
            spark.range(start, end).selectExpr(*columns)
        )

    sketches = (
        make_sketches(0, 600_000)
        .union(make_sketches(400_000, 1_000_000))
        .union(make_sketches(0, 5, "string(NULL)", day=7))
    )
    first_day, later_day = (
        accounts.estimate_distinct_accounts(sketches).sort("run_date").collect()
    )
    assert (
        first_day.delivered_rows == 1_200_000
        and abs(first_day.day_accounts - 1_000_000) < 30_000
    )
    assert (
        later_day.day_accounts,
        later_day.week_accounts,
        later_day.total_accounts,
    ) == (0, 0, first_day.total_accounts)


def test_wait_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    urls = {
        request["request_id"]: request["url"]
        for request in read_stored_rows(data_dir, "api_requests")
    }
    waits_by_host = defaultdict(list)
    for response in {
        (row["request_id"], row["attempt"]): row
        for row in read_stored_rows(data_dir, "api_responses")
    }.values():
        host_match = re.search("://([^/?]*)", urls.get(response["request_id"], ""))
        if response["wait_ms"] is not None:
            waits_by_host[host_match and host_match[1].lower()].append(
                response["wait_ms"]
            )
    rows = collect_rows(extraction.approx_wait_quantiles(spark, data_dir))
    assert Counter(row["host"] for row in rows) == Counter(list(waits_by_host))
    for row in rows:
        sorted_waits = sorted(waits_by_host[row["host"]])
        assert (row["attempts"], row["over_timeout"]) == (
            len(sorted_waits),
            sum(wait > 10_000 for wait in sorted_waits),
        )
        for column, quantile in {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}.items():
            low = math.floor((quantile - 0.005) * len(sorted_waits))
            high = math.ceil((quantile + 0.005) * len(sorted_waits))
            assert row[column] in sorted_waits[max(low - 1, 0) : high]


def assert_frequent_values(rows: list[dict], counts: Counter) -> None:
    total = counts.total()
    reported = [row["field_value"] for row in rows]
    assert len(set(reported)) == len(reported)
    assert {value for value, count in counts.items() if count >= 0.002 * total} <= set(
        reported
    )
    for row in rows:
        assert (
            row["field_rows"] == total and counts[row["field_value"]] >= 0.001 * total
        )
        assert abs(row["estimated_rows"] - counts[row["field_value"]]) <= 0.001 * total


def test_finds_all_frequent_values(spark, data_dir):
    records = read_stored_rows(data_dir, "person_records")
    rows = collect_rows(analysis.approx_frequent_values(spark, data_dir))
    for field, column in quality.NEARLY_UNIQUE_FIELDS.items():
        counts = Counter(
            value
            for record in records
            if (value := value_at(record, PERSON.columns[column])) is not None
        )
        assert_frequent_values(
            [row for row in rows if row["field_name"] == field], counts
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 500 < 40 THEN id % 500 WHEN id % 1001 = 1000 THEN -1 ELSE id + 1000 END"
    people_df = spark.range(500_000).select(F.expr(f"string({value_expr}) AS email"))
    rows = collect_rows(
        quality.find_frequent_values(people_df, columns={"email": "email"})
    )
    assert_frequent_values(rows, Counter(people_df.toArrow()["email"].to_pylist()))
    assert len(rows) == 40


def test_already_loaded_check_has_no_false_negatives(spark, data_dir):
    loaded_usernames = {
        row["username"] for row in read_stored_rows(data_dir, "db_logins")
    }
    usernames_by_id = {
        row["record_id"]: value_at(row, "login.username")
        for row in read_stored_rows(data_dir, "person_records")
    }
    rows = collect_rows(analysis.approx_already_loaded(spark, data_dir))
    expected = Counter(name for name in usernames_by_id.values() if name is not None)
    assert sorted((row["username"], row["records"]) for row in rows) == sorted(
        expected.items()
    )
    assert all(
        row["maybe_loaded"] for row in rows if row["username"] in loaded_usernames
    )
    false_positive_flags = [
        row["maybe_loaded"] for row in rows if row["username"] not in loaded_usernames
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5
