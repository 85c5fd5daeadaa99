"""Account reports. An account is identified by a non-null ``login_uuid``; its latest record is its current state."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.casts import to_month
from rosterline.functions.profile import age_band, plausible_age
from rosterline.functions.time import utc_date
from rosterline.operators.joins import join_lookup
from rosterline.operators.latest import get_latest_accounts
from rosterline.operators.sequences import Lag, RunningSum, with_sequence_columns
from rosterline.session import materialize

# Fields tracked for changes, mapped to their flattened column names.
TRACKED_FIELDS = {
    "email": "email",
    "phone": "phone",
    "cell": "cell",
    "last_name": "name_last",
    "username": "login_username",
}

# 2^15 registers give a standard error of 0.6% in 16 KB.
_SKETCH_BITS = 15


def detect_field_changes(
    people: DataFrame, fields: Mapping[str, str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per field change between an account's consecutive records, with the old and new values."""
    tracked_exprs = [f"{source} AS {name}" for name, source in fields.items()]
    records = people.filter("login_uuid IS NOT NULL").selectExpr(
        "login_uuid", "fetched_at", "record_id", *tracked_exprs
    )
    lag_columns = {"before": Lag(F.struct(*fields))}
    stack_args = ", ".join(f"'{name}', before.{name}, {name}" for name in fields)
    change_type = "CASE WHEN old_value IS NULL THEN 'set' WHEN new_value IS NULL THEN 'cleared' ELSE 'changed' END"
    return (
        with_sequence_columns(
            records.distinct(),
            ["login_uuid"],
            ["fetched_at", "record_id"],
            lag_columns,
            measured_on=records,
        )
        .filter("before IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(fields)}, {stack_args}) AS (field_name, old_value, new_value)",
        )
        .filter("NOT old_value <=> new_value")
        .selectExpr(
            "record_id",
            "field_name",
            "login_uuid",
            "fetched_at AS changed_at",
            f"{change_type} AS change_type",
            "old_value",
            "new_value",
        )
    )


def count_new_and_returning(people: DataFrame) -> DataFrame:
    """Count records and new, returning and cumulative accounts per UTC fetch date."""
    daily_activity = people.groupBy(
        "login_uuid", utc_date("fetched_at").alias("run_date")
    ).agg(F.count_distinct("record_id").alias("records"))
    # In both windows, each partition has only one row per date.
    return (
        daily_activity.withColumn(
            "is_new", F.expr("run_date = min(run_date) OVER (PARTITION BY login_uuid)")
        )
        .groupBy("run_date")
        .agg(
            F.expr("sum(records) AS records"),
            F.expr("sum(IF(login_uuid IS NULL, records, 0)) AS anonymous_records"),
            F.expr("count(login_uuid) FILTER (WHERE is_new) AS new_accounts"),
            F.expr("count(login_uuid) FILTER (WHERE NOT is_new) AS returning_accounts"),
        )
        .withColumn(
            "total_accounts", F.sum("new_accounts").over(Window.orderBy("run_date"))
        )
    )


def build_daily_sketches(people: DataFrame) -> DataFrame:
    """Return the ``delivered_rows`` count and a HyperLogLog ``sketch`` of accounts per UTC fetch date."""
    # Hash the UUID first, because the sketch ignores empty strings.
    account_hash = F.when(F.isnotnull("login_uuid"), F.xxhash64("login_uuid"))
    return people.groupBy(utc_date("fetched_at").alias("run_date")).agg(
        F.count("*").alias("delivered_rows"),
        F.hll_sketch_agg(account_hash, _SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct accounts from :func:`build_daily_sketches` output.

    A date may have several sketches, so late-arriving data only needs to append a new one.
    """
    cumulative_window = Window.orderBy(F.unix_date("run_date"))
    week_window = cumulative_window.rangeBetween(-6, 0)
    return (
        sketches.groupBy("run_date")
        .agg(
            F.sum("delivered_rows").alias("delivered_rows"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
        .select(
            "run_date",
            "delivered_rows",
            F.hll_sketch_estimate("sketch").alias("day_accounts"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
                "week_accounts"
            ),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(cumulative_window)
            ).alias("total_accounts"),
        )
    )


def summarize_demographics(people: DataFrame) -> DataFrame:
    """Compute account counts and mean and median age by ``nat``, ``gender`` and ``age_band``, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up columns (4, 2 and 1 respectively). The cube runs on counts per age, so
    the exact median buffers at most 121 values per group.
    """
    account_ages = get_latest_accounts(
        people.withColumn("age", plausible_age(F.col("dob_age"))),
        "nat",
        "gender",
        "age",
    )
    return (
        account_ages.groupBy("nat", "gender", "age")
        .count()
        .withColumn("age_band", age_band(F.col("age")))
        .cube("nat", "gender", "age_band")
        .agg(
            F.expr("CAST(grouping_id() AS INT) AS rolled_up"),
            F.expr("sum(count) AS accounts"),
            F.expr(
                "sum(age * count) / sum(count) FILTER (WHERE age IS NOT NULL) AS mean_age"
            ),
            F.expr("percentile(age, 0.5, count) AS median_age"),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def count_monthly_registrations(people: DataFrame) -> DataFrame:
    """Count registrations per nationality and month, with a running total across months."""
    return (
        get_latest_accounts(
            people.withColumn("signup_month", to_month(F.col("registered_date"))),
            "nat",
            "signup_month",
        )
        .filter("signup_month IS NOT NULL")
        .groupBy("nat", "signup_month")
        .agg(F.count("*").alias("registrations"))
        .withColumn(
            "running_total",
            F.sum("registrations").over(
                Window.partitionBy("nat").orderBy("signup_month")
            ),
        )
    )


def stratified_sample(people: DataFrame, one_in_n: int = 10) -> DataFrame:
    """Sample ``1 / one_in_n`` of each nationality's accounts, rounded up, taking the lowest SHA-256 UUID hashes.

    The sample is deterministic. ``weight`` is the number of accounts that each sampled account represents.
    """
    accounts = materialize(get_latest_accounts(people, "nat", "record_id"))
    hashed_accounts = accounts.withColumn("draw", F.sha2("login_uuid", 256))
    strata = accounts.groupBy("nat").agg(
        F.expr("count(*) AS stratum_size"),
        F.expr(f"(count(*) + {one_in_n - 1:d}) DIV {one_in_n:d} AS taken"),
    )
    return (
        join_lookup(
            with_sequence_columns(
                hashed_accounts, ["nat"], ["draw"], {"place": RunningSum(F.lit(1))}
            ),
            strata,
            ["nat"],
        )
        .filter("place <= taken")
        .selectExpr(
            "login_uuid",
            "nat",
            "record_id",
            "stratum_size",
            "stratum_size / taken AS weight",
        )
    )
