"""Data quality reports for schema-valid records: column profiles, content rules, drift and suspicious values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import matches_template
from rosterline.functions.time import utc_date
from rosterline.model import RecordModel
from rosterline.operators.joins import join_lookup
from rosterline.operators.latest import get_latest_accounts
from rosterline.person import PERSON
from rosterline.schemas import quoted

# Each predicate is true when a record violates the rule. ``postcode_template`` is null for unknown nationalities.
CONTENT_RULES = {
    "uuid_missing": "coalesce(login_uuid, '') = ''",
    "email_malformed": "NOT regexp_count(email, '@') <=> 1",
    "no_number": "coalesce(phone, '') = '' AND coalesce(cell, '') = ''",
    "age_range": "dob_age IS NULL OR dob_age NOT BETWEEN 0 AND 120",
    "nat_unknown": "postcode_template IS NULL",
    "postcode_shape": "postcode_template IS NOT NULL AND NOT postcode_fits <=> true",
}

# Fields in which any frequent value is suspicious, mapped to their flattened column names.
NEARLY_UNIQUE_FIELDS = {
    "username": "login_username",
    "email": "email",
    "phone": "phone",
    "cell": "cell",
    "dob_date": "dob_date",
}

_SKETCH_GROUPS = 256


def profile_columns(people: DataFrame, model: RecordModel = PERSON) -> DataFrame:
    """Compute null, empty and distinct counts, lengths and mode frequency per leaf column, without exposing values."""
    value_exprs = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in model.columns)
    paths = people.sparkSession.tvf.posexplode(
        F.lit(list(model.columns.values()))
    ).toDF("leaf", "path")
    return (
        people.select("record_id", *model.columns)
        .distinct()
        .selectExpr(f"posexplode(array({value_exprs})) AS (leaf, value)")
        .groupBy("leaf", "value")
        .count()
        .groupBy("leaf")
        .agg(
            F.expr("sum(count) AS records"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            F.expr("sum(IF(value = '', count, 0)) AS empty_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("min(length(value)) AS min_length"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_count"),
        )
        .join(paths, "leaf", "right")
        .fillna(
            0, ["records", "null_count", "empty_count", "distinct_count", "top_count"]
        )
        .selectExpr("path", "* EXCEPT (leaf, path)")
    )


def count_rule_violations(
    people: DataFrame,
    nationalities: DataFrame,
    rules: Mapping[str, str] = CONTENT_RULES,
) -> DataFrame:
    """Count records and violations per UTC fetch date and rule, and report the lowest violating ``record_id``."""
    templates = nationalities.selectExpr("nat", "postcode_shape AS postcode_template")
    rule_aggs = [
        f"struct('{name}' AS rule_name, count(*) AS records, count_if({name}) AS violations,"
        f" min(record_id) FILTER (WHERE {name}) AS first_record_id)"
        for name in rules
    ]
    return (
        people.join(templates, "nat", "left")
        .withColumn(
            "postcode_fits",
            matches_template(F.col("postcode"), F.col("postcode_template")),
        )
        .withColumn("run_date", utc_date("fetched_at"))
        .selectExpr(
            "record_id",
            "run_date",
            *(f"{predicate} AS {name}" for name, predicate in rules.items()),
        )
        .distinct()
        .groupBy("run_date")
        .agg(F.expr(f"array({', '.join(rule_aggs)}) AS rules"))
        .selectExpr("run_date", "inline(rules)")
    )


def compute_distribution_drift(people: DataFrame) -> DataFrame:
    """Compare each date's ``nat``, ``gender`` and ``has_cell`` distributions with those of all earlier dates combined.

    The metric is total variation distance. Increases and decreases in share cancel out, so it equals the sum of the
    increases alone, and values absent on a date need no rows. Each window partition has at most one row per date.
    """
    unpivot_expr = "stack(3, 'nat', nat, 'gender', gender, 'has_cell', CAST(has_cell AS STRING)) AS (feature, value)"
    counts = (
        people.withColumns(
            {"run_date": utc_date("fetched_at"), "has_cell": F.isnotnull("cell")}
        )
        .select("record_id", "run_date", "nat", "gender", "has_cell")
        .distinct()
        .selectExpr("run_date", unpivot_expr)
        .groupBy("run_date", "feature", "value")
        .count()
    )
    preceding_frame = (
        "ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    totals = (
        counts.groupBy("run_date", "feature")
        .agg(F.sum("count").alias("records"))
        .withColumn(
            "earlier_records",
            F.expr(f"sum(records) OVER (PARTITION BY feature {preceding_frame})"),
        )
    )
    share_delta = "count / records - coalesce(earlier_count, 0) / earlier_records"
    return (
        counts.withColumn(
            "earlier_count",
            F.expr(f"sum(count) OVER (PARTITION BY feature, value {preceding_frame})"),
        )
        .join(totals, ["run_date", "feature"])
        .groupBy("run_date", "feature", "records")
        .agg(
            F.expr(
                f"IF(max(earlier_records) IS NULL, NULL, least(sum(greatest({share_delta}, 0)), 1)) AS distance"
            )
        )
    )


def find_frequent_values(
    people: DataFrame,
    min_support: float = 0.002,
    columns: Mapping[str, str] = NEARLY_UNIQUE_FIELDS,
) -> DataFrame:
    """Find all values that make up at least ``min_support`` of a field's non-null rows, in a single pass.

    Values below half that threshold are never reported. Tasks build frequent-items sketches, so distinct values are
    never shuffled. A sketch of ``k`` items overcounts by at most ``3.5 / k`` of the rows. Sketches are merged in two
    stages, so no single task has to merge them for the whole cluster.
    """
    max_items_tracked = int(20 / min_support)
    top_k = int(2 / min_support)
    return (
        people.selectExpr(*(f"{source} AS {name}" for name, source in columns.items()))
        .unpivot([], list(columns), "field_name", "field_value")
        .filter("field_value IS NOT NULL")
        .groupBy("field_name", F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr("count(*) AS field_rows"),
            F.expr(
                f"approx_top_k_accumulate(field_value, {max_items_tracked}) AS sketch"
            ),
        )
        .groupBy("field_name")
        .agg(
            F.expr("sum(field_rows) AS field_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "field_name",
            "field_rows",
            f"inline(approx_top_k_estimate(sketch, {top_k}))",
        )
        .filter(F.col("count") >= 0.75 * min_support * F.col("field_rows"))
        .selectExpr(
            "field_name", "item AS field_value", "field_rows", "count AS estimated_rows"
        )
    )


def check_credentials(people: DataFrame) -> DataFrame:
    """Verify each account's latest hashes against its password and salt, and count other accounts with that password.

    Hashes are verified map-side, so only a digest of the password is shuffled, never the plaintext.
    """
    salted_password = F.concat("login_password", "login_salt")
    digests = {
        "md5": F.md5(salted_password),
        "sha1": F.sha1(salted_password),
        "sha256": F.sha2(salted_password, 256),
    }
    checks = {
        f"{name}_ok": F.lower(f"login_{name}") == digest
        for name, digest in digests.items()
    }
    checked_records = people.withColumns(
        {**checks, "password_digest": F.unhex(F.sha2("login_password", 256))}
    )
    accounts = get_latest_accounts(checked_records, *checks, "password_digest")
    reuse_counts = (
        accounts.filter("password_digest IS NOT NULL")
        .groupBy("password_digest")
        .agg(F.expr("count(*) - 1 AS password_shared_with"))
    )
    return join_lookup(accounts, reuse_counts, ["password_digest"]).drop(
        "password_digest"
    )
