"""Plans that report on the person records and the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.jobs.identity import with_clusters
from rosterline.operators.membership import BloomFilter
from rosterline.plans.workspace import create_scratch_warehouse
from rosterline.reports import accounts, cleaning, loaded_tables, overlaps, quality
from rosterline.session import scratch_folder
from rosterline.sources.dataset import Dataset


def typed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each record's dates, coordinates and UTC offset to typed columns."""
    return cleaning.cast_values(Dataset(spark, data_dir).people())


def standardize_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's email and phone numbers."""
    dataset = Dataset(spark, data_dir)
    return cleaning.normalize_contacts(dataset.people(), dataset.table("nat_codes"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, empty strings, distinct values, lengths and skew for all 34 leaf columns."""
    return quality.profile_columns(Dataset(spark, data_dir).people())


def quality_rules_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that violate each data quality rule, per day."""
    dataset = Dataset(spark, data_dir)
    return quality.count_rule_violations(dataset.people(), dataset.table("nat_codes"))


def daily_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily distribution drift in nationality, gender and missing cell numbers against all prior days."""
    return quality.compute_distribution_drift(Dataset(spark, data_dir).people())


def credential_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each account's hashes and flag shared passwords, without exposing either."""
    return quality.check_credentials(Dataset(spark, data_dir).people())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent values, such as demo accounts and placeholders, in fields that should be nearly unique."""
    return quality.find_frequent_values(Dataset(spark, data_dir).people())


def profile_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change to an account's email, phone numbers, surname or username, with old and new values."""
    return accounts.detect_field_changes(Dataset(spark, data_dir).people())


def new_and_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning (previously fetched) accounts per day."""
    return accounts.count_new_and_returning(Dataset(spark, data_dir).people())


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily, trailing-week and cumulative distinct accounts."""
    warehouse = create_scratch_warehouse(
        spark,
        {
            "account_sketches": accounts.build_daily_sketches(
                Dataset(spark, data_dir).people()
            )
        },
    )
    return accounts.estimate_distinct_accounts(warehouse.read("account_sketches"))


def demographics_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account counts and ages by nationality, gender and age band, with all subtotals."""
    return accounts.summarize_demographics(Dataset(spark, data_dir).people())


def registration_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per nationality and month, with a running total."""
    return accounts.count_monthly_registrations(Dataset(spark, data_dir).people())


def stratified_account_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of accounts, stratified by nationality, with sampling weights."""
    return accounts.stratified_sample(Dataset(spark, data_dir).people())


def username_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames that have been used by multiple accounts."""
    return overlaps.find_shared_usernames(Dataset(spark, data_dir).people())


def shared_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by two or more accounts."""
    return overlaps.find_shared_addresses(Dataset(spark, data_dir).people())


def fuzzy_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same date of birth and a fuzzy name match."""
    return overlaps.find_likely_duplicates(Dataset(spark, data_dir).people())


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to an identity cluster of records linked by account, email or cell number."""
    return with_clusters(Dataset(spark, data_dir).people()).distinct()


def users_logins_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames whose row counts differ between ``users`` and ``logins``."""
    dataset = Dataset(spark, data_dir)
    return loaded_tables.username_mismatches(
        dataset.table("db_users"), dataset.table("db_logins")
    )


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cities per country by number of loaded addresses."""
    return loaded_tables.top_cities(Dataset(spark, data_dir).table("db_addresses"))


def approx_already_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of ``logins`` and use it to flag incoming usernames that may already be loaded."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = BloomFilter.build(
        dataset.table("db_logins"), "username", scratch_folder(spark, "usernames")
    )
    incoming = (
        dataset.people()
        .filter("login_username IS NOT NULL")
        .groupBy(F.col("login_username").alias("username"))
        .agg(F.count_distinct("record_id").alias("records"))
    )
    return bloom_filter.screen(incoming, "username", "maybe_loaded")
