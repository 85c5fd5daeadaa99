"""Pseudonymized account exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.profile import age_band
from rosterline.operators.joins import join_lookup
from rosterline.operators.latest import get_latest_accounts
from rosterline.session import cached


def export_masked(
    people_df: DataFrame, destination: str, secret: str, min_group: int = 5
) -> DataFrame:
    """Write one row per account to a new directory, with a pseudonym, ``nat``, ``gender`` and ``age_band``.

    The pseudonym is the SHA-256 of ``secret`` and the UUID, so it is stable while the secret is unchanged. If fewer
    than ``min_group`` accounts share the three quasi-identifiers, all three are set to null and the row is flagged as
    ``suppressed``. Returns the exported data.
    """
    quasi_identifiers = ["nat", "gender", "age_band"]
    accounts_df = get_latest_accounts(
        people_df.withColumn("age_band", age_band(F.col("dob_age"))), *quasi_identifiers
    )
    with cached(accounts_df):
        small_groups_df = (
            accounts_df.groupBy(*quasi_identifiers)
            .count()
            .filter(F.col("count") < min_group)
        )
        masked_df = join_lookup(accounts_df, small_groups_df, quasi_identifiers).select(
            F.sha2(F.concat(F.lit(secret), "login_uuid"), 256).alias("pseudonym"),
            *(
                F.when(F.isnull("count"), F.col(column)).alias(column)
                for column in quasi_identifiers
            ),
            F.isnotnull("count").alias("suppressed"),
        )
        # Rebalance and sort by pseudonym so that the output does not reveal the UUID order.
        masked_df.hint("rebalance", "pseudonym").sortWithinPartitions(
            "pseudonym"
        ).write.parquet(destination)
    return people_df.sparkSession.read.schema(masked_df.schema).parquet(destination)
