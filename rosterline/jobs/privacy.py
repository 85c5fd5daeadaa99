"""Apply personal data erasure requests to warehouse tables and raw documents."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions import json, variants
from rosterline.functions.profile import email_key
from rosterline.operators import outsized
from rosterline.operators.envelopes import WHOLE_OBJECT
from rosterline.operators.joins import join_lookup
from rosterline.operators.trees import without_elements
from rosterline.person import PERSON
from rosterline.session import IntermediateStore
from rosterline.sinks.warehouse import Append, Replace, Warehouse
from rosterline.sources import raw_zone

log = logging.getLogger(__name__)

RECORDS_TABLE = "person_records"
ERASURES_TABLE = "erasures"


@dataclass(frozen=True)
class ErasureScope:
    """The ``emails`` to erase, the ``accounts`` that have used them, and the records matching either.

    All three are computed from identifier columns only and materialized until the job ends. The wide rows therefore
    need only one join, and Spark broadcasts the lookup side if it is small.
    """

    emails: DataFrame
    accounts: DataFrame
    covered: DataFrame

    @classmethod
    def find(
        cls,
        requests: DataFrame,
        records: DataFrame,
        key_columns: Sequence[str],
        scratch: IntermediateStore,
    ) -> ErasureScope:
        """Resolve the scope. Both inputs need ``email_key``; ``records`` also needs ``account`` and ``key_columns``."""
        emails = scratch.store(requests.select("email_key").dropna().distinct())
        email_accounts = records.select("email_key", "account").dropna().distinct()
        accounts = scratch.store(
            join_lookup(email_accounts, emails, ["email_key"], "left_semi")
            .select("account")
            .distinct()
        )
        deduplicated = records.select(*key_columns, "email_key", "account").distinct()
        account_matches = join_lookup(
            deduplicated.filter("account IS NOT NULL"),
            accounts,
            ["account"],
            "left_semi",
        )
        email_matches = join_lookup(
            deduplicated.filter("account IS NULL"), emails, ["email_key"], "left_semi"
        )
        return cls(
            emails, accounts, scratch.store(account_matches.unionByName(email_matches))
        )

    def count_matches(self, df: DataFrame) -> int:
        """Count the distinct ``email_key`` and ``account`` values in ``df`` that are in scope."""
        matches = [
            join_lookup(df.select(key).dropna().distinct(), lookup, [key], "left_semi")
            for key, lookup in (("email_key", self.emails), ("account", self.accounts))
        ]
        return matches[0].union(matches[1]).count()


def erase(requests: DataFrame, warehouse: Warehouse) -> list[str]:
    """Atomically delete the people with the requested emails from the nested person records and ``users``.

    A request covers all rows with its email and all records of any account that has used it. One row of counts per
    ``erasure_id`` is appended to the erasures table, without the email. The commit aborts if any in-scope row remains.

    Returns the unreferenced directories from earlier runs that still contain the old rows. The erasure is complete
    only after the storage owner deletes them.
    """
    request_keys = requests.select(
        "erasure_id", email_key(F.col("email")).alias("email_key")
    )
    records = warehouse.read(RECORDS_TABLE)
    users = _with_email_key(warehouse.read("users"))

    def verify_erasure(tables: dict[str, DataFrame]) -> None:
        remaining = _select_identifiers(tables[RECORDS_TABLE]).unionByName(
            _with_email_key(tables["users"]), allowMissingColumns=True
        )
        if scope.count_matches(remaining):
            raise RuntimeError("rows of erased people remain")

    with IntermediateStore(warehouse.spark) as scratch:
        scope = ErasureScope.find(
            request_keys, _select_identifiers(records), ["record_id"], scratch
        )
        changes = {
            RECORDS_TABLE: Replace(
                join_lookup(
                    records,
                    scope.covered.select("record_id"),
                    ["record_id"],
                    "left_anti",
                )
            ),
            "users": Replace(
                join_lookup(users, scope.emails, ["email_key"], "left_anti").drop(
                    "email_key"
                )
            ),
            ERASURES_TABLE: Append(_erasure_counts(request_keys, scope, users)),
        }
        warehouse.commit(changes, check=verify_erasure)

    orphaned_dirs = warehouse.purge(RECORDS_TABLE, "users")
    if orphaned_dirs:
        log.warning("delete these folders to complete the erasure: %s", orphaned_dirs)
    return orphaned_dirs


def erase_from_documents(
    requests: DataFrame,
    objects: DataFrame,
    destination: str,
    review_zone: str,
    records_key: str = PERSON.records_key,
) -> DataFrame:
    """Copy raw objects to a new raw zone without erased people's records, so a reload cannot restore them.

    Records are matched as in :func:`erase`, whether or not they conform to the schema. JSON with no matches is copied
    byte for byte. Matching records are removed from their envelopes, and all other values are preserved.

    Two kinds of object cannot be cleaned: invalid UTF-8 JSON, and non-envelope JSON containing a string that matches
    an in-scope email or account. These are copied unchanged to the new raw zone ``review_zone`` for manual review.

    Returns the objects in both zones with ``records_removed``, which is null for those under review.
    """
    spark = objects.sparkSession
    objects = raw_zone.with_run_date(objects)
    with IntermediateStore(spark) as scratch:
        identifiers = _extract_object_identifiers(objects, records_key, scratch)
        scope = ErasureScope.find(
            _with_email_key(requests), identifiers, ["object_id", "pos"], scratch
        )
        affected = scope.covered.unionByName(
            identifiers.filter("unreadable"), allowMissingColumns=True
        )
        # Each collected set is bounded by the number of records in one document.
        positions = scratch.store(
            affected.groupBy("object_id").agg(F.collect_set("pos").alias("positions"))
        )

        needs_review = F.coalesce(
            F.array_contains("positions", WHOLE_OBJECT), F.lit(False)
        )
        affected_payload = F.when(F.isnotnull("positions"), F.col("payload"))
        cleaned = (
            objects.join(positions, "object_id", "left")
            .filter(~needs_review)
            .withColumn("records_removed", F.zeroifnull(F.array_size("positions")))
            .withColumn(
                "payload",
                F.coalesce(
                    without_elements(affected_payload, F.col("positions"), records_key),
                    "payload",
                ),
            )
            .drop("positions")
        )
        raw_zone.land(cleaned, destination, mode="errorifexists")
        review_objects = objects.join(
            positions.filter(needs_review), "object_id", "left_semi"
        )
        if review_count := raw_zone.land(
            review_objects, review_zone, mode="errorifexists"
        ):
            log.warning(
                "%d objects could not be cleaned and wait in %s",
                review_count,
                review_zone,
            )
    cleaned_output, review_output = (
        spark.read.schema(cleaned.schema).parquet(zone)
        for zone in (destination, review_zone)
    )
    return cleaned_output.unionByName(review_output)


def _extract_object_identifiers(
    objects: DataFrame, records_key: str, scratch: IntermediateStore
) -> DataFrame:
    """Extract the ``email_key`` and ``account`` at each ``pos`` of each object, and flag ``unreadable`` objects.

    Falls back to exact parsing in Python only for objects where Spark finds no records array.
    """

    def build_identifier_struct(element: Column, pos: Column) -> Column:
        email, account = (
            variants.get_field(element, path, "string")
            for path in ("email", "login.uuid")
        )
        return F.struct(
            pos.alias("pos"), email.alias("email"), account.alias("account")
        )

    @F.arrow_udf("array<struct<pos: int, email: string, account: string>>")
    def parse_identifiers(documents: pa.Array) -> pa.Array:
        arrow_type = pa.list_(
            pa.struct({"pos": pa.int32(), "email": pa.string(), "account": pa.string()})
        )
        return pa.array(
            [
                _extract_document_identifiers(text or "", records_key)
                for text in documents.to_pylist()
            ],
            arrow_type,
        )

    elements = json.decode(
        json.bounded_utf8_text(F.col("payload")), records_key, "array<variant>"
    )
    parsed = objects.withColumn("found", F.transform(elements, build_identifier_struct))
    parsed = scratch.store(
        parsed.selectExpr(
            "object_id", "found", "IF(found IS NULL, payload, NULL) AS payload"
        )
    )
    fallback = parsed.filter("found IS NULL").withColumn(
        "found", parse_identifiers(json.utf8_text(F.col("payload")))
    )
    combined = (
        parsed.filter("found IS NOT NULL")
        .drop("payload")
        .union(scratch.store(fallback.drop("payload")))
    )
    exploded = combined.selectExpr(
        "object_id", "found IS NULL AS unreadable", "inline_outer(found)"
    )
    return _with_email_key(exploded.fillna(WHOLE_OBJECT, "pos"))


def _extract_document_identifiers(
    document: str, records_key: str
) -> list[tuple[int, str | None, str | None]] | None:
    """Extract each record's email and account. In non-envelope JSON, treat every string as a candidate for both."""
    root = outsized.read(document)
    if root is None:
        return None
    if (records := root.elements(records_key)) is not None:
        identifier_nodes = [
            (record.at("email"), record.at("login", "uuid")) for record in records
        ]
        return [
            (pos, *(node and node.as_string() for node in nodes))
            for pos, nodes in enumerate(identifier_nodes)
        ]
    strings = set(map(outsized.unquoted, re.findall(outsized.STRING, document)))
    return [
        candidate
        for text in strings
        for candidate in ((WHOLE_OBJECT, text, None), (WHOLE_OBJECT, None, text))
    ]


def _with_email_key(df: DataFrame) -> DataFrame:
    return df.withColumn("email_key", email_key(F.col("email")))


def _select_identifiers(records: DataFrame) -> DataFrame:
    return _with_email_key(records).select(
        "record_id", "email_key", F.col("login.uuid").alias("account")
    )


def _erasure_counts(
    requests: DataFrame, scope: ErasureScope, users: DataFrame
) -> DataFrame:
    """Count the matched accounts and the deleted records and users for each request.

    Pre-aggregates by email and account to avoid join fan-out from duplicate requests and large accounts.
    """
    pair_counts = scope.covered.groupBy("email_key", "account").agg(
        F.count("*").alias("direct")
    )
    account_counts = (
        pair_counts.filter("account IS NOT NULL")
        .groupBy("account")
        .agg(F.sum("direct").alias("whole_account"))
    )
    record_counts = join_lookup(pair_counts, account_counts, ["account"]).selectExpr(
        "email_key", "account", "coalesce(whole_account, direct) AS records"
    )
    email_counts = (
        record_counts.unionByName(
            users.selectExpr("email_key", "1 AS users"), allowMissingColumns=True
        )
        .filter("email_key IS NOT NULL")
        .groupBy("email_key")
        .agg(
            F.count("account").alias("accounts"),
            F.sum("records").alias("records_deleted"),
            F.count("users").alias("users_deleted"),
        )
    )
    return (
        join_lookup(requests, email_counts, ["email_key"]).drop("email_key").fillna(0)
    )
