"""CLI commands for data maintenance and for running named plans."""

from __future__ import annotations

from argparse import Action, Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import SparkSession

from rosterline import plans
from rosterline.cli import options as shared
from rosterline.jobs import flat_table, privacy, raw_upkeep, table_upkeep
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources import raw_zone
from rosterline.sources.dataset import Dataset


def add_commands(subparsers: Action) -> None:
    parser = shared.add_command(
        subparsers, "backfill", _backfill, shared.data, shared.warehouse
    )
    parser.add_argument("first", type=date.fromisoformat)
    parser.add_argument("last", type=date.fromisoformat)

    shared.add_command(subparsers, "dedupe", _dedupe, shared.warehouse)
    shared.add_command(subparsers, "erase", _erase, shared.data, shared.warehouse)
    shared.add_command(subparsers, "redact", _redact, shared.zone, shared.destination)

    parser = shared.add_command(
        subparsers,
        "erase-raw",
        _erase_raw,
        shared.data,
        shared.zone,
        shared.destination,
    )
    parser.add_argument(
        "--review",
        help="new folder for the objects that cannot be cleaned; by default TO-review",
    )

    parser = shared.add_command(
        subparsers, "compact", _compact, shared.zone, shared.destination
    )
    parser.add_argument(
        "--key-prefix",
        default=raw_upkeep.KEY_PREFIX,
        help="what precedes the time in an object's key",
    )

    parser = shared.add_command(subparsers, "tidy", _compact_tables, shared.warehouse)
    parser.add_argument("tables", nargs="+", metavar="TABLE")

    parser = shared.add_command(subparsers, "run", _run, shared.data)
    parser.add_argument("plan", choices=plans.catalog(), metavar="PLAN")
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    summaries = (
        f"  {name}: {plan.__doc__.splitlines()[0]}"
        for name, plan in plans.catalog().items()
    )
    parser.epilog, parser.formatter_class = (
        "\n".join(["plans:", *summaries]),
        RawDescriptionHelpFormatter,
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the flat table from person_records, overwriting a range of run dates."""
    people_df = Dataset(spark, options.data).people()
    warehouse = Warehouse(spark, options.warehouse)
    print(
        flat_table.backfill(people_df, warehouse, options.first, options.last),
        "rows written",
    )


def _dedupe(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate the four target tables."""
    print(
        "removed", table_upkeep.deduplicate_tables(Warehouse(spark, options.warehouse))
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    """Delete the people in erasure_requests from the warehouse, and list stale directories that still contain them."""
    requests_df = Dataset(spark, options.data).table("erasure_requests")
    print(*privacy.erase(requests_df, Warehouse(spark, options.warehouse)), sep="\n")


def _erase_raw(spark: SparkSession, options: Namespace) -> None:
    """Copy a raw zone, excluding records for the people in erasure_requests."""
    requests_df = Dataset(spark, options.data).table("erasure_requests")
    review_path = options.review or f"{options.to.rstrip('/')}-review"
    privacy.erase_from_documents(
        requests_df, raw_zone.read(spark, options.zone), options.to, review_path
    )


def _redact(spark: SparkSession, options: Namespace) -> None:
    """Copy a raw zone with passwords, salts and hashes redacted."""
    raw_upkeep.write_redacted_copy(raw_zone.read(spark, options.zone), options.to)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Write a compacted copy of a raw zone, with a few large files per run date."""
    raw_upkeep.compact(
        raw_zone.read(spark, options.zone), options.to, options.key_prefix
    )


def _compact_tables(spark: SparkSession, options: Namespace) -> None:
    """Compact tables fragmented by repeated appends, and list the directories they no longer reference."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in options.tables:
        warehouse.compact(table)
    print(*warehouse.purge(*options.tables), sep="\n")


def _run(spark: SparkSession, options: Namespace) -> None:
    """Run a named plan on a directory of input tables."""
    result_df = plans.catalog()[options.plan](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
