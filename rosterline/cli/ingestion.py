"""CLI commands for data ingestion."""

from __future__ import annotations

from argparse import Action, Namespace

from pyspark.sql import SparkSession

from rosterline.cli import options as shared
from rosterline.jobs import load
from rosterline.jobs.extract import extract
from rosterline.jobs.folder_load import FolderLoader
from rosterline.jobs.ingest import IngestJob
from rosterline.sinks.database import Database
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources import raw_zone
from rosterline.sources.dataset import SCHEMAS, Dataset
from rosterline.streaming import fetches, records

# Load strategies that track their own state in the warehouse.
_LOAD_STRATEGIES = {
    "quarantine": load.load_with_quarantine,
    "daily-batches": load.load_daily_batches,
    "new-content": load.load_new_content,
}

# Streaming jobs and their source tables.
_STREAMS = {
    "users": (records.append_users_once, ["person_records"]),
    "contacts": (records.track_contacts, ["person_records"]),
    "intake": (records.monitor_intake, ["person_records"]),
    "answers": (fetches.match_answers, ["api_requests", "api_responses"]),
    "failures": (fetches.watch_failures, ["api_responses"]),
}


def add_commands(subparsers: Action) -> None:
    parser = shared.add_command(
        subparsers, "ingest", _ingest, shared.zone, shared.fetching, shared.target
    )
    parser.add_argument(
        "--state",
        required=True,
        help="folder for progress, failed requests and the run lease",
    )

    parser = shared.add_command(
        subparsers, "extract", _extract, shared.zone, shared.fetching
    )
    parser.add_argument("--attempts", type=int, default=1, help="tries per request")
    parser.add_argument("--failure-log", help="folder for the requests that fail")

    parser = shared.add_command(subparsers, "load", _load, shared.zone, shared.target)
    parser.add_argument("--load-id", help="a second load under this id adds nothing")
    policy_group = parser.add_mutually_exclusive_group()
    policy_group.add_argument(
        "--strict",
        action="store_true",
        help="fail and write nothing if any object is invalid",
    )
    policy_group.add_argument(
        "--skip-unstorable",
        action="store_true",
        help="leave out objects that the database refuses",
    )

    parser = shared.add_command(
        subparsers, "load-folder", _load_folder, shared.zone, shared.target
    )
    parser.add_argument(
        "--progress", required=True, help="folder for the list of handled files"
    )

    parser = shared.add_command(
        subparsers, "load-with", _load_with_strategy, shared.zone, shared.warehouse
    )
    parser.add_argument("policy", choices=_LOAD_STRATEGIES)

    parser = shared.add_command(
        subparsers, "import", _import, shared.data, shared.warehouse
    )
    parser.add_argument("tables", nargs="+", choices=SCHEMAS, metavar="TABLE")

    parser = shared.add_command(
        subparsers, "stream", _stream, shared.data, shared.warehouse
    )
    parser.add_argument("job", choices=_STREAMS)
    parser.add_argument(
        "--progress",
        required=True,
        help="folder in which the job saves how far it has got",
    )
    parser.add_argument(
        "--every",
        help="keep running and look for new files at this interval, such as '1 minute'",
    )


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Extract to the raw zone, then load new data incrementally."""
    service = shared.resolve_service(spark, options)
    target = shared.resolve_target(spark, options)
    job = IngestJob(service, options.zone, target, options.state)
    extract_result, load_results = job.run(shared.resolve_requests(spark, options))
    print(extract_result, *load_results, sep="\n")


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Send API requests and land the response payloads in a raw zone."""
    requests_df = shared.resolve_requests(spark, options)
    service = shared.resolve_service(spark, options)
    print(
        extract(
            requests_df,
            options.zone,
            service,
            failure_log=options.failure_log,
            attempts=options.attempts,
        )
    )


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load an entire raw zone into the four target tables."""
    target = shared.resolve_target(spark, options)
    if options.skip_unstorable and isinstance(target, Database):
        print(
            load.load_storable_objects(
                raw_zone.read(spark, options.zone), target, load_id=options.load_id
            )
        )
    else:
        print(
            load.load_raw_zone(
                spark,
                options.zone,
                target,
                load_id=options.load_id,
                strict=options.strict,
            )
        )


def _load_folder(spark: SparkSession, options: Namespace) -> None:
    """Load the standalone files in a raw zone that no previous run has processed."""
    print(
        *FolderLoader(
            spark, options.zone, shared.resolve_target(spark, options), options.progress
        ).run(),
        sep="\n",
    )


def _load_with_strategy(spark: SparkSession, options: Namespace) -> None:
    """Load a raw zone using record-level quarantine, atomic daily batches, or content deduplication."""
    print(
        _LOAD_STRATEGIES[options.policy](
            raw_zone.read(spark, options.zone), Warehouse(spark, options.warehouse)
        )
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    """Append input tables to the warehouse unchanged, stripping any db_ prefix from their names."""
    dataset = Dataset(spark, options.data)
    tables = {name.removeprefix("db_"): dataset.table(name) for name in options.tables}
    print("added", Warehouse(spark, options.warehouse).append(tables))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in the input table directories."""
    job, tables = _STREAMS[options.job]
    input_streams = [Dataset(spark, options.data).stream(table) for table in tables]
    job(
        *input_streams,
        Warehouse(spark, options.warehouse),
        options.progress,
        options.every,
    )
