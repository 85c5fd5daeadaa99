"""Shared CLI options, and helpers that resolve them to requests, services and targets."""

from __future__ import annotations

import os
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterline.jobs.extract import (
    RECORDS_PER_REQUEST,
    with_record_count,
    plan_requests,
)
from rosterline.sinks import Target
from rosterline.sinks.database import Database
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources.dataset import SCHEMAS
from rosterline.sources.service import LiveService, RecordedService, Service

Command = Callable[[SparkSession, Namespace], None]


def add_command(
    subparsers: Action,
    name: str,
    command: Command,
    *option_adders: Callable[[ArgumentParser], None],
) -> ArgumentParser:
    """Register a subcommand with its docstring as help text, and apply ``option_adders`` to its parser."""
    parser = subparsers.add_parser(
        name, help=command.__doc__, description=command.__doc__
    )
    parser.set_defaults(command=command)
    for add_options in option_adders:
        add_options(parser)
    return parser


def zone(parser: ArgumentParser) -> None:
    parser.add_argument("--zone", required=True, help="folder of the raw zone")


def warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder of the Parquet tables"
    )


def data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of the input tables, each a NAME.parquet"
    )


def destination(parser: ArgumentParser) -> None:
    parser.add_argument("--to", required=True, help="new folder for the copy")


def fetching(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--url", help="address of the service")
    source_group.add_argument(
        "--requests", help="Parquet table of request_id, url and scheduled_at"
    )
    parser.add_argument(
        "--date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="run date of --url",
    )
    parser.add_argument(
        "--calls", type=int, default=1, help="calls to --url on that date"
    )
    parser.add_argument(
        "--records",
        type=int,
        help=f"records per call ({RECORDS_PER_REQUEST} for --url)",
    )
    parser.add_argument(
        "--tasks",
        type=int,
        help="tasks that call at the same time; by default all cores do",
    )
    parser.add_argument(
        "--rate",
        type=float,
        help="most calls per second to one host; by default there is no limit",
    )
    parser.add_argument(
        "--recorded", help="Parquet log of answers to replay in place of the service"
    )


def target(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help="folder of the Parquet tables")
    target_group.add_argument(
        "--postgres",
        action="store_true",
        help="use the database that POSTGRES_* variables name",
    )


def resolve_requests(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.url:
        requests_df = plan_requests(spark, options.url, options.date, options.calls)
        return with_record_count(requests_df, options.records or RECORDS_PER_REQUEST)
    requests_df = spark.read.schema(SCHEMAS["api_requests"]).parquet(options.requests)
    return (
        with_record_count(requests_df, options.records)
        if options.records
        else requests_df
    )


def resolve_service(spark: SparkSession, options: Namespace) -> Service:
    if options.recorded:
        return RecordedService(
            spark.read.schema(SCHEMAS["api_responses"]).parquet(options.recorded)
        )
    return LiveService(tasks=options.tasks, calls_per_second=options.rate)


def resolve_target(spark: SparkSession, options: Namespace) -> Target:
    if options.warehouse:
        return Warehouse(spark, options.warehouse)
    # Read the connection settings from environment variables.
    host, dbname, user, password = (
        os.environ[f"POSTGRES_{key}"] for key in ("HOST", "DBNAME", "USER", "PASSWORD")
    )
    return Database.postgres(
        spark, host, int(os.environ.get("POSTGRES_PORT", 5432)), dbname, user, password
    )
