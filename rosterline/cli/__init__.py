"""Command-line interface for schedulers and operators: ``python -m rosterline COMMAND --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rosterline.cli import ingestion, upkeep


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings, memory and storage credentials come from the Spark configuration."""
    parser = argparse.ArgumentParser(
        prog="rosterline", description="Nested JSON from web services to tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    ingestion.add_commands(subparsers)
    upkeep.add_commands(subparsers)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterline").setLevel(logging.INFO)
    options.command(SparkSession.builder.appName("rosterline").getOrCreate(), options)
