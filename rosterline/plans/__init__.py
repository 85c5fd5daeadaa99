"""Named pipelines over a directory of input tables. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

A plan connects input tables to a job or report. Job output is written to a new directory under
``spark.checkpoint.dir``, then read back and returned. ``sql/`` defines each plan's expected result in DuckDB SQL.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from rosterline.plans import analysis, extraction, models, raw_data, streams, upkeep

Plan = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    return {
        name: function
        for module in (extraction, raw_data, upkeep, analysis, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(name: str) -> str:
    """Load the DuckDB query in ``sql/NAME.sql``, expanding ``-- include A, B`` to subqueries from ``sql/parts``."""

    def expand_include(match: re.Match) -> str:
        return ",\n".join(
            expected_sql(f"parts/{part}").strip() for part in match[1].split(", ")
        )

    query = (
        resources.files(__name__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(r"^-- include (.+)$", expand_include, query, flags=re.MULTILINE)
