"""Helpers for loading expected results and comparing them with DataFrames."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rosterline.plans import expected_sql
from rosterline.sources.dataset import SCHEMAS


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def read_latest_records(data_dir: str) -> list[dict]:
    """Return the latest flattened record for each account."""
    return run_sql(
        f"WITH {expected_sql('parts/people')} FROM latest", data_dir
    ).to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""
    actual_counts = Counter(map(_normalize_row, actual))
    expected_counts = Counter(map(_normalize_row, expected))
    missing = expected_counts - actual_counts
    unexpected = actual_counts - expected_counts
    assert not (
        missing or unexpected
    ), f"missing {list(missing.items())[:3]}\nsurplus {list(unexpected.items())[:3]}"[
        :4000
    ]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_row(row: dict) -> tuple:
    def normalize_value(value):
        if isinstance(value, float):
            return float(f"{round(value, 12):.9g}")
        return (
            value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
        )

    return tuple((name, normalize_value(value)) for name, value in row.items())


def collect_sorted_values(df: DataFrame, column: str) -> list:
    """Return the values of a column in ascending order, with nulls last."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is None, value),
    )


def data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))
