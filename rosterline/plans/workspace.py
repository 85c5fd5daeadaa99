"""Isolated scratch storage, so that plans never modify their input or see each other's output."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from rosterline.model import RecordModel
from rosterline.session import is_single_process, scratch_folder
from rosterline.sinks.database import Database
from rosterline.sinks.warehouse import Warehouse

ROW_ID = "row_id"


def create_scratch_warehouse(
    spark: SparkSession, tables: Mapping[str, DataFrame] | None = None
) -> Warehouse:
    """Create a warehouse in shared scratch space, seeded with copies of ``tables``."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    if tables:
        warehouse.append(tables)
    return warehouse


def require_single_process(spark: SparkSession) -> None:
    """Raise unless Spark runs in a single process, since separate executors cannot reach an embedded database."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; load into a Database with a server's URL"
        )


def typed_column(name: str) -> str:
    """Return a column's SQL type: INTEGER for the street number, otherwise VARCHAR(255), NOT NULL for the username."""
    return {"street_number": "INTEGER", "username": "VARCHAR(255) NOT NULL"}.get(
        name, "VARCHAR(255)"
    )


@contextmanager
def embedded_database(
    spark: SparkSession,
    model: RecordModel,
    define: Callable[[str], str] | None = None,
    keys: Sequence[str] = (),
) -> Iterator[Database]:
    """Yield an in-memory Derby database with the model's tables, each empty and with a ``ROW_ID`` identity column.

    ``define`` maps a column name to its SQL type (CLOB by default); ``keys`` lists extra column definitions. The
    database is visible only to this process. On a cluster, use :class:`Database` with a server URL instead.
    """
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    database = Database(spark, f"{url};create=true")
    for table, columns in model.tables.items():
        columns_ddl = ", ".join(
            [
                *keys,
                *(f"{name} {define(name) if define else 'CLOB'}" for name in columns),
            ]
        )
        database.execute(
            f"CREATE TABLE {table} ({ROW_ID} BIGINT GENERATED ALWAYS AS IDENTITY, {columns_ddl})"
        )
    try:
        yield database
    finally:
        # Derby signals a successful database drop by throwing an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
