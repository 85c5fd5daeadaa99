"""Parquet tables with atomic multi-table commits.

Spark writes each change to a new segment directory that is not yet visible to readers. A single small commit record
then publishes the changes to all tables. Data files are never moved or rewritten in place::

    ROOT/_commits/0000000007/commit.json
    ROOT/users/_segment=3f9c.../part-00000.parquet
    ROOT/people/_segment=81d2.../run_date=2025-06-08/part-00000.parquet
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterline.filesystem import FileSystem
from rosterline.schemas import quoted
from rosterline.session import run_concurrently, write_counted
from rosterline.sinks import LoadId
from rosterline.sinks.commits import Commit, CommitLog, StoredTable

log = logging.getLogger(__name__)


class CommitConflict(RuntimeError):
    """A concurrent writer modified a table that this job depends on. Nothing was committed; rerun the job."""


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table. ``partition_by`` names a date or integer partition column.

    ``regroup`` rebalances the rows into a few files per partition. Without it, each task writes one file for every
    partition it has rows for.
    """

    rows: DataFrame
    partition_by: str | None = None
    regroup: bool = True


@dataclass(frozen=True)
class Replace:
    """Overwrite a whole table, or only the listed ``partitions``, with ``rows``. See :class:`Append`."""

    rows: DataFrame
    partition_by: str | None = None
    partitions: Collection | None = None
    regroup: bool = True


class Warehouse:
    """A snapshot of the tables under ``root``, as of this instance's creation, last refresh or last commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._log = CommitLog(self._files, self.root)
        self._current = self._log.latest(Commit())
        self._tables_read: set[str] = set()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current.version

    def refresh(self) -> None:
        """Advance the snapshot to the latest commit."""
        self._current = self._log.latest(self._current)

    def accepts(self, table: str) -> bool:
        """Always return True, since a table is created by its first commit."""
        return True

    def has_load(self, load_id: LoadId) -> bool:
        return self._current.has_load(load_id)

    def has_table(self, table: str) -> bool:
        return table in self._current.tables

    def read(
        self,
        table: str,
        partitions: Collection | None = None,
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. A missing table reads as empty with the schema of ``like``, if given."""
        self._tables_read.add(table)
        if self.has_table(table):
            return self._scan(table, self._current.tables[table], partitions)
        if like is None:
            raise LookupError(f"no table {table} in {self.root}")
        return like.limit(0)

    def rows_per_write(self, table: str) -> list[int]:
        """Return an unpartitioned table's row count per write, starting at its last overwrite or first append."""
        return (
            list(self._current.tables[table].folders.values())
            if self.has_table(table)
            else []
        )

    def append(
        self,
        tables: Mapping[str, DataFrame],
        load_id: LoadId | None = None,
        same_size: Collection[str] = (),
    ) -> dict[str, int]:
        """Call :meth:`commit` with append-only changes. Rows are counted during the write, at no extra cost."""
        return self.commit({table: Append(df) for table, df in tables.items()}, load_id)

    def commit(
        self,
        changes: Mapping[str, Append | Replace],
        load_id: LoadId | None = None,
        check: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> dict[str, int]:
        """Apply ``changes`` atomically and return the number of rows written per table.

        This is a no-op if ``load_id`` is already committed. ``check`` receives the tables with the changes applied,
        before they are visible to readers, and can abort the commit by raising.

        Concurrent commits are allowed. :class:`CommitConflict` is raised only if another writer used the same load
        id, or modified a table that this instance has read or is overwriting.
        """
        if self._current.has_load(load_id):
            log.info("load %s is already committed", load_id)
            return dict.fromkeys(changes, 0)

        segments = {
            table: self._files.new_path(f"{self.root}/{table}", prefix="_segment=")
            for table in changes
        }

        def build_table_metadata() -> dict[str, StoredTable]:
            return {
                table: self._after(
                    table, changes[table], segments[table], counts[table]
                )
                for table in changes
            }

        try:
            counts = run_concurrently(
                self.spark,
                lambda table: _write_change(changes[table], segments[table]),
                changes,
            )
            tables = build_table_metadata()
            if check:
                check(
                    {
                        table: self._scan(table, metadata)
                        for table, metadata in tables.items()
                    }
                )
        except Exception:
            self._discard(segments.values())
            raise

        # Only clean up on a conflict: after any other publish error, the commit may already have taken effect.
        while not self._log.publish(
            commit := self._current.followed_by(tables, load_id)
        ):
            if not self._catch_up(changes, load_id):
                self._discard(segments.values())
                raise CommitConflict(f"{self.root} changed while this job ran")
            tables = build_table_metadata()
        self._current = commit
        log.info("commit %d wrote %s", commit.version, counts)
        return counts

    def compact(self, table: str) -> int:
        """Compact a table fragmented by small appends into evenly sized files, and return its row count."""
        df = self.read(table)
        partition_by = self._current.tables[table].partition_by
        return self.commit(
            {table: Replace(df if partition_by else df.hint("rebalance"), partition_by)}
        )[table]

    def purge(self, *tables: str) -> list[str]:
        """Delete the unreferenced directories that this instance wrote for the given tables (default: all).

        Returns the remaining unreferenced directories. Those are never deleted here: another job may still be
        reading or writing them, and their retention is up to the storage owner.
        """
        unreferenced = [
            folder
            for table in tables or self._current.tables
            for folder in self._unused_folders(table)
        ]
        self._discard([folder for folder in unreferenced if self._files.owns(folder)])
        return [folder for folder in unreferenced if not self._files.owns(folder)]

    def _after(
        self, table: str, change: Append | Replace, segment_path: str, row_count: int
    ) -> StoredTable:
        """Return the table's metadata after applying a change already written to ``segment_path``."""
        name = segment_path.rpartition("/")[2]
        folders = (
            dict.fromkeys(self._partition_folders(table, name))
            if change.partition_by
            else {name: row_count}
        )
        staged = StoredTable(
            change.rows.schema.jsonValue(), change.partition_by, folders
        )
        existing = self._current.tables.get(table)
        if existing is None or (
            isinstance(change, Replace) and change.partitions is None
        ):
            return staged

        columns = {
            (field.name, field.dataType.simpleString())
            for field in StructType.fromJson(existing.schema)
        }
        if (
            not columns.issuperset(change.rows.dtypes)
            or change.partition_by != existing.partition_by
        ):
            raise ValueError(
                f"the rows do not have the columns or the partitioning of table {table}"
            )
        retained_folders = dict(existing.folders)
        if isinstance(change, Replace):
            if staged.folders_of(change.partitions) != list(folders):
                raise ValueError(
                    f"some rows for table {table} lie outside the partitions they replace"
                )
            for folder in existing.folders_of(change.partitions):
                del retained_folders[folder]
        return replace(existing, folders=retained_folders | folders)

    def _catch_up(
        self, changes: Mapping[str, Append | Replace], load_id: LoadId | None
    ) -> bool:
        """Refresh the snapshot and return whether ``changes`` can still be committed without a conflict."""
        previous = self._current.tables
        self.refresh()
        dependencies = self._tables_read | {
            table for table, change in changes.items() if isinstance(change, Replace)
        }
        unchanged = all(
            previous.get(table) == self._current.tables.get(table)
            for table in dependencies
        )
        return unchanged and not self._current.has_load(load_id)

    def _scan(
        self, table: str, metadata: StoredTable, partitions: Collection | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(metadata.schema)
        paths = [
            f"{self.root}/{table}/{folder}"
            for folder in metadata.folders_of(partitions)
        ]
        reader = self.spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        return (
            reader.option("basePath", f"{self.root}/{table}")
            .parquet(*paths)
            .selectExpr(*map(quoted, schema.names))
        )

    def _partition_folders(self, table: str, segment: str) -> list[str]:
        return [
            f"{segment}/{name}"
            for name in self._files.names(f"{self.root}/{table}/{segment}")
            if "=" in name
        ]

    def _unused_folders(self, table: str) -> list[str]:
        active = self._current.tables[table].folders
        active_segments = {folder.partition("/")[0] for folder in active}
        unreferenced = []
        for segment in self._files.names(f"{self.root}/{table}"):
            if segment not in active_segments:
                unreferenced.append(segment)
            elif segment not in active:
                unreferenced += [
                    folder
                    for folder in self._partition_folders(table, segment)
                    if folder not in active
                ]
        return [f"{self.root}/{table}/{folder}" for folder in unreferenced]

    def _discard(self, owned_folders: Collection[str]) -> None:
        for folder in owned_folders:
            self._files.remove(folder)


def _write_change(change: Append | Replace, folder: str) -> int:
    partition_cols = [change.partition_by] if change.partition_by else []
    single_partition = isinstance(change, Replace) and len(change.partitions or ()) == 1
    # Rebalancing keeps the file count per partition low while still splitting a large partition across tasks.
    df = (
        change.rows.hint("rebalance", *partition_cols)
        if partition_cols and change.regroup and not single_partition
        else change.rows
    )
    return write_counted(
        df,
        lambda counted_df: counted_df.write.partitionBy(partition_cols).parquet(folder),
    )
