"""The warehouse commit log: one JSON file per version, listing all table directories and committed loads."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field

from rosterline.filesystem import FileSystem
from rosterline.sinks import IncrementId, LoadId

_RECORD = "commit.json"


@dataclass(frozen=True)
class StoredTable:
    """Table metadata: the schema in Spark's JSON format and the data directories, oldest first, with row counts.

    The directories of a partitioned table end in ``COLUMN=VALUE`` and have no row counts.
    """

    schema: dict
    partition_by: str | None
    folders: dict[str, int | None]

    def folders_of(self, partitions: Collection | None) -> list[str]:
        """Return the directories for the given partition values, or all directories if ``partitions`` is ``None``."""
        if partitions is None:
            return list(self.folders)
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self.folders
            if folder.rpartition("=")[2] in partition_values
        ]


@dataclass(frozen=True)
class Commit:
    """A snapshot of the warehouse. For each stream, only the latest increment number is recorded."""

    version: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    loads: list[str] = field(default_factory=list)
    streams: dict[str, int] = field(default_factory=dict)

    def has_load(self, load_id: LoadId | None) -> bool:
        if isinstance(load_id, IncrementId):
            return load_id.number <= self.streams.get(load_id.stream, -1)
        return load_id in self.loads

    def followed_by(
        self, tables: Mapping[str, StoredTable], load_id: LoadId | None
    ) -> Commit:
        loads = [load_id] if isinstance(load_id, str) else []
        streams = (
            {load_id.stream: load_id.number} if isinstance(load_id, IncrementId) else {}
        )
        return Commit(
            self.version + 1,
            {**self.tables, **tables},
            self.loads + loads,
            self.streams | streams,
        )


class CommitLog:
    """Reads and writes the commit files in ``ROOT/_commits``."""

    def __init__(self, files: FileSystem, root: str):
        self._files = files
        self._root = root

    def latest(self, last_known: Commit) -> Commit:
        """Find the latest commit, starting at ``last_known``. Versions are contiguous, so no file listing is needed."""
        version, step = last_known.version, 1
        while step:
            if self._files.exists(f"{self._folder(version + step)}/{_RECORD}"):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == last_known.version:
            return last_known
        record = json.loads(self._files.read_text(f"{self._folder(version)}/{_RECORD}"))
        return Commit(
            **record
            | {
                "tables": {
                    name: StoredTable(**metadata)
                    for name, metadata in record["tables"].items()
                }
            }
        )

    def publish(self, commit: Commit) -> bool:
        """Publish ``commit`` with a single rename. Return ``False`` if another writer has committed that version."""
        staging_dir = self._files.new_path(f"{self._root}/_drafts")
        self._files.create(f"{staging_dir}/{_RECORD}", json.dumps(asdict(commit)))
        try:
            self._files.move(staging_dir, self._folder(commit.version))
        except FileExistsError:
            self._files.remove(staging_dir)
            return False
        return True

    def _folder(self, version: int) -> str:
        return f"{self._root}/_commits/{version:010d}"
