"""Table sinks: a Parquet warehouse or a relational database. Both support atomic multi-table writes."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class IncrementId:
    """The load ID of one increment of a stream. A stream commits its increments in ascending ``number`` order."""

    stream: str
    number: int

    def __str__(self) -> str:
        return f"{self.stream}-{self.number}"


LoadId = str | IncrementId


class Target(Protocol):
    """The interface that a sink must implement to be a load target."""

    def accepts(self, table: str) -> bool:
        """Return whether rows can be appended to the named table."""

    def has_load(self, load_id: LoadId) -> bool:
        """Return whether a load with this ID has been committed."""

    def append(
        self,
        tables: Mapping[str, DataFrame],
        load_id: LoadId | None = None,
        same_size: Collection[str] = (),
    ) -> dict[str, int]:
        """Append rows to all tables atomically and return the row counts. An already committed ``load_id`` is a no-op.

        ``same_size`` lists tables that receive the same number of rows, so a target only needs to count one of them.
        """
