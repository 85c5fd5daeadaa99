"""The schema of a record type and its mapping to flat columns and output tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import StructType

from rosterline.schemas import prune_unconstrained_fields, get_leaf_types, quoted


@dataclass(frozen=True)
class RecordModel:
    """The schema and mappings that the load jobs use for one type of JSON record.

    Attributes:
        schema: the nested schema that each record must conform to.
        columns: maps each flat column name to the dotted path of its source field.
        tables: maps each table name to its columns, defined as SQL expressions over the flat columns.
        records_key: the key of the records array in a JSON envelope.
    """

    schema: StructType
    columns: Mapping[str, str]
    tables: Mapping[str, Mapping[str, str]]
    records_key: str = "results"

    @classmethod
    def single_table(
        cls, table: str, schema: StructType, columns: Mapping[str, str] | None = None
    ) -> RecordModel:
        """Build a model that loads ``columns`` into one table. Defaults to all leaves, named by ``_``-joined path."""
        columns = columns or {
            path.replace(".", "_"): path for path in get_leaf_types(schema)
        }
        return cls(schema, columns, {table: {name: quoted(name) for name in columns}})

    def for_tables(self) -> RecordModel:
        """Return a model with unused string fields pruned. It accepts the same records and produces the same tables."""
        table_sql = " ".join(
            expr for columns in self.tables.values() for expr in columns.values()
        ).lower()
        columns = {
            name: path
            for name, path in self.columns.items()
            if name.lower() in table_sql
        }
        return replace(
            self,
            schema=prune_unconstrained_fields(self.schema, keep=columns.values()),
            columns=columns,
        )
