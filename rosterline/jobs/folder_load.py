"""Incrementally load a raw zone where an external producer writes one JSON file per object.

Spark's file streams ignore zero-byte files, so this job maintains its own manifest. Each run first records the files
not yet in the manifest, then loads exactly those under its own load ID. If it stops between the two steps, the next
run completes it, so each file is loaded or reported exactly once, regardless of its name or timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.filesystem import FileSystem
from rosterline.jobs.load import REJECTED_OBJECTS, LoadReport, load_objects
from rosterline.model import RecordModel
from rosterline.operators.joins import count_by_key
from rosterline.person import PERSON
from rosterline.sinks import IncrementId, Target
from rosterline.sinks.warehouse import Append, Warehouse
from rosterline.sources import raw_zone

_FILES = "files"


@dataclass(frozen=True)
class FolderLoader:
    """Incrementally loads loose files from ``zone`` into ``target``. Files must be fully written before they appear.

    Attributes:
        progress: checkpoint directory for the file manifest.
        keys: raw zone columns, or ``pos``, to include in every table.
    """

    spark: SparkSession
    zone: str
    target: Target
    progress: str
    model: RecordModel = PERSON
    keys: Sequence[str] = ()

    def run(self) -> list[LoadReport]:
        """Load all new files in one commit. If an interrupted run is resumed, its report is returned first."""
        source_files = raw_zone.loose_files(self.spark, self.zone).rows()
        manifest = Warehouse(self.spark, self.progress)
        last_run_no = manifest.version
        reports = self._load(manifest, last_run_no) if last_run_no else []

        new_files = source_files.join(
            manifest.read(_FILES, like=source_files), "object_key", "left_anti"
        )
        manifest.commit(
            {
                _FILES: Append(
                    new_files.withColumn("run_no", F.lit(last_run_no + 1)),
                    partition_by="run_no",
                )
            }
        )
        return reports + self._load(manifest, last_run_no + 1)

    def outcomes(
        self, warehouse: Warehouse, distinct: tuple[str, str] | None = None
    ) -> DataFrame:
        """Return the ``run_no``, ``status`` and row count per ``warehouse`` table for each single-document file.

        The status is either 'loaded' or the rejection reason. ``keys`` must include ``object_key``.

        ``distinct`` is an optional (table, column) pair. The scan that counts that table's rows then also counts the
        column's distinct non-null values per file, as ``distinct_values``.
        """
        files = Warehouse(self.spark, self.progress).read(_FILES)
        template = files.selectExpr("object_key", "'' AS status")
        tables = {
            f"{table}_rows": warehouse.read(table, like=template)
            for table in self.model.tables
        }
        rejected = warehouse.read(REJECTED_OBJECTS, like=template).select(
            *template.columns
        )
        if distinct:
            table, column = distinct
            values = warehouse.read(table, like=template.withColumn(column, F.lit("")))
            inputs = {
                name: df.withColumn("_value", F.lit(None))
                for name, df in tables.items()
            }
            inputs[f"{table}_rows"] = values.withColumn("_value", F.col(column))
            agg_exprs = [
                *(F.sum(name).alias(name) for name in inputs),
                F.count("_value").alias("distinct_values"),
            ]
            counts = (
                count_by_key(inputs, ["object_key", "_value"])
                .groupBy("object_key")
                .agg(*agg_exprs)
            )
        else:
            counts = count_by_key(tables, ["object_key"])
        joined = files.join(rejected, "object_key", "left").join(
            counts, "object_key", "left"
        )
        return joined.fillna(
            {"status": "loaded"} | dict.fromkeys(counts.drop("object_key").columns, 0)
        )

    def _load(self, manifest: Warehouse, run_no: int) -> list[LoadReport]:
        load_id = IncrementId(self._identity(), run_no)
        files = manifest.read(_FILES, [run_no])
        # A run that found no new files writes no manifest file.
        if self.target.has_load(load_id) or not files.inputFiles():
            return []
        objects = raw_zone.read_loose(files)
        return [
            load_objects(
                objects, self.target, model=self.model, load_id=load_id, keys=self.keys
            )
        ]

    def _identity(self) -> str:
        """Get or create the checkpoint's random ID, needed because run numbers restart at 1 in each new checkpoint."""
        fs = FileSystem(self.spark, self.progress)
        identity_dir = f"{self.progress}/_identity"
        if not fs.names(identity_dir):
            fs.create(fs.new_path(identity_dir))
        return fs.names(identity_dir)[0]
