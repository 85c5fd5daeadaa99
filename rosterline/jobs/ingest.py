"""Recurring, scheduler-agnostic ingestion workflow: extract to the raw zone, then load the new objects."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from rosterline.jobs.extract import ExtractReport, extract
from rosterline.jobs.folder_load import FolderLoader
from rosterline.jobs.lease import exclusive_run
from rosterline.jobs.load import LoadReport
from rosterline.model import RecordModel
from rosterline.person import PERSON
from rosterline.sinks import Target
from rosterline.sources import raw_zone
from rosterline.sources.service import Service
from rosterline.streaming.loads import load_new_objects

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class IngestJob:
    """Ingests one feed from a service into a target through a raw zone.

    The extract and load steps share only the raw zone. Each recovers its progress from storage, so a run interrupted
    at any point is completed by the next one, and nothing is fetched or loaded twice.

    Attributes:
        state: directory for the failure log, load checkpoints and lease.
        keys: raw zone columns, or ``pos``, to include in every table.
        retry_pause_seconds: delay before the single retry of a failed step.
    """

    service: Service
    zone: str
    target: Target
    state: str
    model: RecordModel = PERSON
    keys: Sequence[str] = ()
    retry_pause_seconds: float = 300

    @property
    def failure_log(self) -> str:
        return f"{self.state}/failed_requests"

    def run(self, requests: DataFrame) -> tuple[ExtractReport, list[LoadReport]]:
        """Extract ``requests``, then load all new raw objects. Raises if another run is in progress."""
        spark = requests.sparkSession
        with exclusive_run(spark, f"{self.state}/leases"):
            return self._with_retry(lambda: self.extract(requests)), self._with_retry(
                lambda: self.load(spark)
            )

    def extract(self, requests: DataFrame) -> ExtractReport:
        """Run only the extract step. Failed requests are logged and not retried."""
        return extract(requests, self.zone, self.service, failure_log=self.failure_log)

    def load(self, spark: SparkSession) -> list[LoadReport]:
        """Run only the load step: new packed files, then new loose files. Returns one report per commit."""
        options = {"model": self.model, "keys": self.keys}
        has_loose_files = bool(raw_zone.loose_files(spark, self.zone))
        reports = load_new_objects(
            raw_zone.stream(spark, self.zone),
            self.target,
            f"{self.state}/progress",
            **options,
        )
        if has_loose_files:
            reports += FolderLoader(
                spark, self.zone, self.target, f"{self.state}/loose_files", **options
            ).run()
        return reports

    def _with_retry(self, step: Callable[[], Result]) -> Result:
        try:
            return step()
        except Exception as error:
            log.warning(
                "step failed with %s; one more try in %s s",
                type(error).__name__,
                self.retry_pause_seconds,
            )
            time.sleep(self.retry_pause_seconds)
            return step()
