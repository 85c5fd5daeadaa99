"""Incremental loading of raw objects from a stream."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame

from rosterline.functions.json import allow_duplicate_keys
from rosterline.jobs.load import LoadReport, load_objects
from rosterline.sinks import IncrementId, Target
from rosterline.streaming.increments import apply_increments

_MAX_RETAINED_REPORTS = 1_000


def load_new_objects(
    objects: DataFrame,
    target: Target,
    progress: str,
    every: str | None = None,
    **options,
) -> list[LoadReport]:
    """Load each object in a stream exactly once, with one commit and one report per increment.

    Invalid objects are reported and do not stop the stream. ``options`` are passed to ``load_objects``. Every
    report is logged, but a long-running stream (trigger interval ``every``) returns only the most recent reports.
    """
    allow_duplicate_keys(objects.sparkSession)
    reports = deque(maxlen=_MAX_RETAINED_REPORTS if every else None)

    def load_increment(increment: DataFrame, load_id: IncrementId) -> None:
        reports.append(load_objects(increment, target, load_id=load_id, **options))

    apply_increments(objects, target, progress, load_increment, every)
    return list(reports)
