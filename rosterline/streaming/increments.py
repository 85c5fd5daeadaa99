"""Shared streaming helpers: exactly-once processing of increments (micro-batches), deduplication and merging by key."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rosterline.functions.time import utc_date
from rosterline.session import cached
from rosterline.sinks import IncrementId, Target
from rosterline.sinks.warehouse import Append, Replace, Warehouse

EVENT_DATE = "event_date"


def apply_increments(
    stream: DataFrame,
    target: Target,
    progress: str,
    apply: Callable[[DataFrame, IncrementId], None],
    every: str | None = None,
) -> None:
    """Call ``apply`` with each micro-batch of a stream and the load id it must use to commit to ``target``.

    Spark replays any batch not recorded as complete in the ``progress`` checkpoint directory. A replay has the same
    load id, so it is skipped if already committed. The id includes the query id, since every query starts at batch 0.
    """
    query_id: Future[str] = Future()

    def process_batch(increment: DataFrame, batch_id: int) -> None:
        load_id = IncrementId(query_id.result(), batch_id)
        if not target.has_load(load_id):
            apply(increment, load_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=progress)
    )
    query_id.set_result(query.id)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def unseen_rows(
    increment: DataFrame,
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    event_time: str,
) -> Iterator[DataFrame]:
    """Yield the deduplicated rows whose ``keys`` are not yet in ``table``, adding its ``EVENT_DATE`` partition column.

    Rows with equal keys must be exact duplicates. Since duplicates share an event time, only the date partitions that
    occur in the micro-batch are read, regardless of how long the history is or how late a duplicate arrives.
    """
    with cached(
        increment.withColumn(EVENT_DATE, utc_date(event_time)).dropDuplicates(
            list(keys)
        )
    ) as deduped_df:
        # Safe to collect: the number of distinct calendar dates is bounded.
        dates = [
            row[EVENT_DATE]
            for row in deduped_df.select(EVENT_DATE).distinct().collect()
        ]
        yield deduped_df.join(
            warehouse.read(table, dates, like=deduped_df).select(*keys),
            list(keys),
            "left_anti",
        )


@dataclass(frozen=True)
class MergedTable:
    """A table whose rows are reduced by key with ``combine``, which must be associative and commutative.

    Merging a micro-batch rewrites the table. To limit write amplification, small batches are buffered in a side table
    until their rows reach the fraction ``rewrite_at`` of the main table, or ``max_waiting`` batches are pending.
    :meth:`read` merges pending rows on read, so it returns the same result either way.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame]
    rewrite_at: float = 0.1
    max_waiting: int = 1_000

    @property
    def side_table(self) -> str:
        return f"{self.name}_waiting"

    def merge(
        self,
        increment: DataFrame,
        warehouse: Warehouse,
        load_id: IncrementId | None = None,
    ) -> None:
        base_df, pending_df = (
            warehouse.read(table, like=increment)
            for table in (self.name, self.side_table)
        )
        pending_counts = warehouse.rows_per_write(self.side_table)
        row_budget = self.rewrite_at * sum(warehouse.rows_per_write(self.name)) - sum(
            pending_counts
        )
        with cached(increment):
            if (
                row_budget > 0
                and len(pending_counts) < self.max_waiting
                and increment.count() < row_budget
            ):
                changes = {self.side_table: Append(self.combine(increment))}
            else:
                changes = {
                    self.name: Replace(
                        self.combine(
                            base_df.unionByName(pending_df).unionByName(increment)
                        )
                    )
                }
                if pending_counts:
                    changes[self.side_table] = Replace(pending_df.limit(0))
            warehouse.commit(changes, load_id)

    def read(self, warehouse: Warehouse) -> DataFrame:
        base_df = warehouse.read(self.name)
        if not any(warehouse.rows_per_write(self.side_table)):
            return base_df
        return self.combine(base_df.unionByName(warehouse.read(self.side_table)))
