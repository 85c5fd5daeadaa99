"""Ordered window functions that handle skewed keys.

A standard window sends all rows for a key to one task. To avoid this, key sizes are first estimated from a hash-based
sample of one row in several thousand. If no key is large, a standard window is used. Otherwise, the sampled rows of
each large key become pivots that split it into slices, which are balanced regardless of the key and time distribution.
The window then runs within each slice, and per-slice aggregates carry values across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterline.session import materialize

SLICE_ROWS = 8_192

_LARGE_KEY_MIN_PIVOTS = 4
_SEARCH_STEPS = 16
_MAX_PIVOTS = 2**_SEARCH_STEPS - 1


class SequenceColumn(Protocol):
    """A window function that can be resumed at a slice boundary."""

    def over(self, window: WindowSpec, carry_in: Column) -> Column:
        """Compute a row's result from its own slice and the ``carry_in`` value from other slices."""

    def carry(self, cross_slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-in value by applying a window function to per-slice aggregates."""


@dataclass(frozen=True)
class Lag:
    """The previous row's ``value``, or null for the first row."""

    value: Column

    def over(self, window: WindowSpec, carry_in: Column) -> Column:
        return F.when(
            F.lag(F.lit(True)).over(window), F.lag(self.value).over(window)
        ).otherwise(carry_in)

    def carry(self, cross_slice_window: WindowSpec) -> Column:
        return F.lag(F.max_by(self.value, "_at")).over(cross_slice_window)


@dataclass(frozen=True)
class Lead:
    """The next row's ``value``, or null for the last row."""

    value: Column

    def over(self, window: WindowSpec, carry_in: Column) -> Column:
        return F.when(
            F.lead(F.lit(True)).over(window), F.lead(self.value).over(window)
        ).otherwise(carry_in)

    def carry(self, cross_slice_window: WindowSpec) -> Column:
        return F.lead(F.min_by(self.value, "_at")).over(cross_slice_window)


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null numeric ``value``, including the current row."""

    value: Column

    def over(self, window: WindowSpec, carry_in: Column) -> Column:
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) + F.coalesce(carry_in, F.lit(0))

    def carry(self, cross_slice_window: WindowSpec) -> Column:
        return F.sum(F.sum(self.value)).over(
            cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, SequenceColumn],
    *,
    measured_on: DataFrame | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Add window function ``columns``, partitioned by ``keys`` and ordered by ``order_by``.

    Args:
        keys: the partition columns. Null is treated as a regular key value.
        order_by: non-null columns of bounded width, such as timestamps and ids, that order a partition without ties.
        measured_on: a cheaper DataFrame to sample for key sizes, with the same ``keys`` and ``order_by`` columns, such
            as the input that ``df`` was aggregated from. The choice does not affect the result.
        slice_rows: the average rows per slice, by default ``SLICE_ROWS``. Slices grow larger on very large inputs.
    """
    pivots = _pivots(
        _with_sort_keys(df if measured_on is None else measured_on, keys, order_by),
        slice_rows or SLICE_ROWS,
    )
    if pivots.isEmpty():
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {name: column.over(window, F.lit(None)) for name, column in columns.items()}
        )

    sliced_df = _with_sort_keys(
        materialize(_with_slice_index(df, keys, order_by, pivots)), keys, order_by
    )
    cross_slice_window = Window.partitionBy("_key").orderBy("_slice")
    carry_in = F.struct(
        *(
            column.carry(cross_slice_window).alias(name)
            for name, column in columns.items()
        )
    ).alias("_carried")
    # The hash comes first because Spark sorts much faster by a number than by a struct.
    slice_keys = ["_key_hash", "_slice", "_key"]
    carry_in_df = sliced_df.filter("_slice >= 0").groupBy(*slice_keys).agg(carry_in)

    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    results = [
        column.over(window, F.col(f"_carried.{name}")).alias(name)
        for name, column in columns.items()
    ]
    return sliced_df.join(carry_in_df, slice_keys, "left").select(*df.columns, *results)


def _with_sort_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return df.withColumns(
        {
            "_key": F.struct(*keys),
            "_key_hash": F.xxhash64(*keys),
            "_at": F.struct(*order_by),
        }
    )


def _pivots(df: DataFrame, slice_rows: int) -> DataFrame:
    """Sample sorted ``_pivots`` for each large key, by key hash. The limit caps pivots without dropping data rows."""
    return (
        df.selectExpr("xxhash64(_key, _at) AS _draw", "_key_hash", "_at")
        .filter(f"shiftrightunsigned(_draw, 1) <= {(2**63 - 1) // slice_rows}")
        .distinct()
        .orderBy("_draw", "_key_hash", "_at")
        .limit(_MAX_PIVOTS)
        .groupBy("_key_hash")
        .agg(F.expr("sort_array(collect_list(_at)) AS _pivots"))
        .filter(F.array_size("_pivots") >= _LARGE_KEY_MIN_PIVOTS)
    )


def _with_slice_index(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], pivots: DataFrame
) -> DataFrame:
    """Add ``_slice``: the number of the key's pivots before the row, found by binary search, or -1 for small keys."""
    indexed_df = _with_sort_keys(df, keys, order_by).join(
        F.broadcast(pivots), "_key_hash", "left"
    )
    indexed_df = indexed_df.withColumn("_slice", F.expr("IF(_pivots IS NULL, -1, 0)"))
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        next_index = F.expr(
            f"_slice + IF(get(_pivots, _slice + {step - 1}) < _at, {step}, 0)"
        )
        indexed_df = indexed_df.withColumn("_slice", next_index)
    return indexed_df.select(*df.columns, "_slice")
