"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed key across tasks only if both sides come directly from a shuffle, which
    is not true of a table just grouped by the join keys. A null-safe join partitions differently, forcing that
    shuffle. Spark still broadcasts a small enough table. Put the highest-cardinality key first to speed up sorting.
    """
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [F.equal_null(key, alias) for key, alias in key_aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def count_by_key(dfs: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count each input's rows by ``keys``, including null keys, in a column named after that input.

    Uses one union and one aggregation instead of full outer joins, so hot keys are pre-aggregated before the shuffle.
    """
    tagged_dfs = [
        df.selectExpr(*keys, f"{index} AS _side")
        for index, df in enumerate(dfs.values())
    ]
    counts = [
        F.expr(f"count_if(_side = {index}) AS {name}") for index, name in enumerate(dfs)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*counts)


def compare_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return rows whose counts differ between inputs, with those counts. Compares on the first input's columns."""
    columns = next(iter(dfs.values())).columns
    return count_by_key(dfs, columns).filter(F.least(*dfs) != F.greatest(*dfs))
