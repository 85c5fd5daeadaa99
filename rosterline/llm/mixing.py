"""Mix sources to target weights using systematic sampling.

Each document's expected number of copies is ``target / source_size``. A cumulative sum of these values is computed per
source and shifted by a single random offset, and a document is emitted once for each integer the sum crosses at its
row. Its number of copies is therefore always the floor or ceiling of the expected value.

Documents are sorted by size, which stratifies the sample by length: each source deviates from its target by less than
its longest document. The sums are computed in slices over a narrow table, so no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.frames import (
    row_key,
    running_total,
    select_by_row_key,
    uniform,
    word_count,
)
from rosterline.operators.joins import join_lookup
from rosterline.session import IntermediateStore, materialize

# Decimal sums are exact, so results do not depend on partition boundaries.
_DECIMAL_TYPE = "decimal(14, 10)"


def named_weights(weights: Mapping[str | None, float]) -> Column:
    """Assign weights by source name. Sources missing from ``weights`` get a weight of 0."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return F.coalesce(*cases, F.lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.lit([float(weight) for weight in weights]), position % len(weights))


def source_targets(
    sources: DataFrame, weight: Column, budget: float, max_repeats: float
) -> DataFrame:
    """Add a ``target`` word count to a table with one row per ``source`` and its ``source_size``.

    A total of ``budget`` times the combined source size is allocated in proportion to weight. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed among the other sources in the same way.

    This is a water-filling allocation: each target is ``min(limit, level * weight)`` for a common level. Sources
    saturate in order of ``limit / weight``, and the level is the maximum over all possible counts of saturated sources.
    """
    saturation_order = Window.orderBy(
        F.try_divide("limit", "weight").asc_nulls_last(), "source"
    )
    preceding_rows = saturation_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(all_rows) * budget - F.zeroifnull(
        F.sum("limit").over(preceding_rows)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    level = F.zeroifnull(F.max("level").over(all_rows))
    return (
        sources.withColumns(
            {
                "weight": weight.cast("double"),
                "limit": F.col("source_size") * float(max_repeats),
            }
        )
        .withColumn(
            "level",
            F.when(
                F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)
            ),
        )
        .select(
            "source",
            "source_size",
            F.least("limit", level * F.col("weight")).alias("target"),
        )
    )


def plan_mix(
    docs: DataFrame, weight: Column, budget: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Compute how many copies of each row to emit. See :func:`source_targets` for the arguments.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies`` and ``row_key``. The same rows and seed give the same result regardless of partitioning.

    A null source is treated as its own source. Null and empty texts have size 0 and are never sampled. Duplicate rows
    and rows with null or duplicate ids are each counted separately. Rows of equal size are ordered by a hash.
    """
    doc_sizes = docs.select("doc_id", "source", word_count().alias("size"), row_key())
    with IntermediateStore(docs.sparkSession) as intermediates:
        indexed_docs = intermediates.store(
            doc_sizes.withColumn("serial", F.monotonically_increasing_id())
        )
        sources = indexed_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        targets = intermediates.store(
            source_targets(sources, weight, budget, max_repeats)
        )
        docs_with_targets = materialize(
            join_lookup(indexed_docs, targets, ["source"], "inner")
        )

    expected_copies = (
        F.when(F.col("size") > 0, F.try_divide("target", "source_size"))
        .otherwise(0)
        .cast(_DECIMAL_TYPE)
    )
    cumulative = running_total(
        docs_with_targets, ["source"], ["size", "row_key", "serial"], expected_copies
    )
    shifted_total = F.col("total") + uniform("source", F.lit(seed)).cast(_DECIMAL_TYPE)
    copies = (F.floor(shifted_total) - F.floor(shifted_total - expected_copies)).cast(
        "int"
    )
    return cumulative.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        "row_key",
    )


def mix(
    docs: DataFrame, weight: Column, budget: float, max_repeats: float, seed: int = 0
) -> DataFrame:
    """Return the mixed corpus, emitting each row of ``docs`` unchanged as many times as :func:`plan_mix` specifies."""
    return select_by_row_key(docs, plan_mix(docs, weight, budget, max_repeats, seed))
