"""What the exact and the approximate vector search share.

Both cut their index into parts of bounded size and bring each part together with a bounded wave of queries. The best
results of the parts are then merged.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rosterline.llm.arrays import expand

WAVE_QUERIES = 32_768


def usable(rows: DataFrame) -> DataFrame:
    """The ``vec_id`` and ``embedding`` of the rows that take part in a search, as bigints or doubles.

    Left out are rows with a null id, and vectors that are null or hold a null or non-finite component. Of several rows
    with one id, the greatest vector counts.
    """
    is_whole = isinstance(rows.schema["embedding"].dataType.elementType, IntegralType)
    embedding = F.col("embedding").cast(
        "array<bigint>" if is_whole else "array<double>"
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    sound = rows.filter(F.isnotnull("vec_id") & is_finite)
    return sound.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(embedding).alias("embedding")
    )


def measure(vectors: DataFrame) -> tuple[int, int]:
    """The number of vectors and the length of the longest."""
    count, width = vectors.agg(F.count("*"), F.max(F.array_size("embedding"))).first()
    return count, width or 0


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros or cut to ``width``. Neither changes a product with indexed vectors."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), max(width, lengths.max())), values.dtype)
    matrix[expand(lengths)] = values
    return matrix[:, :width]


def search_parts(
    index: DataFrame,
    routed: DataFrame,
    queries: int,
    search: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Run ``search`` on each ``part`` of the index with its ``routed`` queries, at most ``queries`` in number.

    ``search`` gives ``query_id``, ``vec_id`` and ``score``. No task holds more than one part and one wave of queries.
    """
    waves = max(1, math.ceil(queries / WAVE_QUERIES))
    parts = index.withColumn("wave", F.explode(F.sequence(F.lit(0), F.lit(waves - 1))))
    asked = routed.withColumn("wave", F.pmod(F.hash("vec_id"), waves))
    score_type = index.schema["embedding"].dataType.elementType.simpleString()

    def search_part(part: pa.Table, wave: pa.Table) -> pa.Table:
        return search(part, wave) if len(part) and len(wave) else pa.table({})

    together = parts.groupBy("part", "wave").cogroup(asked.groupBy("part", "wave"))
    return together.applyInArrow(
        search_part, f"query_id bigint, vec_id bigint, score {score_type}"
    )


def best(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` highest scores with their ``rank`` from 1. Ties go to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.select(
        "query_id", F.row_number().over(order).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """The share of the ``exact`` neighbours that a search has ``found``; 1 if there are none."""
    marked = exact.join(
        found.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return marked.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]
