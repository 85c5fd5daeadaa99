"""Exact top-k search by inner product in a pivot-distance index (iDistance; Jagadish, Ooi, Tan, Yu and Zhang, 2005).

Each vector is keyed by its nearest pivot and its distance to it. Sorted by that key, any run of one pivot's vectors is
an annulus, and the triangle inequality bounds the best score that a query can find in it. A query expands annuli in the
order of their bounds, and stops at the first whose bound is below its k-th score.

The bounds work on two levels. The sorted index is cut into parts of equal size. A query first searches its most
promising part, and is then sent only to those that could still improve its result. Inside a part it skips annuli.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.arrays import expand, run_starts
from rosterline.llm.frames import bounded_sample, running_total
from rosterline.llm.vectors import as_matrix, best, measure, search_parts, usable
from rosterline.session import Intermediates, materialize

PART_ROWS = 16_384
MAX_PIVOTS = 512
PIVOT_SAMPLE_ROWS = 16_384

_ANNULUS_ROWS = 256
_BLOCK_ROWS = 512
# Routing describes the index as at most so many runs of parts, however large it is.
_MAX_ZONES = 4_096
_ROUNDING = 1e-6


@dataclass(frozen=True)
class Annuli:
    """Sets of vectors that lie between ``inner`` and ``outer`` around a pivot, and are no longer than ``longest``."""

    pivots: np.ndarray
    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def ceilings(self, queries: np.ndarray) -> np.ndarray:
        """For each query and annulus, a score that no vector in it exceeds.

        ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, and ``|q - x|`` is at least the query's distance from the annulus. Also
        ``q.x <= q.p + |q| |x - p|``, which is tighter for a long query.
        """
        queries = queries.astype(float)
        length = np.linalg.norm(queries, axis=1, keepdims=True)
        to_pivot = _distances(queries, self.pivots)[:, self.pivot]
        gap = np.maximum(np.maximum(to_pivot - self.outer, self.inner - to_pivot), 0)
        by_distance = (length**2 + self.longest**2 - gap**2) / 2
        by_pivot = (queries @ self.pivots.T)[:, self.pivot] + length * self.outer
        return (
            np.minimum(by_distance, by_pivot)
            + _ROUNDING * (length + self.longest + self.outer) ** 2
        )


@dataclass(frozen=True)
class PivotIndex:
    """The indexed ``entries``, and ``zones``: annuli that cover them, each with the range of parts that holds it."""

    entries: DataFrame
    zones: Annuli
    first_part: np.ndarray
    last_part: np.ndarray

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        part_rows: int = PART_ROWS,
        sample_rows: int = PIVOT_SAMPLE_ROWS,
    ) -> PivotIndex:
        """Index all :func:`~rosterline.llm.vectors.usable` rows. A vector shorter than others ends in zeros.

        The pivots are k-means centres of at most ``sample_rows`` vectors; they affect the cost but never the result.
        Parts are cut by rank, so they stay equal even if most rows hold one vector.
        """
        with Intermediates(rows.sparkSession) as scratch:
            vectors = scratch.store(usable(rows))
            count, width = measure(vectors)
            sample = as_matrix(
                bounded_sample(vectors, "vec_id", sample_rows).toArrow()["embedding"],
                width,
            )
            pivots = _centres(
                sample.astype(float), min(MAX_PIVOTS, math.ceil(math.sqrt(count) / 4))
            )
            schema = f"{vectors.schema.toDDL()}, pivot bigint, distance double, length double"
            keyed = scratch.store(
                vectors.mapInArrow(partial(_with_keys, pivots=pivots), schema)
            )
            ranked = running_total(keyed, [], ["pivot", "distance", "vec_id"], F.lit(1))
            entries = materialize(
                ranked.withColumn("part", F.expr(f"(total - 1) DIV {part_rows}")).drop(
                    "total"
                )
            )

        parts_per_zone = 1 + count // (part_rows * _MAX_ZONES)
        zones = entries.groupBy(F.expr(f"part DIV {parts_per_zone}"), "pivot").agg(
            F.min("distance"),
            F.max("distance"),
            F.max("length"),
            F.min("part"),
            F.max("part"),
        )
        _, *shape, first_part, last_part = (
            column.to_numpy() for column in zones.toArrow().columns
        )
        return cls(entries, Annuli(pivots, *shape), first_part, last_part)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Each usable query's ``k`` highest inner products, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The row with the query's own id is no candidate. Ties go to the smaller id, and with fewer than ``k`` candidates
        all are returned. An index of integers takes integer queries and scores them exactly, within 64 bits.
        """
        asked = materialize(usable(queries))
        if dict(asked.dtypes)["embedding"] != dict(self.entries.dtypes)["embedding"]:
            raise TypeError(
                "queries and index must both hold integers, or both fractions"
            )
        count = asked.count()
        route = partial(
            _route,
            zones=self.zones,
            first_part=self.first_part,
            last_part=self.last_part,
        )
        search = partial(_search_part, pivots=self.zones.pivots, k=k)

        def visit(rows: DataFrame, at_home: bool) -> DataFrame:
            routed = rows.mapInArrow(
                partial(route, at_home=at_home), f"{rows.schema.toDDL()}, part bigint"
            )
            return search_parts(self.entries, routed, count, search)

        at_home = materialize(
            visit(asked.withColumn("floor", F.lit(-math.inf)), at_home=True)
        )
        floors = (
            best(at_home, k)
            .filter(F.col("rank") == k)
            .selectExpr("query_id AS vec_id", "double(score) AS floor")
        )
        elsewhere = visit(
            asked.join(floors, "vec_id", "left").fillna({"floor": -math.inf}),
            at_home=False,
        )
        return best(at_home.union(elsewhere), k)


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (
        (vectors**2).sum(axis=1, keepdims=True)
        - 2 * vectors @ pivots.T
        + (pivots**2).sum(axis=1)
    )
    return np.sqrt(np.maximum(squares, 0))


def _centres(sample: np.ndarray, count: int, steps: int = 6) -> np.ndarray:
    """Lloyd's k-means, from the first vectors of a sample that is in random order."""
    centres = sample[:count]
    for _ in range(steps if count else 0):
        nearest = _distances(sample, centres).argmin(axis=1)
        _, sizes = np.unique(nearest, return_counts=True)
        centres = (
            np.add.reduceat(sample[nearest.argsort()], np.cumsum(sizes) - sizes)
            / sizes[:, None]
        )
    return centres


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _BLOCK_ROWS)
            for start in range(0, len(batch), _BLOCK_ROWS)
        )


def _with_keys(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        vectors = as_matrix(block["embedding"], pivots.shape[1]).astype(float)
        pivot = _distances(vectors, pivots).argmin(axis=1)
        keys = [
            pivot,
            np.linalg.norm(vectors - pivots[pivot], axis=1),
            np.linalg.norm(vectors, axis=1),
        ]
        yield pa.record_batch(
            [*block.columns, *keys],
            [*block.schema.names, "pivot", "distance", "length"],
        )


def _route(
    batches: Iterator[pa.RecordBatch],
    zones: Annuli,
    first_part: np.ndarray,
    last_part: np.ndarray,
    at_home: bool,
) -> Iterator[pa.RecordBatch]:
    """Each query with its most promising ``part``, or else with every other part that could reach its ``floor``."""
    if not len(first_part):
        return
    for block in _blocks(batches):
        ceilings = zones.ceilings(as_matrix(block["embedding"], zones.pivots.shape[1]))
        home = first_part[ceilings.argmax(axis=1)]
        if at_home:
            yield block.append_column("part", pa.array(home))
            continue
        is_promising = ceilings >= block["floor"].to_numpy()[:, None]
        for part in range(last_part.max() + 1):
            visitors = is_promising[:, (first_part <= part) & (part <= last_part)].any(
                axis=1
            ) & (home != part)
            yield block.filter(visitors).append_column(
                "part", pa.array(np.full(visitors.sum(), part))
            )


def _search_part(
    part: pa.Table, wave: pa.Table, pivots: np.ndarray, k: int
) -> pa.Table:
    part = part.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids, pivot, distance, length = (
        part[name].to_numpy() for name in ("vec_id", "pivot", "distance", "length")
    )
    _, place = expand(np.diff(np.flatnonzero(run_starts(pivot)), append=len(part)))
    starts = np.flatnonzero(place % _ANNULUS_ROWS == 0)
    ends = np.append(starts[1:], len(part))
    annuli = Annuli(
        pivots,
        pivot[starts],
        distance[starts],
        distance[ends - 1],
        np.maximum.reduceat(length, starts),
    )
    vectors = as_matrix(part["embedding"], pivots.shape[1])
    contents = [
        (ids[start:end], vectors[start:end])
        for start, end in zip(starts, ends, strict=True)
    ]
    return pa.concat_tables(
        _expand_annuli(block, annuli, contents, k)
        for block in _blocks(wave.to_batches())
    )


def _expand_annuli(
    block: pa.RecordBatch,
    annuli: Annuli,
    contents: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Every query opens annuli in its own order, in steps that double, so that queries can share matrix products."""
    query_ids = block["vec_id"].to_numpy()
    floors = block["floor"].to_numpy()
    queries = as_matrix(block["embedding"], annuli.pivots.shape[1])
    nothing = -np.inf if queries.dtype.kind == "f" else -np.iinfo(np.int64).max
    top_scores = np.full((len(block), k), nothing)
    top_ids = np.zeros((len(block), k), np.int64)

    ceilings = annuli.ceilings(queries)
    # Doubles multiply much faster than integers, and as exactly while no sum passes 2**53.
    if np.linalg.norm(queries, axis=1).max() * annuli.longest.max() < 2**52:
        queries = queries.astype(float)
    turn = np.argsort(np.argsort(-ceilings, axis=1), axis=1)
    step = np.log2(turn + 1).astype(int)
    for current in range(step.max() + 1):
        is_due = (step == current) & (
            ceilings >= np.maximum(floors, top_scores[:, -1])[:, None]
        )
        if not is_due.any():
            break
        for annulus in np.flatnonzero(is_due.any(axis=0)):
            ids, vectors = contents[annulus]
            asking = np.flatnonzero(is_due[:, annulus])
            scores = (queries[asking] @ vectors.T).astype(top_scores.dtype)
            scores[query_ids[asking, None] == ids] = nothing
            gains = scores.max(axis=1) >= top_scores[asking, -1]
            asking, scores = asking[gains], np.hstack(
                [top_scores[asking[gains]], scores[gains]]
            )
            candidates = np.hstack(
                [top_ids[asking], np.broadcast_to(ids, (len(asking), len(ids)))]
            )
            order = np.lexsort((candidates, -scores))[:, :k]
            top_scores[asking], top_ids[asking] = (
                np.take_along_axis(it, order, 1) for it in (scores, candidates)
            )

    query, rank = np.nonzero((top_scores > nothing) & (top_scores >= floors[:, None]))
    return pa.table(
        {
            "query_id": query_ids[query],
            "vec_id": top_ids[query, rank],
            "score": top_scores[query, rank],
        }
    )
