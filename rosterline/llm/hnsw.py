"""Approximate nearest neighbours by inner product, in one hierarchical navigable small-world graph per shard.

Rows are hashed into shards of bounded size, and each task builds the graph of one. The index is a table with a row per
node, whose neighbours on all its layers lie in one flat array. Every query searches every shard, and the shards'
results are merged. Equal vectors of a shard share a node, so that copies cannot crowd out each other's links.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.arrays import as_lists, bounds_of, expand, mix
from rosterline.llm.small_world import NO_NODE, beam_search, link
from rosterline.llm.vectors import as_matrix, best, measure, search_parts, usable
from rosterline.session import Intermediates, materialize

SHARD_ROWS = 16_384

_NODES = "part bigint, node int, level int, vec_ids array<bigint>, embedding array<double>, neighbours array<int>"
_BLOCK_QUERIES = 512
_DESCENT_WIDTH = 4


def build(
    rows: DataFrame, links: int = 24, candidates: int = 96, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The index of all :func:`~rosterline.llm.vectors.usable` rows whose vector is not zero. Store it like any table.

    A node has up to twice ``links`` neighbours on the bottom layer and ``links`` on each layer above, chosen from its
    nearest ``candidates``. A vector shorter than others ends in zeros. The same rows always give the same index.
    """
    with Intermediates(rows.sparkSession) as scratch:
        vectors = scratch.store(_nonzero(rows))
        count, width = measure(vectors)
        shard = F.pmod(F.xxhash64("vec_id"), max(1, math.ceil(count / shard_rows)))

        def build_shard(members: pa.Table) -> pa.Table:
            return _build_shard(members, width, links, candidates)

        return materialize(
            vectors.withColumn("part", shard)
            .groupBy("part")
            .applyInArrow(build_shard, _NODES)
        )


def search(
    index: DataFrame, queries: DataFrame, k: int, beam_width: int = 96
) -> DataFrame:
    """The ``k`` nearest that each usable, non-zero query finds, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The row with the query's own id is no candidate. Scores are inner products of the original vectors in double
    precision, and ties go to the smaller id. A wider beam finds more of the true neighbours and takes longer;
    :func:`~rosterline.llm.vectors.recall` measures how many.
    """
    asked = materialize(_nonzero(queries))
    last_shard = index.agg(F.zeroifnull(F.max("part"))).first()[0]
    routed = asked.withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last_shard)))
    )
    search_shard = partial(_search_shard, k=k, beam_width=max(beam_width, k + 1))
    return best(search_parts(index, routed, asked.count(), search_shard), k)


def _nonzero(rows: DataFrame) -> DataFrame:
    doubles = rows.select("vec_id", F.col("embedding").cast("array<double>"))
    return usable(doubles.filter(F.exists("embedding", lambda x: x != 0)))


def _single_precision(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scaled so that no product overflows. The graph is walked with these."""
    return (
        vectors / np.abs(vectors).max(axis=axis, keepdims=True, initial=1e-300)
    ).astype(np.float32)


def _layer_places(levels: np.ndarray, links: int) -> list[np.ndarray]:
    """For each layer from the bottom, where the neighbours of its nodes lie in the flat array of all nodes.

    Nodes are numbered from the highest level down, so each layer is a prefix of them.
    """
    starts = bounds_of((levels + 2) * links)[:-1, None]
    above = [
        starts[levels >= level] + (level + 1) * links + np.arange(links)
        for level in range(1, levels[0] + 1)
    ]
    return [starts + np.arange(2 * links), *above]


def _build_shard(
    members: pa.Table, width: int, links: int, candidates: int
) -> pa.Table:
    members = members.sort_by("vec_id")
    ids = members["vec_id"].to_numpy()
    vectors, first, copy_of = np.unique(
        as_matrix(members["embedding"], width),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    # One hash gives each node both its exponentially distributed level and its turn to be inserted.
    draw = (mix(ids[first]) + 1.0) / 2.0**64
    order = np.argsort(draw)
    vectors = vectors[order]
    node_of = np.argsort(order)[copy_of]
    levels = (-np.log(draw[order]) / math.log(links)).astype(np.int32)

    walked = _single_precision(vectors)
    neighbours = np.empty((levels + 2).sum() * links, np.int32)
    for places in _layer_places(levels, links):
        neighbours[places] = link(
            walked[: len(places)], links, places.shape[1], candidates
        )
    return pa.table(
        {
            "part": members["part"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "level": levels,
            "vec_ids": as_lists(
                ids[np.argsort(node_of, kind="stable")], np.bincount(node_of)
            ),
            "embedding": as_lists(vectors.reshape(-1), np.full(len(vectors), width)),
            "neighbours": as_lists(neighbours, (levels + 2) * links),
        }
    )


def _search_shard(shard: pa.Table, wave: pa.Table, k: int, beam_width: int) -> pa.Table:
    shard = shard.sort_by("node")
    levels = shard["level"].to_numpy()
    flat = shard["neighbours"].combine_chunks().flatten().to_numpy()
    bottom, *upper = (
        flat[places]
        for places in _layer_places(levels, len(flat) // (levels + 2).sum())
    )
    vectors = as_matrix(shard["embedding"], len(shard["embedding"][0]))
    walked = _single_precision(vectors)
    # Of equal vectors, only the smallest ids can be among the best, with one to spare for the query's own.
    ids_of = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k + 1)

    found = []
    for block in wave.combine_chunks().to_batches(_BLOCK_QUERIES):
        queries = as_matrix(block["embedding"], vectors.shape[1])
        walking = _single_precision(queries, axis=1)
        beam = np.zeros((len(block), 1), np.int32)
        for layer in reversed(upper):
            beam = beam_search(walked, layer, walking, beam, _DESCENT_WIDTH)
        beam = beam_search(walked, bottom, walking, beam, beam_width)

        query, node = np.nonzero(beam != NO_NODE)[0], beam[beam != NO_NODE]
        # Summing component by component gives equal vectors equal scores in every shard.
        score = sum(
            own[query] * theirs[node]
            for own, theirs in zip(queries.T, vectors.T, strict=True)
        )
        found.append(
            _nearest_rows(
                block["vec_id"].to_numpy()[query], ids_of.take(node), score, k
            )
        )
    return pa.concat_tables(found)


def _nearest_rows(
    query_ids: np.ndarray, ids: pa.ListArray, scores: np.ndarray, k: int
) -> pa.Table:
    """From scored pairs of a query and a node to each query's best ``k`` rows other than its own."""
    pair, _ = expand(ids.value_lengths().to_numpy())
    rows = pa.table(
        {"query_id": query_ids[pair], "vec_id": ids.flatten(), "score": scores[pair]}
    )
    rows = rows.filter(pc.not_equal(rows["query_id"], rows["vec_id"]))
    rows = rows.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    _, rank = expand(np.unique(rows["query_id"].to_numpy(), return_counts=True)[1])
    return rows.filter(rank < k)
