"""Connected components by iterative graph contraction.

Each iteration assigns every node a representative that it is connected to, then rewrites the edges between
representatives. A task receives whole neighbourhoods and, for each local component, picks the node that comes first in
a random order. This removes at least a quarter of the nodes per iteration in expectation (Boegeholz, Brand and Todor,
"In-database connected component analysis", 2020), regardless of graph diameter, and never adds an edge.
An iteration costs several shuffles however few edges remain, so a small enough graph is finished in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.joins import join_lookup
from rosterline.session import IntermediateStore, materialize

ONE_TASK_EDGES = 100_000

_LABEL_SCHEMA = "node bigint, component bigint"


def connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Label each ``node`` of a graph with its ``component``, the id of one of the nodes it is connected to.

    ``edges`` has the non-null bigint columns ``source`` and ``target``; direction and duplicates are ignored.
    ``store`` materializes the result; all intermediate data is deleted.
    """
    with IntermediateStore(edges.sparkSession) as scratch:
        levels = []
        edges = scratch.store(edges.select("source", "target"))
        while edges.count() > ONE_TASK_EDGES:
            levels.append(scratch.store(_find_representatives(edges, seed=len(levels))))
            previous_edges, edges = edges, scratch.store(
                _contract_edges(edges, levels[-1])
            )
            scratch.release(previous_edges)

        labels = (
            _symmetrize_edges(edges)
            .coalesce(1)
            .mapInArrow(partial(_label_partition, seed=0), _LABEL_SCHEMA)
        )
        for level in reversed(levels):
            parent_labels = labels.selectExpr(
                "node AS component", "component AS merged"
            )
            labels = join_lookup(level, parent_labels, ["component"]).selectExpr(
                "node", "coalesce(merged, component) AS component"
            )
        return store(labels)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    # Rebalancing bounds the partition size: it keeps neighbourhoods together but splits those of high-degree nodes.
    return (
        _symmetrize_edges(edges)
        .hint("rebalance", "source")
        .mapInArrow(partial(_label_partition, seed=seed), _LABEL_SCHEMA)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(representatives.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter("new_source <> new_target")
        .selectExpr(
            "least(new_source, new_target) AS source",
            "greatest(new_source, new_target) AS target",
        )
        .distinct()
    )


def _label_partition(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Label each source node with the first node of its partition-local component, in seeded random order."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    endpoints = np.concatenate([table["source"].to_numpy(), table["target"].to_numpy()])
    _, first_idx, ranks = np.unique(
        _splitmix64(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    sources, targets = np.split(ranks, 2)

    parent = np.arange(len(nodes))
    while (parent[sources] != parent[targets]).any():
        left, right = parent[sources], parent[targets]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while (parent[parent] != parent).any():
            parent = parent[parent]

    unique_sources = np.unique(sources)
    yield pa.record_batch(
        {"node": nodes[unique_sources], "component": nodes[parent[unique_sources]]}
    )


def _splitmix64(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash 64-bit ids with the bijective SplitMix64 mixer, so all tasks agree on one random order per seed."""
    mixed = ids.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
