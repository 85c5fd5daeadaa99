"""A single layer of a navigable small-world graph, stored as a matrix of adjacency lists padded with ``NO_NODE``.

Similarity is the inner product. Construction follows Malkov and Yashunin, "Efficient and robust approximate nearest
neighbor search using Hierarchical Navigable Small World graphs" (2018). Each step is vectorised over nodes or queries.
"""

from __future__ import annotations

import numpy as np

from rosterline.llm.arrays import element_indices

NO_NODE = -1

_BLOCK_ROWS = 256


def build_graph(
    vectors: np.ndarray, num_links: int, max_links: int, num_candidates: int
) -> np.ndarray:
    """Insert the vectors in order and return up to ``max_links`` neighbours for each.

    Each node links bidirectionally to ``num_links`` of its ``num_candidates`` nearest earlier nodes. Nodes with too
    many links then have them pruned. Shards are small enough to find candidates by matrix multiplication, which is both
    faster in NumPy and more accurate than searching the partially built graph.
    """
    num_nodes = len(vectors)
    links = np.full((num_nodes, num_links), NO_NODE)
    for start in range(0, num_nodes, _BLOCK_ROWS):
        nodes = np.arange(start, min(start + _BLOCK_ROWS, num_nodes))
        scores = vectors[nodes] @ vectors[: nodes[-1] + 1].T
        scores[:, start:][nodes >= nodes[:, None]] = -np.inf
        nearest = np.argpartition(scores, -min(num_candidates, scores.shape[1]))[
            :, -num_candidates:
        ]
        selected = _select_diverse_neighbours(
            vectors,
            nodes,
            np.where(nearest < nodes[:, None], nearest, NO_NODE),
            num_links,
        )
        links[nodes, : selected.shape[1]] = selected

    later = np.nonzero(links != NO_NODE)[0]
    earlier = links[links != NO_NODE]
    scores = np.tile(_inner_products(vectors, later, vectors, earlier), 2)
    source = np.concatenate([later, earlier])
    target = np.concatenate([earlier, later])
    target = target[np.lexsort((-scores, source))]
    source, position = element_indices(np.bincount(source, minlength=num_nodes))
    neighbours = np.full((num_nodes, max(num_candidates, max_links + 1)), NO_NODE)
    in_bounds = position < neighbours.shape[1]
    neighbours[source[in_bounds], position[in_bounds]] = target[in_bounds]

    nodes_to_prune = np.flatnonzero(neighbours[:, max_links] != NO_NODE)
    for start in range(0, len(nodes_to_prune), _BLOCK_ROWS):
        nodes = nodes_to_prune[start : start + _BLOCK_ROWS]
        neighbours[nodes, :max_links] = _select_diverse_neighbours(
            vectors, nodes, neighbours[nodes], max_links
        )
    return neighbours[:, :max_links].astype(np.int32)


def beam_search(
    vectors: np.ndarray,
    neighbours: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes that each query reaches from its row of ``entry_points``, unsorted.

    Each query expands the nearest unexpanded node in its beam until none remain.
    """
    query_indices = np.arange(len(queries))
    visited = np.zeros((len(queries), len(neighbours) + 1), bool)
    visited[:, NO_NODE] = True
    beam = np.full((len(queries), beam_width), NO_NODE, np.int32)
    scores = np.full(beam.shape, -np.inf, np.float32)
    is_pending = np.zeros(beam.shape, bool)

    active, frontier = query_indices, entry_points
    while len(active):
        row, position = np.nonzero(~visited[active[:, None], frontier])
        query, node = active[row], frontier[row, position]
        visited[query, node] = True
        new_scores = np.full(frontier.shape, -np.inf, np.float32)
        new_scores[row, position] = _inner_products(queries, query, vectors, node)

        can_improve = new_scores.max(axis=1) > scores[active].min(axis=1)
        improved = active[can_improve]
        new_scores = new_scores[can_improve]
        top_indices = np.argpartition(
            np.hstack([scores[improved], new_scores]), -beam_width
        )[:, -beam_width:]
        for state, updates in (
            (beam, frontier[can_improve]),
            (scores, new_scores),
            (is_pending, new_scores > -np.inf),
        ):
            state[improved] = np.take_along_axis(
                np.hstack([state[improved], updates]), top_indices, 1
            )

        active = query_indices[is_pending.any(axis=1)]
        nearest = np.where(is_pending[active], scores[active], -np.inf).argmax(axis=1)
        is_pending[active, nearest] = False
        frontier = neighbours[beam[active, nearest]]
    return np.where(scores > -np.inf, beam, NO_NODE)


def _inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, in blocks that fit in the CPU cache."""
    products = np.empty(len(left_rows), np.float32)
    for start in range(0, len(products), 4 * _BLOCK_ROWS):
        block = slice(start, start + 4 * _BLOCK_ROWS)
        products[block] = np.einsum(
            "ij,ij->i", left.take(left_rows[block], 0), right.take(right_rows[block], 0)
        )
    return products


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select ``count`` candidates per node, preferring those closer to it than to any higher-ranked selected one."""
    scores = np.where(
        candidates == NO_NODE,
        -np.inf,
        np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes]),
    )
    order = np.argsort(-scores, kind="stable")
    candidates = np.take_along_axis(candidates, order, 1)
    scores = np.take_along_axis(scores, order, 1)
    candidate_vectors = vectors[candidates]
    dominates = np.triu(
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > scores[:, None, :], 1
    )

    is_pruned = candidates == NO_NODE
    for position in range(candidates.shape[1]):
        is_pruned |= dominates[:, position] & ~is_pruned[:, position, None]
    return np.take_along_axis(
        candidates, np.argsort(is_pruned, kind="stable")[:, :count], 1
    )
