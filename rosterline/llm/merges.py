"""Byte-pair encoding (BPE) merges using a min-heap over a linked list of tokens.

Each piece starts as a doubly linked list with one token per byte. A heap holds the merge rank of each adjacent pair.
The lowest-rank merge is applied, leftmost first on ties, until none remain. This takes O(n log n) time for n bytes.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

from rosterline.llm.arrays import element_indices
from rosterline.llm.perfect_hash import PerfectHashMap

# Sentinel for a position consumed by a merge. Sorts after every valid merge rank.
NO_TOKEN = 2**31 - 1

_SHORT_WIDTHS = (8, 16, 32, 64, 128)


def build_merge_table(ranks: Mapping[bytes, int]) -> PerfectHashMap:
    """Map each token pair whose concatenation is in the vocabulary to the merged token."""
    merges = [
        (_pack_pair(ranks[token[:split]], ranks[token[split:]]), rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return PerfectHashMap.build(*np.array(merges, np.int64).reshape(-1, 2).T)


def merge_all(tokens: np.ndarray, offsets: np.ndarray, table: PerfectHashMap) -> None:
    """Apply BPE merges to each piece of ``tokens`` in place.

    A merged token is stored at the position of its first byte, and its other positions are set to ``NO_TOKEN``.
    """
    lengths = np.diff(offsets)
    size_class = np.searchsorted(_SHORT_WIDTHS, lengths + 2)
    for index, width in enumerate(_SHORT_WIDTHS):
        pieces = np.flatnonzero((size_class == index) & (lengths > 1))
        for batch_start in range(0, len(pieces), 4096):
            batch = pieces[batch_start : batch_start + 4096]
            row, col = element_indices(lengths[batch])
            padded = np.full((len(batch), width), NO_TOKEN)
            padded[row, col + 1] = tokens[offsets[batch][row] + col]
            _merge_short_pieces(padded, table)
            tokens[offsets[batch][row] + col] = padded[row, col + 1]

    long_pieces = np.flatnonzero(size_class == len(_SHORT_WIDTHS))
    if len(long_pieces):
        merges = dict(zip(table.keys.tolist(), table.values.tolist(), strict=True))
        for start, end in zip(
            offsets[long_pieces], offsets[long_pieces + 1], strict=True
        ):
            tokens[start:end] = _merge_long_piece(tokens[start:end].tolist(), merges)


def _pack_pair(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << 32 | right


def _merge_long_piece(piece: list[int], merges: Mapping[int, int]) -> list[int]:
    """Apply BPE merges to one long piece. Uses lazy deletion: stale heap entries are skipped when popped."""
    tokens = [NO_TOKEN, *piece, NO_TOKEN]
    prev_idx = list(range(-1, len(tokens) - 1))
    next_idx = list(range(1, len(tokens) + 1))

    def get_merge_rank(left: int) -> int:
        return merges.get(_pack_pair(tokens[left], tokens[next_idx[left]]), NO_TOKEN)

    heap = [(get_merge_rank(left), left) for left in range(len(tokens) - 1)]
    heapq.heapify(heap)
    while heap[0][0] != NO_TOKEN:
        rank, left = heapq.heappop(heap)
        if rank == get_merge_rank(left):
            right = next_idx[left]
            tokens[left], tokens[right] = rank, NO_TOKEN
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for changed in (prev_idx[left], left):
                heapq.heappush(heap, (get_merge_rank(changed), changed))
    return tokens[1:-1]


def _merge_short_pieces(padded: np.ndarray, table: PerfectHashMap) -> None:
    """Apply BPE merges to a batch of short pieces in place, one merge per piece per iteration.

    Each row holds one piece, padded on both sides with ``NO_TOKEN``. Each piece's heap is a tournament tree with one
    leaf per byte, where each internal node is the minimum of its two children. All trees share one array, with the
    children of node ``i`` at ``2i`` and ``2i + 1``.
    """
    num_pieces, width = padded.shape
    tokens = padded.reshape(-1)
    depth = width.bit_length() - 1
    positions = np.arange(padded.size)
    prev_idx, next_idx = positions - 1, positions + 1

    heap = np.empty(2 * padded.size, np.int64)
    heap[padded.size :] = (
        table.get(_pack_pair(tokens, np.roll(tokens, -1)), NO_TOKEN) << 32 | positions
    )
    for level in (num_pieces << height for height in reversed(range(depth))):
        heap[level : 2 * level] = np.minimum(
            heap[2 * level : 4 * level : 2], heap[2 * level + 1 : 4 * level : 2]
        )

    roots = heap[num_pieces : 2 * num_pieces]
    while len(best_merges := roots[roots >> 32 != NO_TOKEN]):
        left = best_merges & 0xFFFFFFFF
        right = next_idx[left]
        tokens[left], tokens[right] = best_merges >> 32, NO_TOKEN
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left

        changed = np.concatenate([prev_idx[left], left])
        heap[padded.size + changed] = (
            table.get(_pack_pair(tokens[changed], tokens[next_idx[changed]]), NO_TOKEN)
            << 32
            | changed
        )
        heap[padded.size + right] = NO_TOKEN << 32
        nodes = padded.size + np.concatenate([changed, right])
        for _ in range(depth):
            min_child = np.minimum(heap[nodes], heap[nodes ^ 1])
            nodes >>= 1
            heap[nodes] = min_child
