"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element seeds a Poisson process of pseudorandom points ("darts" in the paper) in the weight-rank plane. A dart hits
a set if its weight coordinate is below the element's weight in that set. Each dart is hashed to one signature position,
which stores the minimum rank of its hits. The probability that two signatures match at a given position equals the
weighted Jaccard similarity of their sets.

Filling k positions takes only about k log k darts, so a set of size n costs O(k log k + n), compared with O(k * n)
for classic MinHash.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterline.llm.arrays import (
    hash_to_range,
    lengths_to_offsets,
    element_indices,
    mix64,
    run_starts,
)
from rosterline.llm.texts import Words, sequence_hashes

# Poisson(1) CDF scaled to the uint64 range. A cell contains more than n darts if its hash is >= _POISSON_CDF[n].
_POISSON_CDF = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2.0**64
).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """Sparse batch of ``size`` sets, storing each element's set index, hash and positive weight, sorted by set."""

    size: int
    owner: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> WeightedSets:
        """Build a set of word shingles for each text, weighted by frequency.

        A text with fewer than ``shingle_size`` words produces a single shingle.
        """
        words = Words.of(texts)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], shingle_size), 0
        )
        shingle_counts = np.maximum(words.counts() - shingle_size + 1, 1)
        set_idx, position = element_indices(shingle_counts)
        shingles = sequence_hashes(padded_hashes, shingle_size)[
            words.bounds[set_idx] + set_idx * shingle_size + position
        ]
        for start, end in itertools.pairwise(
            lengths_to_offsets(shingle_counts).tolist()
        ):
            shingles[start:end].sort()
        unique_idx = np.flatnonzero(run_starts(set_idx, shingles))
        return cls(
            len(texts),
            set_idx[unique_idx],
            shingles[unique_idx],
            np.diff(unique_idx, append=len(shingles)),
        )

    def totals(self) -> np.ndarray:
        return np.bincount(self.owner, self.weight, self.size)

    def strips(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split elements into unit-weight strips and return each strip's set index, hash and remaining weight.

        The remaining weight is the element's weight minus the strip's lower bound. With integer weights, the weighted
        Jaccard similarity of two sets equals the unweighted Jaccard similarity of their strips.
        """
        element_idx, offset = element_indices(np.ceil(self.weight).astype(np.int64))
        return (
            self.owner[element_idx],
            mix64(self.element[element_idx], offset),
            self.weight[element_idx] - offset,
        )


def compute_signatures(sets: WeightedSets, length: int) -> np.ndarray:
    """Return each set's minimum dart rank at each of ``length`` signature positions. Ranks also serve as dart IDs."""
    signatures = np.full((sets.size, length), np.inf)
    set_idx, strip_hash, weight = sets.strips()
    # Size the rank range per iteration so that one pass usually generates enough darts to fill a set's signature.
    step = np.ceil(length * (math.log(length) + 1.5) / sets.totals()[set_idx]).astype(
        np.int64
    )

    for iteration in itertools.count():
        if not len(strip_hash):
            return signatures
        strip_idx, base_rank = element_indices(step)
        base_rank += iteration * step[strip_idx]
        cell_hash = mix64(strip_hash[strip_idx], base_rank)
        for dart_idx, threshold in enumerate(_POISSON_CDF):
            active_idx = np.flatnonzero(cell_hash >= threshold)
            cell_hash = cell_hash[active_idx]
            strip_idx = strip_idx[active_idx]
            base_rank = base_rank[active_idx]
            dart = mix64(cell_hash, dart_idx)
            is_hit = (dart & 0xFFFF).view(np.int64) < weight[strip_idx] * 0x10000
            rank = np.where(
                is_hit, base_rank + (dart >> 16).view(np.int64) * 2.0**-48, np.inf
            )
            np.minimum.at(
                signatures.reshape(-1),
                set_idx[strip_idx] * length + hash_to_range(mix64(dart), length),
                rank,
            )

        unfilled = np.isinf(signatures).any(axis=1)[set_idx]
        set_idx = set_idx[unfilled]
        strip_hash = strip_hash[unfilled]
        weight = weight[unfilled]
        step = step[unfilled]


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key for each band of each signature, salted by position to avoid cross-band collisions."""
    salted_hashes = mix64(signatures, np.arange(signatures.shape[1]))
    return (
        salted_hashes.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)
    )
