"""A support vector machine using the gap-weighted subsequence kernel with a Nystroem approximation.

The kernel (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins, 2002) sums over all subsequences that two strings
share, applying a decay to each occurrence for every skipped character. This keeps "idxiot" similar to "idiot".

Strings are projected onto the span of a few hundred landmarks (Williams and Seeger, 2001), where the SVM is linear.
Its decision function is a weighted sum of kernel values against the landmarks. That sum is precomputed as one weight
per subsequence, so the cost of scoring a string is independent of the number of landmarks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterline.llm.arrays import lengths_to_offsets, element_indices
from rosterline.llm.texts import code_points, to_bytes

_BLOCK_STRINGS = 4_096
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of the given ``lengths`` that skip up to ``max_skipped`` characters.

    Each skipped character multiplies the weight by ``decay``. The start and end of a string count as characters.
    Subsequences are hashed into ``2 ** bits`` buckets. Values are normalised by length, so a string without repeated
    subsequences has a self-similarity of 1.
    """

    lengths: tuple[int, ...] = (3, 5)
    max_skipped: int = 2
    decay: float = 0.7
    bits: int = 21

    def gram(self, strings: pa.Array, landmarks: pa.Array) -> np.ndarray:
        """Compute the Gram matrix between strings and landmarks using a sparse join on their subsequences."""
        landmark_idx, bucket, weight = map(
            np.concatenate, zip(*self._occurrences(landmarks), strict=True)
        )
        order = np.argsort(bucket)
        landmark_idx = landmark_idx[order]
        weight = weight[order]
        bucket_counts = np.bincount(bucket, minlength=1 << self.bits)
        bucket_offsets = lengths_to_offsets(bucket_counts)

        gram = np.zeros((len(strings), len(landmarks)))
        for start in range(0, len(strings), _BLOCK_STRINGS):
            for string_idx, probe_bucket, probe_weight in self._occurrences(
                strings[start : start + _BLOCK_STRINGS]
            ):
                probe_idx, position = element_indices(bucket_counts[probe_bucket])
                match_idx = bucket_offsets[probe_bucket][probe_idx] + position
                flat_idx = (start + string_idx[probe_idx]) * len(
                    landmarks
                ) + landmark_idx[match_idx]
                np.add.at(
                    gram.reshape(-1),
                    flat_idx,
                    probe_weight[probe_idx] * weight[match_idx],
                )
        return gram

    def fold(self, landmarks: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Precompute bucket weights so that :meth:`apply` returns ``gram(strings, landmarks) @ coefficients``."""
        weights = np.zeros(1 << self.bits, np.float32)
        for landmark_idx, bucket, weight in self._occurrences(landmarks):
            np.add.at(weights, bucket, weight * coefficients[landmark_idx])
        return weights

    def apply(self, strings: pa.Array, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(strings))
        for start in range(0, len(strings), _BLOCK_STRINGS):
            characters, offsets, remaining = _pad_strings(
                strings[start : start + _BLOCK_STRINGS]
            )
            span_scores = np.zeros(
                (max(self.lengths) + self.max_skipped + 1, len(remaining)), np.float32
            )
            for bucket, span, weight in self._patterns(characters):
                span_scores[span] += weights.take(bucket) * np.float32(weight)
            char_scores = (
                span_scores * (np.arange(len(span_scores))[:, None] <= remaining)
            ).sum(axis=0, dtype=float)
            scores[start : start + _BLOCK_STRINGS] = np.add.reduceat(
                char_scores, offsets[:-1]
            ) * self._scale(np.diff(offsets))
        return scores

    def _occurrences(
        self, strings: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the string index, hash bucket and weight of each subsequence occurrence."""
        characters, offsets, remaining = _pad_strings(strings)
        string_idx = element_indices(np.diff(offsets))[0]
        scale = self._scale(np.diff(offsets))
        for bucket, span, weight in self._patterns(characters):
            in_bounds = remaining >= span
            yield string_idx[in_bounds], bucket[in_bounds], weight * scale[
                string_idx[in_bounds]
            ]

    def _patterns(
        self, characters: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, float]]:
        """Yield each gap pattern's subsequence buckets (one per start position), span and weight."""
        padded = np.pad(characters, (0, max(self.lengths) + self.max_skipped))
        prefixes = [(characters * _HASH_FACTOR, 1, 0)]
        while prefixes:
            hashes, length, skipped = prefixes.pop()
            if length in self.lengths:
                yield hashes >> 32 - self.bits, length + skipped, self.decay**skipped
            if length == max(self.lengths):
                continue
            for total_skipped in range(skipped, self.max_skipped + 1):
                next_characters = padded[
                    length + total_skipped : length + total_skipped + len(hashes)
                ]
                prefixes.append(
                    (
                        (hashes + next_characters) * _HASH_FACTOR,
                        length + 1,
                        total_skipped,
                    )
                )

    def _scale(self, sizes: np.ndarray) -> np.ndarray:
        squared_norms = np.zeros(len(sizes))
        for length, skipped in itertools.product(
            self.lengths, range(self.max_skipped + 1)
        ):
            occurrences = math.comb(length - 2 + skipped, skipped) * np.maximum(
                sizes - length - skipped + 1, 0
            )
            squared_norms += occurrences * self.decay ** (2 * skipped)
        return 1 / np.sqrt(np.maximum(squared_norms, 1))


def fit_svm(
    kernel: SubsequenceKernel,
    strings: pa.Array,
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: pa.Array,
) -> tuple[np.ndarray, float]:
    """Fit an SVM on examples with ``labels`` of 1 or -1, and return the landmark coefficients and the bias.

    Uses Newton's method to minimise half the squared L2 norm plus the squared hinge loss weighted by ``costs``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(landmarks, landmarks))
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    features = np.ones((len(strings), whitening.shape[1] + 1), np.float32)
    for start in range(0, len(strings), _BLOCK_STRINGS):
        block = slice(start, start + _BLOCK_STRINGS)
        features[block, :-1] = kernel.gram(strings[block], landmarks) @ whitening
    features *= labels[:, None]

    def hinge_loss(coef: np.ndarray) -> np.ndarray:
        return np.maximum(1 - features @ coef.astype(np.float32), 0)

    def objective(coef: np.ndarray) -> float:
        return coef @ coef / 2 + costs @ hinge_loss(coef) ** 2

    coef = np.zeros(features.shape[1])
    for _ in range(50):
        is_support = hinge_loss(coef) > 0
        sqrt_cost = np.sqrt(2 * costs[is_support], dtype=np.float32)
        support = features[is_support] * sqrt_cost[:, None]
        newton_coef = np.linalg.solve(
            np.eye(len(coef)) + support.T @ support, support.T @ sqrt_cost
        )
        prev_coef, coef = coef, min(
            (coef + (newton_coef - coef) / 2**halvings for halvings in range(6)),
            key=objective,
        )
        if objective(coef) > 0.999 * objective(prev_coef):
            break
    return whitening @ coef[:-1], float(coef[-1])


def _pad_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pad each string with a space on both sides.

    Returns the concatenated code points, the string offsets, and each position's distance to the end of its string.
    """
    characters, offsets = code_points(*to_bytes(strings))
    characters = np.insert(characters, np.repeat(offsets, 2)[1:-1], ord(" "))
    offsets = offsets + 2 * np.arange(len(offsets))
    return (
        characters,
        offsets,
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(characters)),
    )
