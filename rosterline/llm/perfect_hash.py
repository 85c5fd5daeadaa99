"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

from rosterline.llm.arrays import hash_to_range, mix64


@dataclass(frozen=True)
class PerfectHashMap:
    """An immutable map from n 64-bit keys to integers, stored in exactly n slots. Each lookup reads one slot.

    Keys are hashed into buckets. A bucket's displacement is the salt that hashes its keys to free slots or, for a
    single-key bucket, the bitwise complement of its slot index.
    """

    displacements: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> PerfectHashMap:
        size = len(keys)
        if len(np.unique(keys)) < size:
            raise ValueError("the keys of a perfect hash must differ")
        buckets = hash_to_range(mix64(keys), size)
        bucket_sizes = np.bincount(buckets, minlength=size)[buckets]
        displacements = np.zeros(size, np.int64)
        slot_to_key = np.full(size, -1)

        # Place the largest buckets first. Each salt is tried on all buckets of the same size at once.
        for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
            pending = np.flatnonzero(bucket_sizes == bucket_size)
            for salt in itertools.count(1):
                if not len(pending):
                    break
                slots = hash_to_range(mix64(keys[pending], salt), size)
                _, inverse_idx, counts = np.unique(
                    slots, return_inverse=True, return_counts=True
                )
                has_collision = np.isin(
                    buckets[pending],
                    buckets[
                        pending[(slot_to_key[slots] >= 0) | (counts[inverse_idx] > 1)]
                    ],
                )
                slot_to_key[slots[~has_collision]] = pending[~has_collision]
                displacements[buckets[pending[~has_collision]]] = salt
                pending = pending[has_collision]

        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        slot_to_key[free_slots] = singletons
        displacements[buckets[singletons]] = ~free_slots
        return cls(displacements, keys[slot_to_key], values[slot_to_key])

    def get(self, keys: np.ndarray, default: int) -> np.ndarray:
        size = len(self.keys)
        if not size:
            return np.full(keys.shape, default)
        displacement = self.displacements[hash_to_range(mix64(keys), size)]
        slots = np.where(
            displacement < 0,
            ~displacement,
            hash_to_range(mix64(keys, displacement), size),
        )
        return np.where(self.keys[slots] == keys, self.values[slots], default)
