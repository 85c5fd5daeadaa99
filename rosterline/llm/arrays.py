"""NumPy helpers for ragged arrays within a task: many short lists stored as one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer. Each ``salt`` gives a different bijection."""
    mixed = (
        values.view(np.uint64)
        + (np.atleast_1d(salt).astype(np.int64, copy=False) + 1).view(np.uint64)
        * GOLDEN_GAMMA
    )
    for shift, multiplier in zip((30, 27), MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_to_range(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map well-mixed hashes to integers in ``[0, num_buckets)``. ``num_buckets`` must be less than 2**32."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets in the flat array, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and its position within that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every element that differs from the previous one in any of ``keys``."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return is_start


def find_true_runs(
    mask: np.ndarray, parent_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each maximal run of true values in ``mask`` within one parent list."""
    boundaries = np.append(np.flatnonzero(run_starts(mask, parent_indices)), len(mask))
    is_true_run = mask[boundaries[:-1]]
    return boundaries[:-1][is_true_run], boundaries[1:][is_true_run]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions inside any of the half-open ranges, which may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def as_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_fields(lists: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Flatten Arrow lists of structs, returning each struct's parent list index and the field arrays by name."""
    structs = lists.flatten()
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0)
    )
    return parent_indices, {
        field.name: values
        for field, values in zip(structs.type, structs.flatten(), strict=True)
    }
