"""Vectorized byte, character and word operations with no per-item Python objects. Nulls are treated as empty strings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    element_indices,
    mix64,
    run_starts,
)

CHUNK_BYTES = 1 << 19

# Map each byte to a character class. A word is a maximal run of one nonzero class; class 0 is ASCII whitespace.
WHITESPACE_SPLIT_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
PUNCTUATION_SPLIT_TABLE = bytes(
    char_class and (1 if byte > 127 or bytes([byte]).isalnum() else 2)
    for byte, char_class in enumerate(WHITESPACE_SPLIT_TABLE)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``chunk_bytes`` each. Every row counts as at least 1 KiB."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 1024)
    starts = np.flatnonzero(
        run_starts(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def from_bytes(
    data: bytes | np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array from bytes and offsets. Inverse of :func:`to_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def code_points(data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and convert the byte ``offsets`` to code point offsets."""
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    return np.frombuffer(
        data.decode().encode("utf-32-le"), "<u4"
    ), offsets - np.searchsorted(continuations, offsets)


def span_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ``data[start:end]``, reading eight bytes at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths)

    long_spans = np.flatnonzero(lengths > 8)
    long_idx, block_idx = element_indices((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[long_idx]
    byte_offsets = 8 * (block_idx + 1)
    tails = (
        blocks[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - byte_offsets, 8)]
    )
    np.add.at(hashes, span_idx, mix64(mix64(tails), byte_offsets))
    return hashes


def sequence_hashes(
    hashes: np.ndarray, width: int, multiplier: np.uint64 = GOLDEN_GAMMA
) -> np.ndarray:
    """Compute a rolling hash of the ``width`` hashes starting at each position, zero-padding past the end."""
    padded = np.pad(hashes, (0, width))
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= multiplier
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined, width)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges of ``data``.

    Text ``i`` starts at byte offset ``text_bounds[i]`` and at word index ``bounds[i]``.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE) -> Words:
        data, text_bounds = to_bytes(texts)
        char_classes = np.frombuffer(data.translate(split_table), np.uint8)
        is_boundary = np.append(run_starts(char_classes), True)
        is_boundary[text_bounds] = True
        in_word = char_classes > 0
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def room(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)
