"""Pre-tokenization: split texts into the pre-tokens that byte-level BPE encodes independently."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import regex

from rosterline.llm.arrays import run_starts
from rosterline.llm.texts import code_points, from_bytes, to_bytes

# The pre-tokenization pattern used by GPT-2 and compatible vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


def character_kinds() -> np.ndarray:
    """Build a lookup table from each code point to its character class in ``PATTERN``."""
    all_characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    kinds = np.full(len(all_characters), _OTHER, np.uint8)
    for kind, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, all_characters):
            kinds[match.start() : match.end()] = kind
    return kinds


def split(texts: pa.Array, kinds: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the matches of ``PATTERN`` in all texts, and the offsets that delimit each text's matches.

    Whether a match starts at a character depends only on its neighbours, so the search can be vectorised.
    """
    data, byte_offsets = to_bytes(texts)
    characters, offsets = code_points(data, byte_offsets)
    kind = kinds.take(characters)
    is_text_start = np.zeros(len(characters) + 3, bool)
    is_text_start[offsets] = True
    is_token_start = np.append(run_starts(kind), True) | is_text_start[:-2]

    # Split off the last whitespace character before other text. If it is a space, attach it to that text.
    last_spaces = np.flatnonzero(
        (kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~is_text_start[1:-3]
    )
    is_token_start[last_spaces] = True
    is_token_start[last_spaces + 1] = characters[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero(is_token_start[:-1] & (characters == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, 1):
            matches = matches[
                ~is_text_start[matches + i]
                & (characters.take(matches + i, mode="clip") == ord(letter))
            ]
        is_token_start[matches + 1] = False
        is_token_start[matches + 1 + len(suffix)] = True

    is_start_byte = np.append(np.frombuffer(data, np.uint8) & 0xC0 != 0x80, True)
    is_start_byte[is_start_byte.copy()] = is_token_start
    token_offsets = np.flatnonzero(is_start_byte)
    return from_bytes(data, token_offsets, pa.binary()), np.searchsorted(
        token_offsets, byte_offsets
    )
