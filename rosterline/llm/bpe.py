"""Byte-level BPE encoding and decoding for a given vocabulary, using a two-tier lookup.

Pre-tokens that are already in the vocabulary are resolved with a minimal perfect hash. Only the rest go through BPE
merges, once per distinct pre-token in each chunk of a few megabytes. The vocabulary is broadcast, with no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.arrays import as_lists, as_struct, lengths_to_offsets
from rosterline.llm.frames import map_texts, sanitized_text, with_struct_fields
from rosterline.llm.merges import NO_TOKEN, merge_all, build_merge_table
from rosterline.llm.perfect_hash import PerfectHashMap
from rosterline.llm.pretokens import character_kinds, split
from rosterline.llm.texts import span_hashes, to_bytes

_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Tokenizer:
    """Lookup tables for one BPE vocabulary. A token's id is its rank.

    Attributes:
        spellings: the bytes of each token, indexed by id.
        whole: maps the hash of a token's bytes to its id.
        single_bytes: the token id of each byte value.
        merges: maps a pair of adjacent token ids to the merged token's id.
        kinds: the class of each character in the pre-tokenization pattern.
    """

    spellings: pa.BinaryArray
    whole: PerfectHashMap
    single_bytes: np.ndarray
    merges: PerfectHashMap
    kinds: np.ndarray

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Load a local ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        with open(path, "rb") as vocab_file:
            entries = filter(None, map(bytes.split, vocab_file))
            return cls.from_ranks(
                {base64.b64decode(token): int(rank) for token, rank in entries}
            )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> Tokenizer:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        id_to_token = {rank: token for token, rank in ranks.items()}
        return cls(
            spellings=pa.array(
                map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
            ),
            whole=PerfectHashMap.build(
                _hash_pieces(pa.array(list(ranks), pa.binary())),
                np.array(list(ranks.values())),
            ),
            single_bytes=np.array([ranks[bytes([byte])] for byte in range(256)]),
            merges=build_merge_table(ranks),
            kinds=character_kinds(),
        )

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        pieces, offsets = split(texts, self.kinds)
        dict_encoded = pieces.dictionary_encode()
        ids_per_piece = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_piece.offsets.take(offsets), ids_per_piece.values
        )

    def decode_batch(self, ids: pa.Array) -> pa.BinaryArray:
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.spellings))
            ),
            flat_ids,
            None,
        )
        return pc.binary_join(
            as_lists(self.spellings.take(valid_ids), ids.value_lengths().fill_null(0)),
            b"",
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        candidate_ids = self.whole.get(_hash_pieces(pieces), self.single_bytes[0])
        in_vocab = pc.equal(self.spellings.take(candidate_ids), pieces)

        # Replace in-vocabulary pieces with a one-byte placeholder so that no merges apply to them.
        data, offsets = to_bytes(pc.if_else(in_vocab, b"\0", pieces))
        tokens = self.single_bytes[np.frombuffer(data, np.uint8)]
        merge_all(tokens, offsets, self.merges)
        hit_indices = np.flatnonzero(in_vocab)
        tokens[offsets[hit_indices]] = candidate_ids[hit_indices]

        keep_mask = tokens != NO_TOKEN
        return as_lists(
            tokens[keep_mask].astype(np.int32),
            np.diff(lengths_to_offsets(keep_mask)[offsets]),
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column. Special tokens are treated as ordinary text.

    Each row is encoded independently, regardless of its other columns. Null or empty text yields no tokens.
    """

    def encode_texts(texts: pa.Array) -> pa.StructArray:
        return as_struct(token_ids=tokenizer.encode_batch(texts))

    return with_struct_fields(
        docs,
        map_texts(
            encode_texts,
            "token_ids array<int>",
            sanitized_text(),
            chunk_bytes=_CHUNK_BYTES,
        ),
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may be invalid UTF-8 if the ids were truncated.

    A null or empty list yields empty bytes. A list containing a null or an out-of-vocabulary id yields null.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        return tokenizer.decode_batch(ids)

    return df.withColumn("decoded", F.arrow_udf(decode_ids, "binary")("token_ids"))


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF to avoid a second transfer to the Python worker."""

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode_batch(texts)
        return as_struct(token_ids=ids, decoded=tokenizer.decode_batch(ids))

    return_type = "token_ids array<int>, decoded binary"
    return with_struct_fields(
        docs,
        map_texts(
            encode_and_decode, return_type, sanitized_text(), chunk_bytes=_CHUNK_BYTES
        ),
    )


def _hash_pieces(pieces: pa.Array) -> np.ndarray:
    data, offsets = to_bytes(pieces)
    return span_hashes(data, offsets[:-1], offsets[1:])
