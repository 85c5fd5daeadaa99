"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterline.llm import bpe, plans, pretokens
from rosterline.llm.perfect_hash import PerfectHashMap
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import executed_plan, read_stored_rows

FRAGMENTS = [
    *"'stdm aA1٣.!\n\t\x1c\x85  é́日😀\x00",
    "'re",
    "'ve",
    "'ll",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
    min_size=1,
    max_size=4,
)


def make_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=pretokens.PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    return make_encoding(
        {token: rank for rank, token in enumerate(tokenizer.spellings.to_pylist())}
    ).encode_ordinary


@pytest.mark.parametrize("size", [0, 1, 2, 7, 5_000])
def test_perfect_hash_is_minimal_and_returns_default_for_unknown_keys(size):
    keys = np.arange(size) * 3
    table = PerfectHashMap.build(keys, keys + 1)

    assert sorted(table.keys) == list(keys)
    assert list(table.get(keys, -1)) == list(keys + 1)
    assert set(table.get(np.arange(size + 1) * 3 + 1, -1)) == {-1}


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_pretokenization_matches_regex(tokenizer, texts):
    pieces, bounds = pretokens.split(pa.array(texts), tokenizer.kinds)
    actual = [
        pieces[start:end].cast(pa.string()).to_pylist()
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]
    assert actual == [regex.findall(pretokens.PATTERN, text) for text in texts]


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_tiktoken(tokenizer, expected_ids, texts):
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_pretokens_of_any_length_merge_leftmost_first(tokenizer, expected_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(letters, k=size))
        for size in range(1, 200)
        for letters in ("a", "hea", "=-", " ")
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_whole_pretoken_matches_vocabulary_entry_unreachable_by_merges():
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"bd": 300}
    ids = (
        bpe.Tokenizer.from_ranks(ranks)
        .encode_batch(pa.array(["abc", "abcbd"]))
        .to_pylist()
    )
    assert (
        ids
        == [[256], [97, 98, 99, 300]]
        == make_encoding(ranks).encode_ordinary_batch(["abc", "abcbd"])
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer.from_ranks({b"a": 0})


def test_sample_token_digests_match_reference_without_hash_partitioning(
    spark, corpus_dir, expected_ids
):
    def digests(text):
        ids = expected_ids(text)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )

    result_df = plans.token_digests(spark, corpus_dir)
    assert to_multiset(result_df) == to_multiset(
        [
            (row["doc_id"], *digests(row["text"]))
            for row in read_stored_rows(corpus_dir, "documents")
        ]
    )
    assert "hashpartitioning" not in executed_plan(result_df)


def test_encode_decode_round_trips_edge_case_rows(spark, tokenizer, expected_ids):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer).collect()

    assert to_multiset([row[:4] for row in rows]) == to_multiset(make_edge_case_rows())
    for row in rows:
        text = row.text or ""
        assert (row.token_ids, row.decoded, row.result) == (
            expected_ids(text),
            text.encode(),
            "mine",
        )


def test_decode_returns_null_for_unknown_ids_and_empty_bytes_for_no_ids(tokenizer):
    ids = pa.array(
        [None, [], [10**6], [-1], [None], [int(tokenizer.single_bytes[0xC3])]],
        pa.list_(pa.int32()),
    )
    assert tokenizer.decode_batch(ids).to_pylist() == [
        b"",
        b"",
        None,
        None,
        None,
        b"\xc3",
    ]


def test_round_trip_handles_empty_input(spark, tokenizer):
    assert bpe.round_trip(make_documents_df(spark, []), tokenizer).collect() == []
