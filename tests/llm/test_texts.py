"""Tests for word tokenization and chunking of text batches."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rosterline.llm.texts import PUNCTUATION_SPLIT_TABLE, Words, iter_chunks
from tests.llm.corpus import split_words


def decode_words(words):
    decoded = [
        words.data[start:end].decode()
        for start, end in zip(words.starts, words.ends, strict=True)
    ]
    return [
        decoded[start:end]
        for start, end in zip(words.bounds, words.bounds[1:], strict=False)
    ]


@given(
    st.lists(
        st.none() | st.text("aaab \t\n\x0b\x00\x1c é😀", max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_bytes(texts):
    words = Words.of(pa.array(["sliced off", *texts], pa.string())[1:])

    assert decode_words(words) == [split_words(text) for text in texts]
    pairs = set(zip(sum(decode_words(words), []), words.hashes().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_punctuation_can_be_tokenized_separately():
    assert decode_words(Words.of(pa.array(["é1, b$$ c"]), PUNCTUATION_SPLIT_TABLE)) == [
        ["é1", ",", "b", "$$", "c"]
    ]


def test_chunks_cover_every_row_and_never_split_a_text():
    texts = pa.array(["a" * 5_000, None, "", "b" * 1_500, "c"])
    chunks = [texts[chunk].to_pylist() for chunk in iter_chunks(texts, 2_048)]
    assert chunks == [["a" * 5_000], [None, ""], ["b" * 1_500], ["c"]]
    assert not list(iter_chunks(texts[:0]))
