"""Tests for language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rosterline.llm import language, plans
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import executed_plan, read_stored_rows

# Synthetic test sentences.
SENTENCES = {
    "en": "The weather was warm, and the children were playing with their little dog in the garden. ",
    "de": "Das Wetter war schön, und die Kinder spielten mit ihrem kleinen Hund im großen Garten. ",
    "ru": "Погода была тёплой, и дети играли в саду со своей маленькой собакой. ",
}


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        make_documents_df(
            spark, [(0, text * 20, lang) for lang, text in SENTENCES.items()]
        )
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(corpus_dir, "documents")
    }
    rows = plans.language_predictions(spark, corpus_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    expected = {
        "THE CHILDREN WERE WARM": "en",
        "дети играли": "ru",
        SENTENCES["en"] * 200 + SENTENCES["de"] * 600: "de",
        "12 + 3 = 15 €": "und",
        "": "und",
        None: "und",
    }
    rows = language.identify(
        make_documents_df(spark, [(1, text) for text in expected]), model
    ).collect()
    assert {row.text: row.lang_pred for row in rows} == expected
    assert all((row.score == 0) == (row.lang_pred == "und") for row in rows)


def test_ngrams_are_independent_of_other_texts_in_batch():
    def get_ngram_buckets(texts, index):
        ngrams = language.CharacterNGrams().of(pa.array(texts, pa.string()))
        return [
            np.trim_zeros(np.split(buckets, starts[1:])[index]).tolist()
            for buckets, starts in ngrams
        ]

    assert get_ngram_buckets(["äb cd"], 0) == get_ngram_buckets(
        ["xyz", "äb cd", None, "q"], 1
    )
    assert [np.count_nonzero(buckets) for buckets in get_ngram_buckets(["abc"], 0)] == [
        3,
        4,
        5,
        6,
    ]


def test_filter_drops_unknown_languages_and_evaluates_udf_once(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [(1, SENTENCES["de"]), (2, "日本語の文章です"), (3, "42"), (4, None)]
        )
    )
    filtered_df = language.filter_by_language_score(docs, model)

    assert filtered_df.collect() == docs.filter("doc_id = 1").collect()
    assert executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_trains_and_predicts_on_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    trained_model = language.train(docs)
    rows = language.identify(docs, trained_model).collect()

    assert trained_model.languages == ["de", "en"]
    assert np.exp(trained_model.log_prior) == pytest.approx([0.4, 0.6])
    assert to_multiset([row[:4] for row in rows]) == to_multiset(make_edge_case_rows())
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == {1, 2, 3, 4, None}


def test_breaks_ties_alphabetically(spark):
    docs = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    rows = language.identify(docs, language.train(docs)).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {("a", 0.5)}


def test_handles_empty_training_set(spark):
    empty_model = language.train(make_documents_df(spark, []))
    assert language.identify(make_documents_df(spark, []), empty_model).collect() == []
    assert (
        language.identify(make_documents_df(spark, [(1, "words")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.filter_by_language_score(
            make_documents_df(spark, [(1, "words"), (2, "42"), (3, None)]), empty_model
        ).count()
        == 1
    )


def test_rejects_model_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_CELLS", 1 << 16)
    with pytest.raises(ValueError, match="too many languages"):
        language.train(make_documents_df(spark, [(1, "a", "x"), (2, "b", "y")]))
