"""Tests for substring deduplication against a brute-force n-gram reference implementation."""

import random

import pytest

from rosterline.llm import plans
from rosterline.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.sql import assert_matches_sql


def brute_force_repeats(rows, width):
    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(get_ngrams(split_words(text)), doc_id)
    for doc_id, text, *_ in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_brute_force(docs_df, rows, width, anchor_words=None):
    actual = remove_duplicate_spans(docs_df, width, anchor_words).collect()
    assert to_multiset(
        [
            (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
            for row in actual
        ]
    ) == to_multiset(list(brute_force_repeats(rows, width)))
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in actual
    )


def test_repeated_passages_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        plans.repeated_passages(spark, corpus_dir),
        plans.REPEATED_PASSAGES_SQL,
        corpus_dir,
    )


@pytest.mark.parametrize(
    ("vocabulary", "width", "anchor_words", "partitions"),
    [
        (2, 13, None, 1),
        (2, 13, None, 9),
        (3, 9, 2, 4),
        (6, 5, 5, 4),
        (5, 7, 4, 16),
        (40, 6, 2, 16),
        (900, 13, None, 7),
    ],
)
def test_finds_all_duplicate_ngrams_despite_anchor_collisions(
    spark, vocabulary, width, anchor_words, partitions
):
    """Texts combine fragments of earlier texts with words from a small vocabulary. Some IDs are duplicated."""
    rng = random.Random(vocabulary)
    texts = [[]]
    for _ in range(120):
        fragments = [
            rng.choice(texts)[rng.randrange(40) :][: rng.randrange(30)]
            for _ in range(4)
        ]
        texts.append(
            [
                w
                for fragment in fragments
                for w in fragment + rng.choices(range(vocabulary), k=rng.randrange(12))
            ]
        )
    rows = [(rng.randrange(300), " ".join(map(str, words))) for words in texts]
    assert_matches_brute_force(
        make_documents_df(spark, rows, partitions), rows, width, anchor_words
    )


def test_common_passage_is_kept_only_in_first_document(spark, as_if_large):
    passage = make_text("common", 300)
    rows = [
        (n, f"{make_text(n, n % 7)} {passage} {make_text(-n - 0.5, n % 5)}")
        for n in range(400)
    ]
    assert_matches_brute_force(make_documents_df(spark, rows, 6), rows, 13)


def test_heavily_duplicated_rows_do_not_cause_join_fanout(spark):
    rows = [(1, make_text(1, 300))] * 5_000 + [
        (2, f"{make_text(1, 200)} {make_text(2, 20)}")
    ] * 5_000
    counts_df = (
        remove_duplicate_spans(make_documents_df(spark, rows), 13)
        .groupBy("doc_id", "n_removed")
        .count()
    )
    assert sorted(counts_df.collect()) == [(1, 0, 5_000), (2, 200, 5_000)]


def test_preserves_bytes_outside_removed_spans(spark):
    rows = [
        (1, "a b c d"),
        (2, " x\ty\na  b\r\nc z\n"),
        (3, "q b c d"),
        (4, "a b c"),
        (5, "u v w u v w"),
    ]
    rows += [(6, " "), (7, None)]
    actual = {
        row.doc_id: (row.text, row.removed_spans)
        for row in remove_duplicate_spans(make_documents_df(spark, rows), 3).collect()
    }
    assert actual == {
        1: ("a b c d", []),
        2: (" x\ty\nz\n", [(2, 5)]),
        3: ("q ", [(1, 4)]),
        4: ("", [(0, 3)]),
        5: ("u v w u v w", []),
        6: (" ", []),
        7: (None, []),
    }


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    assert_matches_brute_force(docs_df, make_edge_case_rows(), 13)

    deduplicated_df = deduplicate_substrings(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(
        deduplicated_df.select(*docs_df.columns[:4], "n_words")
    ) == to_multiset([(*row, "mine") for row in make_edge_case_rows()[:-1]])


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_spans(make_documents_df(spark, [])).collect() == []


def test_rejects_anchor_longer_than_window(spark):
    with pytest.raises(ValueError, match="anchor"):
        remove_duplicate_spans(make_documents_df(spark, []), 5, 6)
