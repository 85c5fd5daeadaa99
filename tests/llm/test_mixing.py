"""Tests for mixing sources according to target weights."""

import math
import random
from collections import Counter, defaultdict

import pytest

from rosterline.llm import mixing, plans
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_stored_rows

WEIGHTS = plans.SOURCE_WEIGHTS


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: WEIGHTS[position % 3] for position, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_on_target(plan_df, rows):
    doc_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, _, source in rows
    ]
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)
    assert to_multiset(
        [
            (row.doc_id, row.source, row.size)
            for group in by_source.values()
            for row in group
        ]
    ) == to_multiset(doc_sizes)

    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        group, rate = by_source[source], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert {row.copies for row in group if row.size} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.size * row.copies for row in group) - target) <= max(
            row.size for row in group
        )


def make_skewed_rows():
    rng = random.Random(5)
    sources = ["hot"] * 8 + ["Z", "a", "é", "😀", "￿", None]
    return [
        (n, "w " * int(rng.paretovariate(1.5) * 9), None, rng.choice(sources))
        for n in range(3_000)
    ]


def test_sample_mix_meets_targets(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    assert_on_target(plans.source_mix(spark, corpus_dir), rows)


def test_skewed_mix_meets_targets_and_is_independent_of_partitioning(
    spark, as_if_large
):
    first, second = (
        mixing.plan_mix(
            make_documents_df(spark, make_skewed_rows(), num_partitions),
            mixing.round_robin_weights(WEIGHTS),
            1.5,
            2,
        )
        for num_partitions in (1, 7)
    )
    assert_on_target(first, make_skewed_rows())
    assert to_multiset(first) == to_multiset(second)


def test_named_weights_set_proportions_and_seed_controls_selection(spark):
    docs = make_documents_df(
        spark, [(n, "one two", None, "abc"[n % 3]) for n in range(300)]
    )
    mixes = [
        mixing.mix(docs, mixing.named_weights({"a": 29, "b": 1}), 1, 5, seed).collect()
        for seed in (0, 1)
    ]

    assert all(
        Counter(row.source for row in rows) == {"a": 290, "b": 10} for rows in mixes
    )
    assert to_multiset(mixes[0]) != to_multiset(mixes[1])


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (10, None, None, "only empty texts")]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    plan_df = mixing.plan_mix(docs, mixing.round_robin_weights(WEIGHTS), 1.5, 2)
    mixed_df = mixing.mix(docs, mixing.round_robin_weights(WEIGHTS), 1.5, 2)

    assert_on_target(plan_df, rows)
    assert mixed_df.columns == docs.columns
    actual = to_multiset(
        [
            (row.doc_id, len(split_words(row.text)), row.copies)
            for row in mixed_df.collect()
        ]
    )
    assert actual == to_multiset(
        [
            (row.doc_id, row.size, "mine")
            for row in plan_df.collect()
            for _ in range(row.copies)
        ]
    )


def test_mix_handles_empty_input(spark):
    assert (
        mixing.mix(
            make_documents_df(spark, []), mixing.round_robin_weights(WEIGHTS), 1.5, 2
        ).collect()
        == []
    )
