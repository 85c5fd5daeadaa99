"""Tests for DartMinHash signatures, and for near-duplicate clustering against a brute-force reference."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from rosterline.llm import near_duplicates, plans
from rosterline.llm.darts import WeightedSets, compute_signatures
from rosterline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from rosterline.session import IntermediateStore
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    edit_words,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_stored_rows


def brute_force_clusters(rows):
    shingles, inverted_index = {}, defaultdict(set)
    for doc_id, text in rows:
        words = split_words(text)
        shingles[doc_id] = Counter(
            hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].add(doc_id)

    clusters = {doc_id: {doc_id} for doc_id in shingles}
    candidate_groups = {frozenset(group) for group in inverted_index.values()}
    for a, b in {
        pair
        for group in candidate_groups
        for pair in itertools.combinations(sorted(group), 2)
    }:
        if (
            b not in clusters[a]
            and (shingles[a] & shingles[b]).total()
            / (shingles[a] | shingles[b]).total()
            >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    return [
        (doc_id, min(group), len(group), doc_id == min(group))
        for doc_id, group in clusters.items()
    ]


def make_weighted_sets(*weights):
    set_indices = np.repeat(np.arange(len(weights)), [len(w) for w in weights])
    elements = np.array(
        [element for w in weights for element in w], np.uint64
    ) * np.uint64(0x2545F4914F6CDD1D)
    return WeightedSets(
        len(weights),
        set_indices,
        elements,
        np.array([weight for w in weights for weight in w.values()]),
    )


@pytest.mark.parametrize(
    ("left", "right", "similarity"),
    [
        ({1: 1.0}, {1: 4.0}, 0.25),
        ({1: 0.3, 2: 2.5}, {1: 0.9, 2: 2.0, 3: 0.6}, 2.3 / 4),
        (
            dict.fromkeys(range(90_000), 1),
            dict.fromkeys(range(10_000, 100_000), 1),
            0.8,
        ),
        ({1: 1.0}, {2: 1.0}, 0),
    ],
)
def test_signatures_estimate_weighted_jaccard_similarity(left, right, similarity):
    first, second = compute_signatures(make_weighted_sets(left, right), 4_096)
    assert np.isfinite(first).all()
    assert (first == second).mean() == pytest.approx(similarity, abs=0.025)


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [make_text(seed, seed * 3) for seed in range(30)]
    batched = compute_signatures(WeightedSets.of_shingles(pa.array(texts), 5), 192)
    unbatched = [
        compute_signatures(WeightedSets.of_shingles(pa.array([text]), 5), 192)[0]
        for text in texts
    ]
    assert (batched == unbatched).all()


def test_sample_clusters_match_brute_force(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(corpus_dir, "documents")
    ]
    assert to_multiset(plans.near_duplicate_classes(spark, corpus_dir)) == to_multiset(
        brute_force_clusters(rows)
    )


def test_clusters_match_brute_force_for_large_mixed_buckets(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 2_000)
    rng = random.Random(3)
    original = make_text("a", 150)
    omitted_original = make_text("b", 100)
    boilerplate = make_text("c", 80)
    words = make_text("d", 400).split()
    texts = [
        *[original] * 100,
        *(
            edit_words(original, *rng.sample(range(150), rng.randint(1, 5)))
            for _ in range(80)
        ),
        *(
            edit_words(omitted_original, *rng.sample(range(100), rng.randint(1, 2)))
            for _ in range(60)
        ),
        *(f"{boilerplate} {make_text(n, n % 30 + 4)}" for n in range(80)),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 9)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows)).drop("row_key")
    ) == to_multiset(brute_force_clusters(rows))


def test_threshold_is_inclusive_and_shingles_are_weighted_by_frequency(spark):
    first = make_text(1, 104).split()
    second = make_text(2, 104).split()
    line = make_text(3, 20) + " "
    rows = [
        (1, " ".join(first)),
        (2, "\n".join(first[:84])),
        (3, " ".join(second)),
        (4, " ".join(second[:83])),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [*rows, (5, line * 2), (6, line * 9), (7, line * 10)])
    )
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
        6: 6,
        7: 6,
    }


def test_keeps_one_row_per_cluster_for_edge_case_rows(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    deduped_df = drop_near_duplicates(docs)

    assert deduped_df.columns == docs.columns
    expected = [make_edge_case_rows()[index] for index in (0, 3, 4, 5, 7, 8, 9, 11)]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "lang", "source", "row_key")
    ) == to_multiset([(*row, "mine") for row in expected])


def test_clustering_handles_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_avoids_broadcasts_and_preserves_session_broadcast_threshold(
    spark, monkeypatch
):
    captured_plans = []
    original_store = IntermediateStore.store

    def capture_plan_and_store(self, df):
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(self, df)

    monkeypatch.setattr(IntermediateStore, "store", capture_plan_and_store)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    rows = [(n, f"{make_text('c', 80)} {make_text(n, n + 4)}") for n in range(30)]

    assert to_multiset(
        cluster_near_duplicates(make_documents_df(spark, rows)).drop("row_key")
    ) == to_multiset(brute_force_clusters(rows))
    assert any("link_tile" in plan for plan in captured_plans)
    assert not any("BroadcastExchange" in plan for plan in captured_plans)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == threshold
