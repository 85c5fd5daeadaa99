"""Tests for importance resampling."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.llm import importance, plans
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import executed_plan, read_stored_rows


def extract_ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text.lower())
    return [*tokens, *zip(tokens, tokens[1:], strict=False)]


def test_weights_are_target_to_raw_likelihood_ratios(spark):
    texts = {1: "The cat sat.", 2: "the dog sat", 3: "buy $$$ buy $$$", 4: "the cat"}
    docs = make_documents_df(spark, list(texts.items()))
    num_buckets = 50_000
    log_ratios = importance.fit_log_ratios(docs, docs.filter("doc_id < 3"), num_buckets)

    raw_counts = Counter(
        ngram for text in texts.values() for ngram in extract_ngrams(text)
    )
    target_counts = Counter(extract_ngrams(texts[1]) + extract_ngrams(texts[2]))

    def log_ratio(ngram):
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * p_raw)
            / (target_counts.total() + num_buckets)
            / p_raw
        )

    for row in importance.with_importance_weights(docs, log_ratios).collect():
        assert row.n_grams == len(extract_ngrams(row.text))
        assert row.log_weight == pytest.approx(
            sum(map(log_ratio, extract_ngrams(row.text)))
        )


def test_samples_documents_in_proportion_to_weights(spark):
    docs = make_documents_df(
        spark, [(n, "one two" if n % 2 else "one") for n in range(20_000)]
    )
    # Each n-gram doubles the weight, so a two-word document has four times the weight of a one-word document.
    ranked_df = importance.sample_gumbel_top_k(
        docs, np.full(7, math.log(2)), share=0.05
    )
    rows = ranked_df.collect()

    assert not re.search("NestedLoop|SinglePartition", executed_plan(ranked_df))
    assert sorted(row.rank for row in rows) == list(range(1, 20_001))
    selected = [row.doc_id % 2 for row in rows if row.selected]
    assert len(selected) == 1_000 and np.mean(selected) == pytest.approx(0.8, abs=0.04)


def test_prefers_high_quality_held_out_documents(spark, corpus_dir):
    docs = plans.documents(spark, corpus_dir)
    labels = plans.table(spark, corpus_dir, "labels")
    log_ratios = importance.fit_log_ratios(
        docs, labels.filter("quality = 1 AND doc_id % 3 > 0")
    )
    held_out = importance.sample_gumbel_top_k(docs, log_ratios, 0.85).join(
        labels.filter("quality = 0 OR doc_id % 3 = 0"), "doc_id"
    )

    selection_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] > 0.9 and selection_rates[0] < 0.4


def test_resampling_is_deterministic_and_matches_high_quality_fraction(
    spark, corpus_dir
):
    first, second = (
        plans.quality_resampling(spark, corpus_dir).collect() for _ in range(2)
    )
    fraction = np.mean(
        [row["quality"] for row in read_stored_rows(corpus_dir, "labels")]
    )

    assert to_multiset(first) == to_multiset(second)
    assert sum(row.selected for row in first) == round(
        fraction * len(read_stored_rows(corpus_dir, "documents"))
    )


def test_resamples_edge_case_rows_and_ranks_blank_texts_last(spark):
    docs = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    log_ratios = importance.fit_log_ratios(docs, docs, max_target_documents=3)
    sampled_df = importance.resample(docs, log_ratios, 9 / 13)

    assert sampled_df.columns == docs.columns
    assert to_multiset(sampled_df.select(docs.columns[:4])) == to_multiset(
        [row for row in make_edge_case_rows() if (row[1] or "").strip()]
    )


def test_empty_input_yields_uniform_weights(spark):
    log_ratios = importance.fit_log_ratios(
        make_documents_df(spark, []), make_documents_df(spark, [])
    )
    assert not log_ratios.any()
    assert (
        importance.sample_gumbel_top_k(
            make_documents_df(spark, []), log_ratios, 0.5
        ).collect()
        == []
    )
