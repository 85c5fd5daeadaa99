"""Tests for corpus plans on edge-case and empty Parquet tables. All rows are synthetic."""

import hashlib

import pytest

from rosterline.llm import plans
from tests.llm.corpus import make_edge_case_rows, to_multiset, make_documents_df
from tests.llm.test_search import EDGE_CASE_VECTORS, make_edge_case_df

PER_DOCUMENT_PLANS = [
    plans.quality_resampling,
    plans.toxicity_scores,
    plans.repeated_passages,
    plans.source_mix,
    plans.shard_manifest,
    plans.language_predictions,
    plans.token_digests,
]
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
EXPECTED_FOR_NULL_TEXT = {
    "log_weight": 0,
    "score": 0,
    "n_words": 0,
    "kept_sha256": EMPTY_SHA256,
    "taken": 0,
    "text_crc32": 0,
    "lang_pred": "und",
    "ids_sha256": EMPTY_SHA256,
    "decoded_sha256": EMPTY_SHA256,
}


def write_tables(spark, folder, documents, labels, embeddings):
    make_documents_df(spark, documents).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    make_edge_case_df(spark, embeddings).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    labels = [
        (1, 1, 1),
        (6, 1, 0),
        (6, 0, None),
        (7, None, 1),
        (None, 1, 1),
        (99, 1, 0),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("awkward"),
        make_edge_case_rows(),
        labels,
        EDGE_CASE_VECTORS,
    )


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.mark.parametrize("plan", PER_DOCUMENT_PLANS)
def test_returns_one_result_per_input_row(spark, awkward, empty, plan):
    rows = plan(spark, awkward).collect()
    assert to_multiset([row[:1] for row in rows]) == to_multiset(
        [row[:1] for row in make_edge_case_rows()]
    )

    (null_text_row,) = (row.asDict() for row in rows if row.doc_id == 1)
    assert all(
        null_text_row.get(name, value) == value
        for name, value in EXPECTED_FOR_NULL_TEXT.items()
    )
    assert plan(spark, empty).collect() == []


def test_quantization_excludes_invalid_vectors(spark, awkward):
    scores_df = (
        plans.exact_top_scores(spark, awkward).orderBy("rank").select("vec_id", "score")
    )
    assert scores_df.collect() == [
        (7, 256 * 512),
        (8, 256 * 512),
        (5, 0),
        (6, 0),
        (9, -256 * 256),
    ]
