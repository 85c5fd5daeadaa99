"""Tests for exact and approximate vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rosterline.llm import hnsw, plans, vectors
from rosterline.llm.pivot_index import PivotIndex
from tests.llm.corpus import to_multiset
from tests.llm.sql import assert_matches_sql
from tests.support import read_stored_rows

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, None),
    (2, [1.0, None]),
    (3, [math.nan, 1.0]),
    (4, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
    (5, [0.0, 0.0]),
    (6, []),
    (7, [2.0]),
    (8, [2.0, 1.0, 5.0]),
    (8, [2.0, 1.0, 5.0]),
    (9, [-1.0, 0.0]),
    (9, [-3.0, 0.0]),
]


def table(spark, matrix):
    return spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )


def make_edge_case_df(spark, rows=EDGE_CASE_VECTORS):
    base_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    return base_df.selectExpr(
        "*",
        *(
            f"'mine' AS {name}"
            for name in ("part", "wave", "score", "rank", "distance")
        ),
    )


def brute_force_neighbors(matrix, query_stride, k):
    for query_id in range(0, len(matrix), query_stride):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1]
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def make_vector_distributions(size=3_000):
    rng = np.random.default_rng(0)
    uniform = rng.normal(size=(size, 32))
    return {
        "uniform": uniform,
        "clustered": 6 * rng.normal(size=(20, 6))[rng.integers(20, size=size)]
        + uniform[:, :6],
        "unequal lengths": uniform * rng.lognormal(0, 0.7, (size, 1)),
        "one common vector": np.where(rng.random((size, 1)) < 0.4, uniform[1], uniform),
        "near copies": np.where(
            rng.random((size, 1)) < 0.4, uniform[1] + uniform / 50, uniform
        ),
    }


def test_exact_top_scores_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        plans.exact_top_scores(spark, corpus_dir),
        plans.EXACT_TOP_SCORES_SQL,
        corpus_dir,
    )


@pytest.mark.parametrize("shape", ["clustered", "unequal lengths", "one common vector"])
def test_pivot_index_is_exact_across_partitions_query_batches_and_ties(
    spark, monkeypatch, shape
):
    monkeypatch.setattr(vectors, "WAVE_QUERIES", 100)
    matrix = np.floor(make_vector_distributions()[shape]).astype(np.int64)
    vectors_df = table(spark, matrix)
    actual_df = PivotIndex.build(vectors_df, part_rows=400, sample_rows=500).search(
        vectors_df.filter("vec_id % 20 = 0"), 5
    )
    assert to_multiset(actual_df) == to_multiset(
        list(brute_force_neighbors(matrix, 20, 5))
    )


def test_upper_bounds_hold_and_prune_most_of_clustered_index(spark):
    matrix = make_vector_distributions()["clustered"]
    index = PivotIndex.build(table(spark, matrix), part_rows=100)
    upper_bounds = index.zones.ceilings(matrix[:200])
    scores = matrix[:200] @ matrix.T

    zone_by_key = {
        key: zone
        for zone, key in enumerate(
            zip(index.first_part, index.zones.pivot, strict=True)
        )
    }
    entries = index.entries.orderBy("vec_id").collect()
    assert (
        scores <= upper_bounds[:, [zone_by_key[row.part, row.pivot] for row in entries]]
    ).all()
    assert (upper_bounds >= np.sort(scores)[:, [-5]]).mean() < 0.3
    assert set(np.bincount([row.part for row in entries])) == {100}


def test_exact_search_excludes_only_invalid_rows(spark):
    vectors_df = make_edge_case_df(spark)
    actual = (
        PivotIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id < 5"), 9)
        .collect()
    )
    assert sorted(actual) == [
        (0, 1, 7, 2),
        (0, 2, 8, 2),
        (0, 3, 5, 0),
        (0, 4, 6, 0),
        (0, 5, 9, -1),
    ]


def test_hnsw_search_excludes_invalid_rows_and_zero_vectors(spark):
    vectors_df = make_edge_case_df(spark)
    actual = hnsw.search(
        hnsw.build(vectors_df), vectors_df.filter("vec_id < 7"), 9
    ).collect()
    assert sorted(actual) == [(0, 1, 7, 2), (0, 2, 8, 2), (0, 3, 9, -1)]


def test_nearest_neighbours_has_high_recall_and_exact_scores(spark, corpus_dir):
    stored_rows = sorted(
        read_stored_rows(corpus_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = to_multiset(
        list(
            brute_force_neighbors(
                np.array([row["embedding"] for row in stored_rows]), 20, 20
            )
        )
    )
    actual = to_multiset(plans.nearest_neighbours(spark, corpus_dir))
    assert (
        actual.total() == expected.total()
        and (actual & expected).total() > 0.95 * expected.total()
    )


@pytest.mark.parametrize("shape", make_vector_distributions(2))
def test_hnsw_meets_recall_threshold_across_shards(spark, shape):
    matrix = make_vector_distributions(8_000)[shape]
    vectors_df = table(spark, matrix)
    actual_df = hnsw.search(
        hnsw.build(vectors_df, shard_rows=4_000),
        vectors_df.filter("vec_id % 80 = 0"),
        20,
    )
    expected = [
        (query_id, int(vec_id))
        for query_id, _, vec_id, _ in brute_force_neighbors(matrix, 80, 20)
    ]
    assert (
        vectors.recall(
            actual_df, spark.createDataFrame(expected, "query_id long, vec_id long")
        )
        > 0.93
    )


def test_saved_hnsw_index_has_all_rows_and_links_within_layers(spark, tmp_path):
    vectors_df = table(spark, make_vector_distributions(600)["one common vector"])
    hnsw.build(vectors_df, links=4).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    nodes = index_df.orderBy("node").collect()

    assert sorted(vec_id for node in nodes for vec_id in node.vec_ids) == list(
        range(600)
    )
    assert nodes[0].level >= 2
    for node in nodes:
        layers = [0] * 4 + [level for level in range(node.level + 1) for _ in range(4)]
        links = [
            (layer, neighbour)
            for layer, neighbour in zip(layers, node.neighbours, strict=True)
            if neighbour >= 0
        ]
        assert len(set(links)) == len(links)
        assert all(
            nodes[neighbour].level >= layer and neighbour != node.node
            for layer, neighbour in links
        )
    assert hnsw.search(index_df, vectors_df.filter("vec_id = 0"), 3).count() == 3


@pytest.mark.parametrize("rows", [[], EDGE_CASE_VECTORS[:2]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors_df = make_edge_case_df(spark, rows)
    query_df = make_edge_case_df(spark, EDGE_CASE_VECTORS[:1])
    assert PivotIndex.build(vectors_df).search(query_df, 5).collect() == []
    assert hnsw.search(hnsw.build(vectors_df), query_df, 5).collect() == []
