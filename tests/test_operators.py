"""Compare each skew-handling operator with a naive reference implementation."""

import itertools
import random
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rosterline.operators import components, similarity
from rosterline.operators.components import connected_components
from rosterline.operators.joins import join_lookup
from rosterline.operators.membership import BloomFilter
from rosterline.operators.sequences import Lead, Lag, RunningSum, with_sequence_columns
from rosterline.plans import analysis
from rosterline.session import scratch_folder
from tests.support import (
    assert_same_rows,
    executed_plan,
    read_latest_records,
    collect_rows,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 2000) END AS key"
    return spark.range(30_000).selectExpr(
        "id", key_expr, "id % 2 AS day", "IF(id % 5 = 0, NULL, id % 7) AS value"
    )


@pytest.mark.parametrize("slice_rows", [1, 50, 10**9])
def test_sequence_columns_match_window_functions(skewed, as_if_large, slice_rows):
    value = F.col("value")
    sequence_columns = {
        "before": Lag(value),
        "after": Lead(value),
        "total": RunningSum(F.col("id")),
    }
    window = "OVER (PARTITION BY key ORDER BY day, id)"
    expected_df = skewed.selectExpr(
        "*",
        f"lag(value) {window} AS before",
        f"lead(value) {window} AS after",
        f"sum(id) {window} AS total",
    )
    actual_df = with_sequence_columns(
        skewed, ["key"], ["day", "id"], sequence_columns, slice_rows=slice_rows
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_sequence_columns_spread_hot_key_across_partitions(skewed, as_if_large):
    numbered_df = with_sequence_columns(
        skewed, ["key"], ["day", "id"], {"place": RunningSum(F.lit(1))}, slice_rows=50
    )
    partitions = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("place"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 30_000 / 5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_is_null_safe_and_splits_skewed_partitions(
    skewed, as_if_large, how
):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"], how)
    assert "skew=true" in executed_plan(joined_df)
    assert joined_df.count() == (0 if how == "left_anti" else 30_000)


@pytest.mark.parametrize("one_task_edges", [0, 500, 100_000])
def test_connected_components_match_breadth_first_search(
    spark, as_if_large, monkeypatch, one_task_edges
):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(3000)]
    edges += [(-(2**63), -node) for node in range(1, 3000)]
    edges += [
        (rng.randrange(10_000, 13_000), rng.randrange(10_000, 13_000))
        for _ in range(2000)
    ]
    edges += [(2**63 - 1, 2**63 - 1), edges[0], edges[0][::-1]]

    neighbours = defaultdict(set)
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    expected, unvisited = set(), set(neighbours)
    while unvisited:
        members = frontier = {unvisited.pop()}
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - members
        ):
            members = members | frontier
        unvisited -= members
        expected.add(tuple(sorted(members)))

    monkeypatch.setattr(components, "ONE_TASK_EDGES", one_task_edges)
    labels_df = connected_components(
        spark.createDataFrame(edges, "source bigint, target bigint")
    )
    actual = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert {tuple(nodes) for _, nodes in actual} == expected


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_similar_pairs(items: list[tuple]) -> list[tuple]:
    blocks = defaultdict(list)
    for item_id, block, text in sorted(items):
        blocks[block].append((item_id, text))
    return sorted(
        (left_id, right_id, block, distance)
        for block, members in blocks.items()
        for (left_id, left_text), (right_id, right_text) in itertools.combinations(
            members, 2
        )
        if abs(len(left_text) - len(right_text)) <= 2
        and (distance := edit_distance(left_text, right_text)) <= 2
    )


def test_similar_pairs_match_brute_force(spark, as_if_large):
    rng, alphabet = random.Random(2), "abé😀 "

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *alphabet])
                + text[position + rng.randrange(2) :]
            )
        return text

    items = []
    for block, size in {"small": 60, "medium": 300, "large": 1800}.items():
        names = [
            "".join(rng.choices(alphabet, k=rng.randrange(1, 22)))
            for _ in range(size // 10)
        ]
        items += [
            (f"{block}-{index}", block, add_typos(rng.choice(names)))
            for index in range(size)
        ]

    pairs_df = similarity.find_similar_pairs(
        spark.createDataFrame(items, "id string, block string, text string"),
        tile_rows=2,
    )
    assert sorted(map(tuple, pairs_df.collect())) == brute_force_similar_pairs(items)


def test_fuzzy_duplicates_match_brute_force_blocked_by_birth_date(spark, data_dir):
    items = []
    for account in read_latest_records(data_dir):
        first, last = (
            (account[column] or "").strip(" ").lower()
            for column in ("name_first", "name_last")
        )
        if first and last and account["dob_date"]:
            items.append(
                (account["login_uuid"], account["dob_date"][:10], f"{first} {last}")
            )
    assert sorted(
        map(tuple, analysis.fuzzy_duplicate_accounts(spark, data_dir).collect())
    ) == brute_force_similar_pairs(items)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    names_df = spark.range(200_000).selectExpr(
        "id < 100000 AS member", "concat('user', id) AS name"
    )
    bloom_filter = BloomFilter.build(
        names_df.filter("member"), "name", str(tmp_path / "filter")
    )
    positives = dict(
        bloom_filter.screen(names_df, "name", "maybe")
        .groupBy("member")
        .agg(F.count_if("maybe"))
        .collect()
    )
    assert positives[True] == 100_000 and positives[False] < 1000
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 4 * 100_000
    )


def test_scratch_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert scratch_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(cluster_session, "x")
