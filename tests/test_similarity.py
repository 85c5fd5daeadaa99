"""Tests for similarity joins in small and oversized blocks. All names and accounts are synthetic."""

import itertools

import pytest

from rosterline.operators.similarity import TILE_ROWS, find_similar_pairs
from rosterline.reports.overlaps import find_likely_duplicates
from tests.made_up import make_flat_people_df, make_person
from tests.support import executed_plan
from tests.test_operators import brute_force_similar_pairs

ITEMS_SCHEMA = "id string, block string, text string"


def collect_similar_pairs(spark, items, tile_rows):
    return sorted(
        map(
            tuple,
            find_similar_pairs(
                spark.createDataFrame(items, ITEMS_SCHEMA), tile_rows
            ).collect(),
        )
    )


def test_small_blocks_shuffle_once_and_skip_key_generation(spark, as_if_large):
    items_df = spark.range(1000).selectExpr(
        "string(id) AS id", "string(id % 100) AS block", "concat('name ', id) AS text"
    )
    plan = executed_plan(find_similar_pairs(items_df))
    assert (
        plan.count("- Exchange hashpartitioning(block") == 1 and "Generate" not in plan
    )


def test_oversized_block_join_keys_are_not_broadcast(spark):
    items_df = spark.range(TILE_ROWS + 1).selectExpr(
        "string(id) AS id", "'block' AS block", "concat('name ', id) AS text"
    )
    assert "SortMergeJoin [key" in executed_plan(find_similar_pairs(items_df))


@pytest.mark.parametrize("tile_rows", [1, 20, 63])
def test_pairs_match_brute_force_regardless_of_tile_size(spark, tile_rows):
    texts = [
        "".join(letters)
        for length in range(6)
        for letters in itertools.product("a😀", repeat=length)
    ]
    blocks = {"lone": ["a"], "small": texts[::7] * 2 + ["ab", "ba"], "large": texts}
    items = [
        (f"{block}-{i}", block, text)
        for block, block_texts in blocks.items()
        for i, text in enumerate(block_texts)
    ]
    assert collect_similar_pairs(spark, items, tile_rows) == brute_force_similar_pairs(
        items
    )


def test_key_join_matches_two_edits_at_any_position(spark):
    def generate_single_edits(text):
        edits = itertools.product(range(len(text) + 1), ["", "x"], [0, 1])
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos, inserted, num_deleted in edits
        }

    items = [
        (text, "block", text)
        for text in {
            edited_twice
            for edited_once in generate_single_edits("abcdefghijkl")
            for edited_twice in generate_single_edits(edited_once)
        }
    ]
    key_join_pairs = collect_similar_pairs(spark, items, tile_rows=1)
    assert sum("abcdefghijkl" in pair for pair in key_join_pairs) == len(items) - 1
    assert key_join_pairs == collect_similar_pairs(spark, items, tile_rows=len(items))


@pytest.mark.parametrize("strangers", [0, TILE_ROWS])
def test_duplicate_records_match_once_and_incomplete_records_are_skipped(
    spark, strangers
):
    def make_account(record_id, uuid, first_name, birth_date="1990-01-01"):
        return make_person(
            record_id,
            login_uuid=uuid,
            name_first=first_name,
            name_last="Lee",
            dob_date=birth_date,
        )

    records = [
        make_account(0, "a", "Former"),
        *[make_account(1, "a", "Ann")] * 2,
        make_account(2, "b", " ANNA "),
    ]
    records += [
        make_account(3, None, "Ann"),
        make_account(4, "c", None),
        make_account(5, "d", " "),
    ]
    records += [
        make_account(6, uuid, "Ann", birth_date)
        for uuid, birth_date in zip("efgh", [None, None, "", ""], strict=True)
    ]
    records += [
        make_account(10 + i, f"z{i}", chr(0x4E00 + i) * 3) for i in range(strangers)
    ]
    assert find_likely_duplicates(make_flat_people_df(spark, records)).collect() == [
        ("a", "b", "1990-01-01", 1)
    ]
