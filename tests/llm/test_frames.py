"""Tests for the DataFrame helpers shared by corpus operators."""

from rosterline.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpus import make_documents_df, make_text
from tests.support import executed_plan, collect_sorted_values


def test_selects_deduplicated_rows_without_broadcast(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, [(n, make_text(n % 3, 40)) for n in range(9)])
    )
    assert "BroadcastExchange" not in executed_plan(deduped_df)
    assert collect_sorted_values(deduped_df, "doc_id") == [0, 1, 2]
