"""Compare each plan's output with its DuckDB reference query."""

from importlib import resources

import pytest

from rosterline import plans
from rosterline.operators import sequences
from tests.support import assert_matches_sql

PLANS_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in (resources.files(plans) / "sql").iterdir()
    if file.is_file()
)


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        plans.catalog()[name](spark, data_dir), plans.expected_sql(name), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "address_history",
        "fetch_outages",
        "profile_change_feed",
        "stratified_account_sample",
    ],
)
def test_plan_matches_reference_sql_when_hot_keys_are_split(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(sequences, "SLICE_ROWS", 2)
    data_dir = data_dirs["awkward"]
    assert_matches_sql(
        plans.catalog()[name](spark, data_dir), plans.expected_sql(name), data_dir
    )
