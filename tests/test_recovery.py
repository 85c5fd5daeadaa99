"""Check that jobs produce the same results after task failures and loss of cached blocks."""

import pytest
from pyspark import TaskContext

from rosterline import plans
from rosterline.sinks.warehouse import Warehouse
from rosterline.sources.dataset import Dataset
from tests.support import assert_matches_sql


def fail_first_attempt(df):
    """Wrap ``df`` so that each task fails on its first attempt, after emitting all of its rows."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


@pytest.mark.parametrize(
    "name", ["extract_job", "identity_clusters", "stream_drop_repeats"]
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, data_dirs, monkeypatch, name
):
    read_table = Dataset.table
    monkeypatch.setattr(
        Dataset,
        "table",
        lambda dataset, table: fail_first_attempt(read_table(dataset, table)),
    )
    data_dir = data_dirs["awkward"]
    assert_matches_sql(
        plans.catalog()[name](spark, data_dir), plans.expected_sql(name), data_dir
    )


@pytest.mark.parametrize("name", ["golden_people", "stream_hourly_intake"])
def test_cached_blocks_lost_before_commit_are_recomputed(
    spark, data_dirs, monkeypatch, name
):
    def evict_cache_and_commit(*args, **kwargs):
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
            block_manager_master.removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_commit(*args, **kwargs)

    original_commit = Warehouse.commit
    evicted_rdd_ids = []
    monkeypatch.setattr(Warehouse, "commit", evict_cache_and_commit)
    data_dir = data_dirs["awkward"]
    assert_matches_sql(
        plans.catalog()[name](spark, data_dir), plans.expected_sql(name), data_dir
    )
    assert evicted_rdd_ids
