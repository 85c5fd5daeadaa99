import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rosterline.sinks.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a large UTC offset to expose time zone dependencies. Tasks get one retry."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataDirs(dict):
    """Resolves the sample directory lazily, so tests that do not need the sample can run without it."""

    def __missing__(self, name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to input directories: the external sample, handwritten edge cases and empty tables."""
    return DataDirs(
        awkward=made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
        ),
        empty=made_up.write_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def feed(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("feed"), **made_up.make_small_feed()
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Simulate a large table with a few thousand rows: no auto-broadcast, tiny partitions and low skew thresholds."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key, value in original_conf.items():
        spark.conf.set(key, value)
