"""Test that JSON path profiling uses small Arrow batches regardless of partition size. All documents are synthetic."""

import json

from pyspark.sql import functions as F

from rosterline.operators.trees import profile_json_paths


def test_large_partition_is_profiled_in_small_batches(spark, monkeypatch):
    payload = json.dumps(
        {"padding": "x" * 10_000, "results": [{f"key{n}": n for n in range(50)}] * 2}
    ).encode()
    objects_df = spark.range(2_000, numPartitions=1).select(
        F.timestamp_seconds("id").alias("stored_at"), F.lit(payload).alias("payload")
    )
    original_map_in_arrow = type(objects_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            assert batch.nbytes < 5 << 20 and batch.num_rows < 11_000
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(objects_df), "mapInArrow", checked_map_in_arrow)
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    profile_df = profile_json_paths(objects_df, "results").selectExpr(
        "path",
        "json_type",
        "occurrences",
        "objects",
        "unix_seconds(first_seen)",
        "unix_seconds(last_seen)",
    )

    assert sorted(profile_df.collect()) == sorted(
        (f"key{n}", "number", 4_000, 2_000, 0, 1_999) for n in range(50)
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
