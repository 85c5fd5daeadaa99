"""Tests for the held-out accuracy and invariants of the ML models. All person records are synthetic."""

import random

import numpy as np
import pytest

from rosterline.learning import regions
from rosterline.plans import models
from tests.made_up import at, make_person, write_tables
from tests.support import (
    assert_same_rows,
    read_latest_records,
    collect_rows,
    read_stored_rows,
)


def test_matching_scores_every_pair_of_existing_records(spark, data_dir):
    record_ids = {
        record["record_id"] for record in read_stored_rows(data_dir, "person_records")
    }
    labels = read_stored_rows(data_dir, "match_labels")
    pairs = [
        pair
        for pair in labels
        if {pair["left_record_id"], pair["right_record_id"]} <= record_ids
    ]
    rows = {
        row["pair_id"]: row
        for row in collect_rows(models.learned_record_matching(spark, data_dir))
    }
    assert sorted(rows) == sorted(pair["pair_id"] for pair in pairs)
    for pair_id, row in rows.items():
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["held_out"] == (pair_id % 5 == 0)


def test_matching_is_accurate_symmetric_and_free_of_label_leakage(
    spark, data_dirs, tmp_path
):
    sample_dir = data_dirs["sample"]
    pairs = read_stored_rows(sample_dir, "match_labels")
    rows = collect_rows(models.learned_record_matching(spark, sample_dir))
    labels = {
        pair["pair_id"]: pair["is_match"]
        for pair in pairs
        if pair["is_match"] is not None
    }
    is_correct = [
        row["predicted"] == labels[row["pair_id"]]
        for row in rows
        if row["held_out"] and row["pair_id"] in labels
    ]
    assert np.mean(is_correct) >= 0.9

    for pair in pairs:
        pair["left_record_id"], pair["right_record_id"] = (
            pair["right_record_id"],
            pair["left_record_id"],
        )
        if pair["pair_id"] % 5 == 0:
            pair["is_match"] = not pair["is_match"]
    modified_dir = write_tables(
        tmp_path,
        match_labels=pairs[::-1],
        person_records=read_stored_rows(sample_dir, "person_records"),
    )
    assert_same_rows(
        collect_rows(models.learned_record_matching(spark, modified_dir)), rows
    )


def test_predicts_every_missing_or_held_out_country(spark, data_dir):
    accounts = read_latest_records(data_dir)
    expected = {
        account["login_uuid"]: account["country"]
        for account in accounts
        if account["country"] is None or account["login_uuid"].endswith(tuple("012"))
    }
    training_countries = {
        account["country"]
        for account in accounts
        if account["login_uuid"] not in expected
    }
    rows = collect_rows(models.impute_country(spark, data_dir))
    assert (
        len(rows) == len(expected)
        and {row["login_uuid"]: row["country"] for row in rows} == expected
    )
    for row in rows:
        assert (
            row["predicted_country"] in training_countries
            and 0 < row["confidence"] <= 1
        )
        assert row["held_out"] == (row["country"] is not None)


def test_country_imputation_is_accurate_on_held_out_accounts(spark, data_dirs):
    rows = collect_rows(models.impute_country(spark, data_dirs["sample"]))
    assert (
        np.mean(
            [
                row["predicted_country"] == row["country"]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.95
    )


def test_no_country_is_predicted_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, person_records=[make_person(1, login_uuid="a", postcode="123")]
    )
    assert models.impute_country(spark, data_dir).collect() == [
        ("a", False, None, None, None)
    ]


def assert_good_regions(rows: list[dict]) -> None:
    points = np.array([(row["latitude"], row["longitude"]) for row in rows])
    assigned_centroids = np.array(
        [(row["center_latitude"], row["center_longitude"]) for row in rows]
    )
    labels = np.array([row["region_id"] for row in rows])
    centroids = np.unique(assigned_centroids, axis=0)
    assert sorted(set(labels)) == list(range(len(centroids))) and len(centroids) == min(
        12, len(np.unique(points, axis=0))
    )

    squared_distances = np.square(points - assigned_centroids).sum(axis=1)
    assert np.allclose(
        squared_distances,
        np.square(points[:, None] - centroids[None]).sum(axis=2).min(axis=1),
    )
    updated_inertia = sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )
    assert 0.99 * squared_distances.sum() <= updated_inertia
    assert squared_distances.sum() <= points.var(axis=0).sum() * len(points) / 5


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_clustering_converges_to_local_optimum(spark, data_dirs, tables):
    assert_good_regions(
        collect_rows(models.location_clusters(spark, data_dirs[tables]))
    )


def test_no_regions_without_coordinates(spark, data_dirs):
    assert models.location_clusters(spark, data_dirs["empty"]).collect() == []


@pytest.mark.parametrize(("crowd", "remote"), [(0, 3), (0, 13), (20_000, 6)])
def test_clustering_covers_outliers_regardless_of_partitioning(spark, crowd, remote):
    rng = random.Random(1)
    rows = [(rng.gauss(10, 0.01), rng.gauss(10, 0.01)) for _ in range(crowd)]
    rows += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(remote)] * 2
    points_df = spark.createDataFrame(rows, "latitude double, longitude double")
    centroids = regions.fit_centroids(points_df)
    assert centroids == regions.fit_centroids(points_df.repartition(3))
    assert_good_regions(collect_rows(regions.assign_regions(points_df, centroids)))


def test_centroid_initialization_covers_small_clusters_in_imbalanced_data(spark):
    rng = random.Random(2)
    outliers = [(-80.0 + 15 * step, 170.0) for step in range(11)]
    dense_cluster = [
        (rng.gauss(10, 0.001), rng.gauss(10, 0.001)) for _ in range(30_000)
    ]
    points_df = spark.createDataFrame(
        dense_cluster + outliers, "latitude double, longitude double"
    )
    assert set(outliers) < set(regions.fit_centroids(points_df))


def test_anomalous_batches_are_flagged_with_reason(spark, tmp_path):
    rng, records = random.Random(4), []

    def add_batch(batch_id, size, delay_minutes=None, **overrides):
        landed_at = at(minutes=delay_minutes or rng.uniform(1, 10))
        for _ in range(size):
            values = {"nat": rng.choice("ABCDEF"), "gender": rng.choice("fm")}
            values["cell"] = "1" if rng.random() < 0.95 else None
            records.append(
                make_person(
                    len(records), at(), landed_at, batch_id, **values | overrides
                )
            )

    for index in range(400):
        add_batch(index, rng.randrange(1, 30))
    add_batch(900, 1, cell=None)
    add_batch(901, 25, cell=None)
    add_batch(902, 25, nat="F")
    add_batch(903, 20, delay_minutes=5000)
    add_batch(904, 9000)

    rows = collect_rows(
        models.learned_batch_anomalies(
            spark, write_tables(tmp_path, person_records=records)
        )
    )
    anomalies = {row["batch_id"]: row["reason"] for row in rows if row["unusual"]}
    assert anomalies == {901: "missing:cell", 902: "nat:F", 903: "delay", 904: "size"}


def test_every_batch_is_scored_once(spark, data_dir):
    batch_by_record = {
        record["record_id"]: record["batch_id"]
        for record in read_stored_rows(data_dir, "person_records")
    }
    rows = collect_rows(models.learned_batch_anomalies(spark, data_dir))
    assert sorted(row["batch_id"] for row in rows) == sorted(
        set(batch_by_record.values())
    )
    assert sum(row["records"] for row in rows) == len(batch_by_record) and all(
        row["score"] >= 0 for row in rows
    )
