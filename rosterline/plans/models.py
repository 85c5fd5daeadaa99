"""Plans that train a model on the person records and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.learning import batch_anomalies, country, matching, regions
from rosterline.learning.evaluation import report_accuracy
from rosterline.operators.latest import get_latest_accounts
from rosterline.plans.workspace import create_scratch_warehouse
from rosterline.session import materialize, scratch_folder
from rosterline.sources.dataset import Dataset


def learned_record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a record linkage model on labelled pairs, holding out every fifth pair, and score all pairs."""
    dataset = Dataset(spark, data_dir)
    model_folder = scratch_folder(spark, "matcher")
    pairs = dataset.table("match_labels").withColumn(
        "held_out", F.expr("pair_id % 5 = 0")
    )
    features = materialize(matching.compare_pairs(pairs, dataset.people()))
    matching.train(features.filter("NOT held_out"), model_folder)
    predictions = matching.score(features, model_folder)
    report_accuracy(predictions, "is_match", "predicted")
    return predictions.select("pair_id", "held_out", "score", "predicted")


def impute_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the country for accounts missing one and for a holdout set selected by the last UUID digit."""
    held_out = F.expr("country IS NOT NULL AND right(login_uuid, 1) IN ('0', '1', '2')")
    people = Dataset(spark, data_dir).people()
    accounts = materialize(
        get_latest_accounts(people, "country", *country.INPUT_COLUMNS).withColumn(
            "held_out", held_out
        )
    )
    model = create_scratch_warehouse(
        spark, {"country_model": country.train(accounts.filter("NOT held_out"))}
    ).read("country_model")
    accounts_to_score = accounts.filter("held_out OR country IS NULL")
    predictions = materialize(
        country.predict(accounts_to_score, model, "login_uuid", "held_out", "country")
    )
    report_accuracy(predictions, "country", "predicted_country")
    return predictions


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster account coordinates into twelve regions and assign each account to the nearest centroid."""
    points = materialize(regions.account_locations(Dataset(spark, data_dir).people()))
    return regions.assign_regions(points, regions.fit_centroids(points))


def learned_batch_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline of batch size, delay, missing values and value distribution, and score each batch against it."""
    batch_profiles = materialize(
        batch_anomalies.profile_batches(Dataset(spark, data_dir).people())
    )
    model = create_scratch_warehouse(
        spark, {"batch_model": batch_anomalies.fit_baseline(batch_profiles)}
    ).read("batch_model")
    return batch_anomalies.score(batch_profiles, model)
