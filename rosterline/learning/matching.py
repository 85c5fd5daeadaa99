"""Record linkage: train on labelled pairs to predict whether two records refer to the same person.

The model is a logistic regression over per-field comparison features. Every comparison is symmetric, and a field that
is missing from either record counts as neither agreement nor disagreement.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.profile import email_key, phone_key
from rosterline.functions.text import normalize_name, null_if_empty

_FUZZY_MATCH_FIELDS = ("first_name", "last_name", "birthday")


def _comparison_fields() -> dict[str, Column]:
    return {
        "first_name": normalize_name("name_first"),
        "last_name": normalize_name("name_last"),
        "birthday": null_if_empty(F.substring(F.trim("dob_date"), 1, 10)),
        "gender": normalize_name("gender"),
        "account": null_if_empty("login_uuid"),
        "username": normalize_name("login_username"),
        "email": email_key(F.col("email")),
        # Compare only the trailing digits, which are the same with or without a country code.
        "cell": F.substring(phone_key(F.col("cell")), -7, 7),
        "phone": F.substring(phone_key(F.col("phone")), -7, 7),
        "national_id": normalize_name("id_value"),
        "street": normalize_name("street_name"),
    }


def compare_pairs(pairs: DataFrame, people: DataFrame) -> DataFrame:
    """Add ``features`` to each (``left_record_id``, ``right_record_id``) pair, dropping pairs with a missing record."""
    fields = _comparison_fields()
    records = people.select(
        "record_id", F.struct(*(value.alias(name) for name, value in fields.items()))
    ).distinct()
    predicates = [
        f"a.{name} {operator} b.{name}" for name in fields for operator in ("=", "<>")
    ]
    predicates += [
        f"levenshtein(a.{name}, b.{name}, 2) > 0" for name in _FUZZY_MATCH_FIELDS
    ]
    features = ", ".join(f"IF({predicate}, 1D, 0D)" for predicate in predicates)
    return (
        pairs.join(records.toDF("left_record_id", "a"), "left_record_id")
        .join(records.toDF("right_record_id", "b"), "right_record_id")
        .selectExpr(*pairs.columns, f"array({features}) AS features")
    )


def train(pair_features: DataFrame, model_path: str) -> None:
    """Fit the model on pairs with an ``is_match`` label and save it to ``model_path``, which must not exist yet."""
    labelled = pair_features.filter("is_match IS NOT NULL").select(
        "features", "is_match"
    )
    # One all-zero example per class smooths the base rate and keeps the fit well defined with one class or no labels.
    num_features = 2 * len(_comparison_fields()) + len(_FUZZY_MATCH_FIELDS)
    smoothing = pair_features.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {num_features})", "id = 1"
    )
    training_data = labelled.union(smoothing).select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("is_match").cast("double").alias("label"),
    )
    LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(training_data).save(
        model_path
    )


def score(pair_features: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model, adding ``score`` (the match probability) and ``predicted`` (``score >= 0.5``)."""
    scored = LogisticRegressionModel.load(model_path).transform(
        pair_features.withColumn("features", array_to_vector(F.col("features")))
    )
    # Round to six decimals to mask floating-point noise from summing gradients in nondeterministic order.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6).alias("score")
    return scored.select(
        *pair_features.drop("features").columns, probability
    ).withColumn("predicted", F.col("score") >= 0.5)
