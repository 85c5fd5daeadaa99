"""Predict an address's country from its coordinates, UTC offset, and postcode and phone number formats.

The model is naive Bayes, stored as a table of counts: training is one aggregation and prediction is one join, and
neither needs a bound on the number of countries or formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.casts import to_degrees, to_offset_minutes
from rosterline.functions.text import null_if_empty, shape
from rosterline.operators.joins import join_lookup

INPUT_COLUMNS = (
    "latitude",
    "longitude",
    "postcode",
    "timezone_offset",
    "phone",
    "cell",
)

# Smoothing: the assumed probability of a feature that was never observed for a country.
_UNSEEN_SHARE = 0.002

# A feature only counts towards countries that account for at least this fraction of its occurrences. Otherwise rare
# misspellings of a country would overfit their few addresses, and every address would be scored against all of them.
_MIN_SUPPORT = 0.01

# Added to every address so that one with no other features falls back to the most frequent country.
_BIAS_FEATURE = "0L"


def train(addresses: DataFrame) -> DataFrame:
    """Compute the log-scale ``evidence`` and ``prior`` for each observed feature (``clue``) and ``candidate`` country.

    Both are fixed-point numbers, so their sums do not depend on summation order.
    """
    labelled = addresses.filter("country IS NOT NULL").withColumnRenamed(
        "country", "candidate"
    )
    class_counts = labelled.groupBy("candidate").agg(F.count("*").alias("size"))
    pair_counts = (
        labelled.select("candidate", F.explode(_hash_features()).alias("clue"))
        .groupBy("candidate", "clue")
        .count()
    )
    feature_counts = pair_counts.groupBy("clue").agg(F.sum("count").alias("examples"))
    supported = (
        join_lookup(pair_counts, feature_counts, ["clue"])
        .filter(f"count >= {_MIN_SUPPORT} * examples")
        .drop("examples")
    )
    majority_class = class_counts.orderBy(F.desc("size"), "candidate").limit(1)
    return (
        join_lookup(supported, class_counts, ["candidate"])
        .unionByName(
            majority_class.selectExpr("*", f"{_BIAS_FEATURE} AS clue", "0L AS count")
        )
        .selectExpr(
            "clue",
            "candidate",
            f"CAST(1e6 * log1p(count / size / {_UNSEEN_SHARE}) AS BIGINT) AS evidence",
            "CAST(1e6 * ln(size) AS BIGINT) AS prior",
        )
    )


def predict(addresses: DataFrame, model: DataFrame, *key_columns: str) -> DataFrame:
    """Return ``key_columns``, ``predicted_country`` and ``confidence`` for each address. The key must be unique."""
    features = addresses.select(
        *key_columns,
        F.explode(F.array_append(_hash_features(), F.expr(_BIAS_FEATURE))).alias(
            "clue"
        ),
    )
    return (
        features.join(model, "clue", "left")
        .groupBy(*key_columns, "candidate")
        .agg(F.expr("exp((sum(evidence) + max(prior)) / 1e6) AS odds"))
        .groupBy(*key_columns)
        .agg(
            F.expr("max_by(candidate, struct(odds, candidate)) AS predicted_country"),
            F.expr("round(max(odds) / sum(odds), 6) AS confidence"),
        )
    )


def _hash_features() -> Column:
    """Return an array of hashed address features, skipping missing or malformed values."""
    latitude = to_degrees(F.trim("latitude"), 90)
    longitude = to_degrees(F.trim("longitude"), 180)
    features = [
        *(
            F.floor(latitude / cell_degrees) * 1000 + F.floor(longitude / cell_degrees)
            for cell_degrees in (5, 20)
        ),
        to_offset_minutes(F.trim("timezone_offset")),
        *(shape(null_if_empty(F.trim(name))) for name in ("postcode", "phone", "cell")),
    ]
    hashes = [
        F.when(value.isNotNull(), F.xxhash64(F.lit(index), value))
        for index, value in enumerate(features)
    ]
    return F.array_compact(F.array(*hashes))
