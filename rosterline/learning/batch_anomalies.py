"""Batch anomaly detection: fit a baseline on past batches and score new ones before they are loaded.

The signals are batch size, landing delay, missing-value rates, and the nationality and gender distributions. Each
signal is expressed in standard deviations, and the maximum is the anomaly score. Proportions are weighted by batch
size: two records without a cell number may be noise, while two hundred are significant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import micros_between
from rosterline.operators.joins import join_lookup

ANOMALY_THRESHOLD = 4.5

_DISTRIBUTION_COLUMNS = ("nat", "gender")
_COMPLETENESS_COLUMNS = (
    "name_last",
    "street_name",
    "country",
    "email",
    "login_uuid",
    "dob_date",
    "phone",
    "cell",
)

# Z-score of the 99th percentile of a normal distribution.
_NORMAL_P99 = 2.326


def profile_batches(people: DataFrame) -> DataFrame:
    """Return one row per batch, ``signal`` and ``value``, with the number of matching records in ``show``.

    Rows also carry the batch's size (``records``) and mean delay. Each batch has one row with the signal 'batch',
    which counts all of its records.
    """
    signals = [
        "('batch' AS signal, '' AS value)",
        *(f"('{name}' AS signal, {name} AS value)" for name in _DISTRIBUTION_COLUMNS),
        *(
            f"IF({name} <> '', NULL, ('missing' AS signal, '{name}' AS value))"
            for name in _COMPLETENESS_COLUMNS
        ),
    ]
    signal_counts = (
        people.withColumn(
            "delay", F.floor(micros_between("fetched_at", "landed_at") / 1_000_000)
        )
        .selectExpr(
            "record_id", "batch_id", "delay", f"array({', '.join(signals)}) AS signals"
        )
        .distinct()
        .selectExpr("batch_id", "delay", "inline(signals)")
        .filter("signal IS NOT NULL")
        .groupBy("batch_id", "signal", "value")
        .agg(F.count("*").alias("show"), F.avg("delay").alias("delay_seconds"))
    )
    batch_stats = signal_counts.filter("signal = 'batch'").selectExpr(
        "batch_id", "show AS records", "delay_seconds"
    )
    return signal_counts.drop("delay_seconds").join(batch_stats, "batch_id")


def fit_baseline(profiles: DataFrame) -> DataFrame:
    """Estimate the expected (``usual``) value proportions, log size and log delay, plus the ``spread`` of the last two.

    Size and delay are estimated from percentiles so that outliers in the training data do not skew the baseline.
    """
    total_records = profiles.filter("signal = 'batch'").agg(F.sum("records")).scalar()
    proportions = (
        profiles.filter("signal <> 'batch'")
        .groupBy("signal", "value")
        .agg(F.sum("show").alias("show"))
    )
    proportions = proportions.select(
        "signal", "value", (F.col("show") / (total_records + 1)).alias("usual")
    )
    max_tail_width = "greatest(p[2] - p[1], p[1] - p[0], 0.5)"
    metric_baselines = (
        _quantize_log_metrics(profiles)
        .groupBy("signal", "value", "measured")
        .count()
        .groupBy("signal", "value")
        .agg(F.expr("percentile(measured, array(0.01, 0.5, 0.99), count) AS p"))
        .selectExpr(
            "signal",
            "value",
            "p[1] AS usual",
            f"{max_tail_width} / {_NORMAL_P99} AS spread",
        )
    )
    return proportions.unionByName(metric_baselines, allowMissingColumns=True)


def score(
    profiles: DataFrame, model: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per batch with its anomaly ``score``, top signal (``reason``) and ``unusual`` flag."""
    proportions = (
        profiles.filter("signal <> 'batch'")
        .withColumn("measured", F.expr("show / records"))
        .drop("show")
    )
    # Square root of the binomial deviance. With many values, some will be frequent by chance, so the log of the expected
    # proportion is added as a multiple-comparisons penalty. Unseen values default to a proportion of one in a million.
    kl_divergence = "measured * ln(measured / usual) + coalesce((1 - measured) * ln((1 - measured) / (1 - usual)), 0)"
    excess_score = f"IF(measured > usual, sqrt(2 * greatest(records * ({kl_divergence}) + ln(usual), 0)), 0)"
    return (
        join_lookup(
            proportions.unionByName(_quantize_log_metrics(profiles)),
            model,
            ["signal", "value"],
        )
        .fillna(1e-6, "usual")
        .withColumn(
            "score",
            F.expr(
                f"round(IF(spread IS NULL, {excess_score}, abs(measured - usual) / spread), 4)"
            ),
        )
        .withColumn(
            "reason",
            F.expr(
                "IF(spread IS NULL, concat(signal, ':', coalesce(value, 'null')), signal)"
            ),
        )
        .groupBy("batch_id", "records", "delay_seconds")
        .agg(
            F.expr("max(score) AS score"),
            F.expr("max_by(reason, struct(score, reason)) AS reason"),
        )
        .withColumn("unusual", F.col("score") >= threshold)
    )


def _quantize_log_metrics(profiles: DataFrame) -> DataFrame:
    """Return log size and log delay rounded to 0.01, which limits them to a few thousand distinct values."""
    log_delay = "signum(delay_seconds) * log1p(abs(delay_seconds))"
    return profiles.filter("signal = 'batch'").selectExpr(
        "batch_id",
        "records",
        "delay_seconds",
        "value",
        f"stack(2, 'size', round(ln(records), 2), 'delay', round({log_delay}, 2)) AS (signal, measured)",
    )
