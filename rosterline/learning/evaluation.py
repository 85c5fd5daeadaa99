"""Model evaluation on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def report_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> float | None:
    """Log and return the accuracy on ``held_out`` rows with a non-null label, or None if there are no such rows."""
    holdout = predictions.filter(F.col("held_out") & F.isnotnull(label_col))
    row_count, accuracy = holdout.agg(
        F.count("*"),
        F.avg(F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("int")),
    ).first()
    log.info(
        "accuracy of %s on %d held-out rows: %s", prediction_col, row_count, accuracy
    )
    return accuracy
