"""Time-based train/test splitting and classifier evaluation."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import run_time
from searchlens.reporting import log
from searchlens.sources.scratch import new_scratch_table_path, write_with_metrics


@dataclass(frozen=True)
class Classification:
    """Predictions for all rows, with the size and accuracy of the ``test`` split. Accuracy is None if it is empty."""

    predictions: DataFrame
    test_rows: int
    accuracy: float | None


def time_split(label: Column, labelled_at: Column, test_from: datetime) -> Column:
    """Return ``unlabelled`` for a null label, ``test`` if labelled at or after ``test_from``, otherwise ``train``."""
    in_test_period = labelled_at >= F.lit(run_time(test_from))
    return (
        F.when(label.isNull(), "unlabelled")
        .when(in_test_period, "test")
        .otherwise("train")
    )


def score_classification(predictions: DataFrame, prediction_col: str) -> Classification:
    """Materialize predictions and log the accuracy of ``prediction_col`` against ``label`` on the ``test`` split."""
    is_test = F.col("split") == "test"
    materialized, metrics = write_with_metrics(
        predictions,
        new_scratch_table_path(predictions.sparkSession, "predictions"),
        test_rows=F.count_if(is_test),
        accuracy=F.avg(
            F.when(
                is_test, F.col("label").eqNullSafe(F.col(prediction_col)).cast("int")
            )
        ),
    )
    log.info(
        "Accuracy of %s on %d test rows: %s",
        prediction_col,
        metrics["test_rows"],
        metrics["accuracy"],
    )
    return Classification(materialized, **metrics)
