"""Classify series as steady, seasonal, fad, low or declining, using analysts' chart reviews as training labels."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.text import normalize_term
from searchlens.models.evaluation import (
    Classification,
    score_classification,
    time_split,
)
from searchlens.operators.joins import join_null_safe
from searchlens.operators.ranking import top_n_rows
from searchlens.operators.signals import build_scorecard
from searchlens.schemas import SERIES_KEY
from searchlens.sources.scratch import materialize

FEATURES = (
    "avg_interest",
    "peak_interest",
    "zero_share",
    "spike_count",
    "r2",
    "repeat_share",
    "peak_ratio",
    "yearly_change",
    "strong_share",
)


def series_features(points: DataFrame, min_points: int) -> DataFrame:
    """Build demand-signal features for series with at least ``min_points`` points. Null features are set to 0."""
    return (
        build_scorecard(points)
        .filter(F.col("data_points") >= min_points)
        .withColumns(
            {
                "peak_ratio": F.try_divide("peak_interest", "avg_interest"),
                "yearly_change": F.try_divide(F.col("slope") * 12, "mean_interest"),
                "strong_share": F.try_divide("strong_years", "full_years"),
            }
        )
        .select(
            *SERIES_KEY,
            *(F.zeroifnull(name).cast("double").alias(name) for name in FEATURES)
        )
    )


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest labelled review for each series."""
    labelled = reviews.filter(F.col("label").isNotNull()).withColumn(
        "keyword", normalize_term("keyword")
    )
    latest = top_n_rows(
        labelled, [F.desc("reviewed_at"), F.desc("review_id")], 1, per=SERIES_KEY
    )
    return latest.select(*SERIES_KEY, "label", "reviewed_at")


def _predict(examples: DataFrame, seed: int) -> DataFrame:
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    train = assembled.filter(F.col("split") == "train")
    # handleInvalid="keep" adds an extra class. A binary model holds a reference to the session, and Spark 4.1 then
    # fails to serialize it for the executors if that session has ever observed metrics.
    indexer = StringIndexer(
        inputCol="label", outputCol="class", handleInvalid="keep"
    ).fit(train)
    if len(indexer.labels) < 2:
        return examples.withColumn(
            "predicted_label", F.lit(next(iter(indexer.labels), None)).cast("string")
        )
    model = RandomForestClassifier(
        labelCol="class", numTrees=40, maxDepth=5, seed=seed
    ).fit(indexer.transform(train))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=indexer.labels
    )
    return label_converter.transform(model.transform(assembled))


def classify_series(
    points: DataFrame,
    reviews: DataFrame,
    test_from: datetime,
    min_points: int = 52,
    seed: int = 7,
) -> Classification:
    """Train a random forest on reviews before ``test_from``, classify all series, and evaluate on later reviews.

    A random forest is robust to the label noise in reviews and needs no feature scaling.
    """
    examples = join_null_safe(
        series_features(points, min_points),
        get_latest_labels(reviews),
        SERIES_KEY,
        "left",
    )
    split = time_split(F.col("label"), F.col("reviewed_at"), test_from)
    predictions = _predict(
        materialize(examples.withColumn("split", split), "series-features"), seed
    )
    return score_classification(
        predictions.select(*SERIES_KEY, "split", "label", "predicted_label"),
        "predicted_label",
    )
