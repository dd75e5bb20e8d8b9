"""Similarity, clustering, classification and forecasting queries over interest series and trends."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from searchlens.models import (
    clusters,
    forecast,
    series_types,
    similarity,
    trend_categories,
)
from searchlens.queries.series import clean_points
from searchlens.sources.landing import read_landed
from searchlens.sources.snapshots import read_trends

FORECAST_ORIGIN = date(2025, 9, 28)
TEST_REVIEWS_FROM = datetime(2026, 1, 6, tzinfo=timezone.utc)
TEST_TRENDS_FROM = datetime(2025, 12, 25, tzinfo=timezone.utc)


def similar_series(
    spark: SparkSession, folder: str, first_year: int = 2024, last_year: int = 2025
) -> DataFrame:
    """For each keyword, find the five keywords in the same geo with the most similar interest series."""
    return similarity.similar_series(clean_points(spark, folder), first_year, last_year)


def series_type_classifier(
    spark: SparkSession, folder: str, test_from: datetime = TEST_REVIEWS_FROM
) -> DataFrame:
    """Predict each series' type with a classifier trained on analyst reviews, and log the holdout accuracy."""
    reviews = read_landed(spark, folder, "series_reviews")
    return series_types.classify_series(
        clean_points(spark, folder), reviews, test_from
    ).predictions


def seasonal_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group the series into eight clusters by annual seasonality."""
    return clusters.cluster_by_seasonality(clean_points(spark, folder))


def interest_forecast(
    spark: SparkSession, folder: str, origin: date = FORECAST_ORIGIN
) -> DataFrame:
    """Return each series' forecasts and actuals for the quarter after ``origin``, and log the forecast error."""
    return forecast.backtest(clean_points(spark, folder), origin).forecasts


def trend_category_classifier(
    spark: SparkSession, folder: str, test_from: datetime = TEST_TRENDS_FROM
) -> DataFrame:
    """Predict each trend's category with a classifier trained on labelled trends, and log accuracy on later trends."""
    trends = read_trends(
        read_landed(spark, folder, "trending_snapshots"),
        "query",
        "categories",
        "trend_breakdown",
    )
    return trend_categories.classify_trends(trends, test_from).predictions
