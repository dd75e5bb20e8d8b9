"""Queries that run an incremental job from scratch over all landed data and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from searchlens.sources import files
from searchlens.sources.landing import read_landed, stream_landed
from searchlens.sources.scratch import create_scratch_folder
from searchlens.sources.tables import Table
from searchlens.streaming import interest, trending


def _create_workspace(spark: SparkSession, *table_names: str) -> tuple:
    """Return one table per name, followed by a checkpoint path, all in a new scratch folder."""
    folder = create_scratch_folder(spark, "stream")
    return *(Table(path=files.join(folder, name)) for name in table_names), files.join(
        folder, "checkpoint"
    )


def _stream_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return stream_landed(spark, folder, "trending_snapshots")


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed responses, deduplicated by request, and return the bronze table."""
    bronze, checkpoint = _create_workspace(spark, "bronze")
    interest.follow_batches(
        stream_landed(spark, folder, "interest_batches"), bronze, checkpoint
    )
    return bronze.read(spark)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Process all bronze rows incrementally and return the resulting gold table."""
    silver, gold, checkpoint = _create_workspace(spark, "silver", "gold")
    interest.follow_bronze(
        stream_landed(spark, folder, "interest_bronze"), silver, gold, checkpoint
    )
    return gold.read(spark).drop("updated_at")


def stream_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flattened trends from all snapshots, flagged for shopping intent."""
    trends, malformed, checkpoint = _create_workspace(spark, "trends", "malformed")
    trending.follow_snapshots(
        _stream_snapshots(spark, folder), trends, malformed, checkpoint
    )
    return trends.read(spark)


def stream_hourly_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend count and total search volume per hour, region and category."""
    totals, checkpoint = _create_workspace(spark, "totals")
    trending.follow_hourly_volume(_stream_snapshots(spark, folder), totals, checkpoint)
    return totals.read(spark).drop("stream_id", "batch_id")


def stream_keyword_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per day and region for each tracked keyword that surged."""
    alerts, checkpoint = _create_workspace(spark, "alerts")
    keyword_groups = read_landed(spark, folder, "keyword_groups")
    trending.follow_keyword_alerts(
        _stream_snapshots(spark, folder), keyword_groups, alerts, checkpoint
    )
    return alerts.read(spark)


def stream_trend_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise trend observations and return the trending episodes per query and region."""
    observations, episodes, checkpoint = _create_workspace(
        spark, "sightings", "episodes"
    )
    trending.follow_trend_episodes(
        _stream_snapshots(spark, folder), observations, episodes, checkpoint
    )
    return episodes.read(spark).drop("slots")
