"""Digests, rankings, reports and exports of the trending snapshots."""

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import digests, sketches, trending
from searchlens.plans import snapshots
from searchlens.sources.landing import read_landed
from searchlens.sources.scratch import create_scratch_folder
from searchlens.sources.snapshots import read_trends


def _read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "trending_snapshots")


def _load_trends(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    return read_trends(_read_snapshots(spark, folder), *fields)


def scan_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return one typed row per trend, with its position in the snapshot. Malformed snapshots are quarantined."""
    return snapshots.scan_snapshots(_read_snapshots(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest snapshot per region, flagging the latest overall."""
    return digests.get_latest_snapshots_by_region(_read_snapshots(spark, folder))


def flatten_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Return one flattened record per trend, with no nulls or arrays."""
    return trending.flatten_trending(_load_trends(spark, folder))


def trending_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 15 trends in each snapshot."""
    return digests.trending_digest(_read_snapshots(spark, folder))


def realtime_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10 real-time searches in each snapshot."""
    return digests.realtime_digest(_read_snapshots(spark, folder))


def trending_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend count, total search volume and mean percentage increase per snapshot."""
    return digests.trending_summary(_read_snapshots(spark, folder))


def category_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent categories per region, with sample queries."""
    return trending.category_frequency(
        _load_trends(spark, folder, "query", "categories")
    )


def related_query_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 15 most frequent related queries per region."""
    return trending.related_query_frequency(
        _load_trends(spark, folder, "trend_breakdown")
    )


def category_combo_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 10 most frequent category combinations per region."""
    return trending.category_combo_frequency(_load_trends(spark, folder, "categories"))


def top_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 trends by search volume per region."""
    return trending.top_by_volume(
        _load_trends(spark, folder, "query", "search_volume", "increase_percentage")
    )


def retail_by_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trends whose query or related queries indicate shopping intent."""
    return trending.retail_by_context(
        _load_trends(
            spark, folder, "query", "search_volume", "categories", "trend_breakdown"
        )
    )


def retail_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 shopping trends by search volume per region, matching on the query only."""
    return trending.retail_by_query(
        _load_trends(spark, folder, "query", "search_volume", "increase_percentage")
    )


def trend_week_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare search volume week over week per region and category."""
    return trending.week_comparison(
        _load_trends(spark, folder, "query", "search_volume", "categories")
    )


def approx_distinct_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct related queries per region, by day and overall."""
    return sketches.approx_distinct_queries(
        _load_trends(spark, folder, "trend_breakdown")
    )


def approx_frequent_related(spark: SparkSession, folder: str) -> DataFrame:
    """Return the related queries that account for at least 0.1% of the whole feed, with approximate counts."""
    return sketches.approx_frequent_related(
        _load_trends(spark, folder, "trend_breakdown")
    )


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the snapshots as JSON and return the archive status of each."""
    return snapshots.archive_snapshots(
        _read_snapshots(spark, folder), create_scratch_folder(spark, "exports")
    ).account


def trending_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report totals, top queries, categories, related queries and shopping matches across the whole feed."""
    return snapshots.trending_report(_read_snapshots(spark, folder))


def retail_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export all flattened trends and the shopping subset as CSV, then read back and return the subset."""
    return snapshots.export_retail(
        _read_snapshots(spark, folder), create_scratch_folder(spark, "exports")
    ).retail
