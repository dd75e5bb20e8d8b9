"""Track searches across successive snapshots to detect tracked keyword surges and trending episodes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import time_bucket, utc_day
from searchlens.functions.text import normalize_term
from searchlens.operators.joins import filter_by_keys
from searchlens.operators.trending import normalize_queries

ALERT_KEY = ("day", "region", "keyword")
SEARCH_KEY = ("region", "query")
SURGE_INCREASE_PCT = 500
EPISODE_GAP = timedelta(hours=6)


def deduplicate_alerts(alerts: DataFrame) -> DataFrame:
    """Deduplicate alerts by day, region and keyword. Reprocessing an alert is idempotent."""
    return alerts.groupBy(*ALERT_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("peak_increase").alias("peak_increase"),
        F.max("peak_volume").alias("peak_volume"),
    )


def keyword_alerts(
    trends: DataFrame, keyword_groups: DataFrame, min_increase: int = SURGE_INCREASE_PCT
) -> DataFrame:
    """Return one alert per UTC day, region and tracked keyword that rose by at least ``min_increase`` percent."""
    surges = normalize_queries(
        trends.filter(F.col("increase_percentage") >= min_increase)
    ).select(
        utc_day("collected_at").alias("day"),
        "region",
        F.col("query").alias("keyword"),
        F.col("collected_at").alias("first_seen"),
        F.col("increase_percentage").alias("peak_increase"),
        F.zeroifnull("search_volume").alias("peak_volume"),
    )
    return filter_by_keys(
        deduplicate_alerts(surges),
        keyword_groups.select(normalize_term("keyword")),
        "keyword",
    )


def deduplicate_sightings(sightings: DataFrame) -> DataFrame:
    """Deduplicate sightings by search and timestamp. Reprocessing a sighting is idempotent."""
    return sightings.groupBy(*SEARCH_KEY, "seen_at").agg(
        F.max("volume").alias("volume")
    )


def trend_sightings(trends: DataFrame) -> DataFrame:
    """Return one row per region, normalized query and collection timestamp, with its maximum volume."""
    return deduplicate_sightings(
        normalize_queries(trends).select(
            *SEARCH_KEY,
            F.col("collected_at").alias("seen_at"),
            F.zeroifnull("search_volume").alias("volume")
        )
    )


def bucket_sightings(sightings: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Aggregate sightings by search, day and time bucket of length ``gap``. A bucket never spans two episodes."""
    if gap < timedelta(seconds=1):
        raise ValueError("gap must be at least a second.")
    bucket = time_bucket("seen_at", int(gap.total_seconds()))
    return sightings.groupBy(
        *SEARCH_KEY, utc_day("seen_at").alias("day"), bucket.alias("slot")
    ).agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count("*").alias("sightings"),
        F.max("volume").alias("peak_volume"),
    )


def trend_episodes(buckets: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Sessionize each search's time buckets into episodes. Inactivity longer than ``gap`` starts a new episode.

    An episode stores its buckets in ``slots`` so it can be extended without the raw sightings. Buckets only gain
    sightings, so the most complete version of each is used. Window partition size is bounded by the time range covered.
    """
    time_range_aggs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    peak_agg = F.max("peak_volume").alias("peak_volume")
    buckets = buckets.groupBy(*SEARCH_KEY, "day", "slot").agg(
        *time_range_aggs, F.max("sightings").alias("sightings"), peak_agg
    )
    buckets_agg = F.sort_array(
        F.collect_list(F.struct(*buckets.drop(*SEARCH_KEY).columns))
    ).alias("slots")
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("first_seen")
    inactivity_micros = F.unix_micros("first_seen") - F.unix_micros(
        F.lag("last_seen").over(search_window)
    )
    return (
        buckets.withColumn(
            "restarts", inactivity_micros > gap // timedelta(microseconds=1)
        )
        .withColumn("episode", F.count_if("restarts").over(search_window))
        .groupBy(*SEARCH_KEY, "episode")
        .agg(
            *time_range_aggs,
            F.sum("sightings").alias("sightings"),
            peak_agg,
            buckets_agg
        )
        .drop("episode")
    )
