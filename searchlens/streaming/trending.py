"""Incrementally update the trends, hourly totals, alerts and episodes tables as snapshot files arrive.

Files can arrive days late and must still be processed in full, so there is no watermark. The tables are partitioned
by day, and a batch rewrites only the partitions that it changes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.actions import run_concurrently
from searchlens.functions.dates import utc_day
from searchlens.operators import episodes, trending
from searchlens.operators.episodes import EPISODE_GAP, SEARCH_KEY, SURGE_INCREASE_PCT
from searchlens.operators.joins import join_null_safe
from searchlens.plans.merging import merge_partitions, replace_rows, stage
from searchlens.sources import files
from searchlens.sources.periods import PartitionSpec
from searchlens.sources.snapshots import malformed_snapshots, read_trends
from searchlens.sources.tables import Table
from searchlens.streaming.runner import run_foreach_batch, run_file_sink, stream_id


def follow_snapshots(
    snapshots: DataFrame, trends: Table, quarantine: Table, checkpoint: str
) -> None:
    """Append each file's flattened trends, with an ``is_retail`` flag, exactly once. Quarantine malformed files."""
    flattened_df = trending.flatten_trending(read_trends(snapshots)).withColumn(
        "is_retail", trending.query_has_shopping_term()
    )
    run_concurrently(
        snapshots.sparkSession,
        lambda: run_file_sink(flattened_df, files.join(checkpoint, "trends"), trends),
        lambda: run_file_sink(
            malformed_snapshots(snapshots),
            files.join(checkpoint, "malformed"),
            quarantine,
        ),
    )


def add_hourly_volume(
    trends: DataFrame, query_id: str, batch_id: int, totals: Table
) -> None:
    """Add a batch of trends to the hourly totals. Rows record their last batch id to avoid double counting on replay.

    Batch ids are only comparable within one streaming query, so batches from any other query are rejected.
    """
    spark = trends.sparkSession
    if totals.exists(spark):
        existing_query_id, last_batch_id = (
            totals.read(spark).agg(F.max("stream_id"), F.max("batch_id")).first()
        )
        if existing_query_id not in (None, query_id):
            raise ValueError(
                f"{totals} was filled through another checkpoint, so files would be counted twice."
            )
        if last_batch_id == batch_id:
            return
        if last_batch_id is not None and last_batch_id > batch_id:
            raise ValueError(
                f"{totals} is ahead of this checkpoint, so files would be counted twice."
            )

    def merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("trend_count", "total_volume")]
        grouped = existing_df.unionByName(incoming_df).groupBy(
            "hour_start", "region", "category", "stream_id"
        )
        return grouped.agg(*sums, F.max("batch_id").alias("batch_id"))

    batch_metadata = {
        "stream_id": F.lit(query_id),
        "batch_id": F.lit(batch_id).cast("long"),
    }
    incoming_df = trending.hourly_volume(trends).withColumns(batch_metadata)
    merge_partitions(
        totals, incoming_df, PartitionSpec("hour_start", "day"), merge_totals
    )


def follow_hourly_volume(snapshots: DataFrame, totals: Table, checkpoint: str) -> None:
    """Maintain trend counts and search volume per hour, region and category, counting each file once."""
    trends = read_trends(snapshots, "search_volume", "categories")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_hourly_volume(
            batch_df, stream_id(batch_df.sparkSession, checkpoint), batch_id, totals
        )

    run_foreach_batch(trends, checkpoint, process_batch)


def follow_keyword_alerts(
    snapshots: DataFrame,
    keyword_groups: DataFrame,
    alerts: Table,
    checkpoint: str,
    min_increase: int = SURGE_INCREASE_PCT,
) -> None:
    """Upsert one surge alert per day, region and tracked keyword. Later sightings update the alert."""

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        new_alerts = episodes.keyword_alerts(batch_df, keyword_groups, min_increase)
        merge_partitions(
            alerts,
            new_alerts,
            PartitionSpec("day", "day"),
            lambda old, new: episodes.deduplicate_alerts(old.union(new)),
        )

    run_foreach_batch(
        read_trends(snapshots, "query", "search_volume", "increase_percentage"),
        checkpoint,
        upsert_alerts,
    )


def update_episodes(
    trends: DataFrame, sightings: Table, target: Table, gap: timedelta = EPISODE_GAP
) -> None:
    """Upsert the sightings from a batch of trends and recompute the episodes that they may extend or merge.

    Episodes are partitioned by end date. Those that end more than ``gap`` before the earliest new sighting cannot
    change, so their partitions are pruned, as are sighting partitions with no new rows.
    """
    spark = trends.sparkSession
    sighting_spec = PartitionSpec("seen_at", "day")
    episode_spec = PartitionSpec("last_seen", "day")
    incoming_df, affected_days = stage(episodes.trend_sightings(trends), sighting_spec)
    if sightings.exists(spark):
        existing_df = sightings.read_periods(spark, affected_days).join(
            incoming_df, [*SEARCH_KEY, "seen_at"], "left_semi"
        )
        replace_rows(
            sightings,
            existing_df,
            episodes.deduplicate_sightings(existing_df.unionByName(incoming_df)),
            sighting_spec,
        )
    else:
        sightings.replace(incoming_df, sighting_spec)
    if not target.exists(spark):
        target.replace(
            episodes.trend_episodes(
                episodes.bucket_sightings(sightings.read(spark), gap), gap
            ),
            episode_spec,
        )
        return
    if not affected_days:
        return

    cutoff = F.timestamp_seconds(
        F.unix_seconds(F.min("seen_at")) - int(gap.total_seconds()) - 1
    )
    cutoff_day = incoming_df.agg(utc_day(cutoff).cast("string")).first()[0]
    candidate_days = [day for day in target.periods(spark) if day >= cutoff_day]
    affected_keys = incoming_df.select(*SEARCH_KEY).distinct()
    candidate_episodes = join_null_safe(
        target.read_periods(spark, candidate_days),
        affected_keys,
        SEARCH_KEY,
        "left_semi",
    )
    affected_sightings = join_null_safe(
        sightings.read_periods(spark, affected_days),
        affected_keys,
        SEARCH_KEY,
        "left_semi",
    )
    slots = candidate_episodes.select(*SEARCH_KEY, F.inline("slots")).unionByName(
        episodes.bucket_sightings(affected_sightings, gap)
    )
    replace_rows(
        target, candidate_episodes, episodes.trend_episodes(slots, gap), episode_spec
    )


def follow_trend_episodes(
    snapshots: DataFrame,
    sightings: Table,
    target: Table,
    checkpoint: str,
    gap: timedelta = EPISODE_GAP,
) -> None:
    """Sessionize trend sightings into episodes per search and region. A late file can merge two episodes."""
    trends = read_trends(snapshots, "query", "search_volume")
    run_foreach_batch(
        trends,
        checkpoint,
        lambda batch_df, _: update_episodes(batch_df, sightings, target, gap),
    )
