"""Incremental jobs must match the batch result regardless of input batching, ordering or restarts."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from searchlens.queries import layers_sql, streams_sql
from searchlens.sources.landing import read_landed, stream_landed
from searchlens.sources.snapshots import read_trends, stream_snapshot_files
from searchlens.sources.tables import Table
from searchlens.streaming import interest, trending
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    make_landing_df,
    payload,
    snapshot,
    fail_before_replace,
    collect_sorted_rows,
    utc,
)


@pytest.fixture
def deliver(spark, small_tables, tmp_path):
    """Land a table in three shuffled batches and run a job after each, forcing a replay of the second batch."""

    def run(table_name, job):
        source_table = pq.read_table(Path(small_tables, f"{table_name}.parquet"))
        shuffled_indices = random.Random(5).sample(
            range(source_table.num_rows), source_table.num_rows
        )
        landing_dir = tmp_path / "landing"
        checkpoint_dir = tmp_path / "checkpoint"
        for batch_id in range(3):
            append_parquet_file(
                landing_dir,
                table_name,
                source_table.take(shuffled_indices[batch_id::3]),
            )
            job(stream_landed(spark, str(landing_dir), table_name), str(checkpoint_dir))
            if batch_id == 1:
                for commit_file in [
                    *checkpoint_dir.rglob("commits/1"),
                    *checkpoint_dir.rglob("commits/.1.crc"),
                ]:
                    commit_file.unlink()

    return run


@pytest.fixture
def first(tmp_path):
    return Table.at("first", str(tmp_path))


@pytest.fixture
def second(tmp_path):
    return Table.at("second", str(tmp_path))


def test_bronze_deduplicates_requests(spark, small_tables, deliver, first):
    deliver(
        "interest_batches",
        lambda stream, checkpoint: interest.follow_batches(stream, first, checkpoint),
    )
    interest.append_new_requests(
        read_landed(spark, small_tables, "interest_batches"), first
    )
    assert_matches_sql(
        first.read(spark), streams_sql.BRONZE_OF_DISTINCT_REQUESTS, small_tables
    )


def test_silver_and_gold_handle_out_of_order_revisions(
    spark, small_tables, deliver, first, second
):
    deliver(
        "interest_bronze",
        lambda stream, checkpoint: interest.follow_bronze(
            stream, first, second, checkpoint
        ),
    )
    assert_matches_sql(
        first.read(spark).drop("cleaned_at"), layers_sql.CLEAN_SILVER, small_tables
    )
    assert_matches_sql(
        second.read(spark).drop("updated_at"), layers_sql.GOLD_OF_BRONZE, small_tables
    )


def test_flattened_trends_ingest_each_file_exactly_once(
    spark, small_tables, deliver, second
):
    catalog_table = Table(f"db_{uuid.uuid4().hex}.trends")
    deliver(
        "trending_snapshots",
        lambda stream, checkpoint: trending.follow_snapshots(
            stream, catalog_table, second, checkpoint
        ),
    )
    assert_matches_sql(
        catalog_table.read(spark), streams_sql.FLAGGED_TRENDS, small_tables
    )


def test_hourly_volume_counts_each_file_exactly_once(
    spark, small_tables, deliver, first
):
    deliver(
        "trending_snapshots",
        lambda stream, checkpoint: trending.follow_hourly_volume(
            stream, first, checkpoint
        ),
    )
    assert_matches_sql(
        first.read(spark).drop("stream_id", "batch_id"),
        streams_sql.HOURLY_VOLUME,
        small_tables,
    )
    trends_df = read_trends(read_landed(spark, small_tables, "trending_snapshots"))
    stored_row = first.read(spark).first()
    with pytest.raises(ValueError, match="ahead of this checkpoint"):
        trending.add_hourly_volume(trends_df, stored_row.stream_id, 0, first)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        trending.follow_hourly_volume(
            stream_landed(spark, small_tables, "trending_snapshots"),
            first,
            f"{first}-new",
        )


def test_alerts_are_upserted_without_duplicates(spark, small_tables, deliver, first):
    groups_df = read_landed(spark, small_tables, "keyword_groups")
    deliver(
        "trending_snapshots",
        lambda stream, checkpoint: trending.follow_keyword_alerts(
            stream, groups_df, first, checkpoint
        ),
    )
    assert_matches_sql(first.read(spark), streams_sql.KEYWORD_ALERTS, small_tables)


def test_episodes_are_not_split_or_duplicated(
    spark, small_tables, deliver, first, second
):
    deliver(
        "trending_snapshots",
        lambda stream, checkpoint: trending.follow_trend_episodes(
            stream, first, second, checkpoint
        ),
    )
    assert_matches_sql(
        second.read(spark).drop("slots"), streams_sql.TREND_EPISODES, small_tables
    )


def test_late_arriving_file_merges_two_episodes(spark, first, second):
    def process_snapshots(*timestamps):
        rows = [
            snapshot(index, payload({"query": "Storm"}), at=f"2025-12-{ts}")
            for index, ts in enumerate(timestamps)
        ]
        trending.update_episodes(
            read_trends(make_landing_df(spark, "trending_snapshots", rows)),
            first,
            second,
        )
        return collect_sorted_rows(second.read(spark), "first_seen", "sightings")

    old_episode = (utc("2025-12-01"), 1)
    episode_start = utc("2025-12-13 22:00")
    episode_times = ["13 22:00", "14 04:00", "14 10:00", "14 16:00", "14 20:00"]
    assert process_snapshots("01", *episode_times, "15 08:00") == [
        old_episode,
        (episode_start, 5),
        (utc("2025-12-15 08:00"), 1),
    ]
    for partition_file in Path(first.path).glob("2025-12-1[34]_*"):
        # Corrupt the earlier daily partitions to verify that extending a long episode does not reread them.
        partition_file.write_bytes(b"unreadable")
    assert process_snapshots("15 02:00") == [old_episode, (episode_start, 7)]
    paths_before_replay = sorted(Path(first.path).parent.rglob("*"))
    assert process_snapshots("15 02:00") == [old_episode, (episode_start, 7)]
    assert sorted(Path(first.path).parent.rglob("*")) == paths_before_replay


def test_revision_deletes_gold_rows_and_replay_is_idempotent(spark, first, second):
    def make_rows(keyword, ingested_at, category, *days):
        return [
            (day, keyword, 10, None, category, utc(ingested_at), None) for day in days
        ]

    def apply_batch(bronze_rows):
        interest.apply_revisions(
            make_landing_df(spark, "interest_bronze", bronze_rows), first, second
        )
        return collect_sorted_rows(first.read(spark)), collect_sorted_rows(
            second.read(spark)
        )

    months = [f"2024-{month:02}-01" for month in range(1, 13)]
    hats_rows = make_rows("hats", "2025-01-01", "a", *months, "2025-01-01")
    _, gold_rows = apply_batch(
        make_rows("boots", "2025-01-01", "a", *months)
        + make_rows("boots", "2025-01-01", "b", "2024-01-08")
        + hats_rows
    )
    assert [row[2] for row in gold_rows] == ["boots", "hats"]

    revision_rows = make_rows("boots", "2025-02-01", "a", "2024-01-08") + hats_rows
    revised_state = apply_batch(revision_rows)
    assert revised_state[1] == gold_rows[1:]
    assert not list(Path(second.path).glob("_replaced/*/2025_*"))
    paths_before_replay = sorted(Path(first.path).parent.rglob("*"))
    assert (
        apply_batch(
            revision_rows + make_rows("boots", "2024-06-01", "stale", "2024-01-08")
        )
        == revised_state
    )
    assert sorted(Path(first.path).parent.rglob("*")) == paths_before_replay


def test_gold_recovers_from_failure_between_silver_and_gold_writes(
    spark, small_tables, tmp_path, first, second
):
    def run_stream():
        stream = stream_landed(spark, small_tables, "interest_bronze")
        interest.follow_bronze(stream, first, second, str(tmp_path / "checkpoint"))

    with fail_before_replace(second), pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert_matches_sql(
        second.read(spark).drop("updated_at"), layers_sql.GOLD_OF_BRONZE, small_tables
    )


def test_malformed_files_are_quarantined_without_failing_stream(
    spark, tmp_path, first, second
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "trending_US_20251220_120000.json").write_text(
        '{"trending_searches": [{"query": "Shoe Sale"}]}'
    )
    (input_dir / "trending_GB_20251220_120000.json").write_text('{"trending_sea')
    trending.follow_snapshots(
        stream_snapshot_files(spark, str(input_dir)),
        first,
        second,
        str(tmp_path / "checkpoint"),
    )
    assert collect_sorted_rows(first.read(spark), "region", "query", "is_retail") == [
        ("US", "Shoe Sale", True)
    ]
    assert collect_sorted_rows(second.read(spark), "region", "body") == [
        ("GB", '{"trending_sea')
    ]
