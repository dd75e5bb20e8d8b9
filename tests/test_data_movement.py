"""Tests for the shuffle volume of interest series jobs, which drives their disk and memory usage on large tables."""

import gzip
from datetime import date
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from searchlens.operators.cleaning import clean_silver
from searchlens.operators.growth import build_gold
from searchlens.operators.merge import upsert
from searchlens.operators.quality import quality_report
from searchlens.queries import layers, series, streams
from searchlens.schemas import SERIES_KEY, SILVER_KEY
from searchlens.sources import sizes
from searchlens.sources.scratch import materialize
from tests.support import settings, sundays, utc, write_landing

KEYWORDS = [f"boots {index}" for index in range(20)]
DAYS = sundays(date(2022, 1, 2), 208)
RUN_TIMES = [utc("2025-12-28"), utc("2025-12-30")]
POINT_COUNT = len(KEYWORDS) * len(DAYS)


@pytest.fixture(scope="module")
def refetched(spark, tmp_path_factory) -> str:
    """Write a landing folder where every point appears twice in bronze and once in the batch responses."""
    bronze = [
        (str(day), keyword, (week + run) % 90 + 1, "US", "shoes", ingested_at, run)
        for run, ingested_at in enumerate(RUN_TIMES)
        for week, day in enumerate(DAYS)
        for keyword in KEYWORDS
    ]
    lines = "".join(f"{day},7\n" for day in DAYS)
    batches = [
        (n, utc("2026-01-05"), "US", "shoes", None, f"date,{name}\n{lines}")
        for n, name in enumerate(KEYWORDS)
    ]
    return write_landing(
        tmp_path_factory.mktemp("refetched"),
        interest_bronze=bronze,
        interest_batches=batches,
    )


def _sum_shuffle_metric(plan, metric: str = "shuffleRecordsWritten") -> int:
    node_metric = plan.metrics().get(metric)
    children = plan.children()
    child_total = sum(
        _sum_shuffle_metric(children.apply(index), metric)
        for index in range(children.size())
    )
    return child_total + (node_metric.get().value() if node_metric.isDefined() else 0)


def _measure_shuffle_bytes(operator, bronze) -> int:
    with settings(bronze.sparkSession, {"spark.sql.adaptive.enabled": False}):
        plan = operator(bronze)._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return _sum_shuffle_metric(plan, "shuffleBytesWritten")


def _make_interleaved_run_df(spark, num_keywords: int, copies: int = 1):
    """Generate 16 weeks of bronze rows for synthetic keywords, with one week per partition."""
    keyword_id = F.col("id") % num_keywords
    week = F.spark_partition_id()
    return spark.range(16 * num_keywords * copies, numPartitions=16).select(
        F.date_add(F.lit(DAYS[0]), 7 * week).cast("string").alias("date"),
        F.concat(F.lit("boots "), keyword_id.cast("string")).alias("keyword"),
        F.pmod(F.hash(keyword_id, week), F.lit(100)).alias("interest_value"),
        F.lit("US").alias("geo"),
        F.lit("shoes").alias("category"),
        F.lit(RUN_TIMES[0]).alias("ingested_at"),
    )


@pytest.fixture
def shuffled_per_point(spark, refetched, tmp_path):
    def measure(query, *args) -> float:
        """Return rows shuffled per point for a query's result and intermediate writes, with auto-broadcast disabled."""
        original_write = DataFrameWriter.parquet
        counts = []

        def count_shuffle_and_write(writer, path):
            plan = writer._df._jdf.queryExecution().executedPlan()
            plan.execute().count()
            counts.append(_sum_shuffle_metric(plan))
            original_write(writer, path)

        conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
        with settings(spark, conf), mock.patch.object(
            DataFrameWriter, "parquet", count_shuffle_and_write
        ):
            query(spark, refetched, *args).write.parquet(str(tmp_path / "result"))
        assert sum(counts) > 0
        return sum(counts) / POINT_COUNT

    return measure


def test_weekly_run_merges_existing_and_incoming_rows_in_one_shuffle(
    shuffled_per_point,
):
    assert shuffled_per_point(layers.weekly_run_report) < 6.5


def test_gold_partition_count_scales_with_silver_size(spark, refetched, monkeypatch):
    silver = materialize(layers.clean_silver(spark, refetched), "test")
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        sizes, "TASK_BYTES", sizes.estimate_source_bytes(silver) // (2 * cores) + 1
    )
    partition_counts = [
        build_gold(df).rdd.getNumPartitions() for df in (silver, silver.union(silver))
    ]
    assert partition_counts == [2 * cores, 4 * cores]


def test_series_stitching_shuffles_in_blocks(shuffled_per_point):
    assert shuffled_per_point(series.stitched_series) < 1.5


def test_upsert_keeps_each_series_in_one_partition(spark, refetched):
    silver = materialize(layers.clean_silver(spark, refetched), "test")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        merged_df = upsert(silver, silver, SILVER_KEY, spread_by=SERIES_KEY)
        keyword_partitions = merged_df.select(
            "keyword", F.spark_partition_id()
        ).collect()
    assert len(keyword_partitions) == POINT_COUNT and len(
        set(keyword_partitions)
    ) == len(KEYWORDS)


def test_gold_rebuild_shuffles_points_once(shuffled_per_point):
    assert shuffled_per_point(layers.gold_rebuild) < 1.4


def test_incremental_refresh_shuffles_points_once(shuffled_per_point):
    assert shuffled_per_point(streams.incremental_refresh) < 1.4


def test_revision_drift_shuffles_in_blocks(shuffled_per_point):
    assert shuffled_per_point(series.revision_drift) < 0.5


def test_initial_silver_load_avoids_shuffling_individual_points(shuffled_per_point):
    assert shuffled_per_point(layers.silver_clean_upsert) < 0.5


@pytest.mark.parametrize(
    ("operator", "bytes_per_row"), [(clean_silver, 12), (quality_report, 5)]
)
def test_shuffle_bytes_per_row_are_bounded_when_series_span_all_partitions(
    spark, operator, bytes_per_row
):
    assert (
        0
        < _measure_shuffle_bytes(operator, _make_interleaved_run_df(spark, 20_000))
        / (16 * 20_000)
        < bytes_per_row
    )


@pytest.mark.parametrize("operator", [clean_silver, quality_report])
def test_same_day_revisions_are_reduced_before_shuffle(spark, operator):
    revisions_df = _make_interleaved_run_df(spark, 10, copies=1_000).withColumn(
        "interest_value", (F.rand(0) * 100).cast("int")
    )
    assert _measure_shuffle_bytes(
        operator, revisions_df
    ) < 1.2 * _measure_shuffle_bytes(operator, _make_interleaved_run_df(spark, 10))


def test_silver_csv_export_is_complete_and_compressed(spark, refetched):
    exported_df = layers.silver_csv_export(spark, refetched)
    compressed_parts = [
        Path(urlparse(uri).path).read_bytes() for uri in exported_df.inputFiles()
    ]
    texts = [gzip.decompress(content).decode() for content in compressed_parts]
    assert all(text.startswith(",".join(exported_df.columns) + "\n") for text in texts)
    assert (
        sum(text.count("\n") - 1 for text in texts)
        == exported_df.count()
        == POINT_COUNT
    )
    assert sum(map(len, compressed_parts)) < sum(map(len, texts)) / 5


def test_anchor_rescaling_shuffles_in_blocks(shuffled_per_point):
    assert shuffled_per_point(series.anchor_rescaled_interest, KEYWORDS[0]) < 0.5
