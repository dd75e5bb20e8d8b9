"""Compare sketch estimates with exact results on inputs that exceed the sketches' capacity."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from searchlens.functions.dates import utc_day
from searchlens.operators import sketches
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def trends(spark):
    """Return trends whose related queries are one third each: a unique long tail, a skewed head and empty strings."""
    row_id = F.col("id")
    skewed_id = F.floor(
        F.pow(3000.0, F.pmod(F.xxhash64(row_id), F.lit(10_000)) / 10_000)
    )
    return spark.range(150_000, numPartitions=6).select(
        F.when(row_id < 3, "NA")
        .when(row_id % 9 == 0, "GB")
        .otherwise("US")
        .alias("region"),
        F.timestamp_seconds(row_id * 2).alias("collected_at"),
        F.array(
            F.concat(F.lit("once "), row_id),
            F.concat(F.lit("head "), skewed_id),
            F.lit(""),
        ).alias("trend_breakdown"),
    )


def test_approx_distinct_counts_are_within_tolerance_per_day_and_overall(trends):
    occurrences_df = trends.withColumns(
        {"day": utc_day("collected_at"), "text": F.explode("trend_breakdown")}
    )
    exact_counts_df = (
        occurrences_df.rollup("region", "day")
        .agg(F.count("*"), F.count_distinct("text"))
        .filter("region IS NOT NULL")
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in collect_sorted_rows(exact_counts_df)
    ]
    assert collect_sorted_rows(sketches.approx_distinct_queries(trends)) == expected


def test_approx_frequent_queries_include_all_heavy_hitters_and_exclude_rare_queries(
    trends,
):
    total = 450_000
    exact_counts = dict(
        collect_sorted_rows(
            trends.select(F.explode("trend_breakdown"))
            .groupBy("col")
            .count()
            .filter("count > 1")
        )
    )
    estimates = collect_sorted_rows(sketches.approx_frequent_related(trends))
    assert {query for query, _, _ in estimates} >= {
        query for query, count in exact_counts.items() if count >= 0.001 * total
    }
    for query, estimate, reported_total in estimates:
        assert reported_total == total
        assert exact_counts[query] >= 0.0005 * total
        assert abs(estimate - exact_counts[query]) <= 0.00025 * total


def test_approx_growth_quantiles_are_observed_values_within_rank_error(spark):
    row_id = F.col("id")
    gold_df = spark.range(120_000, numPartitions=6).select(
        F.when(row_id == 1, "single").when(row_id % 3 == 0, "ties").alias("category"),
        F.when(row_id % 3 == 0, row_id % 2)
        .when(row_id % 50 != 0, F.hash(row_id) / 1e6)
        .alias("yoy_growth_pct"),
    )
    growth_by_category = defaultdict(list)
    for category, growth in collect_sorted_rows(
        gold_df.dropna(subset="yoy_growth_pct")
    ):
        growth_by_category[category].append(growth)
    estimates = collect_sorted_rows(sketches.approx_growth_quantiles(gold_df))
    assert [row[:2] for row in estimates] == [
        (category, percentile)
        for category in growth_by_category
        for percentile in (10, 50, 90)
    ]
    for category, percentile, count, growth in estimates:
        assert count == len(growth_by_category[category])
        assert growth in growth_by_category[category]
        assert (
            bisect_left(growth_by_category[category], growth)
            <= (percentile + 1) / 100 * count + 1
        )
        assert (
            bisect_right(growth_by_category[category], growth)
            >= (percentile - 1) / 100 * count - 1
        )
