"""Approximate aggregations that shuffle fixed-size sketches instead of every distinct value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import utc_day

_MERGE_GROUPS = 256


def approx_distinct_queries(trends: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct related queries per region and UTC day, plus a rollup row per region with a null day.

    The standard error is about ``1.04 / sqrt(2 ** precision)``, or 0.8% by default. The rollup merges the daily
    HyperLogLog sketches, so the input is read once.
    """
    daily_sketches = (
        trends.select(
            "region",
            utc_day("collected_at").alias("day"),
            F.explode("trend_breakdown").alias("related"),
        )
        .groupBy("region", "day")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg(F.xxhash64("related"), precision).alias("sketch"),
        )
    )
    return daily_sketches.groupingSets(
        [["region", "day"], ["region"]], "region", "day"
    ).agg(
        F.sum("occurrences").alias("total_related"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_unique"),
    )


def approx_growth_quantiles(
    gold: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of year-over-year growth per category. Each is an observed value, not an interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        gold.filter(F.col("yoy_growth_pct").isNotNull())
        .groupBy("category")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "yoy_growth_pct", fractions, round(1 / rank_error)
            ).alias("values"),
        )
        .select(
            "category",
            "value_count",
            F.posexplode("values").alias("index", "growth_pct"),
        )
        .select(
            "category",
            F.lit(list(percentiles))[F.col("index")].alias("percentile"),
            "value_count",
            "growth_pct",
        )
    )


def approx_frequent_related(trends: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find related queries that account for at least ``min_share`` of all occurrences, with estimated counts.

    There are no false negatives, no query below ``min_share / 2`` is returned, and the count error is at most
    ``min_share / 4`` of the total. Per-task sketches are merged in groups first, so no task has to merge them all.
    """
    # A sketch that tracks n items has an error below 3 / n of the total count.
    max_items = F.lit(round(12 / min_share))
    partial_sketches = (
        trends.select(F.explode("trend_breakdown").alias("related"))
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("occurrences"),
            F.call_function(
                "approx_top_k_accumulate", F.col("related"), max_items
            ).alias("sketch"),
        )
    )
    # Combining zero sketches raises an error. Grouping by a constant returns no rows for empty input instead.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("occurrences").alias("total_related"),
        F.call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
            "sketch"
        ),
    )
    return (
        merged.select(
            "total_related",
            F.inline(
                F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
            ),
        )
        .filter(F.col("count") >= F.col("total_related") * (0.75 * min_share))
        .select(
            F.col("item").alias("related_query"),
            F.col("count").alias("approx_count"),
            "total_related",
        )
    )
