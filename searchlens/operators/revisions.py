"""Rescaling, drift measurement, gap detection and stitching for repeatedly fetched series.

Every request is scaled to its own peak, so levels differ between requests and historical values change between runs.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from searchlens.functions.dates import month_number, time_bucket
from searchlens.functions.text import normalize_term
from searchlens.operators.blocks import (
    SERIES_BLOCK,
    WEEK_COLUMNS,
    pack,
    aggregate_blocks_by_day,
    unpack_blocks,
)
from searchlens.operators.cleaning import valid_observations
from searchlens.operators.joins import join_null_safe
from searchlens.schemas import SERIES_KEY, SILVER_KEY
from searchlens.sources.scratch import materialize
from searchlens.sources.sizes import repartition_by_size

_FETCH_KEY = (*SERIES_KEY, "ingested_at")
_HOUR_KEY = (*SERIES_KEY, "hour")


def anchor_rescaled_interest(bronze: DataFrame, anchor: str) -> DataFrame:
    """Rescale each request's values to a percentage of its mean for ``anchor``, a keyword shared by the requests.

    Requests in which the anchor is missing or all zero cannot be compared and are dropped.
    """
    request_key = ("request_id", "geo")
    observations = valid_observations(bronze).filter(F.col("request_id").isNotNull())
    blocks = pack(observations, *request_key, "keyword")
    anchor_means = (
        unpack_blocks(blocks.filter(F.col("keyword") == normalize_term(F.lit(anchor))))
        .groupBy(*request_key)
        .agg(F.avg("interest_value").alias("anchor_mean"))
        .filter(F.col("anchor_mean") > 0)
    )
    rescaled_interest = F.col("interest_value") * 100.0 / F.col("anchor_mean")
    rescaled = unpack_blocks(
        join_null_safe(blocks, anchor_means, request_key)
    ).withColumn("rescaled_interest", rescaled_interest)
    return rescaled.select(
        *request_key,
        "keyword",
        "date",
        "interest_value",
        "anchor_mean",
        "rescaled_interest",
    )


def revision_drift(bronze: DataFrame) -> DataFrame:
    """Summarise, per series, the absolute change between the earliest and latest versions of each refetched day."""

    def compute_abs_change(value: Column) -> Column:
        ingested_at = F.col("ingested_at")
        latest = F.max(
            F.when(value.isNotNull(), F.struct(ingested_at, value.alias("value")))
        )
        earliest = F.min(
            F.when(value.isNotNull(), F.struct(ingested_at, value.alias("value")))
        )
        return F.when(
            latest["ingested_at"] > earliest["ingested_at"],
            F.abs(latest["value"] - earliest["value"]),
        )

    versions = pack(
        valid_observations(bronze).filter(F.col("ingested_at").isNotNull()), *_FETCH_KEY
    )
    return (
        aggregate_blocks_by_day(
            repartition_by_size(versions, *SERIES_BLOCK), compute_abs_change, "change"
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("refetched_days"),
            F.count_if(F.col("change") > 0).alias("changed_days"),
            F.avg("change").alias("mean_abs_change"),
            F.max("change").alias("max_abs_change"),
        )
    )


def series_gaps(points: DataFrame) -> DataFrame:
    """Find gaps longer than a week in each series. Entirely missing months misalign the twelve-row lag comparison."""
    consecutive_dates = points.select(
        *SERIES_KEY,
        F.lag("date")
        .over(Window.partitionBy(*SERIES_KEY).orderBy("date"))
        .alias("last_before"),
        F.col("date").alias("first_after"),
    )
    gap_days = F.datediff("first_after", "last_before")
    return consecutive_dates.filter(gap_days > 7).withColumns(
        {
            "missing_weeks": F.floor((gap_days - 1) / 7).cast("int"),
            "missing_months": F.greatest(
                month_number("first_after") - month_number("last_before") - 1, F.lit(0)
            ),
        }
    )


def _newest_first_windows() -> tuple[WindowSpec, WindowSpec]:
    """Return newest-first windows over a series' fetches within an hour, and over its hours.

    Using two levels avoids putting all fetches of a series in one window partition.
    """
    hour_window = Window.partitionBy(*_HOUR_KEY).orderBy(F.desc("ingested_at"))
    return hour_window, Window.partitionBy(*SERIES_KEY).orderBy(F.desc("hour"))


def _with_next_fetch(versions: DataFrame) -> DataFrame:
    """Return one row per fetch, with its ``hour`` and the timestamp of the next fetch, ``newer_at``."""
    hour_window, series_window = _newest_first_windows()
    fetches = (
        versions.select(*_FETCH_KEY)
        .distinct()
        .withColumn("hour", time_bucket("ingested_at", 3_600))
    )
    earliest_per_hour = fetches.groupBy(*_HOUR_KEY).agg(
        F.min("ingested_at").alias("oldest")
    )
    hour_boundaries = earliest_per_hour.select(
        *_HOUR_KEY, F.lag("oldest").over(series_window).alias("after_hour")
    )
    newer_at = F.coalesce(F.lag("ingested_at").over(hour_window), "after_hour")
    return join_null_safe(fetches, hour_boundaries, _HOUR_KEY).select(
        *_FETCH_KEY, "hour", newer_at.alias("newer_at")
    )


def _with_scale_factor(ratios: DataFrame) -> DataFrame:
    """Compute the cumulative product of the ratios, newest fetch first, within each hour and then across hours."""
    hour_window, series_window = _newest_first_windows()
    hourly_ratios = ratios.groupBy(*_HOUR_KEY).agg(F.product("ratio").alias("ratio"))
    newer_hours_product = F.product("ratio").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_factors = hourly_ratios.select(
        *_HOUR_KEY, F.coalesce(newer_hours_product, F.lit(1.0)).alias("carried")
    )
    factor = F.col("carried") * F.product("ratio").over(hour_window)
    return join_null_safe(ratios, hourly_factors, _HOUR_KEY).select(
        *_FETCH_KEY, factor.alias("factor")
    )


def _sum_overlapping_days(values: Column, other_values: Column) -> Column:
    """Sum ``values`` across blocks, including only the days on which ``other_values`` is non-null."""
    overlap = F.zip_with(
        values, other_values, lambda value, other: F.when(other.isNotNull(), value)
    )
    return F.sum(
        F.aggregate(
            overlap, F.lit(0).cast("long"), lambda acc, value: acc + F.zeroifnull(value)
        )
    )


def stitched_series(bronze: DataFrame) -> DataFrame:
    """Stitch each series' overlapping fetches into a single series on the scale of the latest fetch.

    Each fetch is scaled to the next one by the ratio of their sums over overlapping days, or by 1 unless both sums
    are positive. Each day's value comes from the latest fetch that contains it.
    """
    versions = materialize(pack(valid_observations(bronze), *_FETCH_KEY), "versions")
    values = F.array(*WEEK_COLUMNS)
    newer_blocks = versions.select(
        *SERIES_BLOCK,
        F.col("ingested_at").alias("newer_at"),
        values.alias("newer_values"),
    )
    current_blocks = join_null_safe(versions, _with_next_fetch(versions), _FETCH_KEY)
    # Force a sort-merge join: both sides hold all blocks, and their small size on disk would lead Spark to broadcast
    # far more data than it estimates.
    paired = join_null_safe(
        current_blocks, newer_blocks.hint("merge"), [*SERIES_BLOCK, "newer_at"], "left"
    )
    newer_sum = _sum_overlapping_days(F.col("newer_values"), values)
    current_sum = _sum_overlapping_days(values, F.col("newer_values"))
    ratio = F.when(
        (newer_sum > 0) & (current_sum > 0), newer_sum / current_sum
    ).otherwise(1.0)
    ratios = materialize(
        paired.groupBy(*_FETCH_KEY, "hour").agg(ratio.alias("ratio")), "ratios"
    )

    def get_latest_version(value: Column) -> Column:
        return F.max(
            F.when(
                value.isNotNull(),
                F.struct("ingested_at", value.alias("interest_value"), "factor"),
            )
        )

    blocks = repartition_by_size(
        join_null_safe(versions, _with_scale_factor(ratios), _FETCH_KEY), *SERIES_BLOCK
    )
    latest = aggregate_blocks_by_day(blocks, get_latest_version, "newest").select(
        *SILVER_KEY, "newest.interest_value", "newest.factor"
    )
    return latest.withColumn(
        "stitched_interest", F.col("interest_value") * F.col("factor")
    )
