"""Demand signals (trend, seasonality, spikes, low interest and momentum), computed for all series at once.

The input ``points`` has one ``interest_value`` per ``keyword``, ``geo`` and ``date``.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import month_number, run_time
from searchlens.operators.joins import join_null_safe
from searchlens.schemas import SERIES_KEY


@dataclass(frozen=True)
class Thresholds:
    """Classification thresholds for the demand signals."""

    baseline_min_months: int = 12
    baseline_yearly_change: float = 0.05
    season_min_years: int = 2
    season_peak_ratio: float = 2.0
    spike_min_value: int = 20
    spike_days_before: int = 56
    spike_rise_ratio: float = 4.0
    spike_days_after: int = 28
    spike_fall_ratio: float = 2.0
    low_max_mean: float = 2.0
    low_max_peak: int = 10


DEFAULT_THRESHOLDS = Thresholds()


def monthly_means(points: DataFrame) -> DataFrame:
    """Return the unrounded ``mean`` of each series for each ``month`` with data, partitioned by series."""
    return (
        points.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, F.trunc("date", "month").alias("month"))
        .agg(F.avg("interest_value").alias("mean"))
    )


def _baseline_aggregates(thresholds: Thresholds) -> list[Column]:
    month_count = F.count("*")
    mean_interest = F.avg("mean")
    slope = F.regr_slope("mean", month_number("month"))
    tolerance = mean_interest * thresholds.baseline_yearly_change
    direction = (
        F.when(slope * 12 > tolerance, "rising")
        .when(slope * 12 < -tolerance, "falling")
        .otherwise("stable")
    )
    return [
        month_count.cast("int").alias("month_count"),
        mean_interest.alias("mean_interest"),
        slope.alias("slope"),
        F.when(
            F.min("mean") < F.max("mean"), F.regr_r2("mean", month_number("month"))
        ).alias("r2"),
        F.when(month_count >= thresholds.baseline_min_months, direction).alias(
            "direction"
        ),
    ]


def baseline_trend(
    points: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Classify each series with enough history as rising, stable or falling by linear regression on monthly means."""
    fitted = (
        monthly_means(points)
        .groupBy(*SERIES_KEY)
        .agg(*_baseline_aggregates(thresholds))
    )
    return fitted.filter(F.col("direction").isNotNull())


def _mark_yearly_peaks(monthly: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add ``peak`` to each full year's top month: the month number and whether it meets the peak-to-trough ratio."""
    year_window = Window.partitionBy(*SERIES_KEY, "year").orderBy(
        F.desc("mean"), "month"
    )
    full_year_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = monthly.withColumn("year", F.year("month")).withColumns(
        {
            "place": F.row_number().over(year_window),
            "months_in_year": F.count("*").over(full_year_window),
            "trough": F.min("mean").over(full_year_window),
        }
    )
    is_strong = (F.col("mean") > 0) & (
        F.col("mean") >= F.col("trough") * thresholds.season_peak_ratio
    )
    peak = F.struct(F.month("month").alias("month"), is_strong.alias("strong"))
    return ranked.withColumn(
        "peak", F.when((F.col("place") == 1) & (F.col("months_in_year") == 12), peak)
    )


def _seasonality_aggregates(thresholds: Thresholds) -> list[Column]:
    full_years = F.count("peak")
    peak_month = F.mode("peak.month", deterministic=True)
    matching_peaks = F.filter(
        F.collect_list("peak"), lambda peak: peak["month"] == peak_month
    )
    strong_years = F.size(F.filter(matching_peaks, lambda peak: peak["strong"]))
    return [
        full_years.cast("int").alias("full_years"),
        peak_month.alias("peak_month"),
        F.try_divide(F.size(matching_peaks), full_years).alias("repeat_share"),
        strong_years.alias("strong_years"),
        F.when(
            full_years >= thresholds.season_min_years, strong_years * 2 > full_years
        ).alias("is_seasonal"),
    ]


def seasonality(
    points: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find each series' modal peak month. A series is seasonal if most full years peak strongly in that month."""
    seasonal_stats = (
        _mark_yearly_peaks(monthly_means(points), thresholds)
        .groupBy(*SERIES_KEY)
        .agg(*_seasonality_aggregates(thresholds))
    )
    return seasonal_stats.filter(F.col("full_years") >= thresholds.season_min_years)


def _mark_spikes(points: DataFrame, thresholds: Thresholds) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day_number")
    value = F.col("interest_value")
    with_rolling_means = points.withColumn(
        "day_number", F.unix_date("date")
    ).withColumns(
        {
            "mean_before": F.avg(value).over(
                series_window.rangeBetween(-thresholds.spike_days_before, -1)
            ),
            "mean_after": F.avg(value).over(
                series_window.rangeBetween(1, thresholds.spike_days_after)
            ),
        }
    )
    return with_rolling_means.withColumn(
        "is_spike",
        (value >= thresholds.spike_min_value)
        & (value >= F.col("mean_before") * thresholds.spike_rise_ratio)
        & (value >= F.col("mean_after") * thresholds.spike_fall_ratio),
    )


def fad_spikes(
    points: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return short-lived spikes: points far above the means of both the preceding and the following weeks."""
    spikes = _mark_spikes(points, thresholds).filter("is_spike")
    return spikes.select(
        *SERIES_KEY, "date", "interest_value", "mean_before", "mean_after"
    )


def _level_aggregates(thresholds: Thresholds) -> list[Column]:
    value = F.col("interest_value")
    return [
        F.count("*").alias("data_points"),
        F.avg(value).alias("avg_interest"),
        F.max(value).alias("peak_interest"),
        (F.count_if(value == 0) / F.count("*")).alias("zero_share"),
        (
            (F.avg(value) <= thresholds.low_max_mean)
            & (F.max(value) <= thresholds.low_max_peak)
        ).alias("is_low"),
    ]


def low_interest(
    points: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag series that are too niche because their mean and peak interest are near zero."""
    return points.groupBy(*SERIES_KEY).agg(*_level_aggregates(thresholds))


def _in_last_months(months: int, as_of: date) -> Column:
    return (F.col("date") > F.add_months(F.lit(as_of), -months)) & (
        F.col("date") <= F.lit(as_of)
    )


def _momentum_aggregates(as_of: date) -> list[Column]:
    interest_12m, interest_5y = (
        F.when(_in_last_months(months, as_of), F.col("interest_value"))
        for months in (12, 60)
    )
    return [
        F.count(interest_12m).alias("points_12m"),
        F.count(interest_5y).alias("points_5y"),
        F.avg(interest_12m).alias("avg_12m"),
        F.avg(interest_5y).alias("avg_5y"),
        F.try_divide(F.avg(interest_12m), F.avg(interest_5y)).alias("momentum"),
    ]


def momentum(points: DataFrame, as_of: date) -> DataFrame:
    """Compute the ratio of each series' trailing twelve-month mean to its trailing five-year mean."""
    return (
        points.groupBy(*SERIES_KEY)
        .agg(*_momentum_aggregates(as_of))
        .filter(F.col("points_5y") > 0)
    )


def build_scorecard(
    points: DataFrame,
    as_of: date | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Combine all signals into one row per series, with a ``verdict`` that classifies its demand.

    The verdict is the first match among ``too_niche``, ``seasonal``, ``spike``, ``steady`` and ``declining``,
    or ``unverified`` if the series is too short to classify. Momentum is measured up to ``as_of``, by default today.
    Both branches of the query plan reuse the same shuffle.
    """
    as_of = as_of or run_time().date()
    by_series = points.select(*SERIES_KEY, "date", "interest_value").repartition(
        *SERIES_KEY
    )
    point_signals = (
        _mark_spikes(by_series, thresholds)
        .groupBy(*SERIES_KEY)
        .agg(
            *_level_aggregates(thresholds),
            *_momentum_aggregates(as_of),
            F.count_if("is_spike").alias("spike_count")
        )
    )
    monthly_signals = (
        _mark_yearly_peaks(monthly_means(by_series), thresholds)
        .groupBy(*SERIES_KEY)
        .agg(*_baseline_aggregates(thresholds), *_seasonality_aggregates(thresholds))
    )
    verdict = (
        F.when(F.col("is_low"), "too_niche")
        .when(F.col("is_seasonal"), "seasonal")
        .when(F.col("spike_count") > 0, "spike")
        .when(F.col("direction").isin("rising", "stable"), "steady")
        .when(F.col("direction") == "falling", "declining")
        .otherwise("unverified")
    )
    return join_null_safe(point_signals, monthly_signals, SERIES_KEY).withColumn(
        "verdict", verdict
    )
