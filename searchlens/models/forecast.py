"""Forecast weekly interest from each series' current level and its seasonality in previous years."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.arrays import evaluate_once
from searchlens.operators.joins import join_null_safe
from searchlens.reporting import log
from searchlens.schemas import SERIES_KEY, SILVER_KEY
from searchlens.sources.scratch import new_scratch_table_path, write_with_metrics

WEEKS_PER_YEAR = 52
LEVEL_WEEKS = 13
MAX_HORIZON = WEEKS_PER_YEAR - LEVEL_WEEKS


@dataclass(frozen=True)
class Backtest:
    """Forecasts and actuals, with the mean absolute error of the model and of a naive last-value baseline."""

    forecasts: DataFrame
    error: float | None
    naive_error: float | None


def _median(values: Column) -> Column:
    def median_of_sorted(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        return (
            F.get(sorted_values, F.shiftright(size - 1, 1))
            + F.get(sorted_values, F.shiftright(size, 1))
        ) / 2

    return evaluate_once(F.sort_array(values), median_of_sorted)


def forecast_interest(
    points: DataFrame, origin: date, horizon: int = 13, min_points: int = 104
) -> DataFrame:
    """Forecast the ``horizon`` weeks after ``origin`` for each series with at least ``min_points`` of history.

    The level is the median of the last quarter. Each previous year provides a seasonal ratio: the target week's value
    relative to the level at that time of year. The current level is scaled by the median of those ratios and 1.
    Medians keep one-off spikes out of the forecast, and ratios allow for years that were fetched on different scales.
    """
    if not 1 <= horizon <= MAX_HORIZON:
        raise ValueError(f"horizon must be from 1 to {MAX_HORIZON} weeks.")
    value = F.col("interest_value")
    step = F.col("step")
    # Offset the index so that each year starts with the weeks used to compute its level (step <= 0).
    week_index = F.floor(F.datediff("date", F.lit(origin)) / 7) + LEVEL_WEEKS - 1
    yearly_stats = (
        points.filter(F.col("date") <= origin)
        .repartition(*SERIES_KEY)
        .withColumn("step", F.pmod(week_index, F.lit(WEEKS_PER_YEAR)) - LEVEL_WEEKS + 1)
        .groupBy(*SERIES_KEY, F.floor(week_index / WEEKS_PER_YEAR).alias("year"))
        .agg(
            F.count("*").alias("points"),
            F.max_by(value, "date").alias("last_value"),
            F.median(F.when(step <= 0, value)).alias("level"),
            F.collect_list(
                F.when(step.between(1, horizon), F.struct(step, value))
            ).alias("ahead"),
        )
    )

    # Add-one smoothing keeps the ratios finite and stable for series near zero.
    def add_seasonal_ratio(point: Column) -> Column:
        return point.withField(
            "ratio", (point["interest_value"] + 1.0) / (F.col("level") + 1)
        )

    series_steps = (
        yearly_stats.groupBy(*SERIES_KEY)
        .agg(
            F.sum("points").alias("points"),
            F.max_by("last_value", "year").alias("last_value"),
            F.max(F.when(F.col("year") == 0, F.col("level"))).alias("present_level"),
            F.flatten(
                F.collect_list(
                    F.when(
                        F.col("level").isNotNull(),
                        F.transform("ahead", add_seasonal_ratio),
                    )
                )
            ).alias("past"),
        )
        .filter(F.col("points") >= min_points)
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    )
    seasonal_ratios = F.array_append(
        F.filter("past", lambda point: point["step"] == step)["ratio"], 1.0
    )
    raw_forecast = (F.coalesce("present_level", "last_value") + 1) * _median(
        seasonal_ratios
    ) - 1
    return series_steps.select(
        *SERIES_KEY,
        F.date_add(F.lit(origin), step * 7).alias("date"),
        F.least(F.greatest(raw_forecast, F.lit(0.0)), F.lit(100.0)).alias("forecast"),
        "last_value",
    )


def backtest(
    points: DataFrame, origin: date, horizon: int = 13, min_points: int = 104
) -> Backtest:
    """Forecast from a past ``origin`` and log the mean absolute error of the model and a naive last-value baseline."""
    actuals = points.filter(F.col("date") > origin).select(
        *SILVER_KEY, F.col("interest_value").alias("actual")
    )
    materialized, metrics = write_with_metrics(
        join_null_safe(
            forecast_interest(points, origin, horizon, min_points),
            actuals,
            SILVER_KEY,
            "left",
        ),
        new_scratch_table_path(points.sparkSession, "forecasts"),
        error=F.avg(F.abs(F.col("actual") - F.col("forecast"))),
        naive_error=F.avg(F.abs(F.col("actual") - F.col("last_value"))),
    )
    log.info(
        "Mean absolute error: %(error)s, against %(naive_error)s for repeating the last value",
        metrics,
    )
    return Backtest(materialized.select(*SILVER_KEY, "actual", "forecast"), **metrics)
