"""Gold layer: the monthly interest index, year-over-year growth, and derived rankings."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import day_bit, day_block, month_number
from searchlens.operators.ranking import rank_descending, top_n_rows
from searchlens.schemas import SERIES_KEY
from searchlens.sources.scratch import materialize
from searchlens.sources.sizes import repartition_by_size

Alignment = Literal["rows", "calendar"]


def monthly_index(
    silver: DataFrame, labels: Sequence[str] = ("category",)
) -> DataFrame:
    """Aggregate each series by month and ``labels``. Each week is assigned entirely to the month of its date.

    The result is partitioned by series, so the year-over-year window needs no further shuffle.
    """
    return (
        repartition_by_size(silver, *SERIES_KEY)
        .groupBy(F.trunc("date", "month").alias("month"), *labels, *SERIES_KEY)
        .agg(
            F.round(F.avg("interest_value"), 2).alias("avg_interest"),
            F.max("interest_value").alias("peak_interest"),
            F.min("interest_value").alias("min_interest"),
            F.count("*").alias("data_points"),
        )
    )


def with_previous_year(monthly: DataFrame, align: Alignment = "rows") -> DataFrame:
    """Add ``prev_year_interest`` to the monthly index.

    ``rows`` lags by twelve rows within the series, which equals a year only if no month is missing or split across
    categories. ``calendar`` looks up the same month of the previous year and handles series with gaps; it expects an
    index without labels.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    if align == "rows":
        previous = F.lag("avg_interest", 12).over(
            series_window.orderBy("month", F.asc_nulls_last("category"))
        )
    elif align == "calendar":
        previous = F.max("avg_interest").over(
            series_window.orderBy(month_number("month")).rangeBetween(-12, -12)
        )
    else:
        raise ValueError(f"align must be 'rows' or 'calendar', not {align!r}.")
    return monthly.withColumn("prev_year_interest", previous)


def yoy_growth(monthly: DataFrame, align: Alignment = "rows") -> DataFrame:
    """Add the previous year's value and the percentage growth, which is null when that value is missing or zero."""
    previous = F.col("prev_year_interest")
    growth_pct = F.round(
        F.try_divide(F.col("avg_interest") - previous, previous) * 100, 2
    )
    return with_previous_year(monthly, align).withColumn("yoy_growth_pct", growth_pct)


def build_gold(silver: DataFrame, *, require_previous: bool = True) -> DataFrame:
    """Build gold from silver. ``require_previous`` drops rows with null ``prev_year_interest``, then that column."""
    gold = yoy_growth(monthly_index(silver))
    if require_previous:
        return gold.filter(F.col("prev_year_interest").isNotNull()).drop(
            "prev_year_interest"
        )
    return gold


def monthly_preview(monthly: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows of the monthly index in display order."""
    order = ["month", "category", F.desc("avg_interest"), "keyword", "geo"]
    return top_n_rows(monthly, order, limit, name="position").select(
        "position", *monthly.columns
    )


def top_yoy_movers(gold: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest year-over-year gains across all months and geos."""
    order = [
        F.desc("yoy_growth_pct"),
        *map(F.asc_nulls_last, ["month", "category", "keyword", "geo"]),
    ]
    return top_n_rows(gold, order, limit).select(
        "rank", "month", "category", "keyword", "avg_interest", "yoy_growth_pct"
    )


def latest_yoy(gold: DataFrame) -> DataFrame:
    """Return the latest non-null growth per category and keyword, breaking ties by ascending geo."""
    with_growth = gold.filter(F.col("yoy_growth_pct").isNotNull())
    latest = top_n_rows(
        with_growth,
        [F.desc("month"), F.asc_nulls_last("geo")],
        1,
        per=["category", "keyword"],
    )
    return latest.select(
        "category", "keyword", "month", "geo", "avg_interest", "yoy_growth_pct"
    )


def growth_leaderboard(gold: DataFrame) -> DataFrame:
    """Rank all keywords by their latest growth. Ties share a rank."""
    return rank_descending(
        materialize(latest_yoy(gold), "leaderboard"), "yoy_growth_pct"
    )


def summarize_keyword_interest(silver: DataFrame) -> DataFrame:
    """Compute mean interest, peak interest and distinct date count per category and keyword, across all geos."""
    block_stats = silver.groupBy("category", "keyword", day_block("date")).agg(
        F.sum("interest_value").alias("total"),
        F.count("*").alias("points"),
        F.max("interest_value").alias("peak"),
        F.bit_or(day_bit("date")).alias("days"),
    )
    return block_stats.groupBy("category", "keyword").agg(
        F.round(F.sum("total") / F.sum("points"), 2).alias("overall_avg"),
        F.max("peak").alias("all_time_peak"),
        F.sum(F.bit_count("days")).alias("active_weeks"),
    )


def top_keywords(silver: DataFrame, limit: int = 5) -> DataFrame:
    """Return each category's top keywords by mean interest. Ties share a rank, so there may be more than ``limit``."""
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("overall_avg")))
    return (
        summarize_keyword_interest(silver)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= limit)
    )
