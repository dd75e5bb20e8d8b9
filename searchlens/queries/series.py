"""Index, growth, ranking and demand signal queries over the interest series."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import cleaning, growth, revisions, scope, signals, sketches
from searchlens.operators.cleaning import series_points
from searchlens.queries.layers import clean_silver
from searchlens.schemas import PRIMARY_GEO
from searchlens.sources.landing import read_landed

YEAR_END = date(2025, 12, 31)
LAST_RUN_AT = datetime(2025, 12, 29, 6, tzinfo=timezone.utc)
ANCHOR_KEYWORD = "gift card"


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return one cleaned interest value per series and date."""
    return series_points(read_landed(spark, folder, "interest_bronze"))


def tag_category(spark: SparkSession, folder: str) -> DataFrame:
    """Label each series with its current keyword groups."""
    tagged = scope.tag_category(
        clean_points(spark, folder), read_landed(spark, folder, "keyword_groups")
    )
    return tagged.select("date", "keyword", "geo", "category", "interest_value")


def multi_country_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series for the comparison countries, with country names."""
    silver = clean_silver(spark, folder)
    series = scope.multi_country_series(silver, read_landed(spark, folder, "countries"))
    return series.select(
        "date", "keyword", "interest_value", "geo", "country_name", "category"
    )


def scope_interest(
    spark: SparkSession,
    folder: str,
    geo: str = PRIMARY_GEO,
    as_of: datetime = LAST_RUN_AT,
) -> DataFrame:
    """Filter bronze rows to company keywords in ``geo``, labelling each with its shortest matching lookback window."""
    companies = read_landed(spark, folder, "company_profiles")
    return scope.filter_interest(
        read_landed(spark, folder, "interest_bronze"), companies, geo, as_of
    )


def monthly_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, maximum and minimum interest per month, keyword group, keyword and geo."""
    return growth.monthly_index(
        cleaning.clean_silver(
            read_landed(spark, folder, "interest_bronze"), by_series=True
        )
    )


def monthly_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten rows of the monthly index in display order."""
    return growth.monthly_preview(monthly_index(spark, folder))


def yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full monthly index with a 12-row lag and the growth relative to the lagged value."""
    return growth.yoy_growth(monthly_index(spark, folder))


def yoy_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Compute year-over-year growth aligned by calendar month, which stays correct when a series has gaps."""
    monthly = growth.monthly_index(clean_points(spark, folder), labels=())
    return growth.yoy_growth(
        monthly.select("month", "keyword", "geo", "avg_interest"), align="calendar"
    )


def _build_gold(spark: SparkSession, folder: str) -> DataFrame:
    return growth.build_gold(clean_silver(spark, folder))


def top_yoy_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty largest year-over-year gains."""
    return growth.top_yoy_movers(_build_gold(spark, folder))


def latest_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest year-over-year growth for each keyword."""
    return growth.latest_yoy(_build_gold(spark, folder))


def growth_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank keywords by their latest year-over-year growth."""
    return growth.growth_leaderboard(_build_gold(spark, folder))


def approx_growth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th growth percentiles per keyword group, as a benchmark for individual keywords."""
    return sketches.approx_growth_quantiles(_build_gold(spark, folder))


def keyword_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean interest, peak interest and the number of active weeks for each keyword."""
    return growth.summarize_keyword_interest(clean_silver(spark, folder))


def top_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five keywords in each group by mean interest."""
    return growth.top_keywords(clean_silver(spark, folder))


def baseline_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series' baseline as rising, stable or falling."""
    return signals.baseline_trend(clean_points(spark, folder))


def seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Flag series that consistently peak in the same month across years."""
    return signals.seasonality(clean_points(spark, folder))


def fad_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sharp, short-lived spikes in interest."""
    return signals.fad_spikes(clean_points(spark, folder))


def low_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Flag series whose interest stays flat near zero."""
    return signals.low_interest(clean_points(spark, folder))


def momentum(spark: SparkSession, folder: str, as_of: date = YEAR_END) -> DataFrame:
    """Compare each series' interest over the last twelve months with the last five years."""
    return signals.momentum(clean_points(spark, folder), as_of)


def demand_scorecard(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return the demand verdict and its underlying signals for each tracked series."""
    return signals.build_scorecard(clean_points(spark, folder), as_of).select(
        "keyword",
        "geo",
        "verdict",
        "is_low",
        "is_seasonal",
        "spike_count",
        "direction",
        "momentum",
    )


def anchor_rescaled_interest(
    spark: SparkSession, folder: str, anchor: str = ANCHOR_KEYWORD
) -> DataFrame:
    """Rescale interest against a shared anchor keyword so values are comparable across requests."""
    return revisions.anchor_rescaled_interest(
        read_landed(spark, folder, "interest_bronze"), anchor
    )


def revision_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each series' historical values change across reruns."""
    return revisions.revision_drift(read_landed(spark, folder, "interest_bronze"))


def series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the gaps in each series that need backfilling."""
    return revisions.series_gaps(clean_points(spark, folder))


def stitched_series(spark: SparkSession, folder: str) -> DataFrame:
    """Stitch together each series' overlapping fetches, rescaled to match the latest fetch."""
    return revisions.stitched_series(read_landed(spark, folder, "interest_bronze"))
