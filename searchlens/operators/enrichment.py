"""Enrich relative search interest with absolute search volumes and news coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import utc_day
from searchlens.functions.text import normalize_term
from searchlens.operators.joins import fan_out_join
from searchlens.schemas import SERIES_KEY, SILVER_KEY
from searchlens.sources.scratch import new_scratch_table_path, write_with_metrics


def enrich_with_volume(
    interest: DataFrame, trends: DataFrame, *, normalize: bool = False
) -> DataFrame:
    """Left-join interest rows to every trend whose query matches their keyword.

    The join ignores region and time, so rows fan out; use ``enrich_same_week`` for a narrower match. Queries are
    matched as is unless ``normalize`` is set, which applies the same normalization as silver keywords.
    """
    volumes = trends.select(
        (normalize_term("query") if normalize else F.col("query")).alias("keyword"),
        "query",
        F.zeroifnull("search_volume").alias("search_volume"),
        F.zeroifnull("increase_percentage").alias("increase_percentage"),
    )
    return fan_out_join(interest, volumes.filter(F.col("keyword") != ""), "keyword")


def _candidate_week_starts(day_col: str) -> Column:
    """Explode a day into its seven possible week starts, as ``date``. This turns a range join into an equi-join."""
    return F.explode(
        F.array(*(F.date_sub(day_col, offset) for offset in range(7)))
    ).alias("date")


def enrich_same_week(points: DataFrame, trends: DataFrame) -> DataFrame:
    """Join interest values to the peak volume and increase of trends with the same keyword, geo and week.

    Trends span days while series span years. Trends are aggregated first, so unmatched weeks are never deduplicated.
    """
    peak_aggs = [
        F.max("peak_volume").alias("peak_volume"),
        F.max("peak_increase").alias("peak_increase"),
    ]
    sightings = trends.select(
        normalize_term("query").alias("keyword"),
        F.col("region").alias("geo"),
        utc_day("collected_at").alias("day"),
        F.zeroifnull("search_volume").alias("peak_volume"),
        F.zeroifnull("increase_percentage").alias("peak_increase"),
    ).filter(F.col("keyword") != "")
    daily_peaks, date_range = write_with_metrics(
        sightings.groupBy(*SERIES_KEY, "day").agg(
            F.count("*").alias("sightings"), *peak_aggs
        ),
        new_scratch_table_path(trends.sparkSession, "sightings"),
        first=F.date_sub(F.min("day"), 6),
        last=F.max("day"),
    )
    return (
        points.filter(
            F.col("date").between(F.lit(date_range["first"]), F.lit(date_range["last"]))
        )
        .join(daily_peaks.select("*", _candidate_week_starts("day")), list(SILVER_KEY))
        .groupBy("date", *SERIES_KEY, "interest_value")
        .agg(F.sum("sightings").alias("sightings"), *peak_aggs)
    )


def match_spikes_to_news(spikes: DataFrame, stories: DataFrame) -> DataFrame:
    """Count stories mentioning each spike's keyword in the same geo and week. News drives searches, not purchases."""
    entity_keyword = F.explode(
        F.array_distinct(F.transform("entity_names", normalize_term))
    ).alias("keyword")
    story_counts = (
        stories.select(entity_keyword, "geo", utc_day("collected_at").alias("day"))
        .groupBy(*SERIES_KEY, "day")
        .agg(F.count("*").alias("stories"))
        .select("*", _candidate_week_starts("day"))
    )
    return (
        spikes.join(story_counts, list(SILVER_KEY), "left")
        .groupBy(*SILVER_KEY, "interest_value")
        .agg(F.zeroifnull(F.sum("stories")).alias("story_count"))
        .withColumn("news_driven", F.col("story_count") > 0)
    )
