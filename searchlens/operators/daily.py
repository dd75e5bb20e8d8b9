"""Ranked daily searches per country, and the news stories from the same collection runs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import utc_day
from searchlens.functions.text import normalize_term, words
from searchlens.operators.ranking import top_n_rows


def resolve_countries(
    daily_lists: DataFrame,
    countries: DataFrame,
    selected: Collection[str] | None = None,
) -> DataFrame:
    """Add ``country_code`` and drop lists from unknown countries, optionally filtering to ``selected`` countries."""
    country_lookup = countries.select(
        F.col("country_name").alias("country"), "country_code"
    )
    if selected is not None:
        country_lookup = country_lookup.filter(F.col("country").isin(*selected))
    return daily_lists.join(country_lookup, "country")


def unknown_countries(
    daily_lists: DataFrame,
    countries: DataFrame,
    selected: Collection[str] | None = None,
) -> DataFrame:
    """Return the names in ``daily_lists`` or ``selected`` that are missing from ``countries``, with list counts."""
    requested = daily_lists.select("country", F.lit(1).alias("lists"))
    if selected:
        names = F.explode(F.lit(list(selected)))
        requested = requested.union(
            daily_lists.sparkSession.range(1).select(names, F.lit(0))
        )
    counts = requested.groupBy("country").agg(F.sum("lists").alias("list_count"))
    return counts.join(
        countries, F.col("country") == F.col("country_name"), "left_anti"
    )


def ranked_searches(resolved_lists: DataFrame) -> DataFrame:
    """Explode the resolved lists into one row per term, with its 1-based position as ``rank``."""
    return (
        resolved_lists.select("*", F.posexplode("terms").alias("index", "search_term"))
        .withColumn("rank", F.col("index") + 1)
        .select(
            "list_id",
            "rank",
            "run_id",
            "search_term",
            "country",
            "country_code",
            "collected_at",
        )
    )


def realtime_stories(fetches: DataFrame, headline_count: int = 10) -> DataFrame:
    """Explode fetches into one row per story, flagging the first ``headline_count`` of each fetch as headlines."""
    return fetches.select("*", F.posexplode("stories").alias("index", "story")).select(
        "run_id",
        (F.col("index") + 1).alias("pos"),
        "geo",
        "collected_at",
        "story.*",
        (F.col("index") < headline_count).alias("is_headline"),
    )


def trends_per_country(searches: DataFrame) -> DataFrame:
    """Count searches per run and country, and number the countries in order of first appearance."""
    return (
        searches.groupBy("run_id", "country")
        .agg(F.count("*").alias("trend_count"), F.min("list_id").alias("first_list"))
        .withColumn(
            "country_order",
            F.row_number().over(Window.partitionBy("run_id").orderBy("first_list")),
        )
        .drop("first_list")
    )


def countries_covered(searches: DataFrame) -> DataFrame:
    """Return one row per run with its search count and its countries in order of first appearance."""
    return (
        trends_per_country(searches)
        .groupBy("run_id")
        .agg(
            F.sum("trend_count").alias("total_trending_searches"),
            F.sort_array(F.collect_list(F.struct("country_order", "country")))[
                "country"
            ].alias("countries_covered"),
        )
    )


def top_per_country(
    searches: DataFrame, limit: int = 10, country_limit: int | None = 3
) -> DataFrame:
    """Return the top searches for each run's first ``country_limit`` countries, or for all countries if None.

    If a list has fewer than ``limit`` terms, the remainder comes from the country's next list in the run.
    """
    partition_cols = ("run_id", "country")
    top_searches = (
        top_n_rows(
            searches.filter(F.col("rank") <= limit),
            ["list_id", "rank"],
            limit,
            partition_cols,
            name="position",
        )
        .withColumn(
            "first_list", F.min("list_id").over(Window.partitionBy(*partition_cols))
        )
        .withColumn(
            "country_order",
            F.dense_rank().over(Window.partitionBy("run_id").orderBy("first_list")),
        )
    )
    if country_limit is not None:
        top_searches = top_searches.filter(F.col("country_order") <= country_limit)
    return top_searches.select(
        "run_id", "country_order", "position", "country", "rank", "search_term"
    )


def word_frequency(
    searches: DataFrame, limit: int = 10, min_length: int = 4
) -> DataFrame:
    """Rank the most frequent words. Short words are dropped after ranking, which leaves gaps in ``word_rank``."""
    counts = (
        searches.select(
            "list_id", "rank", F.posexplode(words("search_term")).alias("index", "word")
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            F.min(F.struct("list_id", "rank", "index")).alias("first_seen"),
        )
    )
    top_words = top_n_rows(
        counts, [F.desc("occurrences"), "first_seen"], limit, name="word_rank"
    )
    return top_words.filter(F.length("word") >= min_length).select(
        "word_rank", "word", "occurrences"
    )


def cross_country_terms(searches: DataFrame, min_countries: int = 2) -> DataFrame:
    """Return terms that trend in multiple countries on the same UTC day, with the country where each ranks best."""
    return (
        searches.withColumns(
            {"day": utc_day("collected_at"), "term": normalize_term("search_term")}
        )
        .filter(F.col("term") != "")
        .groupBy("day", "term")
        .agg(
            F.size(F.collect_set("country")).alias("country_count"),
            F.min(
                F.struct(
                    F.col("rank").alias("best_rank"),
                    F.col("country").alias("best_country"),
                )
            ).alias("best"),
        )
        .filter(F.col("country_count") >= min_countries)
        .select("day", "term", "country_count", "best.*")
    )
