"""Analyses of trending searches, operating on the output of ``searchlens.sources.snapshots.read_trends``.

Source order matters: ties are broken by first occurrence, by file and then by position in the file. ``per`` names the
grouping columns for a ranking, and an empty ``per`` ranks the whole feed.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlens.functions.dates import utc_day, utc_hour, week_start
from searchlens.functions.lexicons import SHOPPING_CONTEXT_TERMS, SHOPPING_QUERY_TERMS
from searchlens.functions.text import (
    contains_any,
    join_names,
    normalize_term,
    fill_missing_text,
)
from searchlens.operators.joins import join_null_safe
from searchlens.operators.ranking import top_n_rows, top_n_with_totals
from searchlens.sources.scratch import materialize
from searchlens.sources.snapshots import TREND_POSITION

UNKNOWN_CATEGORY = "Unknown"
PER_REGION = ("region",)


def _zero_filled_metrics() -> list[Column]:
    return [
        F.zeroifnull(name).alias(name)
        for name in ("search_volume", "increase_percentage")
    ]


def flatten_trending(trends: DataFrame, related_limit: int = 5) -> DataFrame:
    """Flatten each trend, filling nulls with defaults and joining arrays into strings."""
    return trends.select(
        *TREND_POSITION,
        "collected_at",
        "region",
        F.coalesce("query", F.lit("")).alias("query"),
        *_zero_filled_metrics(),
        F.coalesce("active", F.lit(False)).alias("active"),
        join_names("category_names").alias("categories"),
        join_names(F.slice("trend_breakdown", 1, related_limit)).alias(
            "related_queries"
        ),
    )


def normalize_queries(trends: DataFrame) -> DataFrame:
    """Normalise each trend's query, dropping trends whose query is null or empty."""
    return trends.withColumn("query", normalize_term("query")).filter(
        F.col("query") != ""
    )


def category_tags() -> Column:
    """Return a trend's category names, replacing null entries with ``Unknown``."""
    return F.transform(
        "category_names", lambda name: F.coalesce(name, F.lit(UNKNOWN_CATEGORY))
    )


def explode_categories(trends: DataFrame) -> DataFrame:
    """Explode each trend into one row per ``category``, with the tag's array position as ``tag_index``."""
    return trends.select(
        "*", F.posexplode(category_tags()).alias("tag_index", "category")
    )


def count_occurrences(
    trends: DataFrame, items: Column, item_col: str, per: Sequence[str] = PER_REGION
) -> DataFrame:
    """Count occurrences of each array element across trends, recording its first position as ``first_seen``."""
    return (
        trends.select(
            *per, *TREND_POSITION, F.posexplode(items).alias("index", item_col)
        )
        .groupBy(*per, item_col)
        .agg(
            F.count("*").alias("occurrences"),
            F.min(F.struct(*TREND_POSITION, "index")).alias("first_seen"),
        )
    )


def _top_n_with_count(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    per: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Return the top rows of each group with its row count. Tasks shuffle only their local top rows and counts.

    The ranking and the count both read the input, so it is materialised to avoid parsing it twice.
    """
    df = materialize(df, "occurrences")
    top_n = top_n_rows(df, order_by, limit, per)
    counts = df.groupBy(*per).agg(F.count("*").alias(count_col))
    return (
        join_null_safe(top_n, counts, per)
        if per
        else top_n.withColumn(count_col, counts.scalar())
    )


def top_by_volume(
    trends: DataFrame, limit: int = 20, per: Sequence[str] = PER_REGION
) -> DataFrame:
    """Return the trends with the highest volume. Queries are not deduplicated, so one may appear several times."""
    metrics = trends.select(
        *per,
        *TREND_POSITION,
        fill_missing_text("query").alias("query"),
        *_zero_filled_metrics(),
    )
    top_n = top_n_rows(metrics, [F.desc("search_volume"), *TREND_POSITION], limit, per)
    return top_n.select(
        *per, "rank", *TREND_POSITION, "query", "search_volume", "increase_percentage"
    )


def category_frequency(
    trends: DataFrame,
    limit: int = 10,
    per: Sequence[str] = PER_REGION,
    sample_limit: int = 3,
) -> DataFrame:
    """Return the most frequent categories, each with its first queries as samples."""
    occurrences = explode_categories(trends).select(
        *per,
        "category",
        F.struct(*TREND_POSITION, "tag_index").alias("seen"),
        F.coalesce("query", F.lit("")).alias("query"),
    )
    counts = (
        _top_n_with_count(
            occurrences, ["seen"], sample_limit, [*per, "category"], "trend_count"
        )
        .groupBy(*per, "category", "trend_count")
        .agg(
            F.min("seen").alias("first_seen"),
            F.sort_array(F.collect_list(F.struct("rank", "query")))["query"].alias(
                "sample_queries"
            ),
        )
    )
    order_by = [F.desc("trend_count"), "first_seen"]
    top_n = top_n_with_totals(
        counts, order_by, limit, per, {"total_categories": F.lit(1)}
    )
    return top_n.select(
        *per, "rank", "category", "trend_count", "sample_queries", "total_categories"
    )


def related_query_frequency(
    trends: DataFrame, limit: int = 15, per: Sequence[str] = PER_REGION
) -> DataFrame:
    """Return the most frequent related queries by exact match, with each group's total and distinct counts."""
    counts = count_occurrences(trends, F.col("trend_breakdown"), "related_query", per)
    totals = {"total_related": F.col("occurrences"), "unique_related": F.lit(1)}
    top_n = top_n_with_totals(
        counts, [F.desc("occurrences"), "first_seen"], limit, per, totals
    )
    return top_n.select(*per, "rank", "related_query", "occurrences", *totals)


def category_combo_frequency(
    trends: DataFrame, limit: int = 10, per: Sequence[str] = PER_REGION
) -> DataFrame:
    """Return the most frequent category combinations. Category order matters, and the empty combination counts."""
    counts = trends.groupBy(*per, join_names("category_names").alias("categories")).agg(
        F.count("*").alias("trend_count")
    )
    top_n = top_n_rows(counts, [F.desc("trend_count"), "categories"], limit, per)
    return top_n.select(*per, "rank", "categories", "trend_count")


def query_has_shopping_term(
    terms: Iterable[str] = SHOPPING_QUERY_TERMS, *, whole_word: bool = False
) -> Column:
    """Check whether a trend's query contains a shopping term."""
    return contains_any("query", terms, whole_word=whole_word)


def retail_by_query(
    trends: DataFrame,
    limit: int = 10,
    per: Sequence[str] = PER_REGION,
    terms: Iterable[str] = SHOPPING_QUERY_TERMS,
    *,
    whole_word: bool = False,
) -> DataFrame:
    """Return the highest-volume trends whose query contains a shopping term, with each group's match count."""
    matches = trends.filter(query_has_shopping_term(terms, whole_word=whole_word))
    metrics = matches.select(*per, *TREND_POSITION, "query", *_zero_filled_metrics())
    order_by = [F.desc("search_volume"), *TREND_POSITION]
    top_n = _top_n_with_count(metrics, order_by, limit, per, "match_count")
    return top_n.select(
        *per, "rank", "query", "search_volume", "increase_percentage", "match_count"
    )


def context_has_shopping_term(
    terms: Sequence[str] = SHOPPING_CONTEXT_TERMS, *, whole_word: bool = False
) -> Column:
    """Check whether a trend's query or any of its related queries contains a shopping term."""
    in_query = contains_any("query", terms, whole_word=whole_word)
    return in_query | contains_any(
        F.concat_ws(" ", "trend_breakdown"), terms, whole_word=whole_word
    )


def retail_by_context(
    trends: DataFrame,
    terms: Sequence[str] = SHOPPING_CONTEXT_TERMS,
    *,
    whole_word: bool = False,
) -> DataFrame:
    """Return the trends with a shopping term in their query or related queries."""
    return trends.filter(
        context_has_shopping_term(terms, whole_word=whole_word)
    ).select(
        *TREND_POSITION,
        "region",
        fill_missing_text("query").alias("query"),
        F.zeroifnull("search_volume").alias("search_volume"),
        join_names("category_names").alias("categories"),
    )


def hourly_volume(trends: DataFrame) -> DataFrame:
    """Count trends and sum their volume per UTC hour, region and category."""
    return (
        explode_categories(trends)
        .groupBy(utc_hour("collected_at").alias("hour_start"), "region", "category")
        .agg(
            F.count("*").alias("trend_count"),
            F.sum(F.zeroifnull("search_volume")).alias("total_volume"),
        )
    )


def week_comparison(trends: DataFrame) -> DataFrame:
    """Compute the week-over-week volume change per region and category.

    Each query counts once per week, at its peak volume, so hourly snapshots do not inflate the total.
    """
    weekly = (
        explode_categories(normalize_queries(trends))
        .groupBy(
            "region",
            "category",
            week_start(utc_day("collected_at")).alias("week"),
            "query",
        )
        .agg(F.max(F.zeroifnull("search_volume")).alias("peak"))
        .groupBy("region", "category", "week")
        .agg(F.count("*").alias("query_count"), F.sum("peak").alias("volume"))
    )
    prev_week_window = (
        Window.partitionBy("region", "category")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7, -7)
    )
    change_pct = (
        F.try_divide(F.col("volume") - F.col("prev_volume"), "prev_volume") * 100
    )
    return weekly.withColumn(
        "prev_volume", F.max("volume").over(prev_week_window)
    ).withColumn("change_pct", change_pct)
