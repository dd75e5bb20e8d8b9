"""Discover candidate keywords to track from the terms mentioned in the feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.lexicons import SHOPPING_QUERY_TERMS
from searchlens.functions.text import contains_any, normalize_term
from searchlens.operators.frames import union_by_name

_FEEDS = ("daily", "snapshot", "news", "rising")


def _extract_mentions(
    df: DataFrame, feed: str, source_col: str, timestamp_col: str, terms: Column
) -> DataFrame:
    exploded = df.select(source_col, timestamp_col, F.explode(terms)).toDF(
        "source", "seen", "term"
    )
    return exploded.select(
        normalize_term("term").alias("term"),
        F.lit(feed).alias("feed"),
        "source",
        "seen",
    )


def discover_keywords(
    daily_lists: DataFrame,
    trends: DataFrame,
    fetches: DataFrame,
    related_lists: DataFrame,
    tracked: DataFrame,
) -> DataFrame:
    """Return feed terms that are not in ``tracked.keyword``, with per-feed counts and first and last seen times.

    A feed's count is the number of daily lists, snapshots, news fetches or related-search requests containing the term.
    Mentions are pre-aggregated per source to limit skew, so a very frequent term reaches its task as partial sums.
    """
    entities = F.flatten(F.array_compact("stories.entity_names"))
    mentions = union_by_name(
        [
            _extract_mentions(
                daily_lists, "daily", "list_id", "collected_at", F.col("terms")
            ),
            _extract_mentions(
                trends, "snapshot", "snapshot_id", "collected_at", F.array("query")
            ),
            _extract_mentions(fetches, "news", "run_id", "collected_at", entities),
            _extract_mentions(
                related_lists,
                "rising",
                "request_id",
                "fetched_at",
                F.col("rising_queries.query"),
            ),
        ]
    )
    count_cols = [f"{feed}_count" for feed in _FEEDS]
    return (
        mentions.filter(F.col("term") != "")
        .groupBy("term", "feed", "source")
        .agg(F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
        .groupBy("term")
        .agg(
            *(
                F.count_if(F.col("feed") == feed).alias(count_col)
                for feed, count_col in zip(_FEEDS, count_cols)
            ),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(
            tracked.select(normalize_term("keyword").alias("term")).distinct(),
            "term",
            "left_anti",
        )
        .select(
            "term",
            *count_cols,
            sum((F.col(count_col) > 0).cast("int") for count_col in count_cols).alias(
                "feed_count"
            ),
            "first_seen",
            "last_seen",
            contains_any("term", SHOPPING_QUERY_TERMS).alias("is_retail"),
        )
    )
