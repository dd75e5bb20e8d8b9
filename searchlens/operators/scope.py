"""Filter and label observations by tracked keyword groups, countries and look-back periods."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlens.functions.dates import run_time, parse_utc_timestamp
from searchlens.functions.text import normalize_term
from searchlens.operators.joins import filter_by_keys

ALL_TIME = "all"

# Look-back presets and their SQL intervals, shortest first.
LOOKBACKS = {
    "1h": "1 HOUR",
    "4h": "4 HOURS",
    "1d": "1 DAY",
    "7d": "7 DAYS",
    "1m": "1 MONTH",
    "3m": "3 MONTHS",
    "12m": "12 MONTHS",
    "5y": "5 YEARS",
}


def get_tracked_keywords(keyword_groups: DataFrame) -> DataFrame:
    """Return the distinct (category, normalised keyword) pairs from a manually maintained configuration."""
    valid_groups = keyword_groups.filter(F.col("keyword").isNotNull())
    return valid_groups.select(
        "category", normalize_term("keyword").alias("keyword")
    ).distinct()


def tag_category(df: DataFrame, keyword_groups: DataFrame) -> DataFrame:
    """Return each row once per group that lists its normalised keyword, replacing any existing category."""
    untagged = df.drop("category")
    return untagged.join(get_tracked_keywords(keyword_groups), "keyword").select(
        *untagged.columns, "category"
    )


def multi_country_series(silver: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the series for countries marked ``compared``, with ``country_name``. Values are not rescaled."""
    compared_countries = countries.filter("compared").select("geo", "country_name")
    return silver.join(compared_countries, "geo").select(
        *silver.columns, "country_name"
    )


def in_lookback(timestamp: Column, preset: str, as_of: datetime) -> Column:
    """Check whether a timestamp is in a preset's look-back period, which excludes its start and includes ``as_of``."""
    end = run_time(as_of)
    if preset == ALL_TIME:
        return timestamp <= F.lit(end)
    if preset not in LOOKBACKS:
        raise ValueError(
            f"Unknown look-back {preset!r}; choose from {[*LOOKBACKS, ALL_TIME]}."
        )
    start = F.expr(
        f"TIMESTAMP_NTZ '{end.replace(tzinfo=None)}' - INTERVAL {LOOKBACKS[preset]}"
    )
    return (
        timestamp > F.concat(start.cast("string"), F.lit("Z")).cast("timestamp")
    ) & (timestamp <= F.lit(end))


def filter_interest(
    bronze: DataFrame,
    keywords: DataFrame,
    geo: str,
    as_of: datetime,
    lookback: str = ALL_TIME,
) -> DataFrame:
    """Filter raw observations by keywords, geo and look-back period, without rescaling or deduplicating them.

    Each row is labelled with the shortest preset that contains it, so the result can be reused for shorter look-backs.
    """
    observed_at = F.col("observed_at")
    shortest_preset = F.coalesce(
        *(
            F.when(in_lookback(observed_at, name, as_of), name)
            for name in [*LOOKBACKS, ALL_TIME]
        )
    )
    in_scope = (
        bronze.filter(F.col("geo") == geo)
        .withColumns(
            {
                "keyword": normalize_term("keyword"),
                "observed_at": parse_utc_timestamp(F.col("date")),
            }
        )
        .filter(in_lookback(observed_at, lookback, as_of))
    )
    return filter_by_keys(
        in_scope, keywords.select(normalize_term("keyword")), "keyword"
    ).select(
        "keyword",
        "observed_at",
        "interest_value",
        "ingested_at",
        shortest_preset.alias("lookback"),
    )
