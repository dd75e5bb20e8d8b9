"""Market research queries combining geographic, company, related search, search volume and news data."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import (
    companies,
    daily,
    discovery,
    enrichment,
    graph,
    places,
    related,
)
from searchlens.plans.bundles import build_bundles, build_company_snapshot
from searchlens.queries.series import YEAR_END, clean_points, fad_spikes
from searchlens.reporting import report
from searchlens.sources.landing import read_landed
from searchlens.sources.snapshots import read_trends


def _read_related_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_landed(spark, folder, "related_lists")


def _read_search_volumes(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = read_landed(spark, folder, "trending_snapshots")
    return read_trends(snapshots, "query", "search_volume", "increase_percentage")


def ingest_geo_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Return country, region, city and metro breakdowns in long format, and log rows with an unknown resolution."""
    breakdowns = read_landed(spark, folder, "place_interest")
    report(
        "unknown_resolutions",
        places.unknown_resolutions(breakdowns),
        level=logging.WARNING,
    )
    return places.geo_interest(breakdowns)


def regional_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean interest by keyword group and region."""
    groups = read_landed(spark, folder, "keyword_groups")
    return places.regional_heatmap(read_landed(spark, folder, "place_interest"), groups)


def company_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's series by country, domestic region and city breakdowns, and worldwide breakdown."""
    return build_company_snapshot(spark, folder).combined()


def company_share_of_search(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each company's monthly share of search interest within its peer group."""
    return companies.share_of_search(
        read_landed(spark, folder, "company_profiles"), clean_points(spark, folder)
    )


def complete_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the available datasets and their sizes for each keyword group."""
    return build_bundles(spark, folder).summary


def ingest_related_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and rising related searches in long format."""
    return related.related_queries(_read_related_lists(spark, folder))


def breakout_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each keyword's latest related searches and flag breakouts."""
    return related.breakout_queries(_read_related_lists(spark, folder))


def validated_opportunities(
    spark: SparkSession, folder: str, as_of: date = YEAR_END
) -> DataFrame:
    """Return each rising search with the demand verdict for its own series and a shortlist flag."""
    return related.validated_opportunities(
        _read_related_lists(spark, folder), clean_points(spark, folder), as_of
    )


def keyword_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Find untracked searches and news entities across all feeds, with supporting evidence for each."""
    read_table = partial(read_landed, spark, folder)
    return discovery.discover_keywords(
        daily.resolve_countries(read_table("daily_trending"), read_table("countries")),
        read_trends(read_table("trending_snapshots"), "query"),
        read_table("realtime_fetches"),
        read_table("related_lists"),
        read_table("keyword_groups")
        .select("keyword")
        .union(read_table("company_profiles").select("keyword")),
    )


def product_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract sizes, materials, uses, colours and features from each keyword's related searches."""
    return related.product_attributes(_read_related_lists(spark, folder))


def listed_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Match each keyword's related searches against the curated attribute vocabulary and rank matches per type."""
    return related.listed_attributes(
        _read_related_lists(spark, folder),
        read_landed(spark, folder, "attribute_vocabulary"),
    )


def related_query_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Find the terms reachable from company keywords in the related search graph."""
    return graph.related_query_reach(
        _read_related_lists(spark, folder),
        read_landed(spark, folder, "company_profiles"),
    )


def related_keyword_niches(spark: SparkSession, folder: str) -> DataFrame:
    """Group keywords into niches using connected components of the related search graph."""
    return graph.related_keyword_niches(_read_related_lists(spark, folder))


def enrich_with_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Left join each series point to the search volume of every trend with the same keyword."""
    points = clean_points(spark, folder).select(
        "date", "keyword", "geo", "interest_value"
    )
    return enrichment.enrich_with_volume(points, _read_search_volumes(spark, folder))


def enrich_same_week(spark: SparkSession, folder: str) -> DataFrame:
    """Join relative interest to absolute search volume for weeks when the keyword trended in the same country."""
    return enrichment.enrich_same_week(
        clean_points(spark, folder), _read_search_volumes(spark, folder)
    )


def spike_news_match(spark: SparkSession, folder: str) -> DataFrame:
    """Count the news stories that mention each spike's keyword in the same week."""
    stories = daily.realtime_stories(read_landed(spark, folder, "realtime_fetches"))
    return enrichment.match_spikes_to_news(fad_spikes(spark, folder), stories)
