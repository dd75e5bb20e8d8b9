"""Compare built-in queries with their DuckDB reference SQL on edge-case, tie-heavy and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from searchlens.queries import (
    get_query_registry,
    layers,
    layers_sql,
    research,
    research_sql,
    seeds,
    seeds_sql,
    series,
    series_sql,
    streams,
    streams_sql,
    trending,
    trending_sql,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    layers.bronze_ingest: layers_sql.APPENDED_BRONZE,
    layers.ingest_interest: layers_sql.APPENDED_BRONZE,
    layers.batch_status: layers_sql.BATCH_STATUS,
    layers.append_evolving: layers_sql.EVOLVED_BRONZE_TOTALS,
    layers.normalize_interest: layers_sql.TYPED_BRONZE,
    layers.clean_silver: layers_sql.CLEAN_SILVER,
    layers.clean_silver_positive: layers_sql.POSITIVE_SILVER,
    layers.silver_clean_upsert: layers_sql.CLEAN_SILVER,
    layers.silver_merge_changes: layers_sql.MERGED_SILVER,
    layers.silver_csv_export: layers_sql.CLEAN_SILVER,
    layers.gold_rebuild: layers_sql.GOLD_OF_BRONZE,
    layers.gold_comparable: layers_sql.GOLD_WITH_BATCHES,
    layers.weekly_run_report: layers_sql.WEEKLY_REPORTS,
    layers.gold_full: layers_sql.FULL_GOLD_OF_BATCHES,
    layers.expect_or_drop: layers_sql.VALID_BRONZE,
    layers.expectation_counts: layers_sql.EXPECTATION_COUNTS,
    layers.quality_report: layers_sql.QUALITY_REPORT,
    layers.bronze_counts: layers_sql.BRONZE_COUNTS,
    layers.silver_profile: layers_sql.SILVER_PROFILE,
    series.tag_category: series_sql.TAGGED_SERIES,
    series.multi_country_series: series_sql.MULTI_COUNTRY_SERIES,
    series.scope_interest: series_sql.SCOPED_INTEREST,
    series.monthly_index: series_sql.MONTHLY_INDEX,
    series.monthly_preview: series_sql.MONTHLY_PREVIEW,
    series.yoy_growth: series_sql.YOY_GROWTH,
    series.yoy_calendar: series_sql.YOY_CALENDAR,
    series.top_yoy_movers: series_sql.TOP_YOY_MOVERS,
    series.latest_yoy: series_sql.LATEST_YOY,
    series.growth_leaderboard: series_sql.GROWTH_LEADERBOARD,
    series.keyword_scale: series_sql.KEYWORD_SCALE,
    series.top_keywords: series_sql.TOP_KEYWORDS,
    series.baseline_trend: series_sql.BASELINE_TREND,
    series.seasonality: series_sql.SEASONALITY,
    series.fad_spikes: series_sql.FAD_SPIKES,
    series.low_interest: series_sql.LOW_INTEREST,
    series.momentum: series_sql.MOMENTUM,
    series.demand_scorecard: series_sql.DEMAND_SCORECARD,
    series.anchor_rescaled_interest: series_sql.ANCHOR_RESCALED_INTEREST,
    series.revision_drift: series_sql.REVISION_DRIFT,
    series.series_gaps: series_sql.SERIES_GAPS,
    series.stitched_series: series_sql.STITCHED_SERIES,
    research.ingest_geo_interest: research_sql.GEO_INTEREST,
    research.regional_heatmap: research_sql.REGIONAL_HEATMAP,
    research.company_snapshot: research_sql.COMPANY_SNAPSHOT,
    research.company_share_of_search: research_sql.COMPANY_SHARE_OF_SEARCH,
    research.complete_dataset: research_sql.DATASET_SUMMARY,
    research.ingest_related_queries: research_sql.RELATED_QUERIES,
    research.breakout_queries: research_sql.BREAKOUT_QUERIES,
    research.validated_opportunities: research_sql.VALIDATED_OPPORTUNITIES,
    research.related_query_reach: research_sql.RELATED_QUERY_REACH,
    research.related_keyword_niches: research_sql.RELATED_KEYWORD_NICHES,
    research.enrich_with_volume: research_sql.INTEREST_WITH_VOLUME,
    research.enrich_same_week: research_sql.SAME_WEEK_VOLUME,
    research.spike_news_match: research_sql.SPIKE_NEWS_MATCH,
    trending.scan_snapshots: trending_sql.TYPED_TRENDS,
    trending.latest_snapshot: trending_sql.LATEST_SNAPSHOT,
    trending.flatten_trending: trending_sql.FLAT_TRENDS,
    trending.trending_digest: trending_sql.TRENDING_DIGEST,
    trending.realtime_digest: trending_sql.REALTIME_DIGEST,
    trending.trending_summary: trending_sql.TRENDING_SUMMARY,
    trending.category_frequency: trending_sql.CATEGORY_FREQUENCY,
    trending.related_query_frequency: trending_sql.RELATED_QUERY_FREQUENCY,
    trending.category_combo_frequency: trending_sql.CATEGORY_COMBO_FREQUENCY,
    trending.top_by_volume: trending_sql.TOP_BY_VOLUME,
    trending.retail_by_context: trending_sql.RETAIL_BY_CONTEXT,
    trending.retail_by_query: trending_sql.RETAIL_BY_QUERY,
    trending.trend_week_comparison: trending_sql.WEEK_COMPARISON,
    trending.snapshot_archive: trending_sql.ARCHIVE_ACCOUNT,
    trending.trending_report: trending_sql.TRENDING_REPORT,
    trending.retail_export: trending_sql.FLAT_SHOPPING_TRENDS,
    seeds.ingest_daily_trending: seeds_sql.RANKED_SEARCHES,
    seeds.resolve_countries: seeds_sql.RESOLVED_LISTS,
    seeds.unknown_countries: seeds_sql.UNKNOWN_COUNTRIES,
    seeds.ingest_realtime_trending: seeds_sql.REALTIME_STORIES,
    seeds.trends_per_country: seeds_sql.TRENDS_PER_COUNTRY,
    seeds.countries_covered: seeds_sql.COUNTRIES_COVERED,
    seeds.top_per_country: seeds_sql.TOP_PER_COUNTRY,
    seeds.word_frequency: seeds_sql.WORD_FREQUENCY,
    seeds.cross_country_terms: seeds_sql.CROSS_COUNTRY_TERMS,
    seeds.scan_taxonomy: seeds_sql.TREE_STATUSES,
    seeds.flatten_taxonomy: seeds_sql.FLAT_TAXONOMY,
    seeds.taxonomy_search: seeds_sql.FASHION_CATEGORIES,
    seeds.taxonomy_retail: seeds_sql.RETAIL_CATEGORIES,
    seeds.taxonomy_lookup: seeds_sql.CATEGORY_LOOKUPS,
    seeds.taxonomy_depth_counts: seeds_sql.DEPTH_COUNTS,
    seeds.taxonomy_changes: seeds_sql.TAXONOMY_CHANGES,
    seeds.taxonomy_export: seeds_sql.UPPER_TAXONOMY,
    seeds.seed_list_summary: seeds_sql.SEED_LIST_SUMMARY,
    seeds.seed_list_reload: seeds_sql.SHOPPING_CATEGORY_IDS,
    streams.stream_bronze_ingest: streams_sql.BRONZE_OF_DISTINCT_REQUESTS,
    streams.incremental_refresh: layers_sql.GOLD_OF_BRONZE,
    streams.stream_snapshots: streams_sql.FLAGGED_TRENDS,
    streams.stream_hourly_volume: streams_sql.HOURLY_VOLUME,
    streams.stream_keyword_alerts: streams_sql.KEYWORD_ALERTS,
    streams.stream_trend_episodes: streams_sql.TREND_EPISODES,
}


@pytest.fixture(scope="module")
def result_of(request, spark, odd_tables, tied_tables, empty_tables):
    """Yield a query result lookup. Selected queries run concurrently because a single query leaves cores idle."""
    table_dirs = {"odd": odd_tables, "tied": tied_tables, "empty": empty_tables}

    def run_query(query, tables):
        return query(spark, table_dirs[tables]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    yield lambda query, tables: (futures[query, tables].result(), table_dirs[tables])
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["odd", "tied", "empty"])
@pytest.mark.parametrize("query", list(SQL_BY_QUERY))
def test_query_matches_reference_sql(result_of, query, tables):
    result, table_dir = result_of(query, tables)
    assert_matches_sql(result, SQL_BY_QUERY[query], table_dir)


@pytest.mark.parametrize("tables", ["odd", "tied", "empty"])
@pytest.mark.parametrize(
    "query",
    [query for query in get_query_registry().values() if query not in SQL_BY_QUERY],
)
def test_query_returns_rows_unless_input_is_empty(result_of, query, tables):
    result, _ = result_of(query, tables)
    assert (result.num_rows == 0) == (tables == "empty")
