"""Explicit schemas for the landing tables and key columns for the tables derived from them."""

BRONZE_SCHEMA = (
    "date string, keyword string, interest_value int, geo string, category string, "
    "ingested_at timestamp, request_id bigint"
)

LANDING_SCHEMAS = {
    "interest_bronze": BRONZE_SCHEMA,
    "interest_batches": (
        "request_id bigint, fetched_at timestamp, geo string, category string, timeframe string, body string"
    ),
    "place_interest": (
        "request_id bigint, fetched_at timestamp, geo string, resolution string, geo_name string, geo_code string, "
        "cells array<struct<keyword: string, interest_value: int>>"
    ),
    "related_lists": (
        "request_id bigint, fetched_at timestamp, geo string, keyword string, "
        "top_queries array<struct<query: string, value: bigint>>, "
        "rising_queries array<struct<query: string, value: bigint>>"
    ),
    "trending_snapshots": (
        "snapshot_id bigint, region string, collected_at timestamp, modified_at timestamp, body string"
    ),
    "daily_trending": "list_id bigint, run_id bigint, collected_at timestamp, country string, terms array<string>",
    "realtime_fetches": (
        "run_id bigint, geo string, collected_at timestamp, "
        "stories array<struct<title: string, entity_names: array<string>>>"
    ),
    "category_trees": "run_id bigint, locale string, fetched_at timestamp, body string",
    "keyword_groups": "category string, keyword string",
    "company_profiles": "company string, category string, keyword string",
    "series_reviews": "review_id bigint, keyword string, geo string, label string, reviewed_at timestamp",
    "countries": "country_name string, geo string, country_code string, compared boolean",
    "attribute_vocabulary": "attribute_type string, phrase string",
}

SERIES_KEY = ("keyword", "geo")
SILVER_KEY = ("keyword", "geo", "date")
SILVER_COLUMNS = ("date", "keyword", "interest_value", "geo", "category", "ingested_at")

WORLDWIDE = ""
PRIMARY_GEO = "US"
