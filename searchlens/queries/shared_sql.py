"""Common table expressions and SQL helpers shared by the DuckDB queries."""

from collections.abc import Iterable


def round_sql(expr: str) -> str:
    """Return SQL that rounds a double to two decimal places with Spark semantics.

    Spark rounds the shortest decimal representation of the double; DuckDB's ``round`` does not.
    """
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE"


def contains_any_sql(text_expr: str, terms: Iterable[str]) -> str:
    """Return a predicate testing whether the lowercased text contains any of ``terms``, which are not escaped."""
    return f"regexp_matches(lower({text_expr}), '{'|'.join(terms)}')"


def build_typed_cte(bronze_relation: str) -> str:
    """Build the ``typed`` CTE, which parses dates and normalises keywords in a bronze relation."""
    return rf"""
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_matches(date, '^\d{{4}}-\d\d-\d\d') THEN try_cast(date[:10] AS DATE) END AS date,
        trim(lower(keyword), ' ') AS keyword)
    FROM {bronze_relation})"""


def deduplicate_sql(condition: str) -> str:
    """Return a query that deduplicates the valid ``typed`` rows matching ``condition``, keeping the latest per key."""
    return f"""
    SELECT * FROM typed
    WHERE date IS NOT NULL AND keyword IS NOT NULL AND interest_value >= 0 AND {condition}
    QUALIFY row_number() OVER (
        PARTITION BY date, keyword, geo
        ORDER BY ingested_at DESC, interest_value DESC, category NULLS LAST, request_id DESC NULLS LAST) = 1"""


TYPED_CTE = build_typed_cte("interest_bronze")

VALID_CTE = f"""{TYPED_CTE},
valid AS (SELECT * FROM typed WHERE date IS NOT NULL AND keyword IS NOT NULL AND interest_value >= 0)"""

SILVER_CTE = f"""{TYPED_CTE},
silver AS ({deduplicate_sql("true")})"""

# Derives three CTEs from silver: monthly, growth (all months) and gold (only months with a prior-year value).
GOLD_FROM_SILVER_CTE = f"""
monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, category, keyword, geo,
        {round_sql("avg(interest_value)")} AS avg_interest, max(interest_value) AS peak_interest,
        min(interest_value) AS min_interest, count(*) AS data_points
    FROM silver GROUP BY ALL),
lagged AS (
    SELECT *, lag(avg_interest, 12) OVER (
        PARTITION BY keyword, geo ORDER BY month, category NULLS LAST) AS prev_year_interest
    FROM monthly),
growth AS (
    SELECT *, {round_sql("(avg_interest - prev_year_interest) / nullif(prev_year_interest, 0) * 100")} AS yoy_growth_pct
    FROM lagged),
gold AS (SELECT * EXCLUDE (prev_year_interest) FROM growth WHERE prev_year_interest IS NOT NULL)"""

GOLD_CTE = f"{SILVER_CTE},{GOLD_FROM_SILVER_CTE}"

BATCH_ROWS_CTE = r"""
batch_lines AS (
    SELECT *, list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines
    FROM interest_batches),
batch_tables AS (
    SELECT * EXCLUDE (body, lines), lines[2:] AS lines, list_transform(
        regexp_extract_all(',' || lines[1], ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END) AS header
    FROM batch_lines),
batch_cells AS (
    SELECT *, unnest(header) AS keyword, generate_subscripts(header, 1) AS place
    FROM (SELECT * EXCLUDE (lines), string_split(unnest(lines), ',') AS cells FROM batch_tables)
    WHERE header[1] = 'date'),
batch_rows AS (
    SELECT nullif(cells[1], '') AS date, keyword,
        CASE WHEN regexp_full_match(cells[place], ' *[+-]?\d+ *') THEN try_cast(cells[place] AS INT) END
            AS interest_value,
        geo, category, fetched_at AS ingested_at, request_id, timeframe
    FROM batch_cells WHERE place > 1 AND keyword <> 'isPartial')"""

TRACKED_CTE = """
tracked AS (
    SELECT DISTINCT category, trim(lower(keyword), ' ') AS keyword FROM keyword_groups WHERE keyword IS NOT NULL)"""

_PAYLOAD_SCHEMA = """{
    "error": "VARCHAR",
    "realtime_searches": [{"query": "VARCHAR", "formatted_traffic": "VARCHAR"}],
    "trending_searches": [{
        "query": "VARCHAR", "search_volume": "BIGINT", "increase_percentage": "BIGINT", "active": "BOOLEAN",
        "start_timestamp": "BIGINT", "categories": [{"name": "VARCHAR"}], "trend_breakdown": ["VARCHAR"]}]}"""

# Flattens snapshots in stages: one row per file (files), per day in a file (file_days) and per trend (trends).
TRENDS_CTE = f"""
shaped AS (
    SELECT *, timezone('UTC', collected_at)::DATE AS collected_on,
        CASE WHEN json_valid(body) THEN json_type(body) END AS shape
    FROM trending_snapshots),
files AS (
    SELECT * EXCLUDE (body), from_json(
        CASE shape WHEN 'ARRAY' THEN body WHEN 'OBJECT' THEN '[{{"data":' || body || '}}]' END,
        '[{{"date": "VARCHAR", "data": {_PAYLOAD_SCHEMA}}}]') AS days
    FROM shaped),
file_days AS (SELECT * EXCLUDE (days), unnest(days) AS entry, generate_subscripts(days, 1)::INT AS day_pos FROM files),
listed AS (
    SELECT * EXCLUDE (entry), entry.date AS snapshot_date, unnest(entry.data.trending_searches) AS trend,
        generate_subscripts(entry.data.trending_searches, 1)::INT AS pos
    FROM file_days WHERE entry.data.error IS NULL),
trends AS (
    SELECT snapshot_id, day_pos, pos, region, collected_at, snapshot_date, trend.query AS query,
        trend.search_volume AS search_volume, trend.increase_percentage AS increase_percentage,
        trend.active AS active, to_timestamp(trend.start_timestamp) AS started_at,
        coalesce(list_transform(trend.categories, lambda tag: tag.name), []) AS category_names,
        coalesce(trend.trend_breakdown, []) AS trend_breakdown,
        collected_on, trim(lower(trend.query), ' ') AS term,
        coalesce(trend.search_volume, 0) AS volume, coalesce(trend.increase_percentage, 0) AS increase
    FROM listed)"""

TAGS_CTE = """
tags AS (
    SELECT * REPLACE (coalesce(category, 'Unknown') AS category)
    FROM (SELECT *, unnest(category_names) AS category, generate_subscripts(category_names, 1) AS place FROM trends))"""
