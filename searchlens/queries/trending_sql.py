"""DuckDB SQL equivalents of the queries in ``trending``."""

from searchlens.functions.lexicons import SHOPPING_CONTEXT_TERMS, SHOPPING_QUERY_TERMS
from searchlens.queries.shared_sql import TAGS_CTE, TRENDS_CTE, contains_any_sql


def _array_join_sql(array_expr: str, null_replacement: str = "") -> str:
    filled_expr = f"list_transform({array_expr}, lambda item: coalesce(item, '{null_replacement}'))"
    return f"coalesce(list_aggregate({filled_expr}, 'string_agg', ', '), '')"


QUERY_HAS_SHOPPING_TERM = contains_any_sql("query", SHOPPING_QUERY_TERMS)

_CONTEXT_HAS_SHOPPING_TERM = " OR ".join(
    contains_any_sql(expr, SHOPPING_CONTEXT_TERMS)
    for expr in ("query", "array_to_string(trend_breakdown, ' ')")
)

_RELATED_CTE = """
related AS (
    SELECT region, snapshot_id, day_pos, pos, unnest(trend_breakdown) AS related_query,
        generate_subscripts(trend_breakdown, 1) AS place
    FROM trends)"""

_ORDER_BY_FREQUENCY = "ORDER BY count(*) DESC, min([snapshot_id, day_pos, pos, place])"
_ORDER_BY_VOLUME = "ORDER BY volume DESC, snapshot_id, day_pos, pos"

TYPED_TRENDS = f"WITH {TRENDS_CTE} SELECT * EXCLUDE (collected_on, term, volume, increase) FROM trends"

LATEST_SNAPSHOT = f"""
WITH {TRENDS_CTE}
SELECT region, snapshot_id, modified_at,
    row_number() OVER (ORDER BY modified_at DESC, snapshot_id DESC) = 1 AS newest_overall,
    (SELECT count(*) FROM trends WHERE trends.snapshot_id = files.snapshot_id) AS trend_count
FROM files QUALIFY row_number() OVER (PARTITION BY region ORDER BY modified_at DESC, snapshot_id DESC) = 1"""

FLAT_TRENDS = f"""
WITH {TRENDS_CTE}
SELECT snapshot_id, day_pos, pos, collected_at, region, coalesce(query, '') AS query, volume AS search_volume,
    increase AS increase_percentage, coalesce(active, false) AS active, {_array_join_sql("category_names")} AS categories,
    {_array_join_sql("trend_breakdown[:5]")} AS related_queries
FROM trends"""

FLAT_SHOPPING_TRENDS = f"SELECT * FROM ({FLAT_TRENDS}) WHERE {QUERY_HAS_SHOPPING_TERM}"


def _first_payload_items_sql(field: str, limit: int) -> str:
    return f"""
    SELECT * FROM (
        SELECT snapshot_id, generate_subscripts(entry.data.{field}, 1)::INT AS pos, region,
            len(entry.data.{field})::INT AS item_count, unnest(entry.data.{field}) AS search
        FROM file_days WHERE day_pos = 1 AND entry.data.error IS NULL)
    WHERE pos <= {limit}"""


TRENDING_DIGEST = f"""
WITH {TRENDS_CTE}
SELECT * EXCLUDE (search), coalesce(search.query, 'N/A') AS query, coalesce(search.search_volume, 0) AS search_volume,
    coalesce(search.increase_percentage, 0) AS increase_percentage,
    {_array_join_sql("list_transform(search.categories, lambda tag: tag.name)", "N/A")} AS categories,
    {_array_join_sql("search.trend_breakdown[:3]")} AS related
FROM ({_first_payload_items_sql("trending_searches", 15)})"""

REALTIME_DIGEST = f"""
WITH {TRENDS_CTE}
SELECT * EXCLUDE (search), coalesce(search.query, 'N/A') AS query,
    coalesce(search.formatted_traffic, 'N/A') AS formatted_traffic
FROM ({_first_payload_items_sql("realtime_searches", 10)})"""

TRENDING_SUMMARY = f"""
WITH {TRENDS_CTE}
SELECT snapshot_id, files.region, count(pos) AS trend_count, coalesce(sum(volume), 0)::BIGINT AS total_volume,
    coalesce(avg(increase), 0) AS avg_increase, first_date
FROM (SELECT snapshot_id, region, days[1].date AS first_date FROM files) files LEFT JOIN trends USING (snapshot_id)
GROUP BY ALL"""

CATEGORY_FREQUENCY = f"""
WITH {TRENDS_CTE}, {TAGS_CTE}
SELECT region, (row_number() OVER (PARTITION BY region {_ORDER_BY_FREQUENCY}))::INT AS rank, category, count(*) AS trend_count,
    list(coalesce(query, '') ORDER BY snapshot_id, day_pos, pos, place)[:3] AS sample_queries,
    count(*) OVER (PARTITION BY region) AS total_categories
FROM tags GROUP BY region, category QUALIFY rank <= 10"""

RELATED_QUERY_FREQUENCY = f"""
WITH {TRENDS_CTE}, {_RELATED_CTE}
SELECT region, (row_number() OVER (PARTITION BY region {_ORDER_BY_FREQUENCY}))::INT AS rank, related_query,
    count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS total_related,
    count(*) OVER (PARTITION BY region) AS unique_related
FROM related GROUP BY region, related_query QUALIFY rank <= 15"""

CATEGORY_COMBO_FREQUENCY = f"""
WITH {TRENDS_CTE}
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, categories))::INT AS rank, categories,
    count(*) AS trend_count
FROM (SELECT region, {_array_join_sql("category_names")} AS categories FROM trends)
GROUP BY region, categories QUALIFY rank <= 10"""

TOP_BY_VOLUME = f"""
WITH {TRENDS_CTE}
SELECT region, (row_number() OVER (PARTITION BY region {_ORDER_BY_VOLUME}))::INT AS rank, snapshot_id, day_pos, pos,
    coalesce(query, 'N/A') AS query, volume AS search_volume, increase AS increase_percentage
FROM trends QUALIFY rank <= 20"""

RETAIL_BY_CONTEXT = f"""
WITH {TRENDS_CTE}
SELECT snapshot_id, day_pos, pos, region, coalesce(query, 'N/A') AS query, volume AS search_volume,
    {_array_join_sql("category_names")} AS categories
FROM trends WHERE {_CONTEXT_HAS_SHOPPING_TERM}"""

RETAIL_BY_QUERY = f"""
WITH {TRENDS_CTE}
SELECT region, (row_number() OVER (PARTITION BY region {_ORDER_BY_VOLUME}))::INT AS rank, query, volume AS search_volume,
    increase AS increase_percentage, count(*) OVER (PARTITION BY region) AS match_count
FROM trends WHERE {QUERY_HAS_SHOPPING_TERM} QUALIFY rank <= 10"""

WEEK_COMPARISON = f"""
WITH {TRENDS_CTE}, {TAGS_CTE},
peaks AS (
    SELECT region, category, collected_on - dayofweek(collected_on)::INT AS week, term, max(volume) AS peak
    FROM tags WHERE term <> '' GROUP BY ALL),
weekly AS (SELECT region, category, week, count(*) AS query_count, sum(peak)::BIGINT AS volume FROM peaks GROUP BY ALL)
SELECT this.*, prev.volume AS prev_volume, (this.volume - prev.volume) / nullif(prev.volume, 0) * 100 AS change_pct
FROM weekly this LEFT JOIN weekly prev
    ON this.region = prev.region AND this.category = prev.category AND this.week = prev.week + 7"""

ARCHIVE_ACCOUNT = f"""
WITH {TRENDS_CTE},
judged AS (
    SELECT snapshot_id, day_pos, entry.data.error IS NOT NULL AS failed, len(entry.data.trending_searches) AS trends,
        entry.data.error IS NULL
            AND (entry.data.trending_searches NOT NULL OR entry.data.realtime_searches NOT NULL) AS good,
        CASE shape WHEN 'OBJECT' THEN collected_on::VARCHAR ELSE entry.date END AS date
    FROM file_days)
SELECT snapshot_id, region,
    CASE WHEN coalesce(shape, '') NOT IN ('OBJECT', 'ARRAY') THEN 'malformed' WHEN bool_or(good) THEN 'saved'
        WHEN bool_or(failed) THEN 'error' ELSE 'empty' END AS status,
    (count(*) FILTER (good))::INT AS saved_days, coalesce(sum(trends) FILTER (good), 0)::BIGINT AS saved_trends,
    first(date ORDER BY day_pos) FILTER (good) AS first_date
FROM shaped LEFT JOIN judged USING (snapshot_id) GROUP BY snapshot_id, region, shape"""

TRENDING_REPORT = f"""
WITH {TRENDS_CTE}, {TAGS_CTE}, {_RELATED_CTE},
retail AS (SELECT * FROM trends WHERE {_CONTEXT_HAS_SHOPPING_TERM}),
sections(section, rank, label, value) AS (
    SELECT 'summary', 1, 'trends', count(*) FROM trends
    UNION ALL SELECT 'summary', 2, 'total_volume', sum(volume) FROM trends
    UNION ALL SELECT 'summary', 3, 'mean_increase', avg(increase) FROM trends
    UNION ALL SELECT 'summary', 4, 'categories', count(DISTINCT category) FROM tags
    UNION ALL SELECT 'summary', 5, 'related_total', count(*) FROM related
    UNION ALL SELECT 'summary', 6, 'related_unique', count(DISTINCT related_query) FROM related
    UNION ALL SELECT 'summary', 7, 'retail_matches', count(*) FROM retail
    UNION ALL
    SELECT 'volume', row_number() OVER ({_ORDER_BY_VOLUME}) AS n, coalesce(query, 'N/A'), volume FROM trends QUALIFY n <= 20
    UNION ALL
    SELECT 'category', row_number() OVER ({_ORDER_BY_FREQUENCY}) AS n, category, count(*)
    FROM tags GROUP BY category QUALIFY n <= 10
    UNION ALL
    SELECT 'related', row_number() OVER ({_ORDER_BY_FREQUENCY}) AS n, related_query, count(*)
    FROM related GROUP BY related_query QUALIFY n <= 15
    UNION ALL
    SELECT 'retail', row_number() OVER (ORDER BY snapshot_id, day_pos, pos) AS n, coalesce(query, 'N/A'), volume
    FROM retail QUALIFY n <= 10)
SELECT section, rank::INT AS rank, label, coalesce(value, 0)::DOUBLE AS value FROM sections"""
