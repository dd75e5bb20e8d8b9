"""DuckDB SQL that reproduces the output tables of the jobs in ``streams``."""

from searchlens.queries.shared_sql import BATCH_ROWS_CTE, TAGS_CTE, TRENDS_CTE
from searchlens.queries.trending_sql import FLAT_TRENDS, QUERY_HAS_SHOPPING_TERM

BRONZE_OF_DISTINCT_REQUESTS = f"""
WITH delivered AS (SELECT DISTINCT * FROM interest_batches)
SELECT * FROM (
    WITH interest_batches AS (SELECT * FROM delivered), {BATCH_ROWS_CTE}
    SELECT * EXCLUDE (timeframe) FROM batch_rows)"""

FLAGGED_TRENDS = (
    f"SELECT *, {QUERY_HAS_SHOPPING_TERM} AS is_retail FROM ({FLAT_TRENDS})"
)

HOURLY_VOLUME = f"""
WITH {TRENDS_CTE}, {TAGS_CTE}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', collected_at))) AS hour_start, region, category,
    count(*) AS trend_count, sum(volume)::BIGINT AS total_volume
FROM tags GROUP BY ALL"""

KEYWORD_ALERTS = f"""
WITH {TRENDS_CTE}
SELECT collected_on AS day, region, term AS keyword, min(collected_at) AS first_seen, max(increase) AS peak_increase,
    max(volume) AS peak_volume
FROM trends
WHERE increase >= 500 AND term <> '' AND term IN (SELECT trim(lower(keyword), ' ') FROM keyword_groups)
GROUP BY ALL"""

TREND_EPISODES = f"""
WITH {TRENDS_CTE},
seen AS (
    SELECT region, term, collected_at, max(volume) AS volume,
        epoch(collected_at) - epoch(lag(collected_at) OVER (PARTITION BY region, term ORDER BY collected_at)) AS silence
    FROM trends WHERE term <> '' GROUP BY region, term, collected_at),
numbered AS (
    SELECT *, count(*) FILTER (silence > 6 * 3600) OVER (PARTITION BY region, term ORDER BY collected_at) AS episode
    FROM seen)
SELECT region, term AS query, min(collected_at) AS first_seen, max(collected_at) AS last_seen, count(*) AS sightings,
    max(volume) AS peak_volume
FROM numbered GROUP BY region, term, episode"""
