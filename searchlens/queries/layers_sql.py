"""DuckDB SQL equivalents of the queries in ``layers``."""

from searchlens.queries.shared_sql import (
    BATCH_ROWS_CTE,
    GOLD_CTE,
    GOLD_FROM_SILVER_CTE,
    SILVER_CTE,
    TYPED_CTE,
    VALID_CTE,
    round_sql,
    build_typed_cte,
    deduplicate_sql,
)

APPENDED_BRONZE = f"WITH {BATCH_ROWS_CTE} SELECT * EXCLUDE (timeframe) FROM batch_rows"

BATCH_STATUS = f"""
WITH {BATCH_ROWS_CTE}
SELECT request_id, fetched_at, geo, category,
    CASE WHEN header[1] <> 'date' THEN 'failed'
        WHEN request_id IN (SELECT request_id FROM batch_rows) THEN 'loaded' ELSE 'empty' END AS status
FROM batch_tables"""

EVOLVED_BRONZE_TOTALS = f"""
WITH {BATCH_ROWS_CTE}
SELECT category, geo, timeframe, count(*) AS row_count, sum(interest_value)::BIGINT AS interest_sum
FROM (SELECT * FROM interest_bronze UNION ALL BY NAME SELECT * FROM batch_rows)
GROUP BY ALL"""

TYPED_BRONZE = f"WITH {TYPED_CTE} SELECT * FROM typed"

VALID_BRONZE = f"WITH {VALID_CTE} SELECT * FROM valid"

CLEAN_SILVER = f"WITH {SILVER_CTE} SELECT * EXCLUDE (request_id) FROM silver"

POSITIVE_SILVER = f"WITH {TYPED_CTE} {deduplicate_sql('interest_value > 0')}"

MERGED_SILVER = f"""
WITH {TYPED_CTE},
stored AS ({deduplicate_sql("ingested_at < TIMESTAMPTZ '2025-12-29 00:00:00+00'")}),
newest AS ({deduplicate_sql("ingested_at >= TIMESTAMPTZ '2025-12-29 00:00:00+00'")})
SELECT date, keyword, interest_value, geo, category, ingested_at,
    CASE WHEN count(*) OVER same_key = 2 THEN 'updated' WHEN is_new THEN 'inserted' ELSE 'kept' END AS action
FROM (SELECT *, false AS is_new FROM stored UNION ALL SELECT *, true FROM newest)
WINDOW same_key AS (PARTITION BY date, keyword, geo)
QUALIFY is_new = max(is_new) OVER same_key"""

GOLD_OF_BRONZE = f"WITH {GOLD_CTE} SELECT * FROM gold"

GOLD_WITH_BATCHES = f"""
WITH {BATCH_ROWS_CTE},
bronze AS (SELECT * FROM interest_bronze UNION ALL BY NAME SELECT * FROM batch_rows),
{build_typed_cte("bronze")},
silver AS ({deduplicate_sql("true")}),
{GOLD_FROM_SILVER_CTE}
SELECT * FROM gold"""

FULL_GOLD_OF_BATCHES = f"""
WITH {BATCH_ROWS_CTE},
{build_typed_cte("batch_rows")},
silver AS ({deduplicate_sql("interest_value > 0")}),
{GOLD_FROM_SILVER_CTE}
SELECT * FROM growth"""

EXPECTATION_COUNTS = f"""
WITH {VALID_CTE},
passes AS (
    SELECT 'valid_interest' AS rule, count(*) AS passed FROM typed WHERE interest_value >= 0
    UNION ALL SELECT 'valid_keyword', count(keyword) FROM typed
    UNION ALL SELECT 'valid_date', count(date) FROM typed
    UNION ALL SELECT 'all', count(*) FROM valid)
SELECT *, (SELECT count(*) FROM typed) - passed AS failed FROM passes"""

QUALITY_REPORT = f"""
WITH {SILVER_CTE},
counts AS (
    SELECT count(*) AS total_rows, count(*) - count(keyword) AS null_keyword, count(*) - count(date) AS null_date,
        count(*) - count(interest_value) AS null_interest, count(*) FILTER (interest_value < 0) AS negative_interest,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT date, keyword, geo FROM interest_bronze)) AS duplicates
    FROM interest_bronze)
SELECT *,
    total_rows - null_keyword - null_date - null_interest - negative_interest - duplicates AS expected_silver_rows,
    (SELECT count(*) FROM silver) AS actual_silver_rows
FROM counts"""

BRONZE_COUNTS = """
SELECT category, geo, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM interest_bronze GROUP BY category, geo"""

SILVER_PROFILE = f"""
WITH {SILVER_CTE}
SELECT category, count(*) AS row_count, count(DISTINCT keyword) AS unique_keywords,
    min(date) AS earliest_date, max(date) AS latest_date, avg(interest_value) AS avg_interest
FROM silver GROUP BY category"""

WEEKLY_REPORTS = f"""
WITH {BATCH_ROWS_CTE},
bronze AS (SELECT * FROM interest_bronze UNION ALL BY NAME SELECT * FROM batch_rows),
{build_typed_cte("bronze")},
silver AS ({deduplicate_sql("true")}),
{GOLD_FROM_SILVER_CTE},
scale AS (
    SELECT category, keyword, {round_sql("avg(interest_value)")} AS overall_avg, max(interest_value) AS all_time_peak,
        count(DISTINCT date) AS active_weeks
    FROM silver GROUP BY ALL),
sections AS (
    SELECT 'bronze_rows' AS section, count(*) AS row_count FROM bronze
    UNION ALL BY NAME SELECT 'silver_rows' AS section, count(*) AS row_count FROM silver
    UNION ALL BY NAME SELECT 'gold_rows' AS section, count(*) AS row_count FROM gold
    UNION ALL BY NAME
    SELECT 'bronze_counts' AS section, category, geo, count(*) AS row_count,
        (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM bronze GROUP BY category, geo
    UNION ALL BY NAME
    SELECT 'silver_profile' AS section, category, count(*) AS row_count, count(DISTINCT keyword) AS unique_keywords,
        min(date) AS earliest_date, max(date) AS latest_date, avg(interest_value) AS avg_interest
    FROM silver GROUP BY category
    UNION ALL BY NAME
    SELECT 'top_yoy_movers' AS section, month, category, keyword, avg_interest, yoy_growth_pct,
        (row_number() OVER (ORDER BY yoy_growth_pct DESC, month, category, keyword, geo))::INT AS rank
    FROM gold QUALIFY rank <= 20
    UNION ALL BY NAME
    SELECT 'top_keywords' AS section, *, (rank() OVER (PARTITION BY category ORDER BY overall_avg DESC))::INT AS rank
    FROM scale QUALIFY rank <= 5)
SELECT section, category, geo, keyword, rank, month, row_count, total_rows, unique_keywords, earliest_date,
    latest_date, avg_interest, yoy_growth_pct, overall_avg, all_time_peak, active_weeks
FROM sections"""
