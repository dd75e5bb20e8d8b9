"""DuckDB SQL equivalents of the queries in ``series``."""

from searchlens.queries.shared_sql import (
    GOLD_CTE,
    SILVER_CTE,
    TRACKED_CTE,
    VALID_CTE,
    round_sql,
)

TAGGED_SERIES = f"""
WITH {SILVER_CTE}, {TRACKED_CTE}
SELECT date, keyword, geo, tracked.category, interest_value FROM silver JOIN tracked USING (keyword)"""

MULTI_COUNTRY_SERIES = f"""
WITH {SILVER_CTE}
SELECT date, keyword, interest_value, geo, country_name, category
FROM silver JOIN countries USING (geo) WHERE compared"""

SCOPED_INTEREST = r"""
WITH observed AS (
    SELECT trim(lower(keyword), ' ') AS keyword, try_cast(date AS TIMESTAMP) AS moment, interest_value, ingested_at,
        TIMESTAMP '2025-12-29 06:00:00' AS as_of
    FROM interest_bronze
    WHERE geo = 'US' AND regexp_full_match(date, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?'))
SELECT keyword, timezone('UTC', moment) AS observed_at, interest_value, ingested_at,
    CASE WHEN moment > as_of - INTERVAL 1 HOUR THEN '1h' WHEN moment > as_of - INTERVAL 4 HOUR THEN '4h'
        WHEN moment > as_of - INTERVAL 1 DAY THEN '1d' WHEN moment > as_of - INTERVAL 7 DAY THEN '7d'
        WHEN moment > as_of - INTERVAL 1 MONTH THEN '1m' WHEN moment > as_of - INTERVAL 3 MONTH THEN '3m'
        WHEN moment > as_of - INTERVAL 12 MONTH THEN '12m' WHEN moment > as_of - INTERVAL 5 YEAR THEN '5y'
        ELSE 'all' END AS lookback
FROM observed
WHERE moment <= as_of AND keyword IN (SELECT trim(lower(keyword), ' ') FROM company_profiles)"""

MONTHLY_INDEX = f"WITH {GOLD_CTE} SELECT * FROM monthly"

MONTHLY_PREVIEW = f"""
WITH {GOLD_CTE}
SELECT (row_number() OVER (
    ORDER BY month, category NULLS FIRST, avg_interest DESC, keyword, geo NULLS FIRST))::INT AS position, *
FROM monthly QUALIFY position <= 10"""

YOY_GROWTH = f"WITH {GOLD_CTE} SELECT * FROM growth"

YOY_CALENDAR = f"""
WITH {SILVER_CTE},
monthly AS (
    SELECT date_trunc('month', date)::DATE AS month, keyword, geo, {round_sql("avg(interest_value)")} AS avg_interest
    FROM silver GROUP BY ALL)
SELECT this.*, prev.avg_interest AS prev_year_interest,
    {round_sql("(this.avg_interest - prev.avg_interest) / nullif(prev.avg_interest, 0) * 100")} AS yoy_growth_pct
FROM monthly this LEFT JOIN monthly prev
    ON this.keyword = prev.keyword AND this.geo IS NOT DISTINCT FROM prev.geo
    AND this.month = prev.month + INTERVAL 1 YEAR"""

TOP_YOY_MOVERS = f"""
WITH {GOLD_CTE}
SELECT (row_number() OVER (ORDER BY yoy_growth_pct DESC, month, category, keyword, geo))::INT AS rank,
    month, category, keyword, avg_interest, yoy_growth_pct
FROM gold QUALIFY rank <= 20"""

LATEST_YOY = f"""
WITH {GOLD_CTE}
SELECT category, keyword, month, geo, avg_interest, yoy_growth_pct FROM gold WHERE yoy_growth_pct IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY category, keyword ORDER BY month DESC, geo) = 1"""

GROWTH_LEADERBOARD = (
    f"SELECT *, rank() OVER (ORDER BY yoy_growth_pct DESC) AS rank FROM ({LATEST_YOY})"
)

KEYWORD_SCALE = f"""
WITH {SILVER_CTE}
SELECT category, keyword, {round_sql("avg(interest_value)")} AS overall_avg, max(interest_value) AS all_time_peak,
    count(DISTINCT date) AS active_weeks
FROM silver GROUP BY ALL"""

TOP_KEYWORDS = f"""
SELECT *, (rank() OVER (PARTITION BY category ORDER BY overall_avg DESC))::INT AS rank
FROM ({KEYWORD_SCALE}) QUALIFY rank <= 5"""

BASELINE_TREND = f"""
WITH {SILVER_CTE},
means AS (
    SELECT keyword, geo, year(date) * 12 + month(date) AS step, avg(interest_value) AS level FROM silver GROUP BY ALL),
fitted AS (
    SELECT keyword, geo, count(*)::INT AS month_count, avg(level) AS mean_interest, regr_slope(level, step) AS slope,
        CASE WHEN min(level) < max(level) THEN regr_r2(level, step) END AS r2
    FROM means GROUP BY ALL HAVING count(*) >= 12)
SELECT *, CASE WHEN 12 * slope > 0.05 * mean_interest THEN 'rising'
    WHEN 12 * slope < -0.05 * mean_interest THEN 'falling' ELSE 'stable' END AS direction
FROM fitted"""

SEASONALITY = f"""
WITH {SILVER_CTE},
means AS (
    SELECT keyword, geo, year(date) AS year, month(date) AS month, avg(interest_value) AS level
    FROM silver GROUP BY ALL),
years AS (
    SELECT keyword, geo, first(month ORDER BY level DESC, month) AS peak_month,
        max(level) > 0 AND max(level) >= 2 * min(level) AS strong
    FROM means GROUP BY keyword, geo, year HAVING count(*) = 12),
votes AS (
    SELECT keyword, geo, peak_month, count(*) AS repeats, count(*) FILTER (strong) AS strong_years,
        sum(count(*)) OVER (PARTITION BY keyword, geo) AS full_years
    FROM years GROUP BY keyword, geo, peak_month)
SELECT keyword, geo, full_years::INT AS full_years, peak_month::INT AS peak_month, repeats / full_years AS repeat_share,
    strong_years::INT AS strong_years, 2 * strong_years > full_years AS is_seasonal
FROM votes WHERE full_years >= 2
QUALIFY row_number() OVER (PARTITION BY keyword, geo ORDER BY repeats DESC, peak_month) = 1"""

FAD_SPIKES = f"""
WITH {SILVER_CTE}
SELECT keyword, geo, date, interest_value,
    avg(interest_value) OVER (
        timeline RANGE BETWEEN INTERVAL 56 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_before,
    avg(interest_value) OVER (
        timeline RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 28 DAY FOLLOWING) AS mean_after
FROM silver WINDOW timeline AS (PARTITION BY keyword, geo ORDER BY date)
QUALIFY interest_value >= 20 AND interest_value >= 4 * mean_before AND interest_value >= 2 * mean_after"""

LOW_INTEREST = f"""
WITH {SILVER_CTE}
SELECT keyword, geo, count(*) AS data_points, avg(interest_value) AS avg_interest, max(interest_value) AS peak_interest,
    avg((interest_value = 0)::INT) AS zero_share, avg(interest_value) <= 2 AND max(interest_value) <= 10 AS is_low
FROM silver GROUP BY keyword, geo"""

MOMENTUM = f"""
WITH {SILVER_CTE},
spans AS (
    SELECT keyword, geo, count(*) FILTER (date >= '2025-01-01') AS points_12m, count(*) AS points_5y,
        avg(interest_value) FILTER (date >= '2025-01-01') AS avg_12m, avg(interest_value) AS avg_5y
    FROM silver WHERE date BETWEEN '2021-01-01' AND '2025-12-31' GROUP BY keyword, geo)
SELECT *, avg_12m / nullif(avg_5y, 0) AS momentum FROM spans"""

DEMAND_SCORECARD = f"""
WITH signals AS (
    SELECT keyword, geo, max(is_low) AS is_low, max(is_seasonal) AS is_seasonal, count(mean_before) AS spike_count,
        max(direction) AS direction, max(momentum) AS momentum
    FROM (({LOW_INTEREST}) UNION ALL BY NAME ({SEASONALITY}) UNION ALL BY NAME ({FAD_SPIKES})
        UNION ALL BY NAME ({BASELINE_TREND}) UNION ALL BY NAME ({MOMENTUM}))
    GROUP BY keyword, geo)
SELECT keyword, geo,
    CASE WHEN is_low THEN 'too_niche' WHEN is_seasonal THEN 'seasonal' WHEN spike_count > 0 THEN 'spike'
        WHEN direction IN ('rising', 'stable') THEN 'steady' WHEN direction = 'falling' THEN 'declining'
        ELSE 'unverified' END AS verdict,
    is_low, is_seasonal, spike_count, direction, momentum
FROM signals"""

ANCHOR_RESCALED_INTEREST = f"""
WITH {VALID_CTE},
kept AS (
    SELECT request_id, geo, keyword, date, max(interest_value) AS interest_value
    FROM valid WHERE request_id IS NOT NULL GROUP BY ALL),
anchored AS (
    SELECT *, avg(interest_value) FILTER (keyword = 'gift card') OVER (PARTITION BY request_id, geo) AS anchor_mean
    FROM kept)
SELECT *, 100 * interest_value / anchor_mean AS rescaled_interest FROM anchored WHERE anchor_mean > 0"""

_VERSIONS_CTE = f"""{VALID_CTE},
versions AS (SELECT keyword, geo, date, ingested_at, max(interest_value) AS value FROM valid GROUP BY ALL)"""

REVISION_DRIFT = f"""
WITH {_VERSIONS_CTE},
changes AS (
    SELECT keyword, geo, abs(arg_max(value, ingested_at) - arg_min(value, ingested_at)) AS change
    FROM versions GROUP BY keyword, geo, date HAVING count(*) > 1)
SELECT keyword, geo, count(*) AS refetched_days, count(*) FILTER (change > 0) AS changed_days,
    avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM changes GROUP BY keyword, geo"""

SERIES_GAPS = f"""
WITH {SILVER_CTE},
pairs AS (
    SELECT keyword, geo, date AS last_before, lead(date) OVER (PARTITION BY keyword, geo ORDER BY date) AS first_after
    FROM silver)
SELECT *, ((first_after - last_before - 1) // 7)::INT AS missing_weeks,
    greatest(date_diff('month', last_before, first_after) - 1, 0)::INT AS missing_months
FROM pairs WHERE first_after - last_before > 7"""

STITCHED_SERIES = f"""
WITH RECURSIVE {_VERSIONS_CTE},
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY keyword, geo) AS series,
        dense_rank() OVER (PARTITION BY keyword, geo ORDER BY ingested_at DESC) AS age
    FROM versions),
ratios AS (
    SELECT own.series, own.age,
        coalesce(nullif(sum(newer.value), 0) / nullif(sum(own.value) FILTER (newer.value NOT NULL), 0), 1) AS ratio
    FROM numbered own LEFT JOIN numbered newer
        ON own.series = newer.series AND own.date = newer.date AND own.age = newer.age + 1
    GROUP BY own.series, own.age),
factors AS (
    SELECT series, age, 1::DOUBLE AS factor FROM ratios WHERE age = 1
    UNION ALL
    SELECT ratios.series, ratios.age, factor * ratio
    FROM factors JOIN ratios ON ratios.series = factors.series AND ratios.age = factors.age + 1)
SELECT keyword, geo, date, value AS interest_value, factor, value * factor AS stitched_interest
FROM numbered JOIN factors USING (series, age)
QUALIFY age = min(age) OVER (PARTITION BY series, date)"""
