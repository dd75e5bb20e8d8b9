"""DuckDB SQL equivalents of the queries in ``research``."""

from searchlens.queries.series_sql import DEMAND_SCORECARD, FAD_SPIKES
from searchlens.queries.shared_sql import SILVER_CTE, TRACKED_CTE, TRENDS_CTE

_PROFILES_CTE = "profiles AS (SELECT company, category, trim(lower(keyword), ' ') AS keyword FROM company_profiles)"

_CELLS_CTE = """
cells AS (
    SELECT * EXCLUDE (cells, cell), trim(lower(cell.keyword), ' ') AS keyword, cell.interest_value AS interest_value,
        CASE WHEN geo = 'US' AND resolution = 'REGION' THEN 'by_region'
            WHEN geo = 'US' AND resolution = 'CITY' THEN 'by_city'
            WHEN geo = '' AND resolution = 'COUNTRY' THEN 'by_country' END AS section
    FROM (SELECT *, unnest(cells) AS cell FROM (SELECT DISTINCT * FROM place_interest)))"""

GEO_INTEREST = """
SELECT * EXCLUDE (cells, cell), cell.keyword AS keyword, cell.interest_value AS interest_value
FROM (SELECT *, unnest(cells) AS cell FROM place_interest)
WHERE resolution IN ('COUNTRY', 'REGION', 'CITY', 'DMA') AND cell.keyword IS NOT NULL"""

REGIONAL_HEATMAP = f"""
WITH {_CELLS_CTE}, {TRACKED_CTE},
newest AS (
    SELECT * FROM cells WHERE resolution = 'REGION' AND geo NOT NULL AND geo_name NOT NULL AND interest_value >= 0
    QUALIFY row_number() OVER (PARTITION BY geo, geo_name, keyword ORDER BY fetched_at DESC, interest_value DESC) = 1)
SELECT category, geo, geo_name, count(*) AS keyword_count, avg(interest_value) AS avg_interest,
    (rank() OVER (PARTITION BY category, geo ORDER BY avg(interest_value) DESC))::INT AS rank
FROM newest JOIN tracked USING (keyword) GROUP BY category, geo, geo_name"""

COMPANY_SNAPSHOT = f"""
WITH {SILVER_CTE}, {_CELLS_CTE}, {_PROFILES_CTE},
sections AS (
    SELECT keyword, 'timeseries' AS section, geo, country_name AS place, NULL AS geo_code, date, interest_value
    FROM silver JOIN countries USING (geo) WHERE compared
    UNION ALL
    SELECT keyword, section, geo, geo_name, geo_code, NULL, interest_value FROM cells WHERE section IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY keyword, section ORDER BY fetched_at DESC, request_id DESC) = 1)
SELECT * EXCLUDE (keyword) FROM profiles JOIN sections USING (keyword)"""

COMPANY_SHARE_OF_SEARCH = f"""
WITH {SILVER_CTE}, {_PROFILES_CTE},
monthly AS (
    SELECT company, geo, date_trunc('month', date)::DATE AS month, profiles.category,
        avg(interest_value) AS avg_interest
    FROM profiles JOIN silver USING (keyword) GROUP BY ALL)
SELECT *, count(*) OVER peers AS peer_count, avg_interest / nullif(sum(avg_interest) OVER peers, 0) AS share
FROM monthly WINDOW peers AS (PARTITION BY category, geo, month)"""

DATASET_SUMMARY = f"""
WITH {SILVER_CTE}, {_CELLS_CTE}, {TRACKED_CTE},
sizes AS (
    SELECT tracked.category, 'interest_over_time' AS dataset, count(*) AS data_points
    FROM tracked JOIN silver USING (keyword) WHERE geo = 'US' GROUP BY 1
    UNION ALL
    SELECT tracked.category, 'multi_country_data', count(*)
    FROM tracked JOIN silver USING (keyword) JOIN countries USING (geo) WHERE compared GROUP BY 1
    UNION ALL
    SELECT category, replace(section, 'by_country', 'interest_by_country'), count(DISTINCT [geo_name, geo_code])
    FROM tracked JOIN cells USING (keyword) WHERE section IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT category, 'related_queries', count(*) FROM tracked
    WHERE keyword IN (SELECT trim(lower(keyword), ' ') FROM related_lists WHERE geo = 'US') GROUP BY 1)
SELECT *, (SELECT count(*) FROM tracked WHERE tracked.category = sizes.category) AS total_keywords,
    (count(*) OVER (PARTITION BY category))::INT AS total_datasets
FROM sizes"""

RELATED_QUERIES = """
SELECT request_id, fetched_at, geo, keyword, kind, pos::INT AS pos, entry.query AS query, entry.value AS value
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS pos
    FROM (
        SELECT *, 'top' AS kind, top_queries AS entries FROM related_lists
        UNION ALL SELECT *, 'rising', rising_queries FROM related_lists))"""

_ENTRIES_CTE = f"""
entries AS (
    SELECT * REPLACE (trim(lower(keyword), ' ') AS keyword, trim(lower(query), ' ') AS query)
    FROM ({RELATED_QUERIES}) WHERE query IS NOT NULL)"""

BREAKOUT_QUERIES = f"""
WITH {_ENTRIES_CTE},
newest AS (
    SELECT trim(lower(keyword), ' ') AS term, geo AS area, max((fetched_at, request_id)) AS request
    FROM related_lists GROUP BY ALL),
best AS (
    SELECT keyword, geo, kind, query, max(value) AS value
    FROM entries JOIN newest ON keyword = term AND geo IS NOT DISTINCT FROM area AND (fetched_at, request_id) = request
    GROUP BY ALL)
SELECT *, CASE WHEN kind = 'rising' AND value > 5000 THEN 'breakout' ELSE kind END AS label,
    (rank() OVER (PARTITION BY keyword, geo, kind ORDER BY value DESC NULLS LAST))::INT AS rank
FROM best"""

VALIDATED_OPPORTUNITIES = f"""
WITH {_ENTRIES_CTE},
rising AS (SELECT geo, keyword, query, max(value) AS growth_pct FROM entries WHERE kind = 'rising' GROUP BY ALL)
SELECT rising.*, coalesce(growth_pct > 5000, false) AS is_breakout, coalesce(own.verdict, 'unverified') AS verdict,
    coalesce(own.verdict IN ('seasonal', 'steady'), false) AS shortlisted, momentum
FROM rising LEFT JOIN ({DEMAND_SCORECARD}) own ON own.keyword = query AND own.geo IS NOT DISTINCT FROM rising.geo"""

RELATED_QUERY_REACH = f"""
WITH RECURSIVE {_ENTRIES_CTE}, {_PROFILES_CTE},
reached(term, hops, seed) USING KEY (term) AS (
    SELECT DISTINCT keyword, 0, keyword FROM profiles WHERE keyword <> ''
    UNION ALL
    SELECT query, min(hops) + 1, min(seed) FROM reached JOIN entries ON keyword = term
    WHERE query <> '' AND query NOT IN (SELECT term FROM recurring.reached) GROUP BY query)
SELECT * FROM reached"""

RELATED_KEYWORD_NICHES = f"""
WITH RECURSIVE {_ENTRIES_CTE},
keywords AS (SELECT DISTINCT trim(lower(keyword), ' ') AS term FROM related_lists WHERE trim(keyword, ' ') <> ''),
links AS (SELECT keyword AS here, query AS there FROM entries UNION SELECT query, keyword FROM entries),
connected AS (
    SELECT term AS keyword, term AS other FROM keywords
    UNION
    SELECT keyword, there FROM connected JOIN links ON other = here JOIN keywords ON term = there)
SELECT keyword, min(other) AS niche, count(*) AS niche_size FROM connected GROUP BY keyword"""

INTEREST_WITH_VOLUME = f"""
WITH {SILVER_CTE}, {TRENDS_CTE}
SELECT date, keyword, geo, interest_value, query, volume AS search_volume, increase AS increase_percentage
FROM silver LEFT JOIN (SELECT * FROM trends WHERE query <> '') ON keyword = query"""

SAME_WEEK_VOLUME = f"""
WITH {SILVER_CTE}, {TRENDS_CTE}
SELECT date, keyword, geo, interest_value, count(*) AS sightings, max(volume) AS peak_volume,
    max(increase) AS peak_increase
FROM silver JOIN trends ON keyword = term AND geo = region AND collected_on BETWEEN date AND date + 6
WHERE keyword <> '' GROUP BY ALL"""

SPIKE_NEWS_MATCH = f"""
WITH stories AS (
    SELECT geo, timezone('UTC', collected_at)::DATE AS day,
        list_transform(story.entity_names, lambda name: trim(lower(name), ' ')) AS names
    FROM (SELECT geo, collected_at, unnest(stories) AS story FROM realtime_fetches))
SELECT keyword, spikes.geo, date, interest_value, count(day) AS story_count, count(day) > 0 AS news_driven
FROM ({FAD_SPIKES}) spikes LEFT JOIN stories
    ON spikes.geo = stories.geo AND day BETWEEN date AND date + 6 AND list_contains(names, keyword)
GROUP BY ALL"""
