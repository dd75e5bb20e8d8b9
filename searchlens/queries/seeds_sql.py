"""DuckDB SQL equivalents of the queries in ``seeds``."""

from searchlens.functions.lexicons import RETAIL_CATEGORY_TERMS
from searchlens.queries.shared_sql import contains_any_sql

RANKED_SEARCHES = """
SELECT list_id, generate_subscripts(terms, 1)::INT AS rank, run_id, unnest(terms) AS search_term, country,
    country_code, collected_at
FROM daily_trending JOIN countries ON country = country_name"""

RESOLVED_LISTS = """
SELECT country, list_id, run_id, collected_at, terms, country_code
FROM daily_trending JOIN countries ON country = country_name"""

UNKNOWN_COUNTRIES = """
SELECT country, count(*) AS list_count FROM daily_trending ANTI JOIN countries ON country = country_name GROUP BY ALL"""

REALTIME_STORIES = """
SELECT run_id, pos, geo, collected_at, story.title AS title, story.entity_names AS entity_names,
    pos <= 10 AS is_headline
FROM (SELECT *, unnest(stories) AS story, generate_subscripts(stories, 1)::INT AS pos FROM realtime_fetches)"""

TRENDS_PER_COUNTRY = f"""
SELECT run_id, country, count(*) AS trend_count,
    (row_number() OVER (PARTITION BY run_id ORDER BY min(list_id)))::INT AS country_order
FROM ({RANKED_SEARCHES}) GROUP BY run_id, country"""

COUNTRIES_COVERED = f"""
SELECT run_id, sum(trend_count)::BIGINT AS total_trending_searches,
    list(country ORDER BY country_order) AS countries_covered
FROM ({TRENDS_PER_COUNTRY}) GROUP BY run_id"""

TOP_PER_COUNTRY = f"""
SELECT run_id, country_order,
    (row_number() OVER (PARTITION BY run_id, country ORDER BY list_id, rank))::INT AS position,
    country, rank, search_term
FROM ({RANKED_SEARCHES}) JOIN ({TRENDS_PER_COUNTRY}) USING (run_id, country)
WHERE country_order <= 3 QUALIFY position <= 10"""

WORD_FREQUENCY = rf"""
WITH split AS (
    SELECT list_id, rank, regexp_extract_all(lower(search_term), '[^\pZ\t-\r\x85]+') AS words FROM ({RANKED_SEARCHES})),
uses AS (SELECT list_id, rank, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
SELECT (row_number() OVER (ORDER BY count(*) DESC, min([list_id, rank, place])))::INT AS word_rank, word,
    count(*) AS occurrences
FROM uses GROUP BY word QUALIFY word_rank <= 10 AND length(word) > 3"""

CROSS_COUNTRY_TERMS = f"""
SELECT timezone('UTC', collected_at)::DATE AS day, trim(lower(search_term), ' ') AS term,
    count(DISTINCT country)::INT AS country_count, min(rank) AS best_rank,
    first(country ORDER BY rank, country) AS best_country
FROM ({RANKED_SEARCHES}) WHERE term <> '' GROUP BY day, term HAVING country_count >= 2"""

_NODES_CTE = """
RECURSIVE walk AS (
    SELECT run_id, NULL::VARCHAR AS pos_path, NULL::INT AS id, '' AS name, '' AS full_path, -1 AS depth,
        NULL::INT AS parent_id, '' AS parent_name, CASE WHEN json_valid(body) THEN body::JSON END AS node
    FROM category_trees
    UNION ALL
    SELECT run_id, concat_ws('.', pos_path, place), (child ->> 'id')::INT, coalesce(child ->> 'name', '') AS own_name,
        CASE full_path WHEN '' THEN own_name ELSE ltrim(full_path || ' > ' || own_name, ' >') END,
        depth + 1, id, coalesce(nullif(full_path, ''), '(root)'), child
    FROM (
        SELECT * EXCLUDE (children), unnest(children) AS child, generate_subscripts(children, 1) AS place
        FROM (SELECT * EXCLUDE (node), json_extract(node, '$.children[*]') AS children FROM walk))),
nodes AS (SELECT * EXCLUDE (node) FROM walk WHERE depth >= 0),
paths AS (SELECT * EXCLUDE (parent_id, parent_name) FROM nodes)"""

TREE_STATUSES = f"""
WITH {_NODES_CTE}
SELECT run_id, locale, fetched_at,
    CASE WHEN run_id IN (SELECT run_id FROM nodes) THEN 'loaded'
        WHEN json_type(node) = 'OBJECT' THEN 'empty' ELSE 'malformed' END AS status
FROM category_trees JOIN walk USING (run_id) WHERE depth < 0"""

FLAT_TAXONOMY = f"WITH {_NODES_CTE} SELECT * FROM nodes"

UPPER_TAXONOMY = f"WITH {_NODES_CTE} SELECT * FROM nodes WHERE depth <= 2"

FASHION_CATEGORIES = f"WITH {_NODES_CTE} SELECT * FROM paths WHERE regexp_matches(full_path, 'fashion|foot.?wear', 'i')"

RETAIL_CATEGORIES = f"WITH {_NODES_CTE} SELECT * FROM paths WHERE {contains_any_sql('full_path', RETAIL_CATEGORY_TERMS)}"

SHOPPING_CATEGORY_IDS = f"""
WITH {_NODES_CTE}
SELECT *, count(*) OVER (PARTITION BY run_id) AS total_categories
FROM paths QUALIFY contains(lower(full_path), 'shopping')"""

CATEGORY_LOOKUPS = f"""
WITH {_NODES_CTE}
SELECT 'top_level' AS lookup, * FROM paths WHERE depth = 0
UNION ALL SELECT 'name', * FROM paths WHERE name = 'Shopping'"""

DEPTH_COUNTS = f"""
WITH {_NODES_CTE}
SELECT run_id, CASE depth WHEN 0 THEN 'Top-level' ELSE 'Level-' || depth END AS label, depth, count(*) AS node_count
FROM nodes GROUP BY ALL
UNION ALL
SELECT run_id, 'TOTAL', NULL, count(depth) FROM category_trees LEFT JOIN nodes USING (run_id) GROUP BY run_id"""

TAXONOMY_CHANGES = f"""
WITH {_NODES_CTE},
pairs AS (
    SELECT run_id, locale, lag(run_id) OVER (PARTITION BY locale ORDER BY fetched_at, run_id) AS prev_run_id
    FROM category_trees WHERE run_id IN (SELECT run_id FROM nodes) QUALIFY prev_run_id IS NOT NULL),
ids AS (
    SELECT run_id AS tree, id, list_sort(list(DISTINCT name)) AS names,
        list_sort(list(DISTINCT coalesce(parent_id::VARCHAR, 'none'))) AS parents
    FROM nodes WHERE id IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT run_id, id, locale, prev_run_id, unnest([
        CASE WHEN older.tree IS NULL THEN 'added' END, CASE WHEN newer.tree IS NULL THEN 'removed' END,
        CASE WHEN newer.names <> older.names THEN 'renamed' END,
        CASE WHEN newer.parents <> older.parents THEN 'moved' END]) AS change
    FROM (SELECT * FROM pairs JOIN ids ON tree = run_id) newer
    FULL JOIN (SELECT * FROM pairs JOIN ids ON tree = prev_run_id) older USING (run_id, locale, prev_run_id, id))
SELECT run_id, id, change, locale, prev_run_id FROM compared WHERE change IS NOT NULL"""

SEED_LIST_SUMMARY = f"""
WITH {_NODES_CTE},
covered AS ({TRENDS_PER_COUNTRY}),
runs AS (
    SELECT run_id AS run FROM daily_trending
    UNION SELECT run_id FROM realtime_fetches UNION SELECT run_id FROM category_trees)
SELECT run AS run_id,
    (SELECT coalesce(sum(trend_count), 0)::BIGINT FROM covered WHERE run_id = run) AS total_trending_searches,
    (SELECT coalesce(sum(len(stories)), 0)::BIGINT FROM realtime_fetches WHERE run_id = run) AS total_realtime_trends,
    (SELECT count(*) FROM nodes WHERE run_id = run) AS total_categories,
    (SELECT coalesce(list(country ORDER BY country_order), []) FROM covered WHERE run_id = run) AS countries_covered
FROM runs"""
