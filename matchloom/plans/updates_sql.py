"""DuckDB SQL equivalents of the ``updates`` jobs."""

from matchloom.plans.common_sql import count_where, trimmed
from matchloom.plans.staging_sql import LATEST_VERSIONS, STAGE_MATCHES

MERGE_MATCH_UPDATES = f"""
WITH updates AS MATERIALIZED ({LATEST_VERSIONS})
SELECT id_match, kickoff, status, result_home, result_away, 'kept' AS merge_action
FROM match_facts WHERE id_match NOT IN (SELECT match_id FROM updates)
UNION ALL
SELECT match_id, kickoff, status, result_home, result_away,
    if(match_id IN (SELECT id_match FROM match_facts), 'updated', 'inserted')
FROM updates"""

RELOAD_RESCRAPED_FILES = f"""
SELECT source_file, max(scraped_at) AS scraped_at, {count_where("is_latest")} AS rows_stored,
    count(DISTINCT scraped_at) AS scrapes, {count_where("NOT is_latest")} AS rows_superseded,
    count(DISTINCT id) - count(DISTINCT id) FILTER (WHERE is_latest) AS ids_gone
FROM (
    SELECT source_file, scraped_at, {trimmed("match_id")} AS id,
        scraped_at = max(scraped_at) OVER (PARTITION BY source_file) AS is_latest
    FROM match_rows)
GROUP BY source_file"""

MATCH_VERSION_HISTORY = f"""
WITH scrapes AS (
    SELECT *, (status, result_home, result_away) AS state FROM ({STAGE_MATCHES})
    WHERE match_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_id, scraped_at ORDER BY row_no DESC) = 1
), starts AS (
    SELECT *, row_number() OVER history AS scrape, count(*) OVER (PARTITION BY match_id) AS total
    FROM scrapes WINDOW history AS (PARTITION BY match_id ORDER BY scraped_at)
    QUALIFY scrape = 1 OR state IS DISTINCT FROM lag(state) OVER history)
SELECT match_id, (row_number() OVER history)::INTEGER AS version_no, status, result_home,
    result_away, scraped_at AS valid_from, lead(scraped_at) OVER history AS valid_to,
    coalesce(lead(scrape) OVER history, total + 1) - scrape AS scrapes
FROM starts WINDOW history AS (PARTITION BY match_id ORDER BY scraped_at)"""
