"""DuckDB batch queries equivalent to the final results of the streaming ``jobs``."""

from matchloom.plans.common_sql import IS_PLAYED, count_where, folded, trimmed
from matchloom.plans.league_reports_sql import GOALS, OUTCOME_COUNTS
from matchloom.plans.match_files_sql import INGEST_MATCH_FILES
from matchloom.plans.staging_sql import LATEST_VERSIONS, STAGE_MATCHES

INGEST_ARRIVING_FILES = f"""
SELECT competition, season, count(DISTINCT source_file) AS n_files, count(*) AS n_rows,
    {count_where(IS_PLAYED)} AS played, {GOALS} AS goals, max(kickoff) AS last_kickoff
FROM ({INGEST_MATCH_FILES}) GROUP BY 1, 2"""

STREAM_DISTINCT_RESULTS = f"""
SELECT DISTINCT match_id, result_home, result_away FROM ({STAGE_MATCHES})
WHERE match_id IS NOT NULL AND {IS_PLAYED}"""

STREAM_WEEKLY_GOALS = f"""
SELECT date_trunc('week', kickoff)::DATE AS week_start, competition, count(*) AS fixtures,
    {count_where(IS_PLAYED)} AS played, {GOALS} AS goals, {OUTCOME_COUNTS}
FROM match_facts WHERE kickoff IS NOT NULL GROUP BY 1, 2"""

STREAM_UNLISTED_TEAMS = f"""
SELECT {folded("written")} AS folded_name, min({trimmed("written")}) AS spelling,
    count(*) AS mentions, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM (SELECT scraped_at, unnest([home_name, away_name]) AS written FROM match_rows)
ANTI JOIN teams ON {folded("team_name")} = {folded("written")} AND id_team IS NOT NULL
WHERE {trimmed("written")} IS NOT NULL GROUP BY 1"""

STREAM_LIVE_STANDINGS = f"""
SELECT competition, season, team_name, count(*) AS played, {count_where("gf > ga")} AS wins,
    {count_where("gf = ga")} AS draws, {count_where("gf < ga")} AS losses, sum(gf)::BIGINT AS goals_for,
    sum(ga)::BIGINT AS goals_against, 3 * wins + draws AS points
FROM (
    SELECT competition, season, unnest([home_name, away_name]) AS team_name,
        unnest([result_home, result_away]) AS gf, unnest([result_away, result_home]) AS ga
    FROM ({LATEST_VERSIONS}) WHERE {IS_PLAYED})
WHERE competition IS NOT NULL AND season IS NOT NULL AND team_name IS NOT NULL GROUP BY 1, 2, 3"""
