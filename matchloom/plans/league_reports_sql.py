"""DuckDB SQL equivalents of the ``league_reports`` queries."""

from matchloom.plans.common_sql import (
    IS_PLAYED,
    count_where,
    first_row_per_key,
    ids_are_known,
    trimmed,
)
from matchloom.plans.dimensions_sql import DIM_CITY
from matchloom.plans.team_reports_sql import PLAYED_TEAM_MATCHES

GOALS = f"coalesce(sum(result_home::BIGINT + result_away) FILTER (WHERE {IS_PLAYED}), 0)::BIGINT"

OUTCOME_COUNTS = f"""
{count_where(f"{IS_PLAYED} AND result_home > result_away")} AS home_wins,
{count_where(f"{IS_PLAYED} AND result_home = result_away")} AS draws,
{count_where(f"{IS_PLAYED} AND result_home < result_away")} AS away_wins"""

SCORING_PATTERNS = f"""
SELECT season_id, competition, season, count(*) AS played, {GOALS} AS goals,
    avg((result_home > result_away)::INTEGER) AS home_win_share,
    avg((result_home = result_away)::INTEGER) AS draw_share,
    avg((result_home < result_away)::INTEGER) AS away_win_share,
    goals / played AS goals_per_match
FROM match_facts LEFT JOIN {first_row_per_key("seasons", "season_id")} USING (season_id)
WHERE {IS_PLAYED} GROUP BY 1, 2, 3"""

RESULTS_CUBE = f"""
SELECT grouping(season, competition, city)::INTEGER AS rolled_up, season, competition, city,
    count(*) AS fixtures, {count_where(IS_PLAYED)} AS played, {GOALS} AS goals, {OUTCOME_COUNTS}
FROM (
    SELECT {trimmed("season")} AS season, competition, {trimmed("location")} AS city, result_home,
        result_away
    FROM match_facts
    LEFT JOIN {first_row_per_key("seasons", "season_id")} USING (season_id)
    LEFT JOIN {first_row_per_key("teams", "id_team")} ON id_team = id_home_team)
GROUP BY CUBE (season, competition, city) HAVING count(*) > 0"""

COMPETITIVE_BALANCE = f"""
WITH rates AS (
    SELECT season_id, avg(earned) AS rate FROM {PLAYED_TEAM_MATCHES}
    WHERE competition = 'ligue_1' AND {ids_are_known("season_id")} GROUP BY season_id, id_team
), gaps AS (
    SELECT season_id, sum(abs(a.rate - b.rate)) AS gaps
    FROM rates a JOIN rates b USING (season_id) GROUP BY season_id)
SELECT season_id, count(*) AS n_teams, avg(rate) AS mean_rate, stddev_pop(rate) AS stddev_rate,
    median(rate) AS median_rate, gaps / nullif(2 * n_teams * n_teams * mean_rate, 0) AS gini
FROM rates JOIN gaps USING (season_id) GROUP BY season_id, gaps"""

RESULTS_BY_TRAVEL_DISTANCE = f"""
WITH places AS (
    SELECT id_team, radians(latitude) AS north, radians(longitude) AS east FROM ({DIM_CITY})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), trips AS (
    SELECT competition, result_home, result_away, a.north = b.north AND a.east = b.east AS derby,
        sin((b.north - a.north) / 2) ** 2
            + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2 AS haversine,
        2 * 6371 * atan2(sqrt(haversine), sqrt(abs(1 - haversine))) AS km
    FROM match_facts
    LEFT JOIN places a ON a.id_team = id_home_team
    LEFT JOIN places b ON b.id_team = id_away_team)
SELECT competition,
    CASE WHEN km IS NULL THEN 'unknown' WHEN derby THEN 'derby' WHEN km < 100 THEN 'near'
        WHEN km < 500 THEN 'medium' ELSE 'far' END AS band,
    count(*) AS played, {OUTCOME_COUNTS}, avg(km) AS mean_km
FROM trips WHERE {IS_PLAYED} GROUP BY 1, 2"""
