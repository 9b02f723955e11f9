"""DuckDB SQL equivalents of the ``team_reports`` jobs."""

from matchloom.plans.common_sql import (
    IS_PLAYED,
    count_where,
    first_row_per_key,
    ids_are_known,
    unpivot_match_sides,
    trimmed,
)
from matchloom.plans.honours_sql import COUNTED_TITLES
from matchloom.plans.rosters_sql import MARKET_VALUE_TREND
from matchloom.plans.staging_sql import LATEST_VERSIONS
from matchloom.plans.standings_sql import TEAM_SEASON_STATS
from matchloom.plans.team_reports import CUP_STAGES, METRICS

PLAYED_TEAM_MATCHES = unpivot_match_sides(
    f"(SELECT * FROM match_facts WHERE {IS_PLAYED})"
)

TEAM_PERFORMANCE = f"""
WITH records AS (
    SELECT competition, season_id, id_team, {trimmed("team_name")} AS team_name, start_year,
        count(*) AS played, sum(earned)::BIGINT AS points, sum(gf)::BIGINT AS goals_for,
        sum(gf - ga)::BIGINT AS goals_diff
    FROM {PLAYED_TEAM_MATCHES}
    JOIN {first_row_per_key("seasons", "season_id")} USING (season_id)
    LEFT JOIN {first_row_per_key("teams", "id_team")} USING (id_team)
    WHERE competition IS NOT NULL AND start_year IS NOT NULL GROUP BY 1, 2, 3, 4, 5
), placed AS (
    SELECT *, rank() OVER (PARTITION BY competition, season_id
        ORDER BY points DESC, goals_diff DESC, goals_for DESC) AS place
    FROM records)
SELECT *, lag(place) OVER career - place AS place_change,
    points - lag(points) OVER career AS points_change
FROM placed WINDOW career AS (PARTITION BY competition, id_team ORDER BY start_year, season_id)"""

HEAD_TO_HEAD = f"""
SELECT least(id_home_team, id_away_team) AS id_team_a,
    greatest(id_home_team, id_away_team) AS id_team_b, count(*) AS played,
    {count_where("a > b")} AS wins_a, {count_where("a = b")} AS draws, {count_where("a < b")} AS wins_b,
    sum(a)::BIGINT AS goals_a, sum(b)::BIGINT AS goals_b, {count_where("a_hosts")} AS hosted_by_a,
    min(kickoff) AS first_kickoff, max(kickoff) AS last_kickoff
FROM (
    SELECT *, id_home_team < id_away_team AS a_hosts, if(a_hosts, result_home, result_away) AS a,
        if(a_hosts, result_away, result_home) AS b
    FROM match_facts)
WHERE {IS_PLAYED} AND {ids_are_known("id_home_team", "id_away_team")} AND id_home_team <> id_away_team
GROUP BY 1, 2"""

POINTS_PROGRESSION = f"""
SELECT * EXCLUDE (diff), (sum(played) OVER days)::BIGINT AS played_to_date,
    (sum(points) OVER days)::BIGINT AS points_to_date,
    (sum(diff) OVER days)::BIGINT AS goals_diff_to_date,
    (sum(points) OVER (days ROWS 4 PRECEDING))::BIGINT AS form_points
FROM (
    SELECT season_id, id_team, kickoff::DATE AS match_day, count(*) AS played,
        sum(earned)::BIGINT AS points, sum(gf - ga) AS diff
    FROM {PLAYED_TEAM_MATCHES}
    WHERE competition = 'ligue_1' AND kickoff IS NOT NULL AND {ids_are_known("season_id")} GROUP BY 1, 2, 3)
WINDOW days AS (PARTITION BY season_id, id_team ORDER BY match_day)"""

TEAM_STREAKS = f"""
WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY id_team ORDER BY kickoff, id_match, gf, ga) AS game
    FROM (SELECT DISTINCT id_team, kickoff, id_match, gf, ga FROM {PLAYED_TEAM_MATCHES})
    WHERE kickoff IS NOT NULL
), runs AS (
    SELECT *, game - max(if(gf > ga, 0, game)) OVER so_far AS winning,
        game - max(if(gf >= ga, 0, game)) OVER so_far AS unbeaten,
        game - max(if(gf < ga, 0, game)) OVER so_far AS losing
    FROM games WINDOW so_far AS (PARTITION BY id_team ORDER BY game)
), longest AS (
    SELECT id_team, count(*) AS games, max(winning) AS longest_winning,
        max(unbeaten) AS longest_unbeaten, max(losing) AS longest_losing,
        first(game ORDER BY unbeaten DESC, game) FILTER (WHERE unbeaten > 0) AS last_game
    FROM runs GROUP BY id_team)
SELECT longest.* EXCLUDE (last_game), opener.kickoff AS unbeaten_from, closer.kickoff AS unbeaten_to
FROM longest
LEFT JOIN games opener
    ON opener.id_team = longest.id_team AND opener.game = last_game - longest_unbeaten + 1
LEFT JOIN games closer ON closer.id_team = longest.id_team AND closer.game = last_game"""

CUP_RUNS = f"""
SELECT season_id, id_team, count(*) AS played, {count_where("gf > ga")} AS wins,
    arg_max(stage, list_position({list(CUP_STAGES)}, stage)) AS furthest_stage,
    {count_where("status = 'AFTER PENALTIES'")} AS shootouts,
    {count_where("status = 'AFTER PENALTIES' AND gf > ga")} AS shootouts_won,
    bool_or(stage = 'FINAL' AND gf > ga) AS won_final
FROM {PLAYED_TEAM_MATCHES}
WHERE competition = 'cup' AND {ids_are_known("season_id")} AND stage IN {CUP_STAGES} GROUP BY 1, 2"""

_UNPIVOTED_METRICS = " UNION ALL ".join(
    f"""
    SELECT season, latest.{side}_name AS team_name, '{metric}' AS metric,
        {trimmed(f"{metric}_{side}")} AS cell
    FROM latest JOIN match_rows USING (row_no)"""
    for metric in METRICS
    for side in ("home", "away")
)

TEAM_MATCH_STATISTICS = rf"""
WITH latest AS MATERIALIZED ({LATEST_VERSIONS})
SELECT season, team_name, metric, count(*) AS readings, sum(reading)::BIGINT AS total,
    max(reading) AS highest, avg(reading) AS average
FROM (SELECT *, try_cast(rtrim(cell, '%') AS INTEGER) AS reading FROM ({_UNPIVOTED_METRICS}))
WHERE season IS NOT NULL AND team_name IS NOT NULL AND regexp_full_match(cell, '\d{{1,3}}%?')
GROUP BY 1, 2, 3"""

TEAM_SEASON_OVERVIEW = f"""
SELECT season_id, id_team, matches_total, points, squad_size, total_value,
    coalesce(won, 0) AS titles,
    if(total_value > 0, points * 1e6 / total_value, NULL) AS points_per_million
FROM ({TEAM_SEASON_STATS})
FULL JOIN ({MARKET_VALUE_TREND}) USING (season_id, id_team)
FULL JOIN (
    SELECT season_id, winner_id AS id_team, count(*) AS won FROM ({COUNTED_TITLES}) GROUP BY ALL
) USING (season_id, id_team)
WHERE {ids_are_known("season_id", "id_team")}"""
