"""DuckDB SQL equivalents of the ``honours`` queries."""

from matchloom.plans.common_sql import (
    IS_PLAYED,
    count_where,
    first_row_per_key,
    ids_are_known,
    trimmed,
)
from matchloom.plans.dimensions_sql import SEASON_IDS
from matchloom.plans.staging_sql import season_labels_sql
from matchloom.plans.team_names_sql import resolve_team_cells_sql

_SCORE = rf"{trimmed('score')}, '^(\d\d?)[-–](\d\d?)(\D|$)'"

FACT_CHAMPIONS = f"""
WITH clubs AS MATERIALIZED
    {resolve_team_cells_sql("(SELECT unnest([winner, runner_up]) AS cell FROM honours)")},
kept AS (
    SELECT honours.* REPLACE (labels.season AS season)
    FROM honours JOIN ({season_labels_sql("honours")}) labels ON raw_label = honours.season
    WHERE start_year IS NOT NULL AND lower({trimmed("winner")}) <> 'not played')
SELECT line_no, source_file, competition, season, coalesce(season_id, -1) AS season_id,
    dense_rank() OVER (ORDER BY competition) AS competition_id,
    coalesce(won.resolved_id, -1) AS winner_id,
    if({trimmed("runner_up")} IS NULL, NULL, coalesce(lost.resolved_id, -1)) AS runnerup_id,
    try_cast(regexp_extract({_SCORE}, 1) AS INTEGER) AS goal_winner,
    try_cast(regexp_extract({_SCORE}, 2) AS INTEGER) AS goal_runnerup,
    count(*) OVER (PARTITION BY source_file, season) > 1 AS key_clash
FROM kept
LEFT JOIN ({SEASON_IDS}) USING (season)
LEFT JOIN clubs won ON won.cell = winner
LEFT JOIN clubs lost ON lost.cell = runner_up"""

COUNTED_TITLES = f"""
SELECT *, season[:4]::INTEGER AS start_year FROM ({FACT_CHAMPIONS})
QUALIFY row_number() OVER (PARTITION BY source_file, season ORDER BY line_no) = 1"""

TITLE_COUNTS = f"""
SELECT id_team, competition, if(start_year >= 1955, 'After', 'Before') AS era,
    min({trimmed("team_name")}) AS team_name, {count_where("won")} AS titles,
    {count_where("NOT won")} AS second_places, min(season) FILTER (WHERE won) AS first_title,
    max(season) FILTER (WHERE won) AS last_title
FROM (
    SELECT *, unnest([winner_id, runnerup_id]) AS id_team, unnest([true, false]) AS won
    FROM ({COUNTED_TITLES}))
LEFT JOIN {first_row_per_key("teams", "id_team")} USING (id_team)
WHERE {ids_are_known("id_team")} GROUP BY 1, 2, 3"""

TITLE_RUNS = f"""
SELECT *, first_year - lag(last_year) OVER (PARTITION BY source_file, id_team ORDER BY first_year)
    AS years_waited
FROM (
    SELECT source_file, min(start_year) AS first_year, max(start_year) AS last_year,
        winner_id AS id_team, count(*) AS titles
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY start_year)
            - row_number() OVER (PARTITION BY source_file, winner_id ORDER BY start_year) AS run
        FROM ({COUNTED_TITLES}))
    WHERE winner_id <> -1 GROUP BY source_file, winner_id, run)"""

RECONCILE_CUP_FINALS = f"""
SELECT line_no, roll.season_id, winner_id, runnerup_id, count(DISTINCT id_match) AS n_finals,
    CASE WHEN NOT EXISTS (SELECT 1 FROM match_facts loaded WHERE loaded.season_id = roll.season_id)
            THEN 'season_not_loaded'
        WHEN count(id_match) = 0 THEN 'no_final'
        WHEN bool_and(id_home_team = winner_id AND result_home > result_away
            OR id_away_team = winner_id AND result_away > result_home) THEN 'confirmed'
        ELSE 'contradicted' END AS verdict
FROM ({FACT_CHAMPIONS}) roll
LEFT JOIN (SELECT * FROM match_facts WHERE competition = 'cup' AND stage = 'FINAL' AND {IS_PLAYED}) tie
    ON tie.season_id = roll.season_id
    AND (id_home_team = winner_id AND id_away_team = runnerup_id
        OR id_away_team = winner_id AND id_home_team = runnerup_id)
WHERE roll.competition = 'cup' AND {ids_are_known("roll.season_id", "winner_id", "runnerup_id")}
GROUP BY 1, 2, 3, 4"""
