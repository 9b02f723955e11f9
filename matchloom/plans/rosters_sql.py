"""DuckDB SQL equivalents of the ``rosters`` queries."""

from matchloom.plans.common_sql import ids_are_known, trimmed
from matchloom.plans.dimensions_sql import SEASON_IDS
from matchloom.plans.staging_sql import season_labels_sql
from matchloom.plans.team_names_sql import resolved

_ROSTER_ROWS = f"""
SELECT line_no, labels.season, start_year, {trimmed("team_name")} AS raw_name,
    {trimmed("player_name")} AS player_name, birth_date, {trimmed("nationality")} AS nationality,
    {trimmed("number")} AS number, {trimmed("position_name")} AS position_name, market_value
FROM rosters LEFT JOIN ({season_labels_sql("rosters")}) labels ON raw_label = rosters.season"""

DIM_PLAYER = f"""
SELECT row_number() OVER (ORDER BY player_name, birth_date NULLS LAST) AS id_player, player_name,
    birth_date, arg_min(nationality, line_no) AS nationality
FROM ({_ROSTER_ROWS}) WHERE player_name IS NOT NULL GROUP BY player_name, birth_date"""

DIM_POSITION = f"""
SELECT row_number() OVER (ORDER BY position_name) AS id_position, position_name
FROM ({_ROSTER_ROWS}) WHERE position_name IS NOT NULL GROUP BY position_name"""

FACT_ROSTER = f"""
WITH squad_lines AS MATERIALIZED ({_ROSTER_ROWS})
SELECT season_id, id_team, id_player, start_year, number, id_position, market_value
FROM squad_lines line
JOIN ({SEASON_IDS}) USING (season)
JOIN {resolved("(SELECT DISTINCT raw_name FROM squad_lines)")} USING (raw_name)
JOIN ({DIM_POSITION}) USING (position_name)
JOIN ({DIM_PLAYER}) player ON player.player_name = line.player_name
    AND player.birth_date IS NOT DISTINCT FROM line.birth_date
WHERE {ids_are_known("season_id", "id_team")}
QUALIFY row_number() OVER (PARTITION BY season_id, id_team, id_player ORDER BY line_no) = 1"""

MARKET_VALUE_TREND = f"""
SELECT *, total_value - lag(total_value) OVER career AS value_change,
    (total_value - lag(total_value) OVER career) / nullif(lag(total_value) OVER career, 0)
        AS change_ratio
FROM (
    SELECT id_team, season_id, start_year, count(*) AS squad_size,
        count(market_value) AS valued_players, sum(market_value)::BIGINT AS total_value,
        avg(market_value) AS mean_value
    FROM ({FACT_ROSTER}) GROUP BY ALL)
WINDOW career AS (PARTITION BY id_team ORDER BY start_year)"""

PLAYER_CAREERS = f"""
SELECT id_player, player_name, min(start_year) AS first_year, max(start_year) AS last_year,
    count(DISTINCT season_id) AS n_seasons, count(DISTINCT id_team) AS n_clubs,
    first(id_team ORDER BY seasons_there DESC, joined, id_team) AS main_id_team,
    max(market_value) AS peak_value,
    first(start_year ORDER BY market_value DESC, start_year)
        FILTER (WHERE market_value IS NOT NULL) AS peak_year
FROM (
    SELECT *, count(*) OVER club AS seasons_there, min(start_year) OVER club AS joined
    FROM ({FACT_ROSTER}) WINDOW club AS (PARTITION BY id_player, id_team))
JOIN ({DIM_PLAYER}) USING (id_player)
GROUP BY id_player, player_name"""

PLAYER_MOVES = f"""
WITH fact AS MATERIALIZED ({FACT_ROSTER})
SELECT later.start_year, earlier.id_team AS from_id_team, later.id_team AS to_id_team,
    count(*) AS n_players, sum(later.market_value)::BIGINT AS moved_value
FROM fact earlier
JOIN fact later ON later.id_player = earlier.id_player AND later.start_year = earlier.start_year + 1
ANTI JOIN fact stayed ON stayed.id_player = later.id_player
    AND stayed.id_team = earlier.id_team AND stayed.start_year = later.start_year
ANTI JOIN fact was_there ON was_there.id_player = later.id_player
    AND was_there.id_team = later.id_team AND was_there.start_year = earlier.start_year
GROUP BY ALL"""

SQUAD_PROFILE = f"""
SELECT start_year, position_name, nationality,
    CASE WHEN birth_date IS NULL THEN 'unknown'
        WHEN birth_date > make_date(start_year - 21, 7, 1) THEN 'under_21'
        WHEN birth_date > make_date(start_year - 26, 7, 1) THEN '21_to_25'
        WHEN birth_date > make_date(start_year - 31, 7, 1) THEN '26_to_30'
        ELSE 'over_30' END AS age_band,
    count(*) AS n_players, count(market_value) AS valued_players, avg(market_value) AS mean_value,
    max(market_value) AS highest_value
FROM (
    SELECT * FROM ({_ROSTER_ROWS}) WHERE player_name IS NOT NULL AND start_year IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY player_name, birth_date, start_year ORDER BY line_no) = 1)
GROUP BY ALL"""
