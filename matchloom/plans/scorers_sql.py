"""DuckDB SQL equivalents of the ``scorers`` queries."""

from matchloom.plans.common_sql import folded, number, trimmed
from matchloom.plans.rosters_sql import DIM_PLAYER
from matchloom.plans.team_names_sql import resolve_team_cells_sql

RESOLVE_SCORER_CLUBS = f"""
SELECT line_no, primary_name, coalesce(tier, 'unresolved') AS tier, team_name,
    coalesce(resolved_id, -1) AS id_team
FROM scorers LEFT JOIN {resolve_team_cells_sql("(SELECT team AS cell FROM scorers)")} ON cell = team"""

_RESOLVED_SCORERS = f"""
scorers JOIN (SELECT line_no, id_team AS resolved_id FROM ({RESOLVE_SCORER_CLUBS})) USING (line_no)
"""

_CLEANED_COLUMNS = f"""
player_name, if(id_team > 0, id_team, resolved_id) AS id_team,
coalesce({number("goals")}, 0) AS goals"""

TOP_SCORERS_ALL_TIME = f"""
SELECT row_number() OVER (ORDER BY line_no) AS id_topscorer, {_CLEANED_COLUMNS}
FROM {_RESOLVED_SCORERS} WHERE list_name = 'all_time'"""

TOP_SCORERS_BY_SEASON = f"""
SELECT row_number() OVER (ORDER BY line_no) AS id_topscorer_season,
    coalesce({number("season_id")}, -1)::BIGINT AS season_id, {_CLEANED_COLUMNS}
FROM {_RESOLVED_SCORERS} WHERE list_name = 'by_season'"""

SEASON_SCORER_LEADERS = f"""
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY goals DESC) AS place,
    max(goals) OVER (PARTITION BY season_id) - goals AS goals_behind
FROM (
    SELECT season_id, {trimmed("player_name")} AS player_name, id_team, max(goals) AS goals
    FROM ({TOP_SCORERS_BY_SEASON}) WHERE season_id <> -1 AND goals > 0 GROUP BY 1, 2, 3)
WHERE player_name IS NOT NULL QUALIFY place <= 10"""

AUDIT_SCORER_TEAM_IDS = f"""
SELECT line_no, id_team AS supplied_id, resolved_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM teams WHERE teams.id_team = scorers.id_team)
            THEN 'unlisted_id'
        WHEN resolved_id = -1 THEN 'name_unresolved'
        WHEN resolved_id = id_team THEN 'agrees' ELSE 'differs' END AS verdict
FROM {_RESOLVED_SCORERS} WHERE id_team > 0"""

LINK_SCORERS_TO_PLAYERS = f"""
SELECT line_no, if(count(player.id_player) = 1, min(player.id_player), -1) AS id_player,
    count(player.id_player) AS n_candidates,
    CASE n_candidates WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS outcome
FROM scorers LEFT JOIN ({DIM_PLAYER}) player
    ON {folded("player.player_name")} = {folded("scorers.player_name")}
GROUP BY line_no"""

FACT_TOP_SCORERS = f"""
SELECT list_name, season AS season_id, id_player, max(tally) AS goals
FROM (
    SELECT list_name, id_player, {number("goals")} AS tally,
        if(list_name = 'by_season', {number("season_id")}, NULL)::BIGINT AS season
    FROM scorers JOIN ({LINK_SCORERS_TO_PLAYERS}) USING (line_no) WHERE outcome = 'linked')
WHERE tally IS NOT NULL AND (list_name = 'all_time' OR season <> -1) GROUP BY 1, 2, 3"""
