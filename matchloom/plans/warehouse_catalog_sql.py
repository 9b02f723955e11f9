"""DuckDB SQL equivalent of the ``warehouse_catalog`` job."""

from matchloom.plans.common_sql import first_row_per_key, ids_are_known
from matchloom.plans.standings_sql import TEAM_SEASON_VIEW

REGISTER_WAREHOUSE_CATALOG = f"""
SELECT id_team, era, team_name, count(*) AS n_seasons,
    sum(COLUMNS('^(matches_total|wins|draws|losses|goals_for|goals_against|points)$'))::BIGINT
FROM ({TEAM_SEASON_VIEW})
LEFT JOIN {first_row_per_key("seasons", "season_id")} USING (season_id)
LEFT JOIN {first_row_per_key("teams", "id_team")} USING (id_team)
WHERE {ids_are_known("season_id", "id_team")}
GROUP BY id_team, era, team_name"""
