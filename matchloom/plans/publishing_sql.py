"""DuckDB SQL equivalent of the ``publishing`` report."""

from matchloom.plans.common_sql import first_row_per_key, ids_are_known, trimmed


def _published_ids_sql(table: str, key_col: str, name_col: str) -> str:
    return f"""(
    SELECT {key_col} AS id FROM {first_row_per_key(table, key_col)}
    WHERE {ids_are_known(key_col)} AND {trimmed(name_col)} IS NOT NULL AND length({name_col}) <= 255)"""


PUBLISH_WAREHOUSE_DATABASE = f"""
WITH d_team AS {_published_ids_sql("teams", "id_team", "team_name")},
d_season AS {_published_ids_sql("seasons", "season_id", "season")},
d_stadium AS {_published_ids_sql("stadiums", "id_stadium", "stadium_name")},
different AS (
    SELECT DISTINCT * REPLACE (
        nullif(id_home_team, -1) AS id_home_team, nullif(id_away_team, -1) AS id_away_team,
        nullif(season_id, -1) AS season_id, nullif(id_stadium, -1) AS id_stadium)
    FROM match_facts
), f_match AS (
    SELECT * FROM (SELECT * FROM different QUALIFY count(*) OVER (PARTITION BY id_match) = 1)
    WHERE (id_home_team IS NULL OR id_home_team IN (SELECT id FROM d_team))
        AND (id_away_team IS NULL OR id_away_team IN (SELECT id FROM d_team))
        AND (season_id IS NULL OR season_id IN (SELECT id FROM d_season))
        AND (id_stadium IS NULL OR id_stadium IN (SELECT id FROM d_stadium)))
SELECT 'F_Match' AS table_name, count(*) AS rows_published,
    (SELECT count(*) FROM match_facts) - count(*) AS rows_held_back,
    4 * count(*) - count(id_home_team) - count(id_away_team) - count(season_id) - count(id_stadium)
        AS null_references
FROM f_match
UNION ALL SELECT 'D_Team', count(*), (SELECT count(*) FROM teams) - count(*), 0 FROM d_team
UNION ALL SELECT 'D_Season', count(*), (SELECT count(*) FROM seasons) - count(*), 0 FROM d_season
UNION ALL SELECT 'D_Stadium', count(*), (SELECT count(*) FROM stadiums) - count(*), 0 FROM d_stadium
"""
