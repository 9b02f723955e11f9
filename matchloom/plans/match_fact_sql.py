"""DuckDB SQL equivalents of the ``match_fact`` plans."""

from matchloom.plans.common_sql import (
    capacity,
    first_row_per_key,
    folded,
    ids_are_known,
)
from matchloom.plans.dimensions_sql import (
    DIM_COMPETITION,
    DIM_DATE,
    SEASON_IDS,
    team_ids,
)
from matchloom.plans.staging_sql import STAGE_MATCHES
from matchloom.plans.team_names_sql import TEAM_ENTRIES

FACT_MATCH = f"""
WITH team_ids AS MATERIALIZED {team_ids("match_rows")}
SELECT row_no, match_id AS id_match, coalesce(id_date, -1) AS id_date,
    coalesce(home.id_team, -1) AS id_home_team, coalesce(away.id_team, -1) AS id_away_team,
    coalesce(id_competition, -1) AS id_competition, coalesce(season_id, -1) AS season_id,
    nullif(stadium_id, -1) AS id_stadium, stage, status, coalesce(result_home, -1) AS result_home,
    coalesce(result_away, -1) AS result_away, regulation_time, penalties, venue
FROM ({STAGE_MATCHES})
LEFT JOIN ({DIM_DATE}) USING (kickoff)
LEFT JOIN ({DIM_COMPETITION}) USING (competition)
LEFT JOIN ({SEASON_IDS}) USING (season)
LEFT JOIN team_ids home ON home.raw_name = home_name
LEFT JOIN team_ids away ON away.raw_name = away_name
LEFT JOIN {first_row_per_key(f"({TEAM_ENTRIES})", "id_team")} host ON host.id_team = nullif(home.id_team, -1)
"""

ENRICH_MATCH_STADIUM = f"""
WITH grounds AS (
    SELECT {folded("stadium_name")} AS name, arg_min(id_stadium, line_no) AS at_venue
    FROM stadiums WHERE {ids_are_known("id_stadium")} GROUP BY name)
SELECT row_no, coalesce(at_venue, at_home) AS id_stadium,
    CASE WHEN at_venue IS NOT NULL THEN 'venue' WHEN at_home IS NOT NULL THEN 'home_team'
        ELSE 'none' END AS found_by,
    {capacity("capacity")} AS capacity
FROM match_rows
JOIN (SELECT row_no, id_stadium AS at_home FROM ({FACT_MATCH})) USING (row_no)
LEFT JOIN grounds ON name = {folded("venue")}"""
