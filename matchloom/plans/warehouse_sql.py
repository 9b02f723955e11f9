"""DuckDB SQL equivalents of the standings returned by the ``warehouse`` jobs."""

from matchloom.plans.common_sql import first_row_per_key
from matchloom.plans.dimensions_sql import SEASON_IDS, team_ids
from matchloom.plans.match_files_sql import INGEST_MATCH_FILES
from matchloom.plans.standings_sql import team_season_stats_sql
from matchloom.plans.team_names_sql import TEAM_ENTRIES, mentions

_MATCHES = f"""
SELECT *, home_team_name AS home_name, away_team_name AS away_name FROM ({INGEST_MATCH_FILES})"""

_LABEL_COLUMNS = "min(season) AS season, min(if(side = 'home', home_label, away_label)) AS team_name,"


def _standings(team_ids: str, season_ids: str, missing_score: str) -> str:
    return f"""
    WITH matches AS MATERIALIZED ({_MATCHES}), ids AS MATERIALIZED ({team_ids}), fact AS (
        SELECT season_id, season, home.id_team AS id_home_team, away.id_team AS id_away_team,
            home.label AS home_label, away.label AS away_label,
            coalesce(result_home, {missing_score}) AS result_home,
            coalesce(result_away, {missing_score}) AS result_away
        FROM matches
        LEFT JOIN ({season_ids}) USING (season)
        LEFT JOIN ids home ON home.raw_name = home_name
        LEFT JOIN ids away ON away.raw_name = away_name)
    {team_season_stats_sql("fact", _LABEL_COLUMNS)}"""


BUILD_WAREHOUSE = _standings(
    team_ids=f"""
        SELECT raw_name, raw_name AS label, row_number() OVER (ORDER BY raw_name) AS id_team
        FROM {mentions("matches")}""",
    season_ids="""
        SELECT season, row_number() OVER (ORDER BY min(source_file)) AS season_id
        FROM matches WHERE season IS NOT NULL GROUP BY season""",
    missing_score="-1",
)

BUILD_WAREHOUSE_FROM_MASTER_LISTS = _standings(
    team_ids=f"""
        SELECT raw_name, coalesce(name, raw_name) AS label, id_team
        FROM {team_ids("matches")}
        LEFT JOIN {first_row_per_key(f"({TEAM_ENTRIES})", "id_team")} USING (id_team)""",
    season_ids=SEASON_IDS,
    missing_score="NULL",
)
