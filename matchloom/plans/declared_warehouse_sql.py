"""DuckDB reference query for the row counts and id checksums of ``declared_warehouse``."""

from matchloom.plans.common_sql import first_row_per_key, ids_are_known, number, trimmed
from matchloom.plans.dimensions_sql import DIM_CITY, SEASON_IDS, team_ids
from matchloom.plans.honours_sql import FACT_CHAMPIONS
from matchloom.plans.match_files_sql import INGEST_MATCH_FILES, MAP_MATCH_HEADERS
from matchloom.plans.rosters_sql import DIM_PLAYER, DIM_POSITION, FACT_ROSTER
from matchloom.plans.scorers_sql import LINK_SCORERS_TO_PLAYERS
from matchloom.plans.team_names_sql import TEAM_ENTRIES

_TITLES = "season_id, competition_id, winner_id, runnerup_id", "titles"
_ENTRANTS = "season_id, id_team", "entrants"

# Maps each table to its id columns and the relation containing its valid rows.
_TABLES = {
    "D_City": (
        "id_city",
        "(SELECT DISTINCT id_city FROM homes WHERE id_city IS NOT NULL)",
    ),
    "D_Stadium": ("id_stadium", "grounds"),
    "D_Season": ("season_id", "years"),
    "D_Competition": ("id_competition", "contests"),
    "D_Date": ("id_date", "days"),
    "D_Player": ("id_player", f"({DIM_PLAYER})"),
    "D_Position": ("id_position", f"({DIM_POSITION})"),
    "D_Team": ("id_team, id_city", "clubs LEFT JOIN homes USING (id_team)"),
    "F_Match": (
        "id_date, home_id, away_id, id_competition, season_id, id_stadium",
        "fact",
    ),
    "F_Champions": _TITLES,
    "D_Champions": _TITLES,
    "D_Champions_All_time": _TITLES,
    "F_Team_Player_Season": (
        "season_id, id_team, id_player, id_position",
        f"({FACT_ROSTER})",
    ),
    "F_TopScorers_AllTime": (
        "id_player",
        "(SELECT DISTINCT id_player FROM linked WHERE list_name = 'all_time')",
    ),
    "F_TopScorers_By_Season": (
        "season_id, id_player",
        """(SELECT DISTINCT season_id, id_player FROM linked JOIN years USING (season_id)
            WHERE list_name = 'by_season')""",
    ),
    "F_Team_Season": _ENTRANTS,
    "D_Team_Seasons_clean": _ENTRANTS,
}

_TABLE_CHECKSUMS = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS table_name, count(*) AS n_rows,
        coalesce(sum(len([{id_columns}]) - list_count([{id_columns}])), 0)::BIGINT AS null_ids,
        coalesce(sum(list_sum([{id_columns}])), 0)::DECIMAL(38, 0) AS id_total
    FROM {relation}""" for table_name, (id_columns, relation) in _TABLES.items())

BUILD_DECLARED_WAREHOUSE = f"""
WITH matches AS MATERIALIZED (
    SELECT staged.*, home_team_name AS home_name, away_team_name AS away_name,
        if(source_position IS NULL, source_file || id_match, id_match) AS match_key
    FROM ({INGEST_MATCH_FILES}) staged
    JOIN ({MAP_MATCH_HEADERS}) ON file_path = source_file AND target = 'id_match'
), ids AS MATERIALIZED {team_ids("matches")}, awarded AS MATERIALIZED ({FACT_CHAMPIONS}),
homes AS ({DIM_CITY}),
years AS (SELECT DISTINCT season_id FROM seasons WHERE {ids_are_known("season_id")}),
grounds AS (
    SELECT DISTINCT id_stadium FROM stadiums
    WHERE {ids_are_known("id_stadium")} AND {trimmed("stadium_name")} IS NOT NULL
), clubs AS (
    SELECT * FROM (
        SELECT id_team, stadium_id FROM {first_row_per_key(f"({TEAM_ENTRIES})", "id_team")}
        UNION ALL SELECT id_team, NULL FROM ids WHERE is_new)
    WHERE {ids_are_known("id_team")}
), contests AS (
    SELECT competition, row_number() OVER (ORDER BY competition) AS id_competition
    FROM (SELECT competition FROM awarded
          UNION SELECT coalesce(competition, 'ligue_1') FROM matches)
), days AS (
    SELECT kickoff, row_number() OVER (ORDER BY kickoff) AS id_date
    FROM matches WHERE kickoff IS NOT NULL GROUP BY kickoff
), fact AS MATERIALIZED (
    SELECT id_date, nullif(home.id_team, -1) AS home_id, nullif(away.id_team, -1) AS away_id,
        id_competition, nullif(season_id, -1) AS season_id, id_stadium
    FROM matches
    LEFT JOIN days USING (kickoff) LEFT JOIN contests USING (competition)
    LEFT JOIN ({SEASON_IDS}) USING (season)
    LEFT JOIN ids home ON home.raw_name = home_name LEFT JOIN ids away ON away.raw_name = away_name
    LEFT JOIN clubs ON clubs.id_team = home.id_team LEFT JOIN grounds ON id_stadium = stadium_id
    WHERE match_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY match_key ORDER BY source_file, row_index) = 1
), entrants AS (
    SELECT DISTINCT * FROM (SELECT season_id, unnest([home_id, away_id]) AS id_team FROM fact)
    WHERE {ids_are_known("season_id", "id_team")}
), titles AS (
    SELECT season_id, id_competition AS competition_id, nullif(winner_id, -1) AS winner_id,
        nullif(runnerup_id, -1) AS runnerup_id
    FROM awarded JOIN contests USING (competition) WHERE {ids_are_known("season_id")}
    QUALIFY line_no = min(line_no) OVER (PARTITION BY season_id, competition, source_file)
), linked AS (
    SELECT list_name, {number("season_id")} AS season_id, id_player
    FROM scorers JOIN ({LINK_SCORERS_TO_PLAYERS}) USING (line_no)
    WHERE {ids_are_known("id_player")})
{_TABLE_CHECKSUMS}"""
