"""DuckDB reference queries for the ``dimensions`` jobs."""

from matchloom.plans.common_sql import capacity, first_row_per_key, trimmed
from matchloom.plans.staging_sql import CLASSIFY_SOURCE_FILES, PARSE_KICKOFFS
from matchloom.plans.team_names_sql import TEAM_ENTRIES, mentions, resolved


def team_ids(matches: str) -> str:
    """Return a subquery that maps each raw_name in ``matches`` to an id_team.

    Resolved names use the master list's id; unresolved names get a new id and are flagged is_new.
    """
    return f"""(
    SELECT raw_name, tier = 'unresolved' AS is_new,
        if(tier = 'unresolved', (SELECT coalesce(max(id_team), 0) FROM teams)
            + row_number() OVER (PARTITION BY tier ORDER BY raw_name), id_team) AS id_team
    FROM {resolved(mentions(matches))})"""


DIM_TEAM = f"""
SELECT raw_name AS team_name, row_number() OVER (ORDER BY raw_name) AS id_team,
    NULL::VARCHAR AS location, NULL::BIGINT AS stadium_id
FROM {mentions("match_rows")}"""

EXTEND_TEAM_DIMENSION = f"""
SELECT name AS team_name, id_team, location, nullif(stadium_id, -1) AS stadium_id, false AS is_new
FROM ({TEAM_ENTRIES})
UNION ALL
SELECT raw_name, id_team, NULL, NULL, true FROM {team_ids("match_rows")} WHERE is_new"""

DIM_COMPETITION = f"""
SELECT competition, row_number() OVER (ORDER BY competition) AS id_competition
FROM (
    SELECT DISTINCT coalesce(competition, 'ligue_1') AS competition FROM ({CLASSIFY_SOURCE_FILES}))
"""

DIM_COMPETITION_FROM_MASTER = f"""
SELECT competition, row_number() OVER (ORDER BY min(line_no)) AS id_competition
FROM (SELECT line_no, {trimmed("competition")} AS competition FROM honours)
WHERE competition IS NOT NULL GROUP BY competition"""

DIM_SEASON = f"""
SELECT row_number() OVER (ORDER BY min(source_file)) AS season_id, season,
    min(source_file) AS first_file
FROM ({CLASSIFY_SOURCE_FILES}) WHERE season IS NOT NULL GROUP BY season"""

DIM_SEASON_FROM_MASTER = f"""
SELECT season_id, season, start_year, end_year, era,
    season IS NOT NULL AND line_no = max(line_no) OVER (PARTITION BY season) AS for_lookup
FROM {first_row_per_key("seasons", "season_id")}"""

SEASON_IDS = (
    f"SELECT season, season_id FROM ({DIM_SEASON_FROM_MASTER}) WHERE for_lookup"
)

DIM_STADIUM = f"""
SELECT stadium_name, row_number() OVER (ORDER BY stadium_name) AS id_stadium, max(seats) AS capacity
FROM (SELECT {trimmed("venue")} AS stadium_name, {capacity("capacity")} AS seats FROM match_rows)
WHERE stadium_name IS NOT NULL GROUP BY stadium_name"""

_NAMED_STADIUMS = f"(SELECT *, {trimmed('stadium_name')} AS name FROM stadiums)"

DIM_STADIUM_FROM_MASTER = f"""
SELECT name AS stadium_name, row_number() OVER (ORDER BY line_no) AS id_stadium,
    listed.id_stadium AS listed_id
FROM {first_row_per_key(_NAMED_STADIUMS, "name")} listed"""

DIM_DATE = f"""
SELECT row_number() OVER (ORDER BY kickoff) AS id_date, kickoff,
    strftime(kickoff, '%Y-%m-%d %H:%M:%S') AS date_iso,
    strftime(kickoff, '%H:%M:%S') AS time_of_day,
    year(kickoff)::INTEGER AS year, month(kickoff)::INTEGER AS month, day(kickoff)::INTEGER AS day
FROM (SELECT DISTINCT kickoff FROM ({PARSE_KICKOFFS}) WHERE kickoff IS NOT NULL)"""

_NAMED_CITIES = f"(SELECT *, {trimmed('city_name')} AS city FROM cities)"

DIM_CITY = f"""
SELECT id_team, {trimmed("team_name")} AS team_name,
    if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city NULLS LAST)) AS id_city,
    city AS city_name, latitude, longitude
FROM (SELECT *, {trimmed("location")} AS city FROM {first_row_per_key("teams", "id_team")})
LEFT JOIN {first_row_per_key(_NAMED_CITIES, "city")} USING (city)"""
