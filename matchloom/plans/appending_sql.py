"""DuckDB SQL equivalent of the ``appending`` job."""

from matchloom.plans.match_files_sql import INGEST_MATCH_FILES


def _numbered_members_sql(member_expr: str, order_by: str = "member") -> str:
    """Build a subquery that numbers dimension members by their first load, then by ``order_by``."""
    return f"""(
    SELECT member, row_number() OVER (ORDER BY min((load_no, {order_by}))) AS id
    FROM (SELECT load_no, source_file, {member_expr} AS member FROM matches)
    WHERE member IS NOT NULL GROUP BY member)"""


APPEND_TO_WAREHOUSE = f"""
WITH matches AS MATERIALIZED (
    SELECT staged.*, if(landed_at < TIMESTAMP '2025-07-01', 1, 2) AS load_no
    FROM ({INGEST_MATCH_FILES}) staged JOIN match_files ON file_path = source_file
), clubs AS {_numbered_members_sql("unnest([home_team_name, away_team_name])")}
SELECT source_file, row_index, load_no, id_match, coalesce(days.id, -1) AS id_date,
    coalesce(home.id, -1) AS id_home_team, coalesce(away.id, -1) AS id_away_team,
    coalesce(contests.id, -1) AS id_competition, coalesce(years.id, -1) AS season_id,
    result_home, result_away
FROM matches
LEFT JOIN {_numbered_members_sql("kickoff")} days ON days.member = kickoff
LEFT JOIN clubs home ON home.member = home_team_name
LEFT JOIN clubs away ON away.member = away_team_name
LEFT JOIN {_numbered_members_sql("coalesce(competition, 'ligue_1')")} contests ON contests.member = competition
LEFT JOIN {_numbered_members_sql("season", "source_file")} years ON years.member = season"""
