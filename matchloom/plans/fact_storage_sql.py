"""DuckDB SQL equivalents of the ``fact_storage`` queries."""

from matchloom.plans.league_reports_sql import GOALS

EXPORT_FACTS_CSV = """
SELECT * REPLACE (
    nullif(id_match, '') AS id_match, nullif(competition, '') AS competition,
    nullif(stage, '') AS stage, nullif(status, '') AS status,
    nullif(regulation_time, '') AS regulation_time, nullif(penalties, '') AS penalties,
    nullif(venue, '') AS venue)
FROM match_facts"""

WRITE_PARTITIONED_FACTS = f"""
SELECT season_id, nullif(competition, '') AS competition, count(*) AS n_rows,
    count(DISTINCT id_match) AS n_match_ids, {GOALS} AS goals, min(kickoff) AS first_kickoff,
    max(kickoff) AS last_kickoff
FROM match_facts GROUP BY 1, 2"""
