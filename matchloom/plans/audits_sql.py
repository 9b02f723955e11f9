"""DuckDB reference queries for the ``audits`` jobs."""

from matchloom.plans import audits
from matchloom.plans.common_sql import (
    IS_PLAYED,
    count_where,
    folded,
    ids_are_known,
    number,
    stripped,
    trimmed,
)
from matchloom.plans.staging_sql import (
    CLASSIFY_SOURCE_FILES,
    PARSE_KICKOFFS,
    STAGE_MATCHES,
)

_UNION = "\nUNION ALL\n"

AUDIT_UNIQUE_KEYS = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, '{",".join(key)}' AS key_columns,
        concat_ws('|', {", ".join(key)}) AS key_value, count(*) AS n_rows
    FROM {table} WHERE {" IS NOT NULL AND ".join(key)} IS NOT NULL
    GROUP BY {", ".join(key)} HAVING count(*) > 1"""
    for table, keys in audits.UNIQUE_KEYS.items()
    for key in keys
)

AUDIT_NOT_NULL = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
        {count_where("cell IS NULL")} AS null_cells,
        {count_where(f"{stripped('cell')} = ''")} AS blank_cells,
        {count_where("cell = '-1' AND type <> 'VARCHAR'")} AS unknown_ids, null_cells = 0 AS passed
    FROM (SELECT {column}::VARCHAR AS cell, typeof({column}) AS type FROM {table})"""
    for table, columns in audits.MANDATORY_COLUMNS.items()
    for column in columns
)

AUDIT_FOREIGN_KEYS = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, child.{column} AS orphan_id,
        count(*) AS n_rows
    FROM {table} child ANTI JOIN {parent} parent ON parent.{parent_key} = child.{column}
    WHERE child.{column} IS NOT NULL GROUP BY child.{column}"""
    for table, column, parent, parent_key in audits.FOREIGN_KEYS
)

_INTEGER_ERROR_CASE = rf"""
CASE WHEN NOT regexp_full_match({trimmed("cell_value")}, '[+-]?\d+(\.0)?') THEN 'not_integer'
    WHEN try_cast({trimmed("cell_value")} AS DOUBLE) NOT BETWEEN -2147483648 AND 2147483647
        THEN 'out_of_range' END"""

_CELL_CHECKS = [
    *(
        (table, column, _INTEGER_ERROR_CASE)
        for table, columns in audits.INTEGER_COLUMNS.items()
        for column in columns
    ),
    *(
        (
            table,
            column,
            f"CASE WHEN length(cell_value) > {max_length} THEN 'too_long' END",
        )
        for table, max_lengths in audits.MAX_LENGTHS.items()
        for column, max_length in max_lengths.items()
    ),
]

AUDIT_TYPES = _UNION.join(
    f"""
    SELECT '{table}' AS table_name, {"row_no" if table == "match_rows" else "line_no"} AS row_id,
        '{column}' AS column_name, {column}::VARCHAR AS cell_value, {error_case} AS reason
    FROM {table} WHERE reason IS NOT NULL"""
    for table, column, error_case in _CELL_CHECKS
)

AUDIT_DUPLICATE_MATCHES = f"""
SELECT kickoff::DATE AS match_day, {folded("home_name")} AS home_key,
    {folded("away_name")} AS away_key, count(*) AS n_rows, count(DISTINCT match_id) AS n_ids,
    count(DISTINCT (result_home, result_away))
        FILTER (WHERE result_home IS NOT NULL AND result_away IS NOT NULL) AS n_scores,
    min(row_no) AS first_row_no,
    CASE WHEN n_scores > 1 THEN 'conflicting_scores' WHEN n_ids > 1 THEN 'several_ids'
        ELSE 'repeat' END AS kind
FROM ({STAGE_MATCHES})
WHERE kickoff IS NOT NULL AND home_name IS NOT NULL AND away_name IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1"""

PROFILE_MATCH_NULLS = f"""
WITH cells AS (
    SELECT competition, season, kickoff, unnest({list(audits.PROFILED_FIELDS)}) AS column_name,
        unnest([{", ".join(audits.PROFILED_FIELDS)}]) AS cell
    FROM match_rows
    JOIN ({CLASSIFY_SOURCE_FILES}) USING (source_file)
    LEFT JOIN ({PARSE_KICKOFFS}) USING (date_raw)
), vetted AS (
    SELECT *, CASE WHEN {trimmed("cell")} IS NULL THEN 'blank'
        WHEN column_name = 'date_raw' AND kickoff IS NULL THEN 'unreadable'
        WHEN column_name LIKE 'result%' AND {number("cell")} IS NULL THEN 'unreadable'
        ELSE 'usable' END AS state
    FROM cells)
SELECT competition, season, column_name, count(*) AS n_rows,
    {count_where("state = 'blank'")} AS blank_cells,
    {count_where("state = 'unreadable'")} AS unreadable_cells,
    {count_where("state = 'usable'")} / count(*) AS usable_share
FROM vetted GROUP BY 1, 2, 3"""


def _parse_score_pair(column: str) -> str:
    score_text = rf"nullif(regexp_extract({trimmed(column)}, '^\d\d?-\d\d?$'), '')"
    return f"string_split({score_text}, '-')::INTEGER[]"


AUDIT_MATCH_RESULTS = f"""
WITH matches AS (
    SELECT *, {IS_PLAYED} AND status = 'AFTER PENALTIES' AS shootout, {_parse_score_pair("penalties")} AS kicks,
        {_parse_score_pair("regulation_time")} AS regular, result_home::BIGINT - result_away AS margin
    FROM match_facts
), findings AS (
    SELECT id_match, 'self_match' AS rule FROM matches
    WHERE id_home_team = id_away_team AND {ids_are_known("id_home_team")}
    UNION ALL SELECT id_match, 'half_score' FROM matches
    WHERE (result_home IS NULL) <> (result_away IS NULL)
    UNION ALL SELECT id_match, 'finished_unplayed' FROM matches
    WHERE status = 'FINISHED' AND {IS_PLAYED} IS NOT TRUE
    UNION ALL SELECT id_match, 'shootout_margin' FROM matches WHERE shootout AND abs(margin) <> 1
    UNION ALL SELECT id_match, 'shootout_missing' FROM matches WHERE shootout AND kicks IS NULL
    UNION ALL SELECT id_match, 'shootout_winner' FROM matches
    WHERE shootout AND sign(kicks[1] - kicks[2]) <> sign(margin)
    UNION ALL SELECT id_match, 'regulation_not_level' FROM matches
    WHERE status IN ('AFTER PENALTIES', 'AFTER EXTRA TIME') AND regular[1] <> regular[2])
SELECT id_match, rule, count(*) AS n_rows FROM findings GROUP BY ALL"""
