"""DuckDB SQL equivalents of the ``match_files`` plans."""

from matchloom.plans.common_sql import (
    HAS_LONG_ROW,
    parse_csv_files_sql,
    number,
    find_column_position,
    stripped,
)
from matchloom.plans.match_files import MATCH_FIELDS
from matchloom.plans.staging_sql import kickoffs_sql, source_files_sql


def _clean_cell(cell: str) -> str:
    return (
        f"nullif(regexp_replace({stripped(cell)}, '^(NA|N/A|NULL|null|NaN)$', ''), '')"
    )


_FILES = f"""
SELECT *,
    list_transform(records[1], lambda cell: translate(lower({stripped("cell")}), ' .', '__'))
        AS names,
    CASE WHEN NOT ends_with(file_path, '.csv') THEN 'ignored'
        WHEN NOT closed THEN 'unclosed_quote'
        WHEN len(records) = 0 THEN 'empty'
        WHEN {HAS_LONG_ROW} THEN 'long_row'
        ELSE 'accepted' END AS verdict
FROM {parse_csv_files_sql("match_files")}"""

_ACCEPTED_FILES = f"""
SELECT *, {list(MATCH_FIELDS)} AS targets,
    [{", ".join(find_column_position("names", *names) for names in MATCH_FIELDS.values())}] AS positions
FROM ({_FILES}) WHERE verdict = 'accepted'"""

MATCH_FILE_MANIFEST = f"""
SELECT file_path, verdict,
    CASE WHEN verdict <> 'ignored' THEN if(is_utf8, 'UTF-8', 'ISO-8859-1') END AS encoding,
    if(verdict = 'accepted', len(names), NULL)::INTEGER AS n_columns,
    if(verdict = 'accepted', len(records) - 1, NULL) AS n_rows,
    if(verdict = 'accepted', len(list_filter(records, lambda cells: len(cells) < len(names))), NULL)
        AS short_rows
FROM ({_FILES})"""

MAP_MATCH_HEADERS = f"""
SELECT file_path, target, names[source_position] AS source_column, source_position
FROM (
    SELECT file_path, names, unnest(targets) AS target, unnest(positions) AS source_position
    FROM ({_ACCEPTED_FILES}))"""

HEADER_DRIFT_REPORT = f"""
WITH unmapped AS (
    SELECT file_path AS first_file, string_agg(target, ',' ORDER BY target) AS targets
    FROM ({MAP_MATCH_HEADERS}) WHERE source_position IS NULL GROUP BY file_path
), layouts AS (
    SELECT array_to_string(names, ',') AS layout, count(*) AS n_files,
        sum(len(records) - 1)::BIGINT AS n_rows, min(landed_at) AS first_landed_at,
        max(landed_at) AS last_landed_at, min(file_path) AS first_file
    FROM ({_ACCEPTED_FILES}) GROUP BY layout)
SELECT layouts.*, coalesce(targets, '') AS unmapped_targets
FROM layouts LEFT JOIN unmapped USING (first_file)"""

_MAPPED_CELLS = ", ".join(
    f"{_clean_cell(f'cells[positions[{index}]]')} AS {target}"
    for index, target in enumerate(MATCH_FIELDS, start=1)
)

INGEST_MATCH_FILES = f"""
WITH picked AS MATERIALIZED (
    SELECT source_file, row_index, positions[1] IS NOT NULL AS has_id, {_MAPPED_CELLS}
    FROM (
        SELECT file_path AS source_file, positions, unnest(records[2:]) AS cells,
            unnest(range(len(records) - 1)) AS row_index
        FROM ({_ACCEPTED_FILES})))
SELECT source_file, row_index, if(has_id, id_match, row_index::VARCHAR) AS id_match, stage, status,
    date_raw, home_team_name, away_team_name, {number("result_home")} AS result_home,
    {number("result_away")} AS result_away, regulation_time, penalties, venue, capacity,
    competition, season, kickoff
FROM picked
JOIN ({source_files_sql("picked")}) USING (source_file)
LEFT JOIN ({kickoffs_sql("picked")}) USING (date_raw)"""

UNION_MATCH_COLUMNS = f"""
WITH accepted AS MATERIALIZED ({_ACCEPTED_FILES}
), headers AS (
    SELECT file_path, column_name, min(place) AS place
    FROM (
        SELECT file_path, unnest(names) AS column_name, unnest(range(1, len(names) + 1)) AS place
        FROM accepted)
    WHERE column_name <> '' GROUP BY ALL
), data_rows AS (SELECT file_path, unnest(records[2:]) AS cells FROM accepted
), united AS (
    SELECT file_path, column_name, {_clean_cell("cells[place]")} AS cell
    FROM headers LEFT JOIN data_rows USING (file_path))
SELECT column_name, count(DISTINCT file_path) AS n_files, count(cell) AS filled,
    (SELECT count(*) FROM data_rows) - count(cell) AS nulls,
    count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length
FROM united GROUP BY column_name"""
