"""DuckDB SQL equivalents of the ``list_files`` plans."""

from matchloom.plans.common_sql import (
    parse_csv_files_sql,
    number,
    find_column_position,
    stripped,
    trimmed,
)
from matchloom.plans.export_validation_sql import IS_READABLE
from matchloom.plans.list_files import HONOURS_FIELDS, TEAM_FIELDS

_TEAM_FILES = (
    "(SELECT * FROM export_files WHERE ends_with(file_path, '/data/D_Team.csv'))"
)

_TEAM_POSITIONS = ", ".join(
    f"{find_column_position('names', *candidates)} AS {field}_at"
    for field, candidates in TEAM_FIELDS.items()
)

CONFORM_TEAM_FILES = f"""
WITH headed AS (
    SELECT *, list_transform(records[1], lambda cell: lower(cell)) AS names
    FROM {parse_csv_files_sql(_TEAM_FILES)} WHERE {IS_READABLE}
), picked AS (SELECT *, {_TEAM_POSITIONS} FROM headed
), data_rows AS (
    SELECT * EXCLUDE (records), unnest(records[2:]) AS cells,
        unnest(range(len(records) - 1)) AS place,
        if(coalesce(team_name_at, 1) = id_team_at AND len(names) > 1, if(id_team_at = 1, 2, 1),
            coalesce(team_name_at, 1)) AS name_at
    FROM picked
), clubs AS MATERIALIZED (
    SELECT file_path, {trimmed("cells[name_at]")} AS team_name,
        {number("cells[id_team_at]")}::BIGINT AS id_team,
        {trimmed("cells[location_at]")} AS location,
        nullif({number("cells[stadium_id_at]")}, -1)::BIGINT AS stadium_id, id_team_at, place
    FROM data_rows WHERE team_name IS NOT NULL)
SELECT DISTINCT * EXCLUDE (id_team_at, place) FROM clubs WHERE id_team_at IS NOT NULL
UNION ALL
SELECT file_path, team_name, row_number() OVER (PARTITION BY file_path ORDER BY min(place)),
    NULL, NULL
FROM clubs WHERE id_team_at IS NULL GROUP BY file_path, team_name"""

_HONOURS_FILES = r"""(
    SELECT *, regexp_extract(file_path,
        '/data/champions/(ligue_1|cup|super_cup)_champions\.csv$', 1) AS competition
    FROM export_files WHERE competition <> '')"""


def _leftmost_cell(candidates: tuple[str, ...]) -> str:
    positions = ", ".join(f"list_position(names, '{name}')" for name in candidates)
    return trimmed(f"cells[least({positions})]")


INGEST_HONOURS_FILES = f"""
WITH lowered AS (
    SELECT *, list_transform(records,
        lambda cells: list_transform(cells, lambda cell: lower({stripped("cell")}))) AS plain
    FROM {parse_csv_files_sql(_HONOURS_FILES)} WHERE is_utf8 AND closed
), headed AS (
    SELECT *, list_position(list_transform(plain,
        lambda cells: list_has_any(cells, ['season', 'saison'])), true) AS header_at
    FROM lowered)
SELECT file_path, row_index, competition,
    {", ".join(f"{_leftmost_cell(names)} AS {field}" for field, names in HONOURS_FIELDS.items())}
FROM (
    SELECT file_path, competition, plain[header_at] AS names,
        unnest(records[header_at + 1:]) AS cells,
        unnest(range(len(records) - header_at)) AS row_index
    FROM headed WHERE header_at IS NOT NULL)"""
