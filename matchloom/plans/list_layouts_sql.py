"""DuckDB SQL equivalents of the ``list_layouts`` plans."""

from matchloom.plans.common_sql import (
    parse_csv_files_sql,
    number,
    find_column_position,
    trimmed,
)
from matchloom.plans.export_validation_sql import IS_READABLE
from matchloom.plans.list_layouts import (
    DIMENSION_TABLES,
    MEMBER_NAME_HEADERS,
    SCORER_FIELDS,
    SCORER_TABLES,
    SEASON,
)
from matchloom.plans.match_files import NULL_TOKENS


def _data_rows_sql(table: str) -> str:
    files = (
        f"(SELECT * FROM list_files WHERE ends_with(file_path, '/data/{table}.csv'))"
    )
    return f"""(
    SELECT file_path, list_transform(records[1], lambda cell: lower(cell)) AS names,
        unnest(records[2:]) AS cells, unnest(range(len(records) - 1)) AS place
    FROM {parse_csv_files_sql(files)} WHERE {IS_READABLE})"""


def _cell_value_sql(position: str) -> str:
    text = trimmed(f"cells[{position}]")
    return f"if({text} IN {NULL_TOKENS}, NULL, {text})"


def _scorer_rows_sql(list_name: str) -> str:
    positions = {
        field: find_column_position("names", *candidates)
        for field, candidates in SCORER_FIELDS.items()
    }
    if list_name == "all_time":
        positions |= {"season": "NULL::INTEGER", "season_id": "NULL::INTEGER"}
    select_exprs = (
        _cell_value_sql(
            f"if(list_contains(picks[{index + 1}:], picks[{index}]), NULL, picks[{index}])"
        )
        + f" AS {field}"
        for index, field in enumerate(positions, start=1)
    )
    return f"""
    SELECT file_path, '{list_name}' AS list_name, {", ".join(select_exprs)}, place
    FROM (SELECT *, [{", ".join(positions.values())}] AS picks
          FROM {_data_rows_sql(SCORER_TABLES[list_name])})"""


CONFORM_SCORER_FILES = f"""
SELECT row_number() OVER (ORDER BY file_path, place) AS line_no,
    * EXCLUDE (place) REPLACE ({number("id_team", "BIGINT")} AS id_team)
FROM ({" UNION ALL ".join(map(_scorer_rows_sql, SCORER_TABLES))})"""


def _dimension_members_sql(dimension: str) -> str:
    is_season = dimension == SEASON
    default_pos = "NULL" if is_season else "if(id_at = 1, 2, 1)"
    name_pos = f"coalesce({find_column_position('others', *MEMBER_NAME_HEADERS[dimension])}, {default_pos})"
    key_column = "listed_id" if is_season else "member_name"
    surrogate_key = "row_number() OVER (PARTITION BY file_path ORDER BY place)"
    return f"""(
    WITH headed AS (
        SELECT *, {find_column_position("names", f"{dimension}_id", f"id_{dimension}", "id")} AS id_at
        FROM {_data_rows_sql(DIMENSION_TABLES[dimension])}
    ), lines AS (
        SELECT file_path, place, {_cell_value_sql(name_pos)} AS member_name,
            {number(_cell_value_sql("id_at"), "BIGINT")} AS listed_id
        FROM (SELECT *, list_transform(names, lambda name, i: if(i = id_at, '', name)) AS others
              FROM headed)
        WHERE {name_pos} IS NOT NULL)
    SELECT file_path, '{dimension}' AS dimension,
        {"listed_id" if is_season else surrogate_key} AS member_id, member_name, listed_id
    FROM (SELECT * FROM lines WHERE {key_column} IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY file_path, {key_column} ORDER BY place) = 1))"""


CONFORM_DIMENSION_FILES = " UNION ALL ".join(
    map(_dimension_members_sql, DIMENSION_TABLES)
)
