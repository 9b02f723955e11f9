"""DuckDB SQL equivalents of the ``export_validation`` queries."""

from matchloom.catalog import EXPORT_TABLES
from matchloom.plans.common_sql import HAS_LONG_ROW, parse_csv_files_sql, stripped

IS_READABLE = f"(is_utf8 AND closed AND len(records) > 0 AND NOT {HAS_LONG_ROW})"

_FIELD_ROWS = ",\n".join(
    f"('{name}', '{field.name}', '{field.type}', {field.max_length or 0}, {field.required},"
    f" {field.mandatory}, {field.unique}, {field.name in table.key}, '{field.refers_to or ''}')"
    for name, table in EXPORT_TABLES.items()
    for field in table.fields
)

DECLARED_FIELDS = f"""
SELECT * FROM (VALUES {_FIELD_ROWS})
    fields(table_name, field, type, max_length, required, mandatory, is_unique, in_key, parent)"""

ROUTE_EXPORT_FILES = f"""
WITH declared AS (SELECT unnest({list(EXPORT_TABLES)}) AS name
), stems AS (
    SELECT file_path, lower(string_split(file_path, '/')[-1])[:-5] AS stem FROM export_files
    WHERE string_split(file_path, '/')[-2] = 'warehouse_output' AND file_path ILIKE '%.csv')
SELECT file_path, stem, coalesce(same.name, mapped.name, bare.name) AS table_name,
    CASE table_name WHEN same.name THEN 'name' WHEN mapped.name THEN 'map'
        WHEN bare.name THEN 'stripped' ELSE 'none' END AS routed_by
FROM stems
LEFT JOIN declared same ON lower(same.name) = stem
LEFT JOIN declared mapped ON lower(mapped.name) = 'f' || stem[2:]
    AND stem IN ('d_topscorers_alltime', 'd_topscorers_by_season')
LEFT JOIN declared bare ON lower(bare.name)
    = replace(replace(replace(stem, '_clean', ''), '_alltime', ''), '_by_season', '')"""

PARSED_EXPORTS = f"""
SELECT file_path, array_to_string(string_split(file_path, '/')[:-2], '/') AS folder, table_name,
    records, {IS_READABLE} AS readable,
    list_transform(records[1], lambda cell: replace(lower({stripped("cell")}), ' ', '_')) AS names
FROM {parse_csv_files_sql("export_files")} JOIN ({ROUTE_EXPORT_FILES}) USING (file_path)"""

VALIDATE_EXPORT_FOLDERS = f"""
WITH declared AS (
    SELECT table_name, list(field) AS fields, list(field) FILTER (WHERE required) AS needed
    FROM ({DECLARED_FIELDS}) GROUP BY table_name
), compared AS (
    SELECT *, list_filter(needed, lambda name: NOT list_contains(names, name)) AS missing,
        list_filter(names, lambda name: name <> '' AND NOT list_contains(fields, name)) AS extra
    FROM ({PARSED_EXPORTS}) LEFT JOIN declared USING (table_name)
), vetted AS (
    SELECT *, readable AND table_name IS NOT NULL AS checked,
        CASE WHEN table_name IS NULL THEN 'unroutable' WHEN NOT readable THEN 'unreadable'
            WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS verdict
    FROM compared)
SELECT file_path, table_name, verdict,
    if(checked, coalesce(array_to_string(list_sort(missing), ','), ''), NULL) AS missing_columns,
    if(checked, coalesce(array_to_string(list_sort(list_distinct(extra)), ','), ''), NULL)
        AS extra_columns,
    bool_and(verdict = 'ok') OVER (PARTITION BY folder) AS folder_ok
FROM vetted"""
