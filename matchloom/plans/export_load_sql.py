"""DuckDB SQL equivalent of the ``export_load`` report."""

from matchloom.plans.common_sql import count_where, trimmed
from matchloom.plans.export_validation_sql import DECLARED_FIELDS, PARSED_EXPORTS


def _exclude_orphans(relation: str) -> str:
    """Build a subquery for the row_ids in ``relation`` whose foreign keys all resolve within it."""
    return f"""(
    SELECT row_id FROM {relation} EXCEPT
    SELECT row_id FROM cells wanted
    ANTI JOIN (SELECT * FROM cells SEMI JOIN {relation} USING (row_id) WHERE in_key) held
        ON held.folder = wanted.folder AND held.table_name = wanted.parent
        AND held.value = wanted.value
    WHERE parent <> '' AND value IS NOT NULL)"""


LOAD_WAREHOUSE_EXPORTS = rf"""
WITH files AS MATERIALIZED (
    SELECT * FROM ({PARSED_EXPORTS}) WHERE readable AND table_name IS NOT NULL
), data_rows AS (
    SELECT *, row_number() OVER (ORDER BY file_path, place) AS row_id
    FROM (
        SELECT folder, table_name, file_path, names, unnest(records[2:]) AS written,
            unnest(range(len(records) - 1)) AS place
        FROM files)
), texts AS (
    SELECT * EXCLUDE (names, written), {trimmed("written[list_position(names, field)]")} AS cell
    FROM data_rows JOIN ({DECLARED_FIELDS}) USING (table_name)
), typed AS (
    SELECT *, try_cast(regexp_extract(cell, '^([+-]?\d+)(\.0)?$', 1) AS INTEGER) AS whole,
        CASE type WHEN 'int' THEN whole IS NOT NULL WHEN 'text' THEN length(cell) <= max_length
            WHEN 'date' THEN regexp_full_match(cell, '\d{{4}}-\d\d-\d\d') AND cell >= '0001'
                AND try_cast(cell AS DATE) IS NOT NULL
            WHEN 'time' THEN regexp_full_match(cell, '\d\d:[0-5]\d:[0-5]\d') AND cell < '24'
            ELSE regexp_full_match(cell, '[+-]?\d{{1,3}}(\.\d{{1,6}})?') END AS fits
    FROM texts
), cells AS MATERIALIZED (
    SELECT *, CASE WHEN parent <> '' AND whole = -1 THEN NULL
        WHEN type = 'int' THEN whole::VARCHAR ELSE cell END AS value
    FROM typed
), checked AS MATERIALIZED (
    SELECT folder, table_name, row_id,
        CASE WHEN bool_or(cell IS NOT NULL AND NOT fits) THEN 'bad_type'
            WHEN bool_or(value IS NULL AND (in_key OR mandatory)) THEN 'missing_value' END AS fault,
        list(value ORDER BY field) FILTER (WHERE in_key) AS key,
        max(value) FILTER (WHERE is_unique) AS name
    FROM cells GROUP BY 1, 2, 3
), firsts AS MATERIALIZED (
    SELECT row_id FROM checked WHERE fault IS NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY folder, table_name, key)
        AND (name IS NULL OR row_id = min(row_id) OVER (PARTITION BY folder, table_name, name))
), with_parents AS MATERIALIZED {_exclude_orphans("firsts")},
with_grandparents AS MATERIALIZED {_exclude_orphans("with_parents")},
vetted AS (
    SELECT folder, table_name, coalesce(fault, CASE
        WHEN row_id NOT IN (SELECT row_id FROM firsts) THEN 'duplicate_key'
        WHEN row_id NOT IN (SELECT row_id FROM with_grandparents) THEN 'orphan'
        ELSE 'loaded' END) AS verdict
    FROM checked)
SELECT folder, table_name, count(verdict) AS rows_read,
    {count_where("verdict = 'bad_type'")} AS bad_type,
    {count_where("verdict = 'missing_value'")} AS missing_value,
    {count_where("verdict = 'duplicate_key'")} AS duplicate_key,
    {count_where("verdict = 'orphan'")} AS orphan, {count_where("verdict = 'loaded'")} AS loaded
FROM (SELECT DISTINCT folder, table_name FROM files) LEFT JOIN vetted USING (folder, table_name)
GROUP BY 1, 2"""
