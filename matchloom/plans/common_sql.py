"""Building blocks of the ``*_sql`` modules.

Those modules state each job's result as plain DuckDB SQL over the input tables, with no regard for
scale: all pairs of names, windows over whole tables. The tests hold the jobs to them.
"""

IS_PLAYED = "(result_home >= 0 AND result_away >= 0)"

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_CSV_CELL_PATTERN = r'(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?'


def stripped(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def trimmed(text: str) -> str:
    return f"nullif({stripped(text)}, '')"


def folded(text: str) -> str:
    return f"strip_accents(lower({trimmed(text)}))"


def ids_are_known(*ids: str) -> str:
    return "(" + " AND ".join(f"coalesce({name}, -1) <> -1" for name in ids) + ")"


def number(text: str, data_type: str = "INTEGER") -> str:
    digits = rf"regexp_extract({stripped(text)}, '^([+-]?\d+)(\.\d+)?$', 1)"
    return f"try_cast({digits} AS {data_type})"


def capacity(text: str) -> str:
    digits = f"regexp_replace({text}, ',|{WHITESPACE_PATTERN}', '', 'g')"
    return rf"try_cast(regexp_extract({digits}, '^\d{{1,9}}$') AS INTEGER)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def first_row_per_key(table: str, key: str) -> str:
    """State the first line of each non-null key of a list."""
    first = f"row_number() OVER (PARTITION BY {key} ORDER BY line_no) = 1"
    return f"(SELECT * FROM {table} WHERE {key} IS NOT NULL QUALIFY {first})"


def unpivot_match_sides(matches: str) -> str:
    """State the home and the away side of each match, where that side's team is known."""
    return f"""(
    SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS earned
    FROM (
        SELECT *, 'home' AS side, id_home_team AS id_team, id_away_team AS id_opponent,
            result_home AS gf, result_away AS ga
        FROM {matches}
        UNION ALL
        SELECT *, 'away', id_away_team, id_home_team, result_away, result_home FROM {matches})
    WHERE {ids_are_known("id_team")})"""


def parse_csv_files_sql(files: str) -> str:
    """State each file's is_utf8, whether its quotes are closed, and its records of cells."""
    return rf"""(
    WITH decoded AS (
        SELECT *, try(decode(file_bytes)) AS utf8, hex(file_bytes) AS hex FROM {files}
    ), texts AS (
        SELECT * EXCLUDE (file_bytes, utf8, hex), utf8 IS NOT NULL AS is_utf8,
            CASE WHEN utf8 IS NOT NULL THEN regexp_replace(utf8, '^\x{{FEFF}}', '')
            ELSE array_to_string(list_transform(
                regexp_extract_all(regexp_replace(hex, '^EFBBBF', ''), '..'),
                lambda byte: chr(('0x' || byte)::INTEGER)), '')
            END || chr(10) AS text
        FROM decoded
    ), lines AS (
        SELECT * EXCLUDE (text), regexp_full_match(text, '(?:{_CSV_CELL_PATTERN}[,\n])*') AS closed,
            list_transform(regexp_extract_all(text, '{_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*\n'),
                lambda line: regexp_replace(line, '\r?\n$', '')) AS lines
        FROM texts)
    SELECT * EXCLUDE (lines), list_transform(list_filter(lines, lambda line: line <> ''),
        lambda line: list_transform(regexp_extract_all(line || ',', '({_CSV_CELL_PATTERN}),', 1),
            lambda cell: CASE WHEN cell LIKE '"%'
                THEN replace(regexp_extract(cell, '^"((?:[^"]|"")*)"', 1), '""', '"')
                    || regexp_replace(cell, '^"(?:[^"]|"")*"', '')
                ELSE cell END)) AS records
    FROM lines)"""


HAS_LONG_ROW = (
    "len(list_filter(records, lambda cells: len(cells) > len(records[1]))) > 0"
)


def find_column_position(names: str, *candidates: str) -> str:
    """State the position of the first equal name or, failing that, the first containing name."""
    equal = [f"list_position({names}, '{name}')" for name in candidates]
    containing = [
        f"list_position(list_transform({names}, lambda name: contains(name, '{name}')), true)"
        for name in candidates
    ]
    return f"coalesce({', '.join(equal + containing)})"
