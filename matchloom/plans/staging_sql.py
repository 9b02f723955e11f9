"""DuckDB SQL equivalents of the ``staging`` transformations."""

from matchloom.plans.common_sql import number, trimmed

_MONTHS = """['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august',
    'september', 'october', 'november', 'december']"""


def source_files_sql(relation: str) -> str:
    """Build SQL for the competition, season and n_rows of each source_file in ``relation``."""
    return rf"""
    WITH paths AS (
        SELECT source_file, count(*) AS n_rows,
            string_split(replace(source_file, '\', '/'), '/') AS segments
        FROM {relation} GROUP BY source_file
    ), parts AS (
        SELECT *,
            lower(list_filter(segments, lambda segment:
                lower(segment) IN ('ligue_1', 'cup', 'super_cup', 'supercup'))[-1]) AS competition,
            regexp_extract(segments[-1], '(\d{{4}})[-_](\d{{2,4}})', 1) AS one,
            regexp_extract(segments[-1], '(\d{{4}})[-_](\d{{2,4}})', 2) AS two,
            nullif(regexp_extract(segments[-1], '(\d{{4}})(\.csv)?$', 1), '') AS alone
        FROM paths)
    SELECT source_file, competition,
        CASE WHEN one <> '' THEN one || '-' || if(length(two) = 4, two[3:], two)
            WHEN competition IN ('cup', 'super_cup')
                THEN alone || '-' || right('0' || (alone::INTEGER + 1), 2)
            ELSE alone END AS season,
        n_rows
    FROM parts"""


def kickoffs_sql(relation: str) -> str:
    """Build SQL for the parsed kickoff and n_rows of each date_raw in ``relation``."""
    return rf"""
    WITH texts AS (
        SELECT date_raw, count(*) AS n_rows, regexp_extract({trimmed("date_raw")},
            '^(.*?)(?:([ T])(\d\d?):(\d\d)(?::(\d\d))?)?$', ['day', 'gap', 'h', 'm', 's']) AS t
        FROM {relation} WHERE date_raw IS NOT NULL GROUP BY date_raw
    ), fields AS (
        SELECT *, ('0' || t.h)::INTEGER AS h, ('0' || t.m)::INTEGER AS m,
            ('0' || t.s)::INTEGER AS s,
            CASE WHEN regexp_full_match(t.day, '\d{{4}}-\d\d-\d\d')
                    THEN list_reverse(string_split(t.day, '-'))
                WHEN t.gap <> 'T' AND regexp_full_match(t.day,
                    '\d\d?(\.\d\d?\.|/\d\d?/| [A-Za-z]+ )\d{{4}}')
                    THEN string_split_regex(t.day, '[./ ]') END AS dmy
        FROM texts)
    SELECT date_raw,
        CASE WHEN dmy[3] >= '1000' AND h < 24 AND m < 60 AND s < 60 THEN try_cast(
            dmy[3] || '-' || coalesce(list_position({_MONTHS}, lower(dmy[2]))::VARCHAR, dmy[2])
            || '-' || dmy[1] AS DATE) + to_seconds(h * 3600 + m * 60 + s) END AS kickoff,
        n_rows
    FROM fields"""


def season_labels_sql(relation: str) -> str:
    """Build SQL for the normalized label, years, era and n_rows of each raw season label."""
    return rf"""
    WITH labels AS (
        SELECT season AS raw_label, count(*) AS n_rows,
            string_split_regex({trimmed("season")}, '[-–/]') AS years
        FROM {relation} WHERE season IS NOT NULL GROUP BY season
    ), started AS (
        SELECT *, try_cast(regexp_extract(years[1], '^[12]\d{{3}}$') AS INTEGER) AS first_year
        FROM labels
    ), checked AS (
        SELECT *, if(len(years) = 1 OR len(years) = 2 AND years[2] IN
            ((first_year + 1)::VARCHAR, right((first_year + 1)::VARCHAR, 2)),
            first_year, NULL) AS start_year
        FROM started)
    SELECT raw_label, start_year || '-' || right((start_year + 1)::VARCHAR, 2) AS season,
        start_year, start_year + 1 AS end_year,
        CASE WHEN start_year >= 1955 THEN 'After' WHEN start_year < 1955 THEN 'Before' END AS era,
        n_rows
    FROM checked"""


CLASSIFY_SOURCE_FILES = source_files_sql("match_rows")

PARSE_KICKOFFS = kickoffs_sql("match_rows")

SEASON_ATTRIBUTES = season_labels_sql(
    """(SELECT season FROM honours UNION ALL SELECT season FROM rosters
        UNION ALL SELECT season FROM scorers)"""
)

STAGE_MATCHES = f"""
SELECT row_no, scraped_at, {trimmed("match_id")} AS match_id, competition, season,
    {trimmed("stage")} AS stage, {trimmed("status")} AS status, kickoff,
    {trimmed("home_name")} AS home_name, {trimmed("away_name")} AS away_name,
    {number("result_home")} AS result_home, {number("result_away")} AS result_away,
    {trimmed("regulation_time")} AS regulation_time, {trimmed("penalties")} AS penalties,
    {trimmed("venue")} AS venue
FROM match_rows
JOIN ({CLASSIFY_SOURCE_FILES}) USING (source_file)
LEFT JOIN ({PARSE_KICKOFFS}) USING (date_raw)"""

LATEST_VERSIONS = f"""
SELECT * FROM ({STAGE_MATCHES}) WHERE match_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY scraped_at DESC, row_no DESC) = 1"""
