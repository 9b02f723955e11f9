"""DuckDB SQL equivalents of the ``team_names`` transformations."""

from matchloom.plans.common_sql import (
    WHITESPACE_PATTERN,
    folded,
    ids_are_known,
    trimmed,
)

TEAM_ENTRIES = f"""
SELECT {trimmed("team_name")} AS name, id_team, location, stadium_id, min(line_no) AS line_no
FROM teams WHERE id_team IS NOT NULL AND {trimmed("team_name")} IS NOT NULL GROUP BY ALL"""

_MASTER_TEAMS = f"""
SELECT name, {folded("name")} AS listed_key, min(line_no) AS first_line,
    arg_max(id_team, line_no) AS last_id
FROM ({TEAM_ENTRIES}) GROUP BY name"""

_ALIASES = f"""
SELECT {trimmed("alias_name")} AS alias, arg_max({trimmed("canonical")}, line_no) AS target
FROM team_aliases WHERE alias IS NOT NULL AND {trimmed("canonical")} IS NOT NULL GROUP BY alias"""


def mentions(matches: str) -> str:
    """Build SQL that counts each trimmed home or away name in ``matches``, keyed by raw_name."""
    return f"""(
    SELECT {trimmed("written")} AS raw_name, count(*) AS mentions
    FROM (SELECT unnest([home_name, away_name]) AS written FROM {matches})
    WHERE raw_name IS NOT NULL GROUP BY raw_name)"""


def _best_tier_candidates_sql(names: str) -> str:
    return f"""(
    SELECT *, CASE WHEN name = raw_name THEN 1 WHEN listed_key = raw_key THEN 2 ELSE 3 END AS level
    FROM (SELECT raw_name, {folded("raw_name")} AS raw_key FROM {names})
    JOIN ({_MASTER_TEAMS}) ON contains(listed_key, raw_key) OR contains(raw_key, listed_key)
    QUALIFY level = min(level) OVER (PARTITION BY raw_name))"""


def resolved(names: str) -> str:
    """Build SQL for the match tier, team and candidate count of each raw_name in ``names``."""
    return f"""(
    SELECT raw_name, coalesce(['exact', 'folded', 'contains'][min(level)], 'unresolved') AS tier,
        arg_min(name, first_line) AS team_name,
        coalesce(arg_min(last_id, first_line), -1) AS id_team, count(name) AS candidates
    FROM {names} LEFT JOIN {_best_tier_candidates_sql(names)} USING (raw_name) GROUP BY raw_name)"""


def resolve_team_cells_sql(cells: str) -> str:
    """Build SQL for the primary_name, match tier and team of each distinct free-text ``cell``."""
    return f"""(
    WITH pieces AS (SELECT DISTINCT cell, split_part(cell, ',', 1) AS piece FROM {cells}
    ), names AS (
        SELECT cell, {trimmed("if(piece LIKE '%)%', split_part(piece, '(', 1), piece)")}
            AS primary_name
        FROM pieces
    ), spellings AS (
        SELECT cell, primary_name, target,
            array_to_string(string_split_regex(primary_name, '{WHITESPACE_PATTERN}+')[2:], ' ') AS rest
        FROM names LEFT JOIN ({_ALIASES}) ON alias = primary_name
    ), hits AS (
        SELECT cell, name, last_id,
            CASE name WHEN primary_name THEN 1 WHEN target THEN 2 WHEN rest THEN 3 ELSE 4 END
                AS level
        FROM spellings JOIN ({_MASTER_TEAMS}) ON name = target OR name = rest
            OR contains(lower(name), lower(primary_name))
            OR contains(lower(primary_name), lower(name))
        QUALIFY row_number() OVER (PARTITION BY cell ORDER BY level, first_line) = 1)
    SELECT cell, primary_name, ['exact', 'alias', 'prefix', 'contains'][level] AS tier,
        name AS team_name, last_id AS resolved_id
    FROM names LEFT JOIN hits USING (cell))"""


RESOLVE_TEAM_NAMES = f"""
WITH scraped AS {mentions("match_rows")}
SELECT * FROM {resolved("scraped")} JOIN scraped USING (raw_name)"""

AMBIGUOUS_NAME_CANDIDATES = f"""
SELECT raw_name, name AS team_name, last_id AS id_team,
    if(contains(listed_key, raw_key), 'inside_listed', 'around_listed') AS direction,
    row_number() OVER (PARTITION BY raw_name ORDER BY first_line) AS candidate_no
FROM {_best_tier_candidates_sql(mentions("match_rows"))}
WHERE level = 3 QUALIFY count(*) OVER (PARTITION BY raw_name) > 1"""

# DuckDB's levenshtein counts bytes, so each pair's characters are first mapped onto ASCII.
SUGGEST_TEAM_ALIASES = f"""
WITH unresolved AS (
    SELECT raw_name, mentions, {folded("raw_name")} AS raw_key
    FROM ({RESOLVE_TEAM_NAMES}) WHERE tier = 'unresolved'
), pairs AS (
    SELECT *, array_to_string(list_distinct(string_split(raw_key || listed_key, '')), '') AS used,
        array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS ascii
    FROM unresolved JOIN ({_MASTER_TEAMS}) ON abs(length(raw_key) - length(listed_key)) <= 2
), nearest AS (
    SELECT raw_name, name, last_id,
        levenshtein(translate(raw_key, used, ascii), translate(listed_key, used, ascii)) AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY distance, first_line) = 1)
SELECT raw_name, name AS team_name, last_id AS id_team, distance::INTEGER AS distance, mentions
FROM unresolved LEFT JOIN nearest USING (raw_name)"""

FOLLOW_ALIAS_CHAINS = f"""
WITH RECURSIVE links AS ({_ALIASES}), listed AS ({_MASTER_TEAMS}), walks AS (
    SELECT alias AS alias_name, target AS reached, [alias] AS met FROM links
    UNION ALL
    SELECT alias_name, target, list_append(met, reached)
    FROM walks JOIN links ON alias = reached
    WHERE reached NOT IN (SELECT name FROM listed) AND NOT list_contains(met, reached)
), ends AS (
    SELECT *, CASE WHEN name IS NOT NULL THEN 'resolved'
        WHEN list_contains(met, reached) THEN 'cycle' ELSE 'dead_end' END AS outcome
    FROM walks LEFT JOIN listed ON name = reached
    QUALIFY len(met) = max(len(met)) OVER (PARTITION BY alias_name))
SELECT alias_name, outcome, if(outcome = 'cycle', NULL, reached) AS final_name,
    if(outcome = 'cycle', NULL, len(met))::INTEGER AS hops, coalesce(last_id, -1) AS id_team
FROM ends"""

CLUB_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE listed AS (
    SELECT {folded("team_name")} AS name, if({ids_are_known("id_team")}, id_team, NULL) AS id FROM teams
), renamed AS (
    SELECT {folded("alias_name")} AS one, {folded("canonical")} AS other FROM team_aliases
), links AS (
    SELECT one, other FROM renamed UNION SELECT other, one FROM renamed
    UNION SELECT a.name, b.name FROM listed a JOIN listed b USING (id)
), reach AS (
    SELECT name, name AS reached
    FROM (SELECT name FROM listed UNION SELECT one FROM links) WHERE name IS NOT NULL
    UNION
    SELECT name, other FROM reach JOIN links ON one = reached WHERE other IS NOT NULL)
SELECT reach.name AS folded_name, min(reached) AS cluster_name,
    count(DISTINCT reached) AS cluster_size, count(DISTINCT id) AS n_team_ids,
    min(id) AS main_id_team
FROM reach LEFT JOIN listed ON listed.name = reached GROUP BY reach.name"""
