"""Data quality checks that catch problems before they break a load or distort a report.

The constraint audits take a mapping of table name to DataFrame and check only the tables provided.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.dates import parse_kickoff
from matchloom.functions.keys import has_known_ids
from matchloom.functions.numbers import parse_score, truncated_int
from matchloom.functions.results import is_played
from matchloom.functions.text import folded, trimmed
from matchloom.operators import constraints
from matchloom.operators.constraints import ForeignKey
from matchloom.operators.reshape import union_all, with_expensive_columns
from matchloom.plans.staging import stage_matches, with_path_fields
from matchloom.sources.tables import read_table

UNIQUE_KEYS = {
    "teams": [["id_team"], ["team_name"]],
    "seasons": [["season_id"]],
    "stadiums": [["id_stadium"], ["stadium_name"]],
    "cities": [["city_name"]],
    "match_facts": [["id_match"]],
    "honours": [["source_file", "season"]],
    "rosters": [["season", "team_name", "player_name", "birth_date"]],
}

MANDATORY_COLUMNS = {
    "teams": ["id_team", "team_name"],
    "seasons": ["season_id", "season"],
    "stadiums": ["id_stadium", "stadium_name"],
    "cities": ["city_name"],
    "match_facts": [
        "id_match",
        "id_home_team",
        "id_away_team",
        "competition",
        "season_id",
    ],
    "honours": ["competition", "season", "winner"],
    "rosters": ["season", "team_name", "player_name", "position_name"],
}

FOREIGN_KEYS = [
    ForeignKey("match_facts", "id_home_team", "teams", "id_team"),
    ForeignKey("match_facts", "id_away_team", "teams", "id_team"),
    ForeignKey("match_facts", "season_id", "seasons", "season_id"),
    ForeignKey("match_facts", "id_stadium", "stadiums", "id_stadium"),
    ForeignKey("scorers", "id_team", "teams", "id_team"),
    ForeignKey("teams", "stadium_id", "stadiums", "id_stadium"),
]

INTEGER_COLUMNS = {
    "match_rows": ["result_home", "result_away"],
    "stadiums": ["capacity"],
    "scorers": ["goals"],
    "rosters": ["market_value"],
}

MAX_LENGTHS = {
    "match_rows": {"home_name": 255, "away_name": 255, "venue": 255, "penalties": 50},
    "teams": {"team_name": 255},
    "stadiums": {"stadium_name": 255},
    "rosters": {
        "player_name": 255,
        "nationality": 100,
        "position_name": 100,
        "number": 10,
    },
}

# Scraped fields to profile, each mapped to its parser (None for plain text).
PROFILED_FIELDS = {
    "match_id": None,
    "stage": None,
    "status": None,
    "date_raw": parse_kickoff,
    "home_name": None,
    "away_name": None,
    "result_home": truncated_int,
    "result_away": truncated_int,
    "venue": None,
}


def audit_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the duplicate values of each primary key or unique name."""
    return _run_table_checks(
        tables,
        UNIQUE_KEYS,
        lambda name, df: constraints.find_duplicate_keys(df, UNIQUE_KEYS[name]),
    )


def audit_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count missing values per mandatory column. Nulls fail; blanks and -1 are only warnings."""
    counts_df = _run_table_checks(
        tables,
        MANDATORY_COLUMNS,
        lambda name, df: constraints.count_missing_values(df, MANDATORY_COLUMNS[name]),
    )
    return counts_df.withColumn("passed", F.col("null_cells") == 0)


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List each foreign key value missing from its dimension, including -1, with its row count."""
    foreign_keys = [
        key for key in FOREIGN_KEYS if key.table in tables and key.parent in tables
    ]
    return constraints.find_orphan_keys(tables, foreign_keys)


def audit_types(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List every raw value that violates its column's type, range or length constraint."""

    def check_types(name: str, df: DataFrame) -> DataFrame:
        row_id_col = "row_no" if "row_no" in df.columns else "line_no"
        integer_cols = INTEGER_COLUMNS.get(name, [])
        max_lengths = MAX_LENGTHS.get(name, {})
        return constraints.find_type_violations(
            df, row_id_col, integer_cols, max_lengths
        )

    return _run_table_checks(tables, INTEGER_COLUMNS | MAX_LENGTHS, check_types)


def audit_duplicate_matches(match_rows_df: DataFrame) -> DataFrame:
    """Find fixtures scraped more than once, keyed by match day and normalized team names.

    ``kind`` classifies each as 'conflicting_scores', 'several_ids' or a harmless 'repeat'.
    """
    fixture_key = ["match_day", "home_key", "away_key"]
    matches_df = with_expensive_columns(
        stage_matches(match_rows_df),
        match_day=F.to_date("kickoff"),
        home_key=folded("home_name"),
        away_key=folded("away_name"),
        score=F.concat("result_home", F.lit(":"), "result_away"),
    )
    duplicate_kind = (
        F.when(F.col("n_scores") > 1, "conflicting_scores")
        .when(F.col("n_ids") > 1, "several_ids")
        .otherwise("repeat")
    )
    return (
        matches_df.dropna(subset=fixture_key)
        .groupBy(*fixture_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("match_id").alias("n_ids"),
            F.count_distinct("score").alias("n_scores"),
            F.min("row_no").alias("first_row_no"),
        )
        .where("n_rows > 1")
        .withColumn("kind", duplicate_kind)
    )


def profile_match_nulls(match_rows_df: DataFrame) -> DataFrame:
    """Count each field's blank and unparseable values per competition and season."""
    count_structs = []
    for name, parser in PROFILED_FIELDS.items():
        non_blank_count = F.count(trimmed(name))
        valid_count = F.count(parser(name)) if parser else non_blank_count
        count_structs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                non_blank_count.alias("filled"),
                valid_count.alias("usable"),
            )
        )
    # Pre-aggregate by file so that each path is parsed once rather than on every row.
    file_counts_df = match_rows_df.groupBy("source_file").agg(
        F.count("*").alias("n"), F.array(*count_structs).alias("counts")
    )
    return (
        with_path_fields(file_counts_df)
        .select("*", F.inline("counts"))
        .groupBy("competition", "season", "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(n - filled) AS blank_cells"),
            F.expr("sum(filled - usable) AS unreadable_cells"),
            F.expr("sum(usable) / sum(n) AS usable_share"),
        )
    )


def audit_match_results(fact_df: DataFrame) -> DataFrame:
    """List each match id with every team, status, score or shoot-out rule that it violates."""
    home_goals = F.col("result_home")
    away_goals = F.col("result_away")
    status = F.col("status")
    was_played = F.coalesce(is_played(), F.lit(False))
    is_shootout = was_played & (status == "AFTER PENALTIES")
    home_penalties, away_penalties = parse_score("penalties")
    home_regulation, away_regulation = parse_score("regulation_time")
    went_past_regulation = status.isin("AFTER PENALTIES", "AFTER EXTRA TIME")
    rules = {
        "self_match": has_known_ids("id_home_team")
        & F.expr("id_home_team = id_away_team"),
        "half_score": home_goals.isNull() != away_goals.isNull(),
        "finished_unplayed": (status == "FINISHED") & ~was_played,
        "shootout_margin": is_shootout
        & (F.abs(home_goals.cast("bigint") - away_goals) != 1),
        "shootout_missing": is_shootout & home_penalties.isNull(),
        "shootout_winner": is_shootout
        & (
            F.sign(home_penalties - away_penalties)
            != F.sign(home_goals.cast("bigint") - away_goals)
        ),
        "regulation_not_level": went_past_regulation
        & (home_regulation != away_regulation),
    }
    violated_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    violations_df = fact_df.select(
        "id_match", F.explode(violated_rules).alias("rule")
    ).dropna(subset="rule")
    return violations_df.groupBy("id_match", "rule").agg(F.count("*").alias("n_rows"))


def _run_table_checks(
    tables: Mapping[str, DataFrame],
    table_names: Iterable[str],
    check: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        check(name, tables[name]).select(F.lit(name).alias("table_name"), "*")
        for name in table_names
        if name in tables
    )


def _read_tables_by_name(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in table_names}


def run_audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that violate a primary key or unique constraint."""
    return audit_unique_keys(_read_tables_by_name(spark, data_dir, UNIQUE_KEYS))


def run_audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each mandatory column."""
    return audit_not_null(_read_tables_by_name(spark, data_dir, MANDATORY_COLUMNS))


def run_audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values."""
    table_names = {name for key in FOREIGN_KEYS for name in (key.table, key.parent)}
    return audit_foreign_keys(_read_tables_by_name(spark, data_dir, table_names))


def run_audit_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw values that do not conform to their declared type."""
    return audit_types(
        _read_tables_by_name(spark, data_dir, INTEGER_COLUMNS | MAX_LENGTHS)
    )


def run_audit_duplicate_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixtures scraped more than once and report whether the duplicates conflict."""
    return audit_duplicate_matches(read_table(spark, data_dir, "match_rows"))


def run_profile_match_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and validity of each scraped field."""
    return profile_match_nulls(read_table(spark, data_dir, "match_rows"))


def run_audit_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loaded matches with inconsistent column values."""
    return audit_match_results(read_table(spark, data_dir, "match_facts"))
