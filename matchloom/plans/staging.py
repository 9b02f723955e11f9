"""Clean scraped match rows into the staging schema used to build dimensions and facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.dates import parse_kickoff
from matchloom.functions.numbers import truncated_int
from matchloom.functions.seasons import (
    competition_from_path,
    era,
    season_from_years,
    season_label,
    season_start_year,
    years_from_file_name,
)
from matchloom.functions.text import trimmed
from matchloom.operators.reshape import last_per_key, union_all
from matchloom.sources.tables import read_table, read_tables

# Maps each staging column to its (transform function, source column).
_STAGING_COLUMNS = {
    "row_no": (F.col, "row_no"),
    "scraped_at": (F.col, "scraped_at"),
    "match_id": (trimmed, "match_id"),
    "competition": (F.col, "competition"),
    "season": (F.col, "season"),
    "stage": (trimmed, "stage"),
    "status": (trimmed, "status"),
    "kickoff": (parse_kickoff, "date_raw"),
    "home_name": (trimmed, "home_name"),
    "away_name": (trimmed, "away_name"),
    "result_home": (truncated_int, "result_home"),
    "result_away": (truncated_int, "result_away"),
    "regulation_time": (trimmed, "regulation_time"),
    "penalties": (trimmed, "penalties"),
    "venue": (trimmed, "venue"),
}


def with_path_fields(df: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Add ``competition`` and ``season``, parsed from the file path in ``path_col``."""
    path_fields = {
        "competition": competition_from_path(path_col),
        "season": years_from_file_name(path_col),
    }
    season = season_from_years(F.col("season"), F.col("competition"))
    return df.withColumns(path_fields).withColumn("season", season)


def stage_matches(match_rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim and cast every scraped row; ``keep`` lists extra columns to pass through unchanged.

    No rows are dropped: blank or unparseable values become null, and duplicates and older versions
    of a match are retained. Staging columns whose source is missing from ``match_rows`` are omitted.
    This is a plain projection, so it also works on streaming DataFrames.
    """
    df = (
        with_path_fields(match_rows)
        if "source_file" in match_rows.columns
        else match_rows
    )
    input_cols = set(df.columns)
    staged_cols = (
        transform(source).alias(name)
        for name, (transform, source) in _STAGING_COLUMNS.items()
        if source in input_cols
    )
    return df.select(*staged_cols, *keep)


def get_latest_versions(staged_df: DataFrame) -> DataFrame:
    """Return the most recently scraped row per ``match_id``, dropping rows with a null id."""
    valid_df = staged_df.where("match_id IS NOT NULL")
    return last_per_key(valid_df, ["match_id"], ["scraped_at", "row_no"])


def classify_source_files(match_rows: DataFrame) -> DataFrame:
    """List each scraped file with its row count and the competition and season parsed from its path."""
    file_counts = match_rows.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    return with_path_fields(file_counts).select(
        "source_file", "competition", "season", "n_rows"
    )


def parse_kickoffs(match_rows: DataFrame) -> DataFrame:
    """List each distinct raw date string with its row count and kickoff (null if unparseable)."""
    date_counts = match_rows.where("date_raw IS NOT NULL").groupBy("date_raw").count()
    return date_counts.select(
        "date_raw",
        parse_kickoff("date_raw").alias("kickoff"),
        F.col("count").alias("n_rows"),
    )


def derive_season_attributes(*dfs: DataFrame) -> DataFrame:
    """Derive the canonical label, years and era for each distinct ``season`` value in the inputs."""
    labels = union_all(df.selectExpr("season AS raw_label") for df in dfs).dropna()
    labels = labels.groupBy("raw_label").agg(F.count("*").alias("n_rows"))
    start_year = F.col("start_year")
    return labels.withColumn("start_year", season_start_year("raw_label")).select(
        "raw_label",
        season_label(start_year).alias("season"),
        start_year,
        (start_year + 1).alias("end_year"),
        era(start_year).alias("era"),
        "n_rows",
    )


def run_stage_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast every scraped row, as input for the dimensions and facts."""
    return stage_matches(read_table(spark, data_dir, "match_rows"))


def run_classify_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scraped file's competition and season from its path."""
    return classify_source_files(read_table(spark, data_dir, "match_rows"))


def run_parse_kickoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each raw date string is parsed, including parse failures."""
    return parse_kickoffs(read_table(spark, data_dir, "match_rows"))


def run_season_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the season labels in the honours, rosters and scorers tables."""
    return derive_season_attributes(
        *read_tables(spark, data_dir, "honours", "rosters", "scorers")
    )
