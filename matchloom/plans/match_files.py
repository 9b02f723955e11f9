"""Ingest scraped match files, handling schema drift and mixed encodings."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.functions.dates import parse_kickoff
from matchloom.functions.headers import extract_cells, column_positions, normalize_names
from matchloom.functions.numbers import truncated_int
from matchloom.operators.reshape import with_expensive_columns
from matchloom.plans.staging import with_path_fields
from matchloom.sources.csv_files import (
    ACCEPTED,
    conform_rows,
    data_rows,
    explode_records,
    parse_files,
    get_rejected_files,
)
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

# Maps each staging field to its candidate normalized header names, in priority order.
MATCH_FIELDS = {
    "id_match": ("matchid", "id_match", "id", "match_id"),
    "stage": ("stage", "round", "phase"),
    "status": ("status", "state"),
    "date_raw": ("date", "match_date", "kickoff"),
    "home_team_name": ("home_name", "home", "home_team"),
    "away_team_name": ("away_name", "away", "away_team"),
    "result_home": ("result_home", "home_score"),
    "result_away": ("result_away", "away_score"),
    "regulation_time": (
        "result_regulationtime",
        "result_regulation_time",
        "regulation_time",
        "result_regulation",
    ),
    "penalties": ("result_penalties", "penalties"),
    "venue": ("information_venue", "venue", "stadium", "stadium_name"),
    "capacity": ("information_capacity", "capacity", "stadium_capacity"),
}

# Placeholders that scrapers write for missing values.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "NaN")

IGNORED = "ignored"


@dataclass(frozen=True)
class ReadOptions:
    # Whether header names require an exact match rather than a substring match.
    exact_headers: bool = False
    # Whether ids generated for a file without ids are prefixed with its path to make them unique.
    ids_with_path: bool = False


class IngestResult(NamedTuple):
    """The staged matches from an ingest, along with the rejected and accepted files."""

    matches: DataFrame
    rejected: DataFrame
    accepted: DataFrame


def match_file_manifest(files: DataFrame) -> DataFrame:
    """List each file's verdict and encoding, plus column and row counts for accepted files."""
    is_accepted = F.col("verdict") == ACCEPTED
    short_row_count = F.size(F.filter("widths", lambda width: width < F.size("header")))
    return _parse_match_files(files).select(
        "file_path",
        "verdict",
        F.when(F.col("verdict") != IGNORED, F.col("encoding")).alias("encoding"),
        F.when(is_accepted, F.size("header")).alias("n_columns"),
        F.when(is_accepted, F.size("widths")).cast("bigint").alias("n_rows"),
        F.when(is_accepted, short_row_count).cast("bigint").alias("short_rows"),
    )


def map_match_headers(files: DataFrame) -> DataFrame:
    """Return the source-to-target column mapping from each accepted file to the staging fields."""
    mapping = F.map_from_arrays(
        _get_target_fields(), column_positions("names", MATCH_FIELDS.values())
    )
    return (
        _accepted(files)
        .select(
            "file_path", "names", F.explode(mapping).alias("target", "source_position")
        )
        .withColumn("source_column", F.try_element_at("names", "source_position"))
        .select("file_path", "target", "source_column", "source_position")
    )


def header_drift_report(files: DataFrame) -> DataFrame:
    """Summarize each header layout: file and row counts, landing times and unmapped fields."""
    layouts = _accepted(files).groupBy(F.array_join("names", ",").alias("layout"))
    layouts = layouts.agg(
        F.count("*").alias("n_files"),
        F.sum(F.size("widths")).alias("n_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min("file_path").alias("first_file"),
        F.min_by("names", "file_path").alias("names"),
    )
    positions = column_positions("names", MATCH_FIELDS.values())
    unmapped = F.zip_with(
        _get_target_fields(), positions, lambda name, pos: F.when(pos.isNull(), name)
    )
    unmapped_targets = F.array_join(F.sort_array(unmapped), ",")
    return layouts.withColumn("unmapped_targets", unmapped_targets).drop("names")


def read_match_files(
    files: DataFrame, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Stage a batch or stream of files in a single pass, mapping columns by each file's header.

    Every row includes its file's verdict. A file with no usable rows yields one row with a null
    row_index. For files without an id column, id_match is generated from row_index.
    """
    positions = column_positions("names", MATCH_FIELDS.values(), options.exact_headers)
    fields = list(MATCH_FIELDS)
    parsed = with_path_fields(_parse_match_files(files), "file_path")
    rows = conform_rows(
        parsed, fields, positions, "competition", "season", null_words=NULL_TOKENS
    )
    has_id = F.col("positions")[fields.index("id_match")].isNotNull()
    id_columns = ["file_path", "row_index"] if options.ids_with_path else ["row_index"]
    typed_columns = {
        "id_match": F.when(has_id, F.col("id_match")).otherwise(
            F.concat_ws("#", *id_columns)
        ),
        "result_home": truncated_int("result_home"),
        "result_away": truncated_int("result_away"),
        "kickoff": parse_kickoff("date_raw"),
    }
    return rows.withColumns(typed_columns).select(
        "file_path", "verdict", "row_index", *fields, "competition", "season", "kickoff"
    )


def split_ingest_result(rows: DataFrame) -> IngestResult:
    """Split materialized ``read_match_files`` output into matches, rejected and accepted files."""
    return IngestResult(
        matches=data_rows(rows).withColumnRenamed("file_path", "source_file"),
        rejected=get_rejected_files(rows),
        accepted=rows.where(F.col("verdict") == ACCEPTED)
        .where("coalesce(row_index, 0) = 0")
        .select("file_path"),
    )


def ingest_match_files(
    files: DataFrame, options: ReadOptions = ReadOptions()
) -> IngestResult:
    """Ingest a file table into one typed staging table with lineage, skipping unreadable files.

    To ingest a directory tree, pass ``sources.folders.read_folder(spark, folder)``.
    """
    return split_ingest_result(materialize(read_match_files(files, options), "ingest"))


def union_match_files(files: DataFrame) -> DataFrame:
    """Union the rows of all accepted files by column name, keeping every column.

    The schema is not known in advance, so each row stores its ``cells`` as a map keyed by its
    file's header names. A header-only file yields one row with null cells and a null row_index.
    """
    names = F.array_remove(F.array_distinct("names"), "")
    positions = F.transform(
        names, lambda name: F.array_position("names", name).cast("int")
    )
    rows = explode_records(
        _parse_match_files(files), names.alias("columns"), positions.alias("positions")
    )
    cells = F.map_from_arrays(
        "columns", extract_cells("cells", "positions", NULL_TOKENS)
    )
    return rows.where(F.col("verdict") == ACCEPTED).select(
        F.col("file_path").alias("source_file"), "row_index", cells.alias("cells")
    )


def profile_union_columns(unioned: DataFrame) -> DataFrame:
    """Compute each column's file, non-null, null and distinct counts and maximum value length."""
    n_rows = unioned.agg(F.count("row_index")).scalar()
    value_counts = (
        unioned.select("row_index", F.explode("cells").alias("column_name", "value"))
        .groupBy("column_name", "value")
        .agg(
            F.expr("count_if(coalesce(row_index, 0) = 0) AS files"),
            F.count("value").alias("n"),
        )
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("files").alias("n_files"),
        F.sum("n").alias("filled"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
    )
    null_count = (n_rows - F.col("filled")).alias("nulls")
    return column_stats.select(
        "column_name", "n_files", "filled", null_count, "distinct_values", "max_length"
    )


def _parse_match_files(files: DataFrame) -> DataFrame:
    """Parse '.csv' files, adding their normalized header ``names``; mark other files as ignored."""
    is_csv = F.col("file_path").endswith(".csv")
    parsed = parse_files(
        files.withColumn("file_bytes", F.when(is_csv, F.col("file_bytes")))
    )
    verdict = F.when(is_csv, F.col("verdict")).otherwise(IGNORED)
    return with_expensive_columns(
        parsed, verdict=verdict, names=normalize_names("header")
    )


def _accepted(files: DataFrame) -> DataFrame:
    return _parse_match_files(files).where(F.col("verdict") == ACCEPTED)


def _get_target_fields() -> Column:
    return nested_literal(list(MATCH_FIELDS), "array<string>")


def run_match_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed match files, with the reason for any that would be skipped."""
    return match_file_manifest(read_table(spark, data_dir, "match_files"))


def run_map_match_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which column of each match file maps to each staging field."""
    return map_match_headers(read_table(spark, data_dir, "match_files"))


def run_header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header layouts in use, to detect schema drift in scraper output."""
    return header_drift_report(read_table(spark, data_dir, "match_files"))


def run_ingest_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all match files into one typed staging table.

    Writes the skipped files to Rejected_Files.
    """
    result = ingest_match_files(read_table(spark, data_dir, "match_files"))
    OutputFolder(spark, output_dir).write("Rejected_Files", result.rejected)
    return result.matches


def run_union_match_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the match files, including those that staging drops.

    Writes the unioned rows to United_Matches.
    """
    unioned = union_match_files(read_table(spark, data_dir, "match_files"))
    return profile_union_columns(
        OutputFolder(spark, output_dir).write("United_Matches", unioned)
    )
