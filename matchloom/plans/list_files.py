"""Read the districts' manually maintained team and honours CSV files, whose headers vary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.functions.headers import (
    column_positions,
    lowercase_names,
    normalize_names,
)
from matchloom.functions.keys import unknown_to_null
from matchloom.functions.numbers import truncated_int
from matchloom.functions.seasons import CUP, LEAGUE, SUPER_CUP
from matchloom.functions.text import regexp_extract_or_null
from matchloom.operators.numbering import number_within_groups
from matchloom.operators.reshape import with_expensive_columns
from matchloom.sources.csv_files import (
    ACCEPTED,
    conform_rows,
    data_rows,
    parse_files,
    get_rejected_files,
    reject_non_utf8_files,
)
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

# Maps each team field to its candidate lowercase header names, in priority order.
TEAM_FIELDS = {
    "team_name": ("team", "team_name", "name"),
    "id_team": ("id_team", "team_id", "id"),
    "location": ("location", "city", "ville"),
    "stadium_id": ("stadium_id", "stade_id", "stadium"),
}

# Maps each honours field to its candidate header names. The leftmost exact match is used.
HONOURS_FIELDS = {
    "season": ("season", "saison"),
    "winner": ("winner", "champion"),
    "runner_up": ("runnerup",),
    "score": ("score",),
    "final_date": ("date",),
    "venue": ("venue",),
    "era": ("beforeafterindependence",),
}

_HONOURS_PATH_PATTERN = (
    rf"/data/champions/({LEAGUE}|{CUP}|{SUPER_CUP})_champions\.csv\z"
)


def conform_team_files(files: DataFrame) -> DataFrame:
    """Return each file's distinct team rows, with the line_no of their first occurrence.

    A file with an id column keeps its ids. Otherwise, ids are assigned in order of first appearance
    and the other attributes are null. Unreadable files and rows without a team name are skipped.
    """
    matches = column_positions(lowercase_names("header"), TEAM_FIELDS.values())
    parsed = with_expensive_columns(
        reject_non_utf8_files(parse_files(files)), found=matches
    )
    # The name defaults to the first column. If it collides with the id, use the first non-id column.
    name_pos = F.coalesce(F.col("found")[0], F.lit(1))
    collides_with_id = (name_pos == F.col("found")[1]) & (F.size("header") > 1)
    name_pos = F.when(
        collides_with_id, F.when(name_pos == 1, 2).otherwise(1)
    ).otherwise(name_pos)
    positions = F.array_prepend(F.slice("found", 2, len(TEAM_FIELDS)), name_pos)

    rows = with_expensive_columns(
        conform_rows(parsed, list(TEAM_FIELDS), positions).dropna(subset="team_name"),
        has_ids=F.col("positions")[1].isNotNull(),
        id_team=truncated_int("id_team").cast("bigint"),
        stadium_id=unknown_to_null(truncated_int("stadium_id")).cast("bigint"),
    )
    attributes = (
        F.when(F.col("has_ids"), F.col(name)).alias(name)
        for name in ("id_team", "location", "stadium_id")
    )
    teams = rows.groupBy("file_path", "has_ids", "team_name", *attributes)
    teams = materialize(teams.agg(F.min("row_index").alias("line_no")), "team-lists")
    numbered = number_within_groups(
        teams.where("NOT has_ids"), "file_path", "id_team", ["line_no"]
    )
    columns = ["file_path", *TEAM_FIELDS, "line_no"]
    return teams.where("has_ids").select(columns).union(numbered.select(columns))


def read_honours_files(files: DataFrame) -> DataFrame:
    """Read the honours files in ``files``, tagging each row with its file's verdict.

    These files often have a description above the header, so the first record that contains a
    season column name is used as the header. Extra cells are ignored.
    """
    competition = regexp_extract_or_null("file_path", _HONOURS_PATH_PATTERN).alias(
        "competition"
    )
    honours = files.where(F.col("file_path").rlike(_HONOURS_PATH_PATTERN))
    parsed = reject_non_utf8_files(
        parse_files(honours, header_marks=HONOURS_FIELDS["season"])
    )
    parsed = with_expensive_columns(
        parsed.replace("long_row", ACCEPTED, "verdict"),
        names=normalize_names("header", ""),
    )

    def find_position(candidates: Column) -> Column:
        is_match = F.transform("names", lambda name: F.array_contains(candidates, name))
        return F.nullif(F.array_position(is_match, True), F.lit(0)).cast("int")

    field_candidates = nested_literal(
        list(HONOURS_FIELDS.values()), "array<array<string>>"
    )
    rows = conform_rows(
        parsed,
        list(HONOURS_FIELDS),
        F.transform(field_candidates, find_position),
        competition,
    )
    return rows.select(
        "file_path", "verdict", "row_index", "competition", *HONOURS_FIELDS
    )


def run_conform_team_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each district's team file to team dimension rows."""
    files = read_table(spark, data_dir, "export_files")
    team_files = files.where(F.col("file_path").endswith("/data/D_Team.csv"))
    return conform_team_files(team_files).drop("line_no")


def run_ingest_honours_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the districts' honours files into one table.

    Writes the skipped files to Rejected_Files.
    """
    rows = materialize(
        read_honours_files(read_table(spark, data_dir, "export_files")), "rolls"
    )
    OutputFolder(spark, output_dir).write("Rejected_Files", get_rejected_files(rows))
    return data_rows(rows)
