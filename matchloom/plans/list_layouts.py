"""Conform scorer, season, stadium and competition CSV files, whose headers vary."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.headers import extract_cells, column_positions, lowercase_names
from matchloom.functions.numbers import truncated_int
from matchloom.operators.numbering import number_rows, number_within_groups
from matchloom.operators.reshape import first_per_key, union_all, with_expensive_columns
from matchloom.plans.match_files import NULL_TOKENS
from matchloom.plans.scorers import ALL_TIME, BY_SEASON
from matchloom.sources.csv_files import (
    ACCEPTED,
    conform_rows,
    data_rows,
    explode_records,
    parse_files,
    get_rejected_files,
    reject_non_utf8_files,
)
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

SEASON = "season"
STADIUM = "stadium"
COMPETITION = "competition"

SCORER_TABLES = {ALL_TIME: "D_TopScorers_AllTime", BY_SEASON: "D_TopScorers_By_Season"}
DIMENSION_TABLES = {
    SEASON: "D_Season",
    STADIUM: "D_Stadium",
    COMPETITION: "D_Competition",
}

# Maps each scorer field to its candidate lowercase header names, in priority order.
SCORER_FIELDS = {
    "season": ("season", "season_name"),
    "season_id": ("season_id", "id_season"),
    "player_name": ("name", "player_name"),
    "goals": ("goals", "goal_count"),
    "team": ("team", "team_name"),
    "id_team": ("id_team", "team_id"),
}
# Candidate lowercase header names for each dimension's member name column, in priority order.
MEMBER_NAME_HEADERS = {
    SEASON: ("season", "season_name"),
    STADIUM: ("stadium", "venue", "name"),
    COMPETITION: ("competition", "name"),
}


def scorer_positions(names: Column | str, list_name: str) -> Column:
    """Return the column position of each of ``SCORER_FIELDS``; all-time lists have no seasons.

    A column that matches several fields is mapped only to the last one, so that id_team is never
    mistaken for the team name.
    """
    candidates = [
        () if list_name == ALL_TIME and field.startswith("season") else header_names
        for field, header_names in SCORER_FIELDS.items()
    ]
    positions = column_positions(names, candidates)
    return F.transform(
        positions,
        lambda pos, index: F.when(
            F.array_position(F.slice(positions, index + 2, len(candidates)), pos) == 0,
            pos,
        ),
    )


def member_positions(names: Column | str, dimension: str) -> Column:
    """Return the positions of a dimension file's id and name columns.

    The name is matched among the non-id columns. Stadiums and competitions default to the first.
    """
    id_pos = column_positions(names, [(f"{dimension}_id", f"id_{dimension}", "id")])[0]
    non_id_names = F.transform(
        names, lambda name, index: F.when(~id_pos.eqNullSafe(index + 1), name)
    )
    name_pos = column_positions(non_id_names, [MEMBER_NAME_HEADERS[dimension]])[0]
    default_pos = F.when(id_pos == 1, 2).otherwise(1)
    return F.array(
        id_pos, name_pos if dimension == SEASON else F.coalesce(name_pos, default_pos)
    )


def conform_scorer_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows of the scorer files in ``files``, and the rejected files.

    The rows follow the scorers table schema and are numbered by file_path and row_index.
    """
    parsed = _parse_lists(files, "list_name", SCORER_TABLES)
    positions = _get_positions_by_kind("list_name", SCORER_TABLES, scorer_positions)
    rows = conform_rows(
        parsed, list(SCORER_FIELDS), positions, "list_name", null_words=NULL_TOKENS
    )
    rows = materialize(rows.drop("positions"), "scorer-lines")
    typed = data_rows(rows).withColumn("id_team", truncated_int("id_team", "bigint"))
    numbered = number_rows(typed, "line_no", ["file_path", "row_index"])
    scorers = numbered.select("line_no", "file_path", "list_name", *SCORER_FIELDS)
    return scorers, get_rejected_files(rows)


def conform_dimension_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members of each season, stadium and competition file, and the rejected files.

    Season files are deduplicated by id, keep extra columns as attributes, and are rejected if they
    lack an id or label column. Other files are deduplicated by name and get a sequential member_id.
    In both cases the first row is kept, and listed_id holds the id from the source row.
    """
    parsed = _parse_lists(files, "dimension", DIMENSION_TABLES)
    positions = _get_positions_by_kind("dimension", DIMENSION_TABLES, member_positions)
    parsed = with_expensive_columns(parsed, positions=positions)
    is_season = F.col("dimension") == SEASON
    is_missing_columns = is_season & F.exists("positions", lambda pos: pos.isNull())
    verdict = F.when(
        (F.col("verdict") == ACCEPTED) & is_missing_columns, "missing_columns"
    )
    parsed = parsed.withColumn("verdict", F.coalesce(verdict, "verdict"))

    extra_positions = F.array_except(
        F.sequence(F.lit(1), F.size("header")), "positions"
    )
    attributes = F.arrays_zip(
        extract_cells("header", extra_positions).alias("name"),
        extract_cells("cells", extra_positions, NULL_TOKENS).alias("value"),
    )
    id_and_name = extract_cells("cells", "positions", NULL_TOKENS)
    rows = explode_records(parsed, "dimension", "header", "positions").withColumns(
        {
            "member_name": id_and_name[1],
            "listed_id": truncated_int(id_and_name[0], "bigint"),
            "attributes": F.when(is_season, attributes),
        }
    )
    rows = materialize(rows.drop("header", "positions", "cells"), "member-lines")

    def deduplicate(condition: Column, key_column: str) -> DataFrame:
        valid_rows = data_rows(rows).where(condition).dropna(subset=key_column)
        return first_per_key(valid_rows, ["file_path", key_column], ["row_index"])

    seasons = deduplicate(is_season, "listed_id").withColumn(
        "member_id", F.col("listed_id")
    )
    other_members = number_within_groups(
        deduplicate(~is_season, "member_name"), "file_path", "member_id", ["row_index"]
    )
    members = union_all([seasons, other_members]).select(
        "file_path", "dimension", "member_id", "member_name", "listed_id", "attributes"
    )
    return members, get_rejected_files(rows)


def _parse_lists(
    files: DataFrame, kind_column: str, tables: Mapping[str, str]
) -> DataFrame:
    """Parse the '.../data/<table>.csv' files, adding each one's kind and lowercase header names."""
    path = F.col("file_path")
    kinds = (
        F.when(path.endswith(f"/data/{name}.csv"), kind)
        for kind, name in tables.items()
    )
    list_files = files.withColumn(kind_column, F.coalesce(*kinds)).dropna(
        subset=kind_column
    )
    return with_expensive_columns(
        reject_non_utf8_files(parse_files(list_files)), names=lowercase_names("header")
    )


def _get_positions_by_kind(
    kind_column: str, kinds: Iterable[str], get_positions: Callable[[str, str], Column]
) -> Column:
    return F.coalesce(
        *(
            F.when(F.col(kind_column) == kind, get_positions("names", kind))
            for kind in kinds
        )
    )


def run_conform_scorer_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the districts' scorer files into one scorers table.

    Writes the skipped files to Rejected_Files.
    """
    scorers, rejected = conform_scorer_files(read_table(spark, data_dir, "list_files"))
    OutputFolder(spark, output_dir).write("Rejected_Files", rejected)
    return scorers


def run_conform_dimension_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform the districts' season, stadium and competition files into dimension members.

    Writes D_Season, D_Stadium, D_Competition and Rejected_Files.
    """
    members, rejected = conform_dimension_files(
        read_table(spark, data_dir, "list_files")
    )
    members = materialize(members, "members")
    without_attributes = members.drop("attributes")
    tables = {
        name: (members if kind == SEASON else without_attributes).where(
            F.col("dimension") == kind
        )
        for kind, name in DIMENSION_TABLES.items()
    }
    OutputFolder(spark, output_dir).write_all(tables | {"Rejected_Files": rejected})
    return without_attributes
