"""Read the optional master lists for a warehouse build from a folder of CSV files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.headers import extract_cells, column_positions, lowercase_names
from matchloom.functions.numbers import truncated_int
from matchloom.operators.reshape import union_all
from matchloom.plans.list_files import conform_team_files
from matchloom.plans.list_layouts import (
    COMPETITION,
    SCORER_FIELDS,
    SCORER_TABLES,
    SEASON,
    STADIUM,
    member_positions,
    scorer_positions,
)
from matchloom.plans.match_files import NULL_TOKENS
from matchloom.sources.csv_files import (
    ACCEPTED,
    data_rows,
    explode_records,
    parse_files,
    reject_non_utf8_files,
)
from matchloom.sources.folders import read_optional_file


@dataclass(frozen=True)
class MasterLists:
    """Master lists with the same-named input table's schema; competitions has line_no, competition."""

    teams: DataFrame | None = None
    team_aliases: DataFrame | None = None
    seasons: DataFrame | None = None
    stadiums: DataFrame | None = None
    competitions: DataFrame | None = None
    scorers: DataFrame | None = None
    honours: DataFrame | None = None


@dataclass(frozen=True)
class ListLayout:
    """Describes how to map a master list's header to its fields."""

    fields: Sequence[str]
    # Returns the position of each field, given the lowercase header names.
    positions: Callable[[Column], Column]
    # Fields that are parsed as integers.
    ids: Sequence[str] = ()
    # Required fields. If any is missing from the header, the list is treated as absent.
    essential: Sequence[str] = ()


ALIASES_LAYOUT = ListLayout(
    ["alias_name", "canonical"],
    partial(column_positions, fields=[("alias_name", "alias"), ("canonical",)]),
)
COMPETITIONS_LAYOUT = ListLayout(
    ["listed_id", "competition"],
    partial(member_positions, dimension=COMPETITION),
    ["listed_id"],
)
SEASONS_LAYOUT = ListLayout(
    ["season_id", "season"],
    partial(member_positions, dimension=SEASON),
    ids=["season_id"],
    essential=["season_id", "season"],
)
STADIUMS_LAYOUT = ListLayout(
    ["id_stadium", "stadium_name"],
    partial(member_positions, dimension=STADIUM),
    ["id_stadium"],
)
PASSTHROUGH_LAYOUT = ListLayout([], lambda names: F.array())

_LOG = logging.getLogger(__name__)


def read_master_lists(spark: SparkSession, folder: str) -> MasterLists:
    """Read the master lists that exist in ``folder``.

    Unlike a scraped file, an unreadable list raises an error, because skipping it would silently
    change every id.
    """
    honours = read_list(spark, f"{folder}/D_Champions.csv", PASSTHROUGH_LAYOUT)
    return MasterLists(
        teams=_read_teams(spark, f"{folder}/D_Team.csv"),
        team_aliases=read_list(spark, f"{folder}/Team_Aliases.csv", ALIASES_LAYOUT),
        seasons=read_list(spark, f"{folder}/D_Season.csv", SEASONS_LAYOUT),
        stadiums=read_list(spark, f"{folder}/D_Stadium.csv", STADIUMS_LAYOUT),
        competitions=read_list(
            spark, f"{folder}/D_Competition.csv", COMPETITIONS_LAYOUT
        ),
        scorers=_read_scorers(spark, folder),
        honours=None if honours is None else honours.drop("line_no"),
    )


def read_list(spark: SparkSession, path: str, layout: ListLayout) -> DataFrame | None:
    """Return a list's line_no, layout fields and extra columns, or None if the list is absent."""
    file_df = read_optional_file(spark, path)
    if file_df is None:
        return None
    header, positions = _read_header(file_df, layout)
    if not all(positions[field] for field in layout.essential):
        _LOG.warning(
            "Ignoring %s, which lacks one of %s", path, ", ".join(layout.essential)
        )
        return None
    for position, name in enumerate(header, start=1):
        if position not in positions.values():
            is_reserved = name.lower() in {"", "line_no", *map(str.lower, positions)}
            positions[f"column_{position}" if is_reserved else name] = position

    def extract_column(name: str) -> Column:
        position = F.lit(positions[name]).cast("int")
        if name not in layout.fields:
            return F.nullif(F.try_element_at("cells", position), F.lit("")).alias(name)
        cell = extract_cells("cells", F.array(position), NULL_TOKENS)[0]
        return (truncated_int(cell, "bigint") if name in layout.ids else cell).alias(
            name
        )

    rows = data_rows(explode_records(parse_files(file_df)))
    return rows.select(
        F.col("row_index").alias("line_no"), *map(extract_column, positions)
    )


def _read_header(
    file_df: DataFrame, layout: ListLayout
) -> tuple[list[str], dict[str, int | None]]:
    """Return a list's header and each field's position; raise ValueError if it is unreadable."""
    positions = layout.positions(lowercase_names("header")).alias("found")
    metadata = (
        reject_non_utf8_files(parse_files(file_df))
        .select("file_path", "verdict", "header", positions)
        .first()
    )
    if metadata.verdict != ACCEPTED:
        raise ValueError(
            f"cannot read the list {metadata.file_path}: {metadata.verdict}"
        )
    return metadata.header, dict(zip(layout.fields, metadata.found))


def _read_teams(spark: SparkSession, path: str) -> DataFrame | None:
    file_df = read_optional_file(spark, path)
    if file_df is None:
        return None
    _read_header(file_df, PASSTHROUGH_LAYOUT)
    return conform_team_files(file_df)


def _read_scorers(spark: SparkSession, folder: str) -> DataFrame | None:
    scorer_dfs = []
    for list_name, table in SCORER_TABLES.items():
        get_positions = partial(scorer_positions, list_name=list_name)
        layout = ListLayout(list(SCORER_FIELDS), get_positions, ids=["id_team"])
        if (rows := read_list(spark, f"{folder}/{table}.csv", layout)) is not None:
            list_name_col = F.lit(list_name).alias("list_name")
            scorer_dfs.append(rows.select("line_no", list_name_col, *SCORER_FIELDS))
    return union_all(scorer_dfs) if scorer_dfs else None
