"""End-to-end build of the CSV warehouse from scraped match files and optional master lists."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.catalog import STANDINGS_MEASURES
from matchloom.operators.lookup import lookup_join
from matchloom.plans import dimensions
from matchloom.plans.master_lists import MasterLists, read_master_lists
from matchloom.plans.match_fact import LEGACY_MISSING_SCORE, MatchDimensions, fact_match
from matchloom.plans.match_files import ReadOptions, ingest_match_files
from matchloom.plans.scorers import top_scorers_all_time, top_scorers_by_season
from matchloom.plans.standings import team_season_stats
from matchloom.session import run_concurrently
from matchloom.sources.folders import read_folder
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import create_empty_table, read_optional_table, read_table

_LOG = logging.getLogger(__name__)

STAGING_COLUMN_MAP = {
    "id_match": "match_id",
    "home_team_name": "home_name",
    "away_team_name": "away_name",
}
_SCORER_TABLE_BUILDERS = {
    "D_TopScorers_AllTime": top_scorers_all_time,
    "D_TopScorers_By_Season": top_scorers_by_season,
}
_OPTIONAL_TABLES = {*_SCORER_TABLE_BUILDERS, "D_Champions"}


@dataclass(frozen=True)
class BuildOptions:
    # Fill value for missing scores in the fact table. With -1, an unplayed match counts as a draw.
    missing_score: int | None = None
    # Keep the master list's stadium ids, which teams and matches reference, instead of renumbering.
    keep_stadium_ids: bool = False
    reading: ReadOptions = ReadOptions()


def build_warehouse(
    files_df: DataFrame,
    output: OutputFolder,
    master_lists: MasterLists = MasterLists(),
    options: BuildOptions = BuildOptions(),
) -> DataFrame:
    """Write all warehouse tables as CSV with headers and return the labelled standings.

    Each dimension is built from its master list if available, and otherwise derived from the
    matches. Unreadable files are skipped and listed in Rejected_Files; if no file is readable,
    nothing is written.

    The build is idempotent and safe to rerun after an interruption: ids are deterministic and every
    table is overwritten. Optional tables left by an earlier build are truncated if their master
    list is no longer provided.
    """
    spark = files_df.sparkSession
    ingest_result = ingest_match_files(files_df, options.reading)
    for verdict, n_files in ingest_result.rejected.groupBy("verdict").count().collect():
        _LOG.warning("Skipping %d match file(s): %s", n_files, verdict)
    if ingest_result.accepted.isEmpty():
        _LOG.warning("No match file could be read, so nothing is written")
        empty_standings_df = team_season_stats(create_empty_table(spark, "match_facts"))
        return _add_standings_labels(
            empty_standings_df,
            create_empty_table(spark, "seasons"),
            create_empty_table(spark, "teams"),
        )

    tables, team_dim = build_warehouse_tables(
        ingest_result.matches.withColumnsRenamed(STAGING_COLUMN_MAP),
        master_lists,
        options,
    )
    written_tables = output.write_all(
        {**tables, "Rejected_Files": ingest_result.rejected}, csv=True
    )
    for name in _OPTIONAL_TABLES - tables.keys():
        output.empty_csv(name)
    standings_df = output.write_csv(
        "F_Team_Season", team_season_stats(written_tables["F_Match"])
    )
    return _add_standings_labels(standings_df, tables["D_Season"], team_dim.by_id)


def build_from_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: BuildOptions = BuildOptions(),
) -> DataFrame:
    """Build the warehouse from CSVs under ``<input_dir>/matches`` and master lists in ``input_dir``.

    Files with a CSV-like extension, such as 'x.CSV' or 'x.csv.bak', are reported as ignored. Other
    files, which may be large, are never opened.
    """
    files_df = read_folder(spark, f"{input_dir}/matches", "*.[cC][sS][vV]*")
    master_lists = read_master_lists(spark, input_dir)
    if options.keep_stadium_ids and master_lists.stadiums is not None:
        n_rows, n_ids = master_lists.stadiums.agg(
            F.count("*"), F.count("id_stadium")
        ).first()
        if n_rows and not n_ids:
            raise ValueError("the stadium list has no ids to keep")
    return build_warehouse(
        files_df, OutputFolder(spark, output_dir), master_lists, options
    )


def build_warehouse_tables(
    matches_df: DataFrame, master_lists: MasterLists, options: BuildOptions
) -> tuple[dict[str, DataFrame], dimensions.TeamDimension]:
    """Return the fact, dimension and master list tables keyed by name, plus the team lookups."""
    spark = matches_df.sparkSession
    steps = _get_dimension_steps(matches_df, master_lists, options)
    if master_lists.teams is not None:
        results = _run_steps(
            spark, steps | _get_scorer_steps(master_lists, master_lists.teams)
        )
    else:
        # The scorers' teams can only be resolved after the team dimension has been derived.
        results = _run_steps(spark, steps)
        derived_teams_df = results["D_Team"].members.withColumn(
            "line_no", F.col("id_team")
        )
        results |= _run_steps(spark, _get_scorer_steps(master_lists, derived_teams_df))

    team_dim = results["D_Team"]
    seasons_df = results["D_Season"]
    dates_df = results["D_Date"]
    season_ids_df = (
        seasons_df
        if master_lists.seasons is None
        else dimensions.season_ids(master_lists.seasons)
    )
    dims = MatchDimensions(team_dim, dates_df, results["D_Competition"], season_ids_df)
    tables = {
        "F_Match": fact_match(matches_df, dims, options.missing_score),
        **results,
        "D_Team": team_dim.members.select(*dimensions.TEAM_COLUMNS),
        "D_Season": seasons_df.drop("first_file", "for_lookup"),
        "D_Date": dimensions.with_date_and_time(dates_df),
    }
    if master_lists.honours is not None:
        tables["D_Champions"] = master_lists.honours
    return tables, team_dim


def _get_dimension_steps(
    matches_df: DataFrame, master_lists: MasterLists, options: BuildOptions
) -> dict[str, Callable]:
    steps = {
        "D_Team": partial(dimensions.dim_team, matches_df),
        "D_Competition": partial(dimensions.dim_competition, matches_df),
        "D_Season": partial(dimensions.dim_season, matches_df),
        "D_Stadium": partial(dimensions.dim_stadium, matches_df),
        "D_Date": partial(dimensions.dim_date, matches_df),
    }
    if master_lists.teams is not None:
        steps["D_Team"] = partial(
            dimensions.extend_team_dimension, matches_df, master_lists.teams
        )
    if master_lists.competitions is not None:
        steps["D_Competition"] = partial(
            dimensions.dim_competition_from_master, master_lists.competitions
        )
    if master_lists.seasons is not None:
        steps["D_Season"] = partial(
            dimensions.dim_season_from_master, master_lists.seasons
        )
    if master_lists.stadiums is not None:
        steps["D_Stadium"] = partial(
            dimensions.dim_stadium_from_master,
            master_lists.stadiums,
            options.keep_stadium_ids,
        )
    return steps


def _get_scorer_steps(
    master_lists: MasterLists, teams_df: DataFrame
) -> dict[str, Callable]:
    if master_lists.scorers is None:
        return {}
    aliases_df = master_lists.team_aliases
    if aliases_df is None:
        aliases_df = create_empty_table(teams_df.sparkSession, "team_aliases")
    inputs = (master_lists.scorers, teams_df, aliases_df)
    return {
        name: partial(builder, *inputs)
        for name, builder in _SCORER_TABLE_BUILDERS.items()
    }


def _run_steps(spark: SparkSession, steps: Mapping[str, Callable]) -> dict[str, Any]:
    return dict(zip(steps, run_concurrently(spark, *steps.values())))


def _add_standings_labels(
    standings_df: DataFrame, seasons_df: DataFrame, teams_df: DataFrame
) -> DataFrame:
    labelled_df = lookup_join(
        standings_df, seasons_df.select("season_id", "season"), "season_id"
    )
    labelled_df = labelled_df.join(
        teams_df.select("id_team", "team_name"), "id_team", "left"
    )
    return labelled_df.select(
        "season_id", "id_team", "season", "team_name", *STANDINGS_MEASURES
    )


def run_build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full warehouse from the match files only.

    Missing scores are stored as -1, so an unplayed match counts as a draw.
    """
    files_df = read_table(spark, data_dir, "match_files")
    output = OutputFolder(spark, output_dir)
    return build_warehouse(files_df, output, options=BuildOptions(LEGACY_MISSING_SCORE))


def run_build_warehouse_from_master_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the full warehouse from the match files and any available master lists.

    Stadium ids from the master list are preserved. Missing scores stay null, so an unplayed match
    earns no points.
    """
    table_names = ("teams", "team_aliases", "seasons", "stadiums", "scorers", "honours")
    master_lists = MasterLists(
        **{name: read_optional_table(spark, data_dir, name) for name in table_names}
    )
    files_df = read_table(spark, data_dir, "match_files")
    options = BuildOptions(keep_stadium_ids=True)
    return build_warehouse(
        files_df, OutputFolder(spark, output_dir), master_lists, options
    )
