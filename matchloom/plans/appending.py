"""Incremental loading of newly landed match files into an existing warehouse."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.operators.numbering import number_rows
from matchloom.plans import dimensions
from matchloom.plans.match_fact import MatchDimensions, fact_match
from matchloom.plans.match_files import ingest_match_files
from matchloom.plans.standings import add_up_standings, team_season_stats
from matchloom.plans.warehouse import STAGING_COLUMN_MAP, BuildOptions
from matchloom.session import run_concurrently
from matchloom.sources.tables import read_table
from matchloom.sources.versioned import VersionedTable
from matchloom.sources.workspace import make_unique_path, temporary_tables

_LOG = logging.getLogger(__name__)


class _DimensionSpec(NamedTuple):
    derive: Callable[[DataFrame], DataFrame]
    member: str
    key: str


_DIMENSIONS = {
    "D_Team": _DimensionSpec(
        lambda df: dimensions.dim_team(df).members, "team_name", "id_team"
    ),
    "D_Season": _DimensionSpec(dimensions.dim_season, "season", "season_id"),
    "D_Competition": _DimensionSpec(
        dimensions.dim_competition, "competition", "id_competition"
    ),
    "D_Stadium": _DimensionSpec(dimensions.dim_stadium, "stadium_name", "id_stadium"),
    "D_Date": _DimensionSpec(dimensions.dim_date, "kickoff", "id_date"),
}


class IncrementalWarehouse:
    """An append-only warehouse built by numbered loads. Existing members and matches never change.

    It holds five dimensions plus F_Match, F_Team_Season, Rejected_Files and Loaded_Files. Each
    load writes only its own rows, as one version per table and dimensions first, so an interrupted
    load can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_path(spark, "warehouse")

    def table(self, name: str) -> VersionedTable:
        merge_func = add_up_standings if name == "F_Team_Season" else lambda df: df
        return VersionedTable(self.spark, f"{self.folder}/{name}", merge_func)

    def append(
        self, files_df: DataFrame, load_no: int, options: BuildOptions = BuildOptions()
    ) -> DataFrame:
        """Load the files that have not been loaded yet and return the newly added teams.

        Load numbers start at 1 and must be consecutive. Rerunning a completed load is a no-op.
        """
        loaded_files = self.table("Loaded_Files")
        last_load_no = max(loaded_files.last_version(), 0)
        if not 1 <= load_no <= last_load_no + 1:
            raise ValueError(
                f"the next load of {self.folder} is number {last_load_no + 1}"
            )
        if load_no > last_load_no:
            new_files_df = (
                files_df.join(loaded_files.read(), "file_path", "left_anti")
                if last_load_no
                else files_df
            )
            with temporary_tables(self.spark):
                self._load(new_files_df, load_no, options)
        new_teams_df = (
            self.table("D_Team").changes(load_no).select("id_team", "team_name")
        )
        _LOG.info("Load %d added %d team(s)", load_no, new_teams_df.count())
        return new_teams_df

    def _load(self, files_df: DataFrame, load_no: int, options: BuildOptions) -> None:
        ingest_result = ingest_match_files(files_df, options.reading)
        matches_df = ingest_result.matches.withColumnsRenamed(
            STAGING_COLUMN_MAP
        ).withColumn("load_no", F.lit(load_no))
        dim_loaders = [
            partial(self._extend, name, matches_df, load_no) for name in _DIMENSIONS
        ]
        write_rejected = partial(
            self.table("Rejected_Files").apply, ingest_result.rejected, load_no
        )
        dim_dfs = dict(
            zip(_DIMENSIONS, run_concurrently(self.spark, *dim_loaders, write_rejected))
        )
        team_dim = dimensions.build_team_dimension_by_name(dim_dfs["D_Team"])
        match_dims = MatchDimensions(
            team_dim, dim_dfs["D_Date"], dim_dfs["D_Competition"], dim_dfs["D_Season"]
        )
        lineage_cols = ["source_file", "row_index", "load_no"]
        fact_table = self.table("F_Match")
        fact_table.apply(
            fact_match(matches_df, match_dims, options.missing_score, lineage_cols),
            load_no,
        )
        self.table("F_Team_Season").apply(
            team_season_stats(fact_table.changes(load_no)), load_no
        )
        self.table("Loaded_Files").apply(ingest_result.accepted, load_no)

    def _extend(self, name: str, matches_df: DataFrame, load_no: int) -> DataFrame:
        """Append new dimension members, numbered in full-build order after the current max id."""
        table, (build_dim, natural_key, surrogate_key) = (
            self.table(name),
            _DIMENSIONS[name],
        )
        if table.last_version() < load_no:
            members_df = build_dim(matches_df)
            if load_no > 1:
                existing_df = table.read()
                first_id = (existing_df.agg(F.max(surrogate_key)).first()[0] or 0) + 1
                new_df = number_rows(
                    members_df.join(existing_df, natural_key, "left_anti"),
                    surrogate_key,
                    [surrogate_key],
                    first_id,
                )
                members_df = new_df.select(existing_df.columns)
            table.apply(members_df, load_no)
        return table.read()


def run_append_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Load the files that landed before ``cutoff``, append the rest, and return the match fact."""
    files_df = read_table(spark, data_dir, "match_files")
    is_before_cutoff = F.col("landed_at") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    warehouse = IncrementalWarehouse(spark, output_dir)
    warehouse.append(files_df.where(is_before_cutoff), load_no=1)
    warehouse.append(files_df.where(~is_before_cutoff.eqNullSafe(True)), load_no=2)
    descriptive_cols = (
        "id_stadium",
        "stage",
        "status",
        "regulation_time",
        "penalties",
        "venue",
    )
    return warehouse.table("F_Match").read().drop(*descriptive_cols)
