"""Build the match fact table by replacing staged names and dates with dimension keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids, unknown_to_null, null_to_unknown
from matchloom.functions.numbers import capacity
from matchloom.functions.text import folded, trimmed
from matchloom.operators.lookup import lookup_join, lookup_join_many
from matchloom.operators.resolution import resolve_names
from matchloom.plans import dimensions
from matchloom.plans.staging import stage_matches
from matchloom.plans.team_names import build_team_lookup, get_valid_team_entries
from matchloom.session import run_concurrently
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_tables
from matchloom.sources.workspace import materialize

# Sentinel for a missing score in legacy warehouses. Standings count it as an actual score.
LEGACY_MISSING_SCORE = -1

_KEYS = ("id_date", "id_home_team", "id_away_team", "id_competition", "season_id")


class MatchDimensions(NamedTuple):
    """Dimensions of the match fact. The DataFrames are unique by kickoff, competition or season."""

    teams: dimensions.TeamDimension
    dates: DataFrame
    competitions: DataFrame
    season_ids: DataFrame


def fact_match(
    staged: DataFrame,
    dims: MatchDimensions,
    missing_score: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Look up the dimension keys of each staged match, preserving the row count.

    Unmatched keys get the unknown id, and null results become ``missing_score``. id_stadium is the
    home team's stadium (or null), regardless of venue. Columns in ``keep`` are passed through.
    """
    teams_by_name = materialize(dims.teams.by_name, "teams-by-name")
    joined = lookup_join_many(
        staged,
        kickoff=dims.dates.select("kickoff", "id_date"),
        competition=dims.competitions.select("competition", "id_competition"),
        season=dims.season_ids.select("season", "season_id"),
        home_name=teams_by_name.selectExpr(
            "raw_name home_name", "id_team id_home_team", "stadium_id"
        ),
        away_name=teams_by_name.selectExpr(
            "raw_name away_name", "id_team id_away_team"
        ),
    )
    return joined.select(
        *keep,
        F.col("match_id").alias("id_match"),
        *(null_to_unknown(key).alias(key) for key in _KEYS),
        F.col("stadium_id").alias("id_stadium"),
        "stage",
        "status",
        F.coalesce("result_home", F.lit(missing_score)).alias("result_home"),
        F.coalesce("result_away", F.lit(missing_score)).alias("result_away"),
        "regulation_time",
        "penalties",
        "venue",
    )


def enrich_match_stadium(
    match_rows: DataFrame, stadiums: DataFrame, teams: DataFrame
) -> DataFrame:
    """Resolve the actual stadium of each scraped match and parse its capacity as a number.

    found_by is 'venue' if the venue matches the stadium list, ignoring case and accents,
    'home_team' if the lookup fell back to the home team's stadium, and 'none' otherwise.
    """
    venues = stadiums.where(has_known_ids("id_stadium")).withColumn(
        "venue", folded("stadium_name")
    )
    venues = venues.groupBy("venue").agg(
        F.min_by("id_stadium", "line_no").alias("at_venue")
    )
    rows = match_rows.select(
        "row_no",
        "capacity",
        folded("venue").alias("venue"),
        trimmed("home_name").alias("host"),
    )
    found_by = (
        F.when(F.col("at_venue").isNotNull(), "venue")
        .when(F.col("at_home").isNotNull(), "home_team")
        .otherwise("none")
    )
    return lookup_join_many(
        rows, venue=venues, host=_get_home_stadiums(match_rows, teams)
    ).select(
        "row_no",
        F.coalesce("at_venue", "at_home").alias("id_stadium"),
        found_by.alias("found_by"),
        capacity("capacity").alias("capacity"),
    )


def _get_home_stadiums(match_rows: DataFrame, teams: DataFrame) -> DataFrame:
    home_teams = (
        match_rows.select(trimmed("home_name").alias("host")).dropna().distinct()
    )
    resolved = resolve_names(home_teams, "host", build_team_lookup(teams))
    stadiums = dimensions.deduplicate_master_list(
        get_valid_team_entries(teams).where(has_known_ids("id_team")), "id_team"
    )
    stadiums = stadiums.select(
        F.expr("id_team AS member_id"), unknown_to_null("stadium_id").alias("at_home")
    )
    return lookup_join(resolved, stadiums, "member_id").select("host", "at_home")


def run_fact_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the match fact table from the scraped rows, using -1 for missing scores.

    Writes F_Match and the dimensions whose keys it generates: D_Team, D_Date and D_Competition.
    """
    match_rows, teams, seasons = read_tables(
        spark, data_dir, "match_rows", "teams", "seasons"
    )

    def build_date_and_competition_dims() -> list[DataFrame]:
        stack_expr = (
            "stack(2, date_raw, NULL, NULL, source_file) AS (date_raw, source_file)"
        )
        raw_values = materialize(
            match_rows.selectExpr(stack_expr).distinct(), "dates-and-files"
        )
        files = dimensions.parse_distinct_source_files(
            raw_values.dropna(subset="source_file")
        )
        return run_concurrently(
            spark,
            lambda: dimensions.dim_date(dimensions.parse_distinct_kickoffs(raw_values)),
            lambda: dimensions.dim_competition(files),
        )

    team_dim, other_dims = run_concurrently(
        spark,
        lambda: dimensions.extend_team_dimension(match_rows, teams),
        build_date_and_competition_dims,
    )
    dims = MatchDimensions(team_dim, *other_dims, dimensions.season_ids(seasons))
    tables = {
        "F_Match": fact_match(
            stage_matches(match_rows), dims, LEGACY_MISSING_SCORE, ["row_no"]
        ),
        "D_Team": dims.teams.members.drop("line_no"),
        "D_Date": dims.dates,
        "D_Competition": dims.competitions,
    }
    return OutputFolder(spark, output_dir).write_all(tables)["F_Match"]


def run_enrich_match_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scraped match with its actual stadium and a numeric capacity."""
    return enrich_match_stadium(
        *read_tables(spark, data_dir, "match_rows", "stadiums", "teams")
    )
