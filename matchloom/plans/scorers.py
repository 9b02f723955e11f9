"""Clean the precompiled top scorer lists and link them to teams and players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.keys import UNKNOWN_ID, has_known_ids, null_to_unknown
from matchloom.functions.numbers import truncated_int
from matchloom.functions.text import folded, primary_name, trimmed
from matchloom.operators.lookup import lookup_join
from matchloom.operators.numbering import number_rows
from matchloom.operators.ranking import with_rank
from matchloom.operators.resolution import UNRESOLVED
from matchloom.plans.rosters import dim_player
from matchloom.plans.team_names import resolve_club_cells
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_tables
from matchloom.sources.workspace import materialize

ALL_TIME = "all_time"
BY_SEASON = "by_season"

_INPUTS = ("scorers", "teams", "team_aliases")


def resolve_scorer_clubs(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve the first club name in each row, ignoring any supplied team id."""
    return _with_resolved_clubs(scorers, teams, aliases).selectExpr(
        "line_no", "primary_name", "tier", "team_name", "resolved_id AS id_team"
    )


def top_scorers_all_time(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Clean the all-time list: assign surrogate keys, resolve team ids and parse goals."""
    cleaned_df = _clean(scorers, ALL_TIME, teams, aliases)
    numbered_df = number_rows(cleaned_df.drop("season_id"), "id_topscorer", ["line_no"])
    return numbered_df.select("id_topscorer", "player_name", "id_team", "goals")


def top_scorers_by_season(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Clean the per-season list. ``season_id`` comes from the source, with no dimension lookup."""
    cleaned_df = _clean(scorers, BY_SEASON, teams, aliases)
    numbered_df = number_rows(cleaned_df, "id_topscorer_season", ["line_no"])
    return numbered_df.select(
        "id_topscorer_season", "season_id", "player_name", "id_team", "goals"
    )


def season_scorer_leaders(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame, max_rank: int = 10
) -> DataFrame:
    """Rank each season's top scorers. Ties share a rank, so a season may exceed ``max_rank`` rows."""
    player_goals = (
        _clean(scorers, BY_SEASON, teams, aliases)
        .withColumn("player_name", trimmed("player_name"))
        .where(
            has_known_ids("season_id") & F.expr("goals > 0 AND player_name IS NOT NULL")
        )
        .groupBy("season_id", "player_name", "id_team")
        .agg(F.max("goals").alias("goals"))
    )
    return (
        with_rank(materialize(player_goals, "scorer-tallies"), ["season_id"], ["goals"])
        .where(F.col("place") <= max_rank)
        .selectExpr(*player_goals.columns, "place", "best - goals AS goals_behind")
    )


def audit_scorer_team_ids(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Validate the supplied team ids, which the load trusts, against ``teams`` and the club name."""
    supplied_df = scorers.where("id_team > 0")
    known_ids = teams.selectExpr("id_team", "true AS is_listed").distinct()
    verdict = (
        F.when(F.col("is_listed").isNull(), "unlisted_id")
        .when(F.col("resolved_id") == UNKNOWN_ID, "name_unresolved")
        .when(F.col("resolved_id") == F.col("id_team"), "agrees")
        .otherwise("differs")
    )
    joined_df = lookup_join(
        _with_resolved_clubs(supplied_df, teams, aliases),
        known_ids,
        "id_team",
        keys_like=supplied_df,
    )
    return joined_df.select(
        "line_no",
        F.col("id_team").alias("supplied_id"),
        "resolved_id",
        verdict.alias("verdict"),
    )


def link_scorers_to_players(scorers: DataFrame, players: DataFrame) -> DataFrame:
    """Link each row to a player by normalised name, leaving ambiguous matches unlinked."""
    n_candidates = F.col("n_candidates")
    outcome = (
        F.when(n_candidates == 1, "linked")
        .when(n_candidates > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return _with_player_candidates(scorers, players).select(
        "line_no",
        null_to_unknown(F.when(n_candidates == 1, F.col("id_player"))).alias(
            "id_player"
        ),
        F.coalesce(n_candidates, F.lit(0)).alias("n_candidates"),
        outcome.alias("outcome"),
    )


def fact_top_scorers(scorers: DataFrame, players: DataFrame) -> DataFrame:
    """Build the scorer facts for both lists, keyed by player as in the declared schema.

    ``season_id`` is null for the all-time list. Rows without a linked player, parseable goals or,
    in the per-season list, a known season are dropped. Duplicates keep the highest goal count.
    """
    is_by_season = F.col("list_name") == BY_SEASON
    linked_df = _with_player_candidates(scorers, players).where("n_candidates = 1")
    linked_df = linked_df.select(
        "list_name",
        F.when(is_by_season, truncated_int("season_id"))
        .cast("bigint")
        .alias("season_id"),
        "id_player",
        truncated_int("goals").alias("goals"),
    )
    has_valid_key = (F.col("list_name") == ALL_TIME) | (
        is_by_season & has_known_ids("season_id")
    )
    valid_df = linked_df.where(has_valid_key).dropna(subset="goals")
    return valid_df.groupBy("list_name", "season_id", "id_player").agg(
        F.max("goals").alias("goals")
    )


def _with_player_candidates(scorers: DataFrame, players: DataFrame) -> DataFrame:
    """Add the count and minimum ``id_player`` of the players matching each row's normalised name."""
    candidates = (
        players.withColumn("name_key", folded("player_name"))
        .groupBy("name_key")
        .agg(F.count("*").alias("n_candidates"), F.min("id_player").alias("id_player"))
    )
    return lookup_join(
        scorers.withColumn("name_key", folded("player_name")), candidates, "name_key"
    )


def _with_resolved_clubs(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Resolve ``team``, adding ``primary_name``, ``tier``, ``team_name`` and ``resolved_id``."""
    clubs = resolve_club_cells(scorers, ["team"], teams, aliases)
    named_df = scorers.withColumn("primary_name", primary_name("team"))
    joined_df = lookup_join(
        named_df, clubs.withColumnRenamed("id_team", "resolved_id"), "primary_name"
    )
    return joined_df.fillna({"tier": UNRESOLVED}).withColumn(
        "resolved_id", null_to_unknown("resolved_id")
    )


def _clean(
    scorers: DataFrame, list_name: str, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    filtered_df = scorers.where(F.col("list_name") == list_name)
    return clean_scorers(filtered_df, teams, aliases).drop("list_name")


def clean_scorers(
    scorers: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Parse the scorer rows. A positive supplied team id takes precedence and skips name resolution."""
    supplied_id = F.when(F.col("id_team") > 0, F.col("id_team"))
    masked_df = scorers.withColumn("team", F.when(supplied_id.isNull(), F.col("team")))
    return _with_resolved_clubs(masked_df, teams, aliases).select(
        "line_no",
        "list_name",
        null_to_unknown(truncated_int("season_id")).alias("season_id"),
        "player_name",
        F.coalesce(supplied_id, "resolved_id").alias("id_team"),
        F.coalesce(truncated_int("goals"), F.lit(0)).alias("goals"),
    )


def run_resolve_scorer_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each scorer's first club against the master team list."""
    return resolve_scorer_clubs(*read_tables(spark, data_dir, *_INPUTS))


def run_top_scorers_all_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the all-time scorer list and write it to D_TopScorers_AllTime."""
    cleaned_df = top_scorers_all_time(*read_tables(spark, data_dir, *_INPUTS))
    return OutputFolder(spark, output_dir).write("D_TopScorers_AllTime", cleaned_df)


def run_top_scorers_by_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the per-season scorer list and write it to D_TopScorers_By_Season."""
    cleaned_df = top_scorers_by_season(*read_tables(spark, data_dir, *_INPUTS))
    return OutputFolder(spark, output_dir).write("D_TopScorers_By_Season", cleaned_df)


def run_season_scorer_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten scorers of each season."""
    return season_scorer_leaders(*read_tables(spark, data_dir, *_INPUTS))


def run_audit_scorer_team_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the team ids supplied in the scorer lists."""
    return audit_scorer_team_ids(*read_tables(spark, data_dir, *_INPUTS))


def run_link_scorers_to_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each scorer to the player dimension built from the rosters."""
    scorers, rosters = read_tables(spark, data_dir, "scorers", "rosters")
    return link_scorers_to_players(scorers, dim_player(rosters))


def run_fact_top_scorers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scorer facts for both lists, keyed by player.

    Writes them separately to F_TopScorers_AllTime and F_TopScorers_By_Season.
    """
    scorers, rosters = read_tables(spark, data_dir, "scorers", "rosters")
    fact = materialize(fact_top_scorers(scorers, dim_player(rosters)), "scorer-fact")
    output_tables = {
        "F_TopScorers_AllTime": fact.where("season_id IS NULL").select(
            "id_player", "goals"
        ),
        "F_TopScorers_By_Season": fact.where("season_id IS NOT NULL").drop("list_name"),
    }
    OutputFolder(spark, output_dir).write_all(output_tables)
    return fact
