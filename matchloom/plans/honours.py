"""Build the champions fact table and title reports from the honours lists."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids, null_to_unknown
from matchloom.functions.numbers import parse_leading_score
from matchloom.functions.results import is_played
from matchloom.functions.seasons import CUP, era, season_label, season_start_year
from matchloom.functions.text import primary_name, trimmed
from matchloom.operators.lookup import lookup_join, lookup_join_many
from matchloom.operators.numbering import number_distinct_values
from matchloom.operators.reshape import first_per_key, with_expensive_columns
from matchloom.operators.runs import find_consecutive_runs
from matchloom.plans.dimensions import get_master_team_names, season_ids
from matchloom.plans.team_names import resolve_club_cells
from matchloom.session import run_concurrently
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_tables
from matchloom.sources.workspace import materialize

# Placeholder in the winner column for seasons when the competition was not held.
NOT_PLAYED = "not played"

_INPUTS = ("honours", "teams", "team_aliases")
_EDITION_KEY = ["source_file", "start_year"]


def fact_champions(
    honours: DataFrame, teams: DataFrame, aliases: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Add season, competition and club IDs to each awarded title, and parse the final's score.

    If a source file lists a season twice, both rows are kept and flagged with ``key_clash``.
    """
    awarded_titles = _get_awarded_titles(honours)
    titles, competitions = run_concurrently(
        honours.sparkSession,
        lambda: _with_club_ids(awarded_titles, teams, aliases),
        lambda: number_distinct_values(awarded_titles, "competition", "competition_id"),
    )
    duplicate_flags = awarded_titles.groupBy(*_EDITION_KEY).agg(
        F.expr("count(*) > 1 AS key_clash")
    )
    titles = lookup_join(
        titles, duplicate_flags, _EDITION_KEY, keys_like=awarded_titles
    )
    titles = lookup_join(titles, competitions, "competition", keys_like=awarded_titles)
    titles = lookup_join(
        titles, season_ids(seasons), "season", keys_like=awarded_titles
    )
    goal_winner, goal_runnerup = parse_leading_score("score")
    return titles.select(
        "line_no",
        "source_file",
        "competition",
        "season",
        null_to_unknown("season_id").alias("season_id"),
        "competition_id",
        "winner_id",
        "runnerup_id",
        goal_winner.alias("goal_winner"),
        goal_runnerup.alias("goal_runnerup"),
        "key_clash",
    )


def get_deduplicated_titles(
    honours: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Return the first title per source file and season, with its winner_id and runnerup_id."""
    titles = _with_club_ids(_get_awarded_titles(honours).drop("score"), teams, aliases)
    return first_per_key(titles, _EDITION_KEY, ["line_no"])


def title_counts(honours: DataFrame, teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count each club's titles and second places by competition and era."""
    group_columns = ["id_team", "competition", "era"]
    placings = get_deduplicated_titles(honours, teams, aliases).select(
        "competition",
        era(F.col("start_year")).alias("era"),
        F.expr("stack(2, winner_id, season, runnerup_id, NULL) AS (id_team, won_in)"),
    )
    counts = (
        placings.where(has_known_ids("id_team"))
        .groupBy(*group_columns)
        .agg(
            F.count("won_in").alias("titles"),
            F.count_if(F.isnull("won_in")).alias("second_places"),
            F.min("won_in").alias("first_title"),
            F.max("won_in").alias("last_title"),
        )
    )
    return counts.join(get_master_team_names(teams), "id_team", "left").select(
        *group_columns,
        "team_name",
        "titles",
        "second_places",
        "first_title",
        "last_title",
    )


def title_runs(honours: DataFrame, teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find runs of consecutive titles per source file, and the years since the club's last title.

    Years with no title awarded do not break a run; an unresolved winner does. After deduplication
    a source file has at most one title per year, so window partitions stay small.
    """
    titles = get_deduplicated_titles(honours, teams, aliases)
    runs = find_consecutive_runs(titles, "source_file", "start_year", ["winner_id"])
    club_window = Window.partitionBy("source_file", "winner_id").orderBy("first")
    return runs.where(has_known_ids("winner_id")).select(
        "source_file",
        F.col("first").alias("first_year"),
        F.col("last").alias("last_year"),
        F.col("winner_id").alias("id_team"),
        F.col("length").alias("titles"),
        (F.col("first") - F.lag("last").over(club_window)).alias("years_waited"),
    )


def reconcile_cup_finals(
    honours: DataFrame,
    teams: DataFrame,
    aliases: DataFrame,
    seasons: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Reconcile each listed cup winner with the two clubs' finals in the match fact table.

    The verdict is 'season_not_loaded', 'no_final', 'confirmed' or 'contradicted'. Scores are not
    compared, because the match fact table puts a shoot-out winner one goal ahead and the honours
    lists do not.
    """
    cup_titles = _get_awarded_titles(honours.where(F.col("competition") == CUP))
    listed_finals = lookup_join(
        _with_club_ids(cup_titles, teams, aliases),
        season_ids(seasons),
        "season",
        cup_titles,
    )
    listed_finals = listed_finals.where(
        has_known_ids("season_id", "winner_id", "runnerup_id")
    ).selectExpr(
        "line_no",
        "season_id",
        "winner_id",
        "runnerup_id",
        "sort_array(array(winner_id, runnerup_id)) AS finalists",
    )
    played_finals = (
        fact.where(
            is_played() & (F.col("competition") == CUP) & (F.col("stage") == "FINAL")
        )
        .selectExpr(
            "season_id",
            "id_match",
            "sort_array(array(id_home_team, id_away_team)) AS finalists",
            """CASE WHEN result_home > result_away THEN id_home_team
                    WHEN result_home < result_away THEN id_away_team END AS won_by""",
        )
        .groupBy("season_id", "finalists")
        .agg(
            F.count_distinct("id_match").alias("n_finals"),
            F.expr(
                "count(won_by) = count(*) AND min(won_by) = max(won_by) AS unanimous"
            ),
            F.min("won_by").alias("won_by"),
        )
    )
    loaded_seasons = fact.selectExpr("season_id", "true AS is_loaded").distinct()
    status = (
        F.when(F.col("is_loaded").isNull(), "season_not_loaded")
        .when(F.col("n_finals").isNull(), "no_final")
        .when(F.expr("unanimous AND won_by = winner_id"), "confirmed")
        .otherwise("contradicted")
    )
    joined = lookup_join(listed_finals, played_finals, ["season_id", "finalists"])
    return lookup_join(
        joined, loaded_seasons, "season_id", keys_like=listed_finals
    ).select(
        "line_no",
        "season_id",
        "winner_id",
        "runnerup_id",
        F.coalesce("n_finals", F.lit(0)).alias("n_finals"),
        status.alias("verdict"),
    )


def _get_awarded_titles(honours: DataFrame) -> DataFrame:
    """Materialize rows that have a season and a winner, normalising season labels and names."""
    titles = with_expensive_columns(honours, start_year=season_start_year("season"))
    titles = titles.dropna(subset="start_year").where(
        F.lower(trimmed("winner")) != NOT_PLAYED
    )
    normalized = titles.select(
        "line_no",
        "competition",
        *_EDITION_KEY,
        season_label(F.col("start_year")).alias("season"),
        primary_name("winner").alias("winner"),
        primary_name("runner_up").alias("runner_up"),
        trimmed("runner_up").isNotNull().alias("has_runner_up"),
        "score",
    )
    return materialize(normalized, "awarded-titles")


def _with_club_ids(
    titles: DataFrame, teams: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Replace the club names with winner_id and runnerup_id (null if no runner-up is listed)."""
    clubs = resolve_club_cells(titles, ["winner", "runner_up"], teams, aliases)
    clubs = materialize(clubs.select("primary_name", "id_team"), "honoured-clubs")
    joined = lookup_join_many(
        titles,
        winner=clubs.toDF("winner", "winner_id"),
        runner_up=clubs.toDF("runner_up", "runnerup_id"),
    )
    id_columns = {
        "winner_id": null_to_unknown("winner_id"),
        "runnerup_id": F.when(F.col("has_runner_up"), null_to_unknown("runnerup_id")),
    }
    return joined.withColumns(id_columns).drop("winner", "runner_up", "has_runner_up")


def run_fact_champions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the champions fact table from the honours lists and write it as F_Champions."""
    champions = fact_champions(*read_tables(spark, data_dir, *_INPUTS, "seasons"))
    return OutputFolder(spark, output_dir).write("F_Champions", champions)


def run_title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each club's titles and second places by competition and era."""
    return title_counts(*read_tables(spark, data_dir, *_INPUTS))


def run_title_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the runs of consecutive titles in each honours list."""
    return title_runs(*read_tables(spark, data_dir, *_INPUTS))


def run_reconcile_cup_finals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cup winners in the honours lists with the recorded finals."""
    return reconcile_cup_finals(
        *read_tables(spark, data_dir, *_INPUTS, "seasons", "match_facts")
    )
