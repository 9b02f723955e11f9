"""Team and head-to-head reports: rankings, form, streaks, cup runs and match statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids
from matchloom.functions.numbers import parse_statistic
from matchloom.functions.results import is_played
from matchloom.functions.seasons import CUP, LEAGUE
from matchloom.operators.lookup import lookup_join
from matchloom.operators.ranking import with_rank
from matchloom.operators.reshape import union_all, unpivot_sides
from matchloom.operators.runs import find_longest_runs
from matchloom.plans.dimensions import (
    deduplicate_master_list,
    get_master_team_names,
    season_ids,
)
from matchloom.plans.honours import get_deduplicated_titles
from matchloom.plans.rosters import read_roster_tables, aggregate_squad_values
from matchloom.plans.staging import get_latest_versions, stage_matches
from matchloom.plans.standings import team_season_stats, unpivot_team_sides
from matchloom.session import run_concurrently
from matchloom.sources.tables import read_table, read_tables
from matchloom.sources.workspace import materialize

# Cup stages, ordered from earliest to latest.
CUP_STAGES = (
    "1/32-FINALS",
    "1/16-FINALS",
    "1/8-FINALS",
    "QUARTER-FINALS",
    "SEMI-FINALS",
    "FINAL",
)
# Metrics in a scraped match row, each with a _home and an _away column.
METRICS = (
    "ball_possession",
    "total_shots",
    "shots_on_target",
    "corner_kicks",
    "yellow_cards",
)


def get_played_team_matches(fact: DataFrame, competition: str) -> DataFrame:
    """Return one row per known team and played match of ``competition`` in known seasons."""
    match_filter = (
        is_played() & has_known_ids("season_id") & (F.col("competition") == competition)
    )
    return unpivot_team_sides(fact.where(match_filter))


def team_performance(
    fact: DataFrame, seasons: DataFrame, teams: DataFrame
) -> DataFrame:
    """Rank teams within each season and competition by points, goal difference and goals scored.

    place_change and points_change are relative to the team's previous season in that competition,
    ordered by start year, even if the seasons are not consecutive. Positive means an improvement.
    """
    group_keys = ["competition", "season_id", "id_team"]
    totals = (
        unpivot_team_sides(fact.where(is_played()).dropna(subset="competition"))
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("played"),
            F.sum("points").alias("points"),
            F.sum("goals_for").alias("goals_for"),
            (F.sum("goals_for") - F.sum("goals_against")).alias("goals_diff"),
        )
    )
    season_years = deduplicate_master_list(
        seasons.select("line_no", "season_id", "start_year"), "season_id"
    )
    totals_with_year = lookup_join(
        totals, season_years.drop("line_no"), "season_id", keys_like=fact
    )
    totals_with_year = materialize(
        totals_with_year.dropna(subset="start_year"), "team-records"
    )
    ranked = with_rank(
        totals_with_year,
        ["competition", "season_id"],
        ["points", "goals_diff", "goals_for"],
    )
    team_window = Window.partitionBy("id_team", "competition").orderBy(
        "start_year", "season_id"
    )
    return ranked.join(get_master_team_names(teams), "id_team", "left").select(
        *group_keys,
        "team_name",
        "start_year",
        "played",
        "points",
        "goals_for",
        "goals_diff",
        "place",
        (F.lag("place").over(team_window) - F.col("place")).alias("place_change"),
        (F.col("points") - F.lag("points").over(team_window)).alias("points_change"),
    )


def head_to_head(fact: DataFrame) -> DataFrame:
    """Aggregate the all-time head-to-head record per team pair, where team A has the lower id."""
    sides = unpivot_team_sides(
        fact.where(is_played() & has_known_ids("id_home_team", "id_away_team"))
    )
    return (
        sides.where("id_team < id_opponent")
        .groupBy(
            F.col("id_team").alias("id_team_a"), F.col("id_opponent").alias("id_team_b")
        )
        .agg(
            F.count("*").alias("played"),
            F.expr("count_if(outcome = 'W') AS wins_a"),
            F.expr("count_if(outcome = 'D') AS draws"),
            F.expr("count_if(outcome = 'L') AS wins_b"),
            F.sum("goals_for").alias("goals_a"),
            F.sum("goals_against").alias("goals_b"),
            F.expr("count_if(side = 'home') AS hosted_by_a"),
            F.min("kickoff").alias("first_kickoff"),
            F.max("kickoff").alias("last_kickoff"),
        )
    )


def points_progression(fact: DataFrame, form_days: int = 5) -> DataFrame:
    """Compute running league totals and rolling form points per team, season and match day.

    Matches are pre-aggregated by day, so each window partition has at most one row per day.
    """
    daily_totals = (
        get_played_team_matches(fact.dropna(subset="kickoff"), LEAGUE)
        .groupBy("season_id", "id_team", F.to_date("kickoff").alias("match_day"))
        .agg(
            F.count("*").alias("played"),
            F.sum("points").alias("points"),
            (F.sum("goals_for") - F.sum("goals_against")).alias("goals_diff"),
        )
    )
    season_window = Window.partitionBy("season_id", "id_team").orderBy("match_day")
    cumulative_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = season_window.rowsBetween(1 - form_days, Window.currentRow)
    return daily_totals.select(
        "season_id",
        "id_team",
        "match_day",
        "played",
        "points",
        F.sum("played").over(cumulative_window).alias("played_to_date"),
        F.sum("points").over(cumulative_window).alias("points_to_date"),
        F.sum("goals_diff").over(cumulative_window).alias("goals_diff_to_date"),
        F.sum("points").over(rolling_window).alias("form_points"),
    )


def team_streaks(fact: DataFrame) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks over matches with a kickoff.

    Duplicate matches count once, and unplayed matches do not break a streak.
    """
    order_cols = ["kickoff", "id_match", "goals_for", "goals_against"]
    team_matches = unpivot_team_sides(fact.where(is_played()).dropna(subset="kickoff"))
    conditions = {
        "winning": F.expr("goals_for > goals_against"),
        "unbeaten": F.expr("goals_for >= goals_against"),
        "losing": F.expr("goals_for < goals_against"),
    }
    streaks = find_longest_runs(
        team_matches.select("id_team", *order_cols), "id_team", order_cols, conditions
    )
    return streaks.groupBy("id_team").agg(
        F.max("n_rows").alias("games"),
        *(
            F.expr(f"max(if(kind = '{kind}', length, 0)) AS longest_{kind}")
            for kind in conditions
        ),
        F.expr("max(first) FILTER (WHERE kind = 'unbeaten') AS unbeaten_from"),
        F.expr("max(last) FILTER (WHERE kind = 'unbeaten') AS unbeaten_to"),
    )


def cup_runs(fact: DataFrame) -> DataFrame:
    """Return each team's furthest cup stage and penalty shoot-out record per season."""
    stages = F.lit(list(CUP_STAGES))
    is_win = F.col("outcome") == "W"
    is_shootout = F.col("status") == "AFTER PENALTIES"
    max_stage_index = F.max(F.array_position(stages, F.col("stage"))).cast("int")
    return (
        get_played_team_matches(fact.where(F.col("stage").isin(*CUP_STAGES)), CUP)
        .groupBy("season_id", "id_team")
        .agg(
            F.count("*").alias("played"),
            F.count_if(is_win).alias("wins"),
            F.element_at(stages, max_stage_index).alias("furthest_stage"),
            F.count_if(is_shootout).alias("shootouts"),
            F.count_if(is_shootout & is_win).alias("shootouts_won"),
            F.bool_or(is_win & (F.col("stage") == CUP_STAGES[-1])).alias("won_final"),
        )
    )


def team_match_statistics(
    match_rows: DataFrame, metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Aggregate each team's match statistics per season, using the latest scrape of each match.

    Non-numeric values are excluded rather than treated as 0.
    """
    metric_cols = [
        f"{metric}_{side}" for metric in metrics for side in ("home", "away")
    ]
    staged = stage_matches(match_rows, keep=metric_cols).select(
        "row_no",
        "scraped_at",
        "match_id",
        "season",
        "home_name",
        "away_name",
        *(parse_statistic(name).alias(name) for name in metric_cols),
    )
    sides = unpivot_sides(
        get_latest_versions(staged),
        team_name=("home_name", "away_name"),
        **{metric: (f"{metric}_home", f"{metric}_away") for metric in metrics},
    )
    return (
        sides.unpivot(["season", "team_name"], list(metrics), "metric", "reading")
        .dropna()
        .groupBy("season", "team_name", "metric")
        .agg(
            F.count("*").alias("readings"),
            F.sum("reading").alias("total"),
            F.max("reading").alias("highest"),
        )
        .withColumn("average", F.col("total") / F.col("readings"))
    )


def team_season_overview(
    fact: DataFrame, roster_fact: DataFrame, titles: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Combine each team's points and titles with its squad size and value, per season.

    Each fact table is aggregated to the team-season grain, which avoids fan-out between them.
    """
    group_keys = ["season_id", "id_team"]
    measures = ["matches_total", "points", "squad_size", "total_value", "titles"]
    season_titles = lookup_join(titles, season_ids(seasons), "season")
    measure_dfs = [
        team_season_stats(fact).select(*group_keys, "matches_total", "points"),
        aggregate_squad_values(roster_fact).select(
            *group_keys, "squad_size", "total_value"
        ),
        season_titles.selectExpr(
            "season_id", "winner_id AS id_team", "1 AS titles"
        ).where(has_known_ids(*group_keys)),
    ]
    points_per_million = F.expr(
        "if(total_value > 0, points * 1e6d / total_value, NULL)"
    )
    return (
        union_all(measure_dfs)
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
        .fillna({"titles": 0})
        .withColumn("points_per_million", points_per_million)
    )


def run_team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within each season and competition, with the change from their previous season."""
    return team_performance(
        *read_tables(spark, data_dir, "match_facts", "seasons", "teams")
    )


def run_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the all-time head-to-head record for each pair of teams that have played."""
    return head_to_head(read_table(spark, data_dir, "match_facts"))


def run_points_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's running league totals by season and match day."""
    return points_progression(read_table(spark, data_dir, "match_facts"))


def run_team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each team's longest winning, unbeaten and losing streaks."""
    return team_streaks(read_table(spark, data_dir, "match_facts"))


def run_cup_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's furthest cup stage per season."""
    return cup_runs(read_table(spark, data_dir, "match_facts"))


def run_team_match_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each team's possession, shots, corners and cards per season."""
    return team_match_statistics(read_table(spark, data_dir, "match_rows"))


def run_team_season_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's points and titles with its squad value, per season."""
    fact, seasons = read_tables(spark, data_dir, "match_facts", "seasons")
    rosters, titles = run_concurrently(
        spark,
        lambda: read_roster_tables(spark, data_dir),
        lambda: get_deduplicated_titles(
            *read_tables(spark, data_dir, "honours", "teams", "team_aliases")
        ),
    )
    return team_season_overview(fact, rosters.fact, titles, seasons)
