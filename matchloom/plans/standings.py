"""Standings aggregated by team and season, as a materialized table and as a SQL view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.catalog import POINT_MEASURES, STANDINGS_MEASURES
from matchloom.functions.keys import has_known_ids
from matchloom.functions.numbers import rate_half_even
from matchloom.functions.results import POINTS_PER_DRAW, POINTS_PER_WIN, outcome, points
from matchloom.operators.reshape import unpivot_sides
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table

# SQL expression for each measure, per match side. A null score is not a win, draw or loss.
_SIDE_MEASURES = {
    "matches": "1",
    "wins": "if(goals_for > goals_against, 1, 0)",
    "draws": "if(goals_for = goals_against, 1, 0)",
    "losses": "if(goals_for < goals_against, 1, 0)",
    "goals_for": "coalesce(goals_for, 0)",
    "goals_against": "coalesce(goals_against, 0)",
}
_SIDE_SUMS = [
    f"sum(if(side = '{side}', {expr}, 0)) AS {measure}_{side}"
    for measure, expr in _SIDE_MEASURES.items()
    for side in ("home", "away")
]

_RATES = {"goals_per_match": "goals_for", "goals_against_per_match": "goals_against"}


def unpivot_team_sides(fact: DataFrame) -> DataFrame:
    """Unpivot each match into one row per known team, keeping the match-level columns.

    Adds side, id_team, id_opponent, goals_for, goals_against, outcome and points. If a team is
    unknown, only that team's row is dropped.
    """
    sides = unpivot_sides(
        fact,
        id_team=("id_home_team", "id_away_team"),
        id_opponent=("id_away_team", "id_home_team"),
        goals_for=("result_home", "result_away"),
        goals_against=("result_away", "result_home"),
    )
    score_cols = F.col("goals_for"), F.col("goals_against")
    results = sides.withColumns(
        {"outcome": outcome(*score_cols), "points": points(*score_cols)}
    )
    return results.where(has_known_ids("id_team"))


def match_sides(fact: DataFrame) -> DataFrame:
    """Return one row per team and match in known seasons, the base for all team analysis."""
    side_cols = [
        "side",
        "id_team",
        "id_opponent",
        "goals_for",
        "goals_against",
        "outcome",
        "points",
    ]
    return unpivot_team_sides(fact.where(has_known_ids("season_id"))).select(
        "id_match", "season_id", *side_cols
    )


def team_seasons(fact: DataFrame) -> DataFrame:
    """Return the distinct (season_id, id_team) pairs, including those from unplayed matches."""
    return (
        unpivot_team_sides(fact.where(has_known_ids("season_id")))
        .select("season_id", "id_team")
        .distinct()
    )


def side_stats(fact: DataFrame) -> DataFrame:
    """Aggregate match statistics by season, team and side (home or away).

    This is the standings in long format, for charts that slice by side.
    """
    agg_exprs = (
        F.expr(f"sum({expr}) AS {measure}") for measure, expr in _SIDE_MEASURES.items()
    )
    grouped = unpivot_team_sides(fact.where(has_known_ids("season_id"))).groupBy(
        "season_id", "id_team", "side"
    )
    return grouped.agg(*agg_exprs, F.sum("points").alias("points"))


def team_season_stats(
    fact: DataFrame,
    split_by: Sequence[str] = (),
    points_per_win: int = POINTS_PER_WIN,
    points_per_draw: int = POINTS_PER_DRAW,
) -> DataFrame:
    """Aggregate home, away and total statistics for each known team and season.

    Includes all matches regardless of competition or status; ``split_by`` adds grouping columns,
    such as the competition. Takes one scan and one shuffle of partial aggregates, so a team that
    plays in a large share of all matches does not cause skew.
    """
    group_keys = ["season_id", "id_team", *split_by]
    side_sums = (
        unpivot_team_sides(fact.where(has_known_ids("season_id")))
        .groupBy(*group_keys)
        .agg(*map(F.expr, _SIDE_SUMS))
    )
    return _with_totals(side_sums, group_keys, points_per_win, points_per_draw)


def add_up_standings(parts: DataFrame) -> DataFrame:
    """Merge partial standings from disjoint sets of matches into overall standings."""
    group_keys = ["season_id", "id_team"]
    measure_cols = (
        f"{measure}_{side}" for measure in _SIDE_MEASURES for side in ("home", "away")
    )
    side_sums = parts.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in measure_cols)
    )
    return _with_totals(side_sums, group_keys, POINTS_PER_WIN, POINTS_PER_DRAW)


def _with_totals(
    side_sums: DataFrame,
    group_keys: Sequence[str],
    points_per_win: int,
    points_per_draw: int,
) -> DataFrame:
    match_count = F.col("matches_total")
    rate_cols = {
        rate: rate_half_even(F.col(goals), match_count)
        for rate, goals in _RATES.items()
    }
    return (
        side_sums.selectExpr("*", *_build_total_exprs(points_per_win, points_per_draw))
        .withColumns(rate_cols)
        .select(*group_keys, *STANDINGS_MEASURES)
    )


def create_team_season_view(
    spark: SparkSession,
    fact_name: str = "F_Match",
    view_name: str = "V_Team_Season",
    temporary: bool = True,
) -> DataFrame:
    """Create or replace a SQL view of the standings over the table or view ``fact_name``.

    The view is stored as SQL text, so it always reflects the current fact table. Unlike
    ``team_season_stats``, it does not filter out unknown keys: -1 is grouped like any other value,
    and home and away records with a null key remain separate rows because they may not belong to
    the same team. Rates are decimals, rounded half up. If ``temporary`` is false, the view is
    persisted in the catalog and is available across sessions.
    """
    rate_exprs = [
        f"try_cast(cast({goals} AS decimal(19, 0)) / matches_total AS decimal(5, 2)) AS {rate}"
        for rate, goals in _RATES.items()
    ]
    ordered_measures = sorted(
        STANDINGS_MEASURES, key=lambda name: name in POINT_MEASURES
    )
    spark.sql(f"""
        CREATE OR REPLACE {"TEMPORARY" if temporary else ""} VIEW {view_name} AS
        WITH sides AS (
            SELECT season_id, stack(2,
                'home', id_home_team, result_home, result_away,
                'away', id_away_team, result_away, result_home
            ) AS (side, id_team, goals_for, goals_against)
            FROM {fact_name}
        ), sums AS (
            SELECT season_id, id_team, {", ".join(_SIDE_SUMS)}
            FROM sides
            GROUP BY season_id, id_team, if(season_id IS NULL OR id_team IS NULL, side, NULL)
        ), totals AS (
            SELECT *, {", ".join(_build_total_exprs(POINTS_PER_WIN, POINTS_PER_DRAW))} FROM sums
        )
        SELECT season_id, id_team, {", ".join(ordered_measures)}
        FROM (SELECT *, {", ".join(rate_exprs)} FROM totals)
        """)
    return spark.table(view_name)


def _build_total_exprs(points_per_win: int, points_per_draw: int) -> list[str]:
    def sum_sides(measure: str) -> str:
        return f"({measure}_home + {measure}_away)"

    return [
        f"{sum_sides('matches')} AS matches_total",
        *(
            f"{sum_sides(measure)} AS {measure}"
            for measure in _SIDE_MEASURES
            if measure != "matches"
        ),
        f"{sum_sides('goals_for')} - {sum_sides('goals_against')} AS goals_diff",
        f"{points_per_win} * {sum_sides('wins')} + {points_per_draw} * {sum_sides('draws')} AS points",
        f"{points_per_win} * wins_home + {points_per_draw} * draws_home AS points_home",
        f"{points_per_win} * wins_away + {points_per_draw} * draws_away AS points_away",
    ]


def run_match_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each match into one row per team, with outcome and points."""
    return match_sides(read_table(spark, data_dir, "match_facts"))


def run_side_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away statistics per season as separate rows."""
    return side_stats(read_table(spark, data_dir, "match_facts"))


def run_team_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the distinct team-season pairs and write them to D_Team_Seasons."""
    pairs = team_seasons(read_table(spark, data_dir, "match_facts"))
    return OutputFolder(spark, output_dir).write("D_Team_Seasons", pairs)


def run_team_season_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate standings by team and season and write them to F_Team_Season."""
    standings = team_season_stats(read_table(spark, data_dir, "match_facts"))
    return OutputFolder(spark, output_dir).write("F_Team_Season", standings)


def run_team_season_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register temporary views for the match facts (F_Match) and standings (V_Team_Season)."""
    read_table(spark, data_dir, "match_facts").createOrReplaceTempView("F_Match")
    return create_team_season_view(spark)
