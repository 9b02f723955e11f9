"""Column expressions for match results: played status, outcome and points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

POINTS_PER_WIN = 3
POINTS_PER_DRAW = 1

# SQL aggregates over match rows. Unplayed matches count only toward fixtures.
_PLAYED_CONDITION = "result_home >= 0 AND result_away >= 0"
RESULT_AGGREGATES = {
    "fixtures": "count(*)",
    "played": f"count_if({_PLAYED_CONDITION})",
    "goals": f"sum(if({_PLAYED_CONDITION}, bigint(result_home) + result_away, 0))",
    "home_wins": f"count_if({_PLAYED_CONDITION} AND result_home > result_away)",
    "draws": f"count_if({_PLAYED_CONDITION} AND result_home = result_away)",
    "away_wins": f"count_if({_PLAYED_CONDITION} AND result_home < result_away)",
}


def is_played() -> Column:
    """Return true where result_home and result_away are both non-negative, regardless of status."""
    return F.expr(_PLAYED_CONDITION)


def result_aggregates(*names: str) -> list[Column]:
    """Return the named aggregates from ``RESULT_AGGREGATES``, or all of them by default."""
    return [
        F.expr(f"{RESULT_AGGREGATES[name]} AS {name}")
        for name in names or RESULT_AGGREGATES
    ]


def outcome(goals_for: Column, goals_against: Column) -> Column:
    """Return 'W', 'D' or 'L' for one team in a match, or null if a score is missing."""
    return (
        F.when(goals_for > goals_against, "W")
        .when(goals_for == goals_against, "D")
        .when(goals_for < goals_against, "L")
    )


def points(
    goals_for: Column,
    goals_against: Column,
    points_per_win: int = POINTS_PER_WIN,
    points_per_draw: int = POINTS_PER_DRAW,
) -> Column:
    """Return the points that one team earns from a match, or 0 if a score is missing."""
    return (
        F.when(goals_for > goals_against, points_per_win)
        .when(goals_for == goals_against, points_per_draw)
        .otherwise(0)
    )
