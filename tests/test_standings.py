"""Test standings against hand-computed results for a small season."""

from decimal import Decimal

import pytest

from matchloom.plans.standings import create_team_season_view, team_season_stats
from tests.support import assert_rows, make_input_df

A, B, C = 1, 2, 3
SUMMARY_COLUMNS = "id_team matches_total wins draws losses points goals_for goals_against goals_per_match"


def matches(spark, *results, season_id=1, competition="ligue_1"):
    columns = ("id_home_team", "id_away_team", "result_home", "result_away")
    common_fields = {
        "id_match": "m",
        "season_id": season_id,
        "competition": competition,
    }
    return make_input_df(
        spark,
        "match_facts",
        [dict(zip(columns, row)) | common_fields for row in results],
    )


@pytest.mark.parametrize(
    ("missing", "expected"),
    [
        (None, [(A, 3, 1, 1, 0, 4, 3, 1, 1.0), (C, 2, 0, 0, 1, 0, 0, 3, 0.0)]),
        (-1, [(A, 3, 1, 2, 0, 5, 2, 0, 0.67), (C, 2, 0, 1, 1, 1, -1, 2, -0.5)]),
    ],
)
def test_unplayed_match_counts_as_draw_only_if_stored_as_minus_one(
    spark, missing, expected
):
    fact_df = matches(
        spark, (A, B, 2, 0), (B, A, 1, 1), (A, C, missing, missing), (C, -1, 0, 3)
    )
    standings_df = team_season_stats(fact_df).select(SUMMARY_COLUMNS.split())
    assert_rows(standings_df, [*expected, (B, 2, 0, 1, 1, 1, 1, 3, 0.5)])


def test_standings_support_custom_grouping_and_points_per_win(spark):
    fact_df = matches(spark, (A, B, 2, 0)).union(
        matches(spark, (A, B, 0, 0), competition="cup")
    )
    standings_df = team_season_stats(
        fact_df, split_by=["competition"], points_per_win=2
    )
    team_a_df = standings_df.where(standings_df.id_team == A).select(
        "competition", "points"
    )
    assert_rows(team_a_df, [("ligue_1", 2), ("cup", 1)])


def test_view_reflects_source_changes_keeps_null_and_sentinel_keys_and_rounds_half_up(
    spark,
):
    matches(spark).createOrReplaceTempView("some_matches")
    create_team_season_view(spark, "some_matches", "some_standings")
    fact_df = matches(spark, (A, -1, 1, 0), *[(A, -1, 0, 0)] * 7, (None, None, 1000, 2))
    fact_df.createOrReplaceTempView("some_matches")
    assert_rows(
        spark.sql("SELECT id_team, matches_total, goals_per_match FROM some_standings"),
        [
            (A, 8, Decimal("0.13")),
            (-1, 8, Decimal("0.00")),
            (None, 1, None),
            (None, 1, Decimal("2.00")),
        ],
    )
