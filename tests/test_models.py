"""Tests that check ratings against a dense solver and evaluate ML models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids
from matchloom.functions.results import is_played
from matchloom.operators.linear_system import solve
from matchloom.operators.skew import HOT_KEY_ROWS_SETTING
from matchloom.plans import models
from matchloom.plans.rosters import filter_valid_season_rows
from matchloom.session import settings
from matchloom.sources.tables import read_table
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_rows, make_input_df, recorded_plans

CUTOFF_DATE = datetime(2009, 8, 1)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return lambda name: read_table(spark, f"{data_root}/sf0.01", name)


@pytest.fixture(scope="module")
def odd(spark):
    return lambda name: make_input_df(
        spark, name, generate_edge_case_tables(seed=3)[name]
    )


def compute_dense_ratings(fact_df):
    results_by_season = defaultdict(list)
    valid_df = fact_df.where(
        is_played() & has_known_ids("season_id", "id_home_team", "id_away_team")
    )
    for row in valid_df.collect():
        if row.id_home_team != row.id_away_team:
            outcome = np.sign(row.result_home - row.result_away)
            results_by_season[row.season_id].append(
                (row.id_home_team, row.id_away_team, outcome)
            )
            results_by_season[row.season_id].append(
                (row.id_away_team, row.id_home_team, -outcome)
            )
    for season, results in results_by_season.items():
        teams = sorted({team for team, _, _ in results})
        matrix = 2 * np.eye(len(teams))
        rhs = np.full(len(teams), 200.0)
        for team, opponent, outcome in results:
            matrix[teams.index(team), teams.index(team)] += 1
            matrix[teams.index(team), teams.index(opponent)] -= 1
            rhs[teams.index(team)] += 50 * outcome
        for team, rating in zip(teams, np.linalg.solve(matrix, rhs)):
            counts = Counter(
                outcome for team_id, _, outcome in results if team_id == team
            )
            yield season, team, counts.total(), counts[1], counts[-1], float(rating)


def test_ratings_match_dense_solver(spark, sample):
    fact_df = sample("match_facts")
    with settings(spark, {HOT_KEY_ROWS_SETTING: "50"}):
        ratings_df = models.compute_team_strength_ratings(fact_df)
    assert_rows(ratings_df, compute_dense_ratings(fact_df))


def test_ratings_handle_edge_cases_and_empty_input(odd, any_size):
    fact_df = odd("match_facts")
    assert_rows(
        models.compute_team_strength_ratings(fact_df), compute_dense_ratings(fact_df)
    )
    assert_rows(models.compute_team_strength_ratings(fact_df.limit(0)), [])


def make_leagues_with_shared_team(spark):
    rng = random.Random(2)
    pairings = [
        rng.sample(range(first_id, first_id + 12), 2)
        for first_id in [*range(1, 480, 12)] * 25
    ]
    pairings += [(team, 0) for team in rng.sample(range(1, 481), 300)]
    rows = [
        {"id_home_team": home, "id_away_team": away, "season_id": season}
        | {"result_home": rng.randrange(3), "result_away": rng.randrange(3)}
        for season in (1, 2)
        for home, away in pairings[100 * season :]
    ]
    return make_input_df(spark, "match_facts", rows)


def test_ratings_for_leagues_with_shared_team_need_few_materialized_steps(spark):
    fact_df = make_leagues_with_shared_team(spark)
    with recorded_plans(spark) as plans:
        ratings_df = models.compute_team_strength_ratings(fact_df)
    assert_rows(ratings_df, compute_dense_ratings(fact_df))
    writes = [
        line for plan in plans for line in plan.splitlines() if "InsertInto" in line
    ]
    assert 1 <= sum("solver-step" in line for line in writes) <= 4


def test_ratings_stay_exact_when_leagues_exceed_block_size(spark, monkeypatch):
    monkeypatch.setattr(models, "solve", partial(solve, block_rows=20, hub_links=20))
    fact_df = make_leagues_with_shared_team(spark).where("id_home_team <= 48")
    assert_rows(
        models.compute_team_strength_ratings(fact_df), compute_dense_ratings(fact_df)
    )


def test_forecasts_beat_base_rates_without_data_leakage(sample):
    fact_df = sample("match_facts")
    forecasts = models.predict_match_outcomes(fact_df).collect()
    probs_by_pair = {row[:2]: row[3:] for row in forecasts}
    valid_df = fact_df.where(has_known_ids("id_home_team", "id_away_team")).dropna(
        subset="kickoff"
    )
    n_after_cutoff = sum(row.kickoff >= CUTOFF_DATE for row in valid_df.collect())
    assert sum(row.fixtures for row in forecasts) == n_after_cutoff

    labeled_rows = [
        (row, 1 - np.sign(row.result_home - row.result_away))
        for row in valid_df.where(is_played()).collect()
    ]
    train_counts = Counter(
        label for row, label in labeled_rows if row.kickoff < CUTOFF_DATE
    )
    test_rows = [
        (row, label) for row, label in labeled_rows if row.kickoff >= CUTOFF_DATE
    ]
    likelihoods = [
        probs_by_pair[row.id_home_team, row.id_away_team][label]
        for row, label in test_rows
    ]
    log_loss = -sum(map(math.log, likelihoods))
    baseline_loss = -sum(
        math.log(train_counts[label] / train_counts.total()) for _, label in test_rows
    )
    assert log_loss < 0.96 * baseline_loss

    masked_result = F.expr(
        f"if(kickoff < timestamp_ntz '{CUTOFF_DATE}', result_home, 9)"
    )
    assert_rows(
        models.predict_match_outcomes(fact_df.withColumn("result_home", masked_result)),
        forecasts,
    )


def test_forecasts_are_valid_probabilities_with_edge_case_or_no_training_data(odd):
    home_wins_df = odd("match_facts").withColumns(
        {"result_home": F.lit(5), "result_away": F.lit(0)}
    )
    for fact_df in (odd("match_facts"), home_wins_df):
        for row in models.predict_match_outcomes(fact_df).collect():
            assert all(0 < prob < 1 for prob in row[3:]) and sum(
                row[3:]
            ) == pytest.approx(1)
    untrained = models.predict_match_outcomes(
        odd("match_facts"), "1900-01-01"
    ).collect()
    assert untrained and all(
        row[3:] == pytest.approx([1 / 3] * 3, abs=1e-12) for row in untrained
    )


def test_value_estimates_beat_mean_baseline_without_data_leakage(sample):
    rosters_df = sample("rosters")
    roster_rows = filter_valid_season_rows(rosters_df).collect()
    labeled_rows = [row for row in roster_rows if (row.market_value or 0) > 0]
    train_labels = [
        math.log(row.market_value) for row in labeled_rows if row.start_year < 2011
    ]
    test_labels = {
        row.line_no: math.log(row.market_value)
        for row in labeled_rows
        if row.start_year >= 2011
    }
    estimates = models.estimate_market_values(rosters_df).collect()
    held_out = {
        row.line_no: row.estimated_value
        for row in estimates
        if row.reason == "held_out"
    }
    assert (
        len(estimates) == len(roster_rows) - len(train_labels)
        and held_out.keys() == test_labels.keys()
    )

    error = math.dist(
        test_labels.values(), [math.log(held_out[line_no]) for line_no in test_labels]
    )
    assert error < 0.65 * math.dist(
        test_labels.values(), [np.mean(train_labels)] * len(test_labels)
    )

    masked_value = F.when(F.col("line_no").isin(list(test_labels)), 1).otherwise(
        F.col("market_value")
    )
    masked_estimates_df = models.estimate_market_values(
        rosters_df.withColumn("market_value", masked_value)
    )
    assert_rows(masked_estimates_df, estimates)


def test_value_estimates_are_positive_on_edge_cases_and_null_without_training_data(odd):
    rosters_df = odd("rosters").replace("2011", "2999", "season")
    estimates = models.estimate_market_values(rosters_df).collect()
    assert estimates and all(0 < row.estimated_value < math.inf for row in estimates)
    untrained = models.estimate_market_values(rosters_df, train_before=1000).collect()
    assert untrained and all(row.estimated_value is None for row in untrained)


def test_empty_input_returns_no_forecasts_or_estimates(spark):
    assert_rows(
        models.predict_match_outcomes(make_input_df(spark, "match_facts", [])), []
    )
    assert_rows(models.estimate_market_values(make_input_df(spark, "rosters", [])), [])


def test_style_clusters_explain_most_variance_between_teams(sample):
    teams = models.cluster_playing_styles(sample("match_rows")).toPandas()
    features = teams[list(models.STYLE_METRICS)]
    z_scores = (features - features.mean()) / features.std(ddof=0)
    distances = np.linalg.norm(
        z_scores - z_scores.groupby(teams["style"]).transform("mean"), axis=1
    )
    assert set(teams["style"]) == {1, 2, 3, 4}
    assert teams["distance"].to_numpy() == pytest.approx(distances)
    assert np.sum(distances**2) < 0.2 * np.sum(z_scores.to_numpy() ** 2)


@pytest.mark.parametrize(
    "shots", [[], [5], [5, 5, 5], [1, 2, 3, *[90] * 21], [1, 2, 3, 30, 900]]
)
def test_style_clustering_handles_few_or_identical_teams(spark, shots):
    constant_metrics = {f"{metric}_home": "7" for metric in models.STYLE_METRICS}
    rows = [
        constant_metrics
        | {
            "source_file": "x_2019.csv",
            "scraped_at": CUTOFF_DATE,
            "row_no": 100 * team + game,
        }
        | {
            "match_id": f"{team}/{game}",
            "home_name": f"T{team}",
            "total_shots_home": str(shot_count),
        }
        | {"yellow_cards_home": str(int(game == 0))}
        for team, shot_count in enumerate(shots)
        for game in range(10)
    ]
    teams = models.cluster_playing_styles(
        make_input_df(spark, "match_rows", rows)
    ).collect()
    assert len(teams) == len(shots)
    assert len({team.style for team in teams}) == min(4, len(set(shots)))
    off_centroid_teams = [team for team in teams if team.distance != pytest.approx(0)]
    assert len(off_centroid_teams) == (2 if len(set(shots)) > 4 else 0)
