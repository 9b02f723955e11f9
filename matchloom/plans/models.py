"""Rating, prediction and clustering models trained on the warehouse's historical data."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.functions.keys import has_known_ids
from matchloom.functions.results import is_played
from matchloom.functions.text import folded
from matchloom.operators.linear_system import solve
from matchloom.operators.lookup import lookup_join, lookup_join_many
from matchloom.plans.rosters import age_at_season_start, filter_valid_season_rows
from matchloom.plans.standings import unpivot_team_sides
from matchloom.plans.team_reports import team_match_statistics
from matchloom.session import run_concurrently
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

AVERAGE_RATING = 100
STYLE_METRICS = ("ball_possession", "total_shots", "corner_kicks", "yellow_cards")

# Clip goal margins to limit the influence of outliers such as blowouts and mistyped scores.
_MAX_MARGIN = 4
# Pseudo-count of draws per team, which shrinks teams with few matches towards the average.
_PRIOR_DRAWS = 10
# Probability floor, so no outcome gets zero probability however imbalanced the training data.
_LEAST_CHANCE = 1e-4
# Market value factors, coarsest first, each with the row count at which its effect is shrunk by half.
_VALUE_FACTORS = {"age": 5, "position": 5, "club": 3, "player": 1}
_KMEANS_SEEDS = (1, 2, 3)


def compute_team_strength_ratings(
    fact: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each team's rating per season from its results and its opponents' ratings.

    Uses the Colley method, scaled to a mean of 100, which solves one equation per team:
    (2 + played) * rating = 200 + 50 * (wins - losses) + the sum of its opponents' ratings.
    One club can connect all teams in a season, so a large season is distributed across many tasks.
    """
    key_cols = ["season_id", "id_team"]
    matches = fact.where(
        is_played() & has_known_ids("season_id", "id_home_team", "id_away_team")
    )
    edges = (
        unpivot_team_sides(matches.where("id_home_team != id_away_team"))
        .groupBy(*key_cols, "id_opponent")
        .agg(
            F.expr("count(*) AS weight"),
            F.expr("count_if(outcome = 'W') AS wins"),
            F.expr("count_if(outcome = 'L') AS losses"),
        )
    )
    edges = materialize(edges, "pairings")
    team_totals = edges.groupBy(*key_cols).agg(
        F.sum("weight").alias("played"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
    )
    team_totals = materialize(team_totals, "records")
    # Solving for the deviation from the mean removes the constant term from every equation.
    node_exprs = ["season_id AS system", "id_team AS node"]
    deviations = solve(
        team_totals.selectExpr(
            *node_exprs, "2 + played AS diagonal", "50 * (wins - losses) AS target"
        ),
        edges.selectExpr(*node_exprs, "id_opponent AS neighbour", "weight"),
        tolerance,
    )
    ratings = deviations.select("system", "node", AVERAGE_RATING + F.col("solution"))
    return team_totals.join(ratings.toDF(*key_cols, "rating").hint("merge"), key_cols)


def predict_match_outcomes(
    fact: DataFrame, train_before: str = "2009-08-01"
) -> DataFrame:
    """Predict home win, draw and away win probabilities per pairing from ``train_before`` onwards.

    A team's strength is its mean goal margin before that date. A multinomial logistic regression
    maps the strength difference to probabilities. Later matches are excluded from training.
    """
    matches = fact.where(has_known_ids("id_home_team", "id_away_team"))
    is_before_cutoff = F.col("kickoff") < F.lit(train_before).cast("timestamp_ntz")
    margin = F.expr(
        f"greatest(-{_MAX_MARGIN}, least({_MAX_MARGIN}, result_home - result_away))"
    )
    train_df = matches.where(is_before_cutoff & is_played()).withColumn(
        "margin", margin
    )
    team_totals = (
        unpivot_team_sides(train_df)
        .groupBy("id_team")
        .agg(
            F.expr("sum(if(side = 'home', margin, -margin)) AS margins"),
            F.count("*").alias("played"),
        )
    )
    team_totals = materialize(team_totals, "records")

    def with_strength_gap(
        df: DataFrame, n_excluded: int, excluded_margin: Column
    ) -> DataFrame:
        joined_df = lookup_join_many(
            df,
            id_home_team=team_totals.toDF(
                "id_home_team", "home_margins", "home_played"
            ),
            id_away_team=team_totals.toDF(
                "id_away_team", "away_margins", "away_played"
            ),
        ).fillna(0, ["home_margins", "home_played", "away_margins", "away_played"])
        count_offset = _PRIOR_DRAWS - n_excluded
        home_strength = (F.col("home_margins") - excluded_margin) / (
            F.col("home_played") + count_offset
        )
        away_strength = (F.col("away_margins") + excluded_margin) / (
            F.col("away_played") + count_offset
        )
        return joined_df.withColumn("gap", home_strength - away_strength)

    # Use leave-one-out strengths to avoid target leakage and stay consistent with prediction time.
    model = _fit_outcome_model(with_strength_gap(train_df, 1, F.col("margin")))
    pairings = matches.where(~is_before_cutoff).groupBy("id_home_team", "id_away_team")
    pairings = pairings.agg(F.count("*").alias("fixtures"))
    features_df = with_strength_gap(pairings, 0, F.lit(0)).withColumn(
        "features", array_to_vector(F.array("gap"))
    )
    probabilities = F.transform(
        vector_to_array(F.col("probability")),
        lambda p: _LEAST_CHANCE + (1 - 3 * _LEAST_CHANCE) * p,
    )
    return model.transform(features_df).select(
        *pairings.columns,
        *(
            probabilities[label].alias(name)
            for label, name in enumerate(("p_home", "p_draw", "p_away"))
        ),
    )


def _fit_outcome_model(train_df: DataFrame):
    """Fit the model on counts per outcome and gap rounded to 0.01, a few thousand rows at most."""
    grouped = train_df.groupBy(
        F.round("gap", 2).alias("gap"), F.expr("1 - sign(margin) AS label")
    )
    # One pseudo-observation per outcome at gaps of -1 and 1 ensures all three classes are present,
    # and yields uniform probabilities when there is no training data.
    prior_df = train_df.sparkSession.range(3, numPartitions=1).selectExpr(
        "explode(array(-1d, 1d)) AS gap", "double(id) AS label", "1L AS count"
    )
    weighted_df = materialize(
        grouped.count().union(prior_df), "outcome-counts"
    ).coalesce(1)
    regression = LogisticRegression(family="multinomial", weightCol="count", maxIter=30)
    return regression.fit(
        weighted_df.withColumn("features", array_to_vector(F.array("gap")))
    )


def estimate_market_values(rosters: DataFrame, train_before: int = 2011) -> DataFrame:
    """Estimate 'missing' market values, and 'held_out' ones from the year ``train_before`` onwards.

    The log value is modelled as a linear trend over the years plus additive effects for age,
    position, club and player. Each effect is the mean residual after the preceding ones, shrunk
    towards 0 for small groups. Categories unseen in training have no effect.
    """
    features_df = filter_valid_season_rows(rosters).select(
        "line_no",
        "start_year",
        F.ln("market_value").alias("log_value"),
        age_at_season_start().alias("age"),
        folded("position_name").alias("position"),
        folded("team_name").alias("club"),
        F.concat(
            folded("player_name"), F.concat_ws("|", F.lit(""), "birth_date")
        ).alias("player"),
    )
    features_df = materialize(features_df, "valued-lines")
    is_training_row = F.col("log_value").isNotNull() & (
        F.col("start_year") < train_before
    )
    train_df = features_df.where(is_training_row)
    trend = train_df.selectExpr(
        "avg(log_value) AS level",
        "avg(start_year) AS year",
        "coalesce(regr_slope(log_value, start_year), 0) AS slope",
        "min(log_value) AS lowest",
        "max(log_value) AS highest",
    ).first()

    estimate = (
        F.lit(trend.level) + (F.col("start_year") - F.lit(trend.year)) * trend.slope
    )
    effects = {}
    for factor, prior_weight in _VALUE_FACTORS.items():
        effect = F.sum(F.col("log_value") - estimate) / (F.count("*") + prior_weight)
        grouped = lookup_join_many(train_df.dropna(subset=factor), **effects).groupBy(
            factor
        )
        effects[factor] = materialize(
            grouped.agg(effect.alias(f"{factor}_effect")), "effects"
        )
        estimate = estimate + F.coalesce(f"{factor}_effect", F.lit(0.0))

    # Clip to near the training range to limit extrapolation of the trend to distant years.
    clipped = F.least(
        F.greatest(estimate, F.lit(trend.lowest) - 1), F.lit(trend.highest) + 1
    )
    return lookup_join_many(features_df.where(~is_training_row), **effects).select(
        "line_no",
        F.expr("if(log_value IS NULL, 'missing', 'held_out') AS reason"),
        F.exp(clipped).alias("estimated_value"),
    )


def cluster_playing_styles(
    match_rows: DataFrame, n_styles: int = 4, min_readings: int = 10
) -> DataFrame:
    """Cluster teams with enough readings into styles, using k-means on their standardised means.

    ``distance`` is the Euclidean distance from a team's standardised vector to its cluster centroid.
    """
    stats_by_team = team_match_statistics(match_rows, STYLE_METRICS).groupBy(
        "team_name"
    )
    metric_mean = F.when(
        F.sum("readings") >= min_readings, F.sum("total") / F.sum("readings")
    )
    team_means = materialize(
        stats_by_team.pivot("metric", STYLE_METRICS).agg(metric_mean).dropna(),
        "team-means",
    )
    moments = team_means.select(
        *(
            F.struct(F.avg(name), F.stddev_pop(name)).alias(name)
            for name in STYLE_METRICS
        )
    ).first()
    z_scores = [
        (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(STYLE_METRICS, moments)
    ]
    points = team_means.withColumn("point", F.array(*z_scores))
    clustered_df = materialize(_assign_styles(points, n_styles), "team-styles")

    dims = range(len(STYLE_METRICS))
    centroids = clustered_df.groupBy("style").agg(
        F.array(*(F.avg(F.col("point")[dim]) for dim in dims)).alias("centre")
    )
    distance = F.sqrt(
        sum((F.col("point")[dim] - F.col("centre")[dim]) ** 2 for dim in dims)
    )
    return lookup_join(clustered_df, centroids, "style").select(
        "team_name", *STYLE_METRICS, "style", distance.alias("distance")
    )


def _assign_styles(points: DataFrame, n_styles: int) -> DataFrame:
    """Add a 1-based ``style``, using the best of several k-means runs to avoid poor local minima."""
    distinct_points = sorted(
        row.point for row in points.select("point").distinct().take(n_styles + 1)
    )
    if len(distinct_points) <= n_styles:
        point_index = F.array_position(
            nested_literal(distinct_points, "array<array<double>>"), F.col("point")
        )
        return points.withColumn("style", point_index.cast("int"))
    features_df = points.withColumn("features", array_to_vector(F.col("point")))
    # Each extreme outlier can consume an initialisation step, so allow one step per cluster.
    estimators = (
        KMeans(k=n_styles, initSteps=n_styles, seed=seed) for seed in _KMEANS_SEEDS
    )
    fit_tasks = (partial(estimator.fit, features_df) for estimator in estimators)
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).select(
        *points.columns, F.expr("prediction + 1 AS style")
    )


def run_team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team per season, adjusting for opponent strength."""
    return compute_team_strength_ratings(read_table(spark, data_dir, "match_facts"))


def run_predict_match_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict outcomes for later pairings from historical results."""
    return predict_match_outcomes(read_table(spark, data_dir, "match_facts"))


def run_estimate_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing market values, and those of the latest seasons for holdout validation."""
    return estimate_market_values(read_table(spark, data_dir, "rosters"))


def run_cluster_playing_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four playing styles by their match statistics."""
    return cluster_playing_styles(read_table(spark, data_dir, "match_rows"))
