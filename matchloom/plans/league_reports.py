"""Season- and competition-level reports for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.geo import haversine_km
from matchloom.functions.results import RESULT_AGGREGATES, is_played, result_aggregates
from matchloom.functions.seasons import LEAGUE
from matchloom.functions.text import trimmed
from matchloom.operators.lookup import lookup_join
from matchloom.operators.ranking import compute_dispersion
from matchloom.plans.dimensions import deduplicate_master_list, team_cities
from matchloom.plans.team_reports import get_played_team_matches
from matchloom.sources.tables import read_table, read_tables
from matchloom.sources.workspace import materialize

# Exclusive upper bound of each travel distance band, in kilometres.
TRAVEL_BANDS = {"near": 100, "medium": 500}


def scoring_patterns(fact: DataFrame, seasons: DataFrame) -> DataFrame:
    """Compute outcome shares and goals per played match for each season and competition."""
    totals = (
        fact.where(is_played())
        .groupBy("season_id", "competition")
        .agg(*result_aggregates())
    )
    return totals.join(_get_season_labels(seasons), "season_id", "left").selectExpr(
        "season_id",
        "competition",
        "season",
        "played",
        "goals",
        "home_wins / played AS home_win_share",
        "draws / played AS draw_share",
        "away_wins / played AS away_win_share",
        "goals / played AS goals_per_match",
    )


def results_cube(fact: DataFrame, seasons: DataFrame, teams: DataFrame) -> DataFrame:
    """Aggregate results for every combination of season, competition and the home team's city.

    ``rolled_up`` is the grouping ID bitmask (season = 4, competition = 2, city = 1), which
    distinguishes a subtotal from a null value. The fact table is pre-aggregated per home team
    before the joins and the cube.
    """
    totals = fact.groupBy("season_id", "competition", "id_home_team").agg(
        *result_aggregates()
    )
    season_labels = _get_season_labels(seasons).withColumn("season", trimmed("season"))
    cities = deduplicate_master_list(
        teams.select("line_no", "id_team", "location"), "id_team"
    ).select(F.col("id_team").alias("id_home_team"), trimmed("location").alias("city"))
    dimensions = ["season", "competition", "city"]
    return (
        lookup_join(totals, season_labels, "season_id", keys_like=fact)
        .join(cities, "id_home_team", "left")
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(name).alias(name) for name in RESULT_AGGREGATES),
        )
        .select("rolled_up", *dimensions, *RESULT_AGGREGATES)
    )


def competitive_balance(fact: DataFrame) -> DataFrame:
    """Compute the dispersion of teams' points per match in each league season."""
    matches_by_team = get_played_team_matches(fact, LEAGUE).groupBy(
        "season_id", "id_team"
    )
    points_per_match = matches_by_team.agg(F.avg("points").alias("rate"))
    return compute_dispersion(points_per_match, ["season_id"], "rate").toDF(
        "season_id", "n_teams", "mean_rate", "stddev_rate", "median_rate", "gini"
    )


def results_by_travel_distance(
    fact: DataFrame, teams: DataFrame, cities: DataFrame
) -> DataFrame:
    """Count outcomes by the away team's travel distance, from 'derby' (same location) to 'far'.

    The band is 'unknown' if either team's coordinates are missing or out of range.
    """
    count_columns = ["played", "home_wins", "draws", "away_wins"]
    matches_by_pairing = fact.where(is_played()).groupBy(
        "competition", "id_home_team", "id_away_team"
    )
    locations = team_cities(teams, cities).where(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    )
    locations = materialize(
        locations.selectExpr("id_team", "struct(latitude, longitude) at"), "places"
    )
    pairing_totals = matches_by_pairing.agg(*result_aggregates(*count_columns))
    for side in ("home", "away"):
        join_key = f"id_{side}_team"
        pairing_totals = lookup_join(
            pairing_totals, locations.toDF(join_key, side), join_key, keys_like=fact
        )

    band = F.when(F.col("km").isNull(), "unknown").when(
        F.col("home") == F.col("away"), "derby"
    )
    for name, upper_bound_km in TRAVEL_BANDS.items():
        band = band.when(F.col("km") < upper_bound_km, name)
    return (
        pairing_totals.withColumn("km", haversine_km(F.col("home"), F.col("away")))
        .groupBy("competition", band.otherwise("far").alias("band"))
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.expr("sum(km * played) / sum(played) AS mean_km"),
        )
    )


def _get_season_labels(seasons: DataFrame) -> DataFrame:
    season_labels = seasons.select("line_no", "season_id", "season")
    return deduplicate_master_list(season_labels, "season_id").drop("line_no")


def run_scoring_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcome shares and goals per match by season and competition."""
    return scoring_patterns(*read_tables(spark, data_dir, "match_facts", "seasons"))


def run_results_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute dashboard totals by season, competition and home city."""
    return results_cube(
        *read_tables(spark, data_dir, "match_facts", "seasons", "teams")
    )


def run_competitive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly matched the teams were in each league season."""
    return competitive_balance(read_table(spark, data_dir, "match_facts"))


def run_results_by_travel_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how home advantage varies with the away team's travel distance."""
    tables = read_tables(spark, data_dir, "match_facts", "teams", "cities")
    return results_by_travel_distance(*tables)
