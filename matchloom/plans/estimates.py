"""Approximate dashboard metrics, computed from mergeable sketches and partial aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids
from matchloom.functions.text import trimmed
from matchloom.operators.reshape import union_all
from matchloom.plans.rosters import filter_valid_season_rows
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# HyperLogLog with 2^14 buckets has a standard error of 0.8%.
_HLL_BUCKET_BITS = 14
# A KLL sketch of this size has a rank error of at most about 0.15%.
_QUANTILE_SKETCH_SIZE = 2000


def approx_season_cardinalities(match_facts: DataFrame) -> DataFrame:
    """Estimate the number of distinct matches, teams and pairings per season and overall.

    The overall row, flagged is_total, merges the per-season sketches to avoid a second scan.
    """
    is_valid_pairing = has_known_ids("id_home_team", "id_away_team") & F.expr(
        "id_home_team != id_away_team"
    )
    pairing_hash = F.xxhash64(F.sort_array(F.array("id_home_team", "id_away_team")))
    home_sketch, away_sketch = (
        F.hll_sketch_agg(
            F.when(has_known_ids(team_column), F.col(team_column)), _HLL_BUCKET_BITS
        )
        for team_column in ("id_home_team", "id_away_team")
    )
    sketches = {
        # Hash the id first, since the sketch ignores empty strings.
        "approx_matches": F.hll_sketch_agg(F.xxhash64("id_match"), _HLL_BUCKET_BITS),
        "approx_teams": F.hll_union(home_sketch, away_sketch),
        "approx_pairings": F.hll_sketch_agg(
            F.when(is_valid_pairing, pairing_hash), _HLL_BUCKET_BITS
        ),
    }
    season_sketches = match_facts.groupBy("season_id").agg(
        F.count("*").alias("n_rows"),
        *(sketch.alias(name) for name, sketch in sketches.items()),
    )
    total_sketches = season_sketches.agg(
        F.lit(True).alias("is_total"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketches),
    )
    all_sketches = union_all(
        [season_sketches.withColumn("is_total", F.lit(False)), total_sketches]
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in sketches)
    return all_sketches.select("is_total", "season_id", "n_rows", *estimates)


def approx_market_value_quantiles(rosters: DataFrame) -> DataFrame:
    """Estimate market value quantiles per season and position; the min and max are exact.

    The sketch stores 64-bit integers, so large values lose no precision and each estimate is an
    actual value from its group.
    """
    valid_rosters = filter_valid_season_rows(rosters.dropna(subset="market_value"))
    sketch = F.kll_sketch_agg_bigint("market_value", F.lit(_QUANTILE_SKETCH_SIZE))
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(QUANTILES.values()))
    )
    group_stats = valid_rosters.groupBy(
        "start_year", trimmed("position_name").alias("position_name")
    ).agg(
        F.count("*").alias("n_values"),
        F.min("market_value").alias("lowest_value"),
        F.max("market_value").alias("highest_value"),
        quantiles.alias("quantiles"),
    )
    quantile_columns = {
        name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)
    }
    return group_stats.withColumns(quantile_columns).drop("quantiles")


def approx_frequent_team_names(
    match_rows: DataFrame, min_share: float = 0.00015
) -> DataFrame:
    """Return raw team names with at least ``min_share`` of all mentions (mostly placeholders).

    There are so few distinct names relative to mentions that partial aggregation shuffles no more
    data than a sketch of this precision would, so approx_mentions is an exact count.
    """
    mentions = match_rows.select(
        F.explode(F.array("home_name", "away_name")).alias("raw_name")
    )
    counts = (
        mentions.dropna().groupBy("raw_name").agg(F.count("*").alias("approx_mentions"))
    )
    counts = materialize(counts, "name-counts")
    total_mentions = counts.agg(F.sum("approx_mentions")).first()[0] or 0
    frequent_names = counts.where(
        F.col("approx_mentions") >= min_share * total_mentions
    )
    return frequent_names.withColumn(
        "total_mentions", F.lit(total_mentions).cast("bigint")
    )


def run_approx_season_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct matches, teams and pairings per season and overall."""
    return approx_season_cardinalities(read_table(spark, data_dir, "match_facts"))


def run_approx_market_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market value quantiles per season and position."""
    return approx_market_value_quantiles(read_table(spark, data_dir, "rosters"))


def run_approx_frequent_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent raw team names in the feed, to prioritize for curation."""
    return approx_frequent_team_names(read_table(spark, data_dir, "match_rows"))
