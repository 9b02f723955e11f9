"""Test the physical plans of the queries that process the largest tables."""

import re

import pytest

from matchloom.operators.lookup import lookup_join
from matchloom.plans.standings import team_season_stats
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize
from tests.support import (
    JOBS,
    assert_rows,
    get_executed_plan,
    find_file_scans,
    recorded_plans,
)


def test_standings_use_one_pruned_scan_and_one_shuffle(spark, data_root):
    fact_df = read_table(spark, f"{data_root}/sf0.001", "match_facts")
    plan = get_executed_plan(team_season_stats(fact_df))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert "PushedFilters: [IsNotNull(season_id)" in plan and "venue" not in plan
    assert "partial_sum" in plan


@pytest.mark.parametrize(
    "job_name", ["stage_matches", "match_sides", "match_file_manifest", "audit_types"]
)
def test_row_level_jobs_do_not_shuffle(spark, data_root, job_name):
    assert "Exchange" not in get_executed_plan(
        JOBS[job_name](spark, f"{data_root}/sf0.001")
    )


@pytest.mark.parametrize(
    "job_name",
    ["resolve_team_names", "suggest_team_aliases", "team_streaks", "team_performance"],
)
def test_large_tables_avoid_broadcast_cross_join_single_partition_and_python_udfs(
    spark, data_root, as_if_large, job_name
):
    with recorded_plans(spark) as plans:
        JOBS[job_name](spark, f"{data_root}/sf0.001").collect()
    assert plans
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas", "".join(plans)
    )


def test_fact_match_scans_match_rows_at_most_four_times(spark, data_root, as_if_large):
    with recorded_plans(spark) as plans:
        JOBS["fact_match"](spark, f"{data_root}/sf0.001").collect()
    scans = [
        scan
        for plan in plans
        for scan in find_file_scans(plan)
        if "match_rows.parquet" in scan
    ]
    assert 1 <= len(scans) <= 4


@pytest.mark.parametrize(("n_rows", "is_sent"), [(200_000, False), (4_000_000, True)])
def test_lookup_join_broadcasts_medium_table_only_for_much_larger_input(
    spark, n_rows, is_sent
):
    lookup_df = materialize(
        spark.range(200_000).selectExpr("id", "xxhash64(id) AS value"), "test"
    )
    df = spark.range(n_rows).selectExpr("id % 200000 AS id", "xxhash64(id) AS own")
    result_df = lookup_join(materialize(df, "test"), lookup_df, "id")
    result_df = result_df.selectExpr("count_if(value = xxhash64(id))")
    assert_rows(result_df, [(n_rows,)])
    assert ("BroadcastExchange" in get_executed_plan(result_df)) == is_sent
