"""Tests that every job with reference SQL returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchloom.session import settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    JOBS,
    assert_job_matches_sql,
    get_reference_sql,
    write_inputs,
)

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]

# Jobs that iterate, write tables or compute totals, for which empty input is an edge case.
SENSITIVE_TO_EMPTY_INPUT = """
    audit_not_null build_warehouse club_identity_clusters dim_date export_facts_csv
    extend_team_dimension follow_alias_chains ingest_arriving_files load_warehouse_exports
    merge_match_updates publish_warehouse_database reload_rescraped_files results_cube
    stream_distinct_results stream_live_standings stream_weekly_goals union_match_columns
    write_partitioned_facts append_to_warehouse build_declared_warehouse conform_dimension_files
    register_warehouse_catalog""".split()


def run_comparisons_concurrently(request, spark, data_dir):
    """Run the requesting test class's comparisons in a thread pool; return futures by job name."""
    tests = [item for item in request.session.items if item.cls is request.cls]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_job_matches_sql, spark, name, data_dir)
            for name in (test.callspec.params["job_name"] for test in tests)
        }


class TestOnSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, data_root):
        return run_comparisons_concurrently(request, spark, f"{data_root}/sf0.01")

    @pytest.mark.parametrize("job_name", JOBS_WITH_REFERENCE_SQL)
    def test_job(self, comparisons, job_name):
        assert comparisons[job_name].result()


class TestOnOddTablesAsIfLarge:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, tmp_path_factory):
        data_dir = write_inputs(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=0)
        )
        with settings(spark, LARGE_DATA_SETTINGS):
            return run_comparisons_concurrently(request, spark, data_dir)

    @pytest.mark.parametrize("job_name", JOBS_WITH_REFERENCE_SQL)
    def test_job(self, comparisons, job_name):
        assert comparisons[job_name].result()


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, tmp_path_factory):
        return run_comparisons_concurrently(
            request, spark, write_inputs(tmp_path_factory.mktemp("empty"))
        )

    @pytest.mark.parametrize("job_name", SENSITIVE_TO_EMPTY_INPUT)
    def test_job(self, comparisons, job_name):
        comparisons[job_name].result()
