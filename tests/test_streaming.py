"""Test streaming jobs across micro-batches, failures and restarts."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from matchloom.sources.tables import INPUT_SCHEMAS
from matchloom.sources.versioned import VersionedTable
from matchloom.streaming import jobs
from matchloom.streaming.jobs import (
    FileIngestionJob,
    DistinctResultsJob,
    LiveStandingsJob,
)
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    JOBS,
    assert_rows,
    find_file_scans,
    make_input_df,
    recorded_plans,
    run_sql,
    get_reference_sql,
    write_files,
    write_inputs,
)


def test_live_standings_apply_corrections_and_ignore_stale_versions(spark, tmp_path):
    def run_batch(row_no, day, home_goals):
        row = {
            "row_no": row_no,
            "scraped_at": datetime(2020, 1, day),
            "source_file": "cup/x_2019.csv",
            "match_id": "m",
            "home_name": "A",
            "away_name": "B",
            "result_home": home_goals,
            "result_away": "1",
        }
        source_dir = str(tmp_path / "feed")
        make_input_df(spark, "match_rows", [row]).write.parquet(
            source_dir, mode="append"
        )
        job = LiveStandingsJob(spark, str(tmp_path / "job"))
        stream_df = spark.readStream.schema(INPUT_SCHEMAS["match_rows"]).parquet(
            source_dir
        )
        job.start(stream_df).awaitTermination()
        return job.result().select("team_name", "played", "points")

    assert_rows(run_batch(1, 5, "2"), [("A", 1, 3), ("B", 1, 0)])
    assert_rows(run_batch(2, 7, "1"), [("A", 1, 1), ("B", 1, 1)])
    assert_rows(run_batch(3, 6, "0"), [("A", 1, 1), ("B", 1, 1)])
    assert_rows(run_batch(4, 8, "w/o"), [])


def test_distinct_results_job_deduplicates_across_batches(spark, tmp_path):
    source_dir = str(tmp_path / "feed")
    for scores in (["1", "1.0"], ["2"], [" 1", "2", "3"]):
        rows = [
            {"match_id": "m", "result_home": score, "result_away": "0"}
            for score in scores
        ]
        make_input_df(spark, "match_rows", rows).coalesce(1).write.parquet(
            source_dir, mode="append"
        )
    reader = spark.readStream.schema(INPUT_SCHEMAS["match_rows"]).option(
        "maxFilesPerTrigger", 1
    )
    job = DistinctResultsJob(spark, str(tmp_path / "job"))
    query = job.start(reader.parquet(source_dir), every="10 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [("m", 1, 0), ("m", 2, 0), ("m", 3, 0)])


def test_new_files_are_ingested_exactly_once(spark, tmp_path):
    def write_and_ingest(files):
        source_dir = write_files(tmp_path / "matches", files)
        return FileIngestionJob(spark, str(tmp_path / "job")).catch_up(source_dir)

    write_and_ingest({"_old/cup/_a_2019.csv": "home,away\nA,B\n", "cup/empty.csv": ""})
    result = write_and_ingest(
        {"cup/b_2020.csv": "away,home\nC,D\n", "cup/c_2020.csv": "home\nA,B\n"}
    )
    staged_df = result.matches.select("season", "home_team_name")
    assert_rows(staged_df, [("2019-20", "A"), ("2020-21", "D")])
    expected_rejected = [
        ("matches/cup/c_2020.csv", "long_row"),
        ("matches/cup/empty.csv", "empty"),
    ]
    assert_rows(result.rejected, expected_rejected)


@pytest.mark.parametrize(
    "job_name", [name for name in JOBS if name.startswith("stream_")]
)
def test_batch_failing_after_write_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, job_name
):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables(seed=2))
    original_apply = VersionedTable.apply

    def apply_then_fail(self, changes, version):
        original_apply(self, changes, version)
        if version == 1:
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the test"
    ):
        patch.setattr(VersionedTable, "apply", apply_then_fail)
        JOBS[job_name](spark, data_dir, f"{data_dir}/job")
    result_df = JOBS[job_name](spark, data_dir, f"{data_dir}/job")
    assert_rows(result_df, run_sql(get_reference_sql(job_name), data_dir)[1])


def test_completed_backfill_rerun_emits_no_new_rows(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables(seed=2))
    first_run_rows = JOBS["stream_distinct_results"](
        spark, data_dir, f"{data_dir}/job"
    ).collect()
    assert_rows(
        JOBS["stream_distinct_results"](spark, data_dir, f"{data_dir}/job"),
        first_run_rows,
    )


@pytest.mark.parametrize(
    "job_name", [name for name in JOBS if "streaming" in JOBS[name].__module__]
)
def test_backfill_processes_appended_rows_and_raises_on_deleted_rows(
    spark, tmp_path, job_name
):
    full_tables = generate_edge_case_tables(seed=2)
    initial_tables = {name: rows[:3] for name, rows in full_tables.items()} | {
        "teams": full_tables["teams"]
    }
    full_tables["match_facts"] += initial_tables["match_facts"]

    def run_job(tables):
        return JOBS[job_name](
            spark, write_inputs(tmp_path, **tables), str(tmp_path / "job")
        )

    run_job(initial_tables)
    assert_rows(
        run_job(full_tables), run_sql(get_reference_sql(job_name), str(tmp_path))[1]
    )
    with pytest.raises(ValueError, match="have left the table"):
        run_job(initial_tables)


def test_single_row_batch_updates_only_affected_state(spark, tmp_path):
    def run_batch(row_nos):
        common_fields = {
            "scraped_at": datetime(2020, 1, 1),
            "source_file": "cup/x_2019.csv",
        }
        rows = [
            common_fields
            | {
                "row_no": row_no,
                "match_id": str(row_no % 100),
                "home_name": str(row_no % 100),
            }
            | {"result_home": str(row_no), "result_away": "0"}
            for row_no in row_nos
        ]
        make_input_df(spark, "match_rows", rows).write.parquet(
            source_dir, mode="append"
        )
        query = job.start(
            spark.readStream.schema(INPUT_SCHEMAS["match_rows"]).parquet(source_dir)
        )
        query.awaitTermination()
        return query.lastProgress["stateOperators"][0]

    source_dir = str(tmp_path / "feed")
    job = LiveStandingsJob(spark, str(tmp_path / "job"))
    run_batch(range(100))
    with recorded_plans(spark) as plans:
        state_metrics = run_batch([100])
    assert state_metrics["numRowsUpdated"] == 1 and state_metrics["numRowsTotal"] > 80
    assert not any(
        job.folder in scan for plan in plans for scan in find_file_scans(plan)
    )
    assert VersionedTable(spark, f"{job.folder}/Standings").changes(1).count() == 1


def stream_scraped_batch(spark, tmp_path, *overrides):
    """Stream one batch and return the standings. Each row overrides a synthetic 2-1 win of A over B."""
    defaults = {
        "row_no": 1,
        "scraped_at": datetime(2020, 1, 1),
        "source_file": "cup/x_2019.csv",
    }
    defaults |= {"match_id": "m", "home_name": "A", "away_name": "B"}
    defaults |= {"result_home": "2", "result_away": "1"}
    source_dir = str(tmp_path / "feed")
    job = LiveStandingsJob(spark, str(tmp_path / "job"))
    batch_df = make_input_df(
        spark, "match_rows", [defaults | override for override in overrides]
    )
    batch_df.coalesce(1).write.parquet(source_dir, mode="append")
    job.start(
        spark.readStream.schema(batch_df.schema).parquet(source_dir)
    ).awaitTermination()
    return job.result().select("team_name", "played", "points")


def test_unchanged_rescrape_writes_no_changes_but_supersedes_older_versions(
    spark, tmp_path
):
    stream_scraped_batch(spark, tmp_path, {})
    stream_scraped_batch(spark, tmp_path, {"row_no": 3})
    assert VersionedTable(spark, str(tmp_path / "job/Standings")).changes(1).isEmpty()
    standings_df = stream_scraped_batch(
        spark, tmp_path, {"row_no": 2, "result_home": "0"}
    )
    assert_rows(standings_df, [("A", 1, 3), ("B", 1, 0)])


def test_live_standings_handle_nulls_duplicate_ids_and_special_characters(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(jobs, "_SHARDS_PER_PARTITION", 1)
    # Synthetic team name containing JSON delimiters and characters that need escaping.
    special_name = '"},{\n\\𝔉]'
    standings_df = stream_scraped_batch(
        spark,
        tmp_path,
        {},
        {},
        {"result_home": "0"},
        {"home_name": None},
        {"match_id": None},
        {"match_id": " "},
        {"match_id": "no season", "source_file": "cup/x.csv"},
        {
            "match_id": "odd",
            "scraped_at": None,
            "home_name": special_name,
            "away_name": None,
        },
        *(
            {"match_id": str(n), "home_name": "C", "away_name": "D"}
            for n in range(3000)
        ),
    )
    expected = [
        ("A", 1, 3),
        ("B", 1, 0),
        ("C", 3000, 9000),
        ("D", 3000, 0),
        (special_name, 1, 3),
    ]
    assert_rows(standings_df, expected)


def test_correction_retracts_result_stored_with_full_column_names(
    spark, tmp_path, monkeypatch
):
    original_versions = LiveStandingsJob._versions
    full_name_fields = {
        name: (name, data_type) for name, (_, data_type) in jobs._COUNTED.items()
    }

    def versions_with_full_names(self, stream):
        with monkeypatch.context() as patch:
            patch.setattr(jobs, "_COUNTED", full_name_fields)
            return original_versions(self, stream)

    with monkeypatch.context() as patch:
        patch.setattr(LiveStandingsJob, "_versions", versions_with_full_names)
        stream_scraped_batch(spark, tmp_path, {})
    standings_df = stream_scraped_batch(
        spark, tmp_path, {"row_no": 2, "result_home": "0"}
    )
    assert_rows(standings_df, [("A", 1, 0), ("B", 1, 3)])
