"""Tests for incremental loads, audits and catalog registration, including failures and reruns."""

import pytest

from matchloom.plans.appending import IncrementalWarehouse, run_append_to_warehouse
from matchloom.plans.standings import team_season_stats
from matchloom.plans.warehouse_audit import audit_built_warehouse
from matchloom.plans.warehouse_catalog import (
    get_all_time_records,
    register_warehouse,
    run_register_warehouse_catalog,
)
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.versioned import VersionedTable
from tests.small_league import SMALL_LEAGUE
from tests.support import assert_rows, make_input_df, write_files, write_inputs


def test_retry_completes_interrupted_load(spark, tmp_path, monkeypatch):
    data_dir = write_inputs(tmp_path, **SMALL_LEAGUE)
    original_apply = VersionedTable.apply

    def fail_after_second_fact_write(self, changes, version):
        original_apply(self, changes, version)
        if version == 2 and self.folder.endswith("F_Match"):
            raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="the test"):
        patch.setattr(VersionedTable, "apply", fail_after_second_fact_write)
        run_append_to_warehouse(spark, data_dir, f"{data_dir}/out")
    warehouse = IncrementalWarehouse(spark, f"{data_dir}/out")
    all_files_df = read_table(spark, data_dir, "match_files")
    with pytest.raises(ValueError, match="number 2"):
        warehouse.append(all_files_df, load_no=3)
    for _ in range(2):
        assert_rows(warehouse.append(all_files_df, load_no=2), [(4, "Alba")])

    fact_df = warehouse.table("F_Match").read()
    assert (fact_df.count(), warehouse.table("D_Team").read().count()) == (4, 4)
    assert_rows(
        warehouse.table("F_Team_Season").read(), team_season_stats(fact_df).collect()
    )
    assert_rows(
        warehouse.table("Rejected_Files").changes(1),
        [("cup/broken.csv", "unclosed_quote")],
    )


def test_audit_reports_orphan_and_loads_parent_tables_first(spark, tmp_path):
    # Synthetic warehouse in which the duplicate row that sorts first is in the later part file.
    warehouse_files = {
        "D_Team/part-0.csv": "id_team,team_name\n5000000000,Port\n10,Hill",
        "D_Team/part-1.csv": "id_team,team_name\n9,Hill",
        "D_Season/part-0.csv": f"season_id,season,era\n1,2004-05,{'x' * 51}",
        "F_Match/part-0.csv": "id_match,id_home_team,id_away_team\na,5000000000,9\nb,10,-1",
    }
    events = []

    class RecordingOutputFolder(OutputFolder):
        def write(self, name, rows):
            events.append(f"start {name}")
            result = super().write(name, rows)
            events.append(f"end {name}")
            return result

    output = RecordingOutputFolder(spark, str(tmp_path / "loaded"))
    report_df, passed = audit_built_warehouse(
        write_files(tmp_path / "built", warehouse_files), output
    )
    assert not passed and report_df.count() == 9
    assert_rows(
        output.read("Rejected_Rows").select("table_name", "row_index", "verdict"),
        [
            ("D_Team", 1, "duplicate_key"),
            ("D_Season", 0, "bad_type"),
            ("F_Match", 1, "orphan"),
        ],
    )
    for parent in ("D_Team", "D_Season", "D_Stadium", "D_Competition", "D_Date"):
        assert events.index(f"end {parent}") < events.index("start F_Match")


def test_tables_can_be_reregistered_and_view_reflects_inserts(spark, tmp_path):
    def get_points(session):
        return get_all_time_records(session, "again").select("id_team", "points")

    data_dir = write_inputs(tmp_path, **SMALL_LEAGUE)
    for _ in range(2):
        run_register_warehouse_catalog(
            spark, data_dir, f"{data_dir}/out", namespace="league"
        )
    register_warehouse(spark, "again", f"{data_dir}/out")
    other_session = spark.newSession()
    assert_rows(get_points(other_session), [(1, 9), (2, 4), (3, 1)])
    new_match_df = make_input_df(
        spark, "match_facts", [("g", None, 3, 2, "cup", 10, None, None, None, 1, 0)]
    )
    new_match_df.write.insertInto("again.F_Match")
    assert_rows(get_points(other_session), [(1, 9), (2, 4), (3, 4)])
