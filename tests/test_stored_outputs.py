"""Test the side outputs that jobs write and how jobs behave when rerun."""

from datetime import datetime

from pyspark.sql import functions as F

from matchloom.plans.dimensions import extend_team_dimension, run_extend_team_dimension
from matchloom.plans.export_load import run_load_warehouse_exports
from matchloom.plans.rosters import run_fact_roster
from matchloom.plans.updates import (
    MergedMatches,
    reload_rescraped_files,
    open_rescrape_store,
    run_merge_match_updates,
)
from tests.support import assert_rows, make_input_df, write_inputs


def scraped(row_no, day, source_file="a.csv", **fields):
    return dict(
        row_no=row_no,
        scraped_at=datetime(2020, 1, day),
        source_file=source_file,
        **fields,
    )


def test_extend_team_dimension_reports_added_teams_and_is_idempotent(spark, tmp_path):
    rows = [
        scraped(1, 1, home_name="Zeta", away_name="us port"),
        scraped(2, 1, home_name="Yew"),
    ]
    data_dir = write_inputs(
        tmp_path, match_rows=rows, teams=[(1, "US Port", 4), (2, None, 8)]
    )
    members_df = run_extend_team_dimension(spark, data_dir, f"{data_dir}/out")
    assert_rows(
        spark.read.parquet(f"{data_dir}/out/Added_Teams"), [(9, "Yew"), (10, "Zeta")]
    )
    teams_df = members_df.withColumn("line_no", members_df.id_team)
    rerun_df = extend_team_dimension(
        make_input_df(spark, "match_rows", rows), teams_df
    ).members
    assert_rows(
        rerun_df.select("id_team", "is_new"), [(4, False), (9, False), (10, False)]
    )


def test_rejected_roster_lines_report_missing_ids(spark, tmp_path):
    valid_line = dict(
        season="2010/11", team_name="US Port", player_name="Ada", position_name="Back"
    )
    lines = [
        valid_line | {"line_no": 1},
        valid_line | {"line_no": 2, "team_name": "Zeta"},
        valid_line
        | {"line_no": 3, "season": "1900", "player_name": " ", "position_name": None},
    ]
    data_dir = write_inputs(
        tmp_path, rosters=lines, teams=[(1, "US Port", 4)], seasons=[(1, 30, "2010-11")]
    )
    fact_df = run_fact_roster(spark, data_dir, f"{data_dir}/out")
    assert_rows(fact_df, [(30, 4, 1, 2010, None, 1, None)])
    rejected_df = spark.read.parquet(f"{data_dir}/out/Rejected_Roster_Lines")
    expected = [(2, "id_team"), (3, "season_id,id_player,id_position")]
    assert_rows(rejected_df.select("line_no", "missing_ids"), expected)


def test_export_load_cascades_rejections_and_is_idempotent(spark, tmp_path):
    exports = {
        "D_City": "id_city,city_name,latitude\n1,Port,1.5\n2,Nord,north\n",
        "D_Team": "id_team,team_name,id_city\n1,A,1.0\n2,B,2\n1.0,C,\n4,,1\n5,D,-1\n",
        "F_Match": "id_match,id_home_team\nm1,1\nm2,2\n",
    }
    files = [
        (f"x/warehouse_output/{name}.csv", text.encode())
        for name, text in exports.items()
    ]
    data_dir = write_inputs(tmp_path, export_files=files)
    for _ in range(2):
        run_load_warehouse_exports(spark, data_dir, f"{data_dir}/out")
    teams_df = spark.read.parquet(f"{data_dir}/out/D_Team").drop("folder")
    assert_rows(teams_df, [(1, "A", 1, None), (5, "D", None, None)])
    rejected_df = spark.read.parquet(f"{data_dir}/out/Rejected_Rows")
    assert_rows(
        rejected_df.select("table_name", "row_index", "verdict"),
        [
            ("D_City", 1, "bad_type"),
            ("D_Team", 1, "orphan"),
            ("D_Team", 2, "duplicate_key"),
            ("D_Team", 3, "missing_value"),
            ("F_Match", 1, "orphan"),
        ],
    )


def test_merge_rerun_changes_only_merge_action(spark, tmp_path):
    rows = [
        scraped(1, 9, match_id="old", result_home="2"),
        scraped(2, 1, match_id="old", result_home="5"),
        scraped(3, 1, match_id="new"),
        scraped(4, 1, match_id=" "),
    ]
    facts = [{"id_match": match_id} for match_id in ("old", "old", "other", "other")]
    data_dir = write_inputs(tmp_path, match_rows=rows, match_facts=facts)
    for action in ("inserted", "updated"):
        merged_df = run_merge_match_updates(spark, data_dir, f"{data_dir}/out")
        assert_rows(
            merged_df.select("id_match", "result_home", "merge_action"),
            [
                ("old", 2, "updated"),
                ("new", None, action),
                *[("other", None, "kept")] * 2,
            ],
        )
    assert_rows(
        spark.read.parquet(f"{data_dir}/out/Rows_Without_Id").select("row_no"), [(4,)]
    )


def test_newer_scrape_replaces_only_rows_from_same_source_file(spark, tmp_path):
    store = open_rescrape_store(spark, str(tmp_path))
    batches = [
        ([scraped(1, 5), scraped(2, 5), scraped(3, 5, "b.csv")], [1, 2, 3]),
        ([scraped(4, 9), scraped(5, 1, "b.csv")], [3, 4]),
        ([scraped(6, 9)], [3, 4, 6]),
    ]
    for batch_id, (rows, expected_row_nos) in enumerate(batches):
        for _ in range(2):
            store.apply(make_input_df(spark, "match_rows", rows), batch_id)
        assert_rows(
            store.read().select("row_no"), [(row_no,) for row_no in expected_row_nos]
        )


def test_reload_processes_new_rows_incrementally(spark, tmp_path):
    store = open_rescrape_store(spark, str(tmp_path))
    rows = [scraped(1, 5), scraped(2, 5, "b.csv"), scraped(3, 1)]
    rows += [scraped(4, 5), scraped(5, 6, "b.csv")]
    for n_rows, expected_row_nos in ((3, [1, 2]), (5, [1, 4, 5]), (5, [1, 4, 5])):
        reload_rescraped_files(store, make_input_df(spark, "match_rows", rows[:n_rows]))
        assert_rows(
            store.read().select("row_no"), [(row_no,) for row_no in expected_row_nos]
        )


def test_small_merges_write_only_upserted_rows(spark, tmp_path):
    matches = MergedMatches(spark, str(tmp_path))
    template_df = make_input_df(spark, "match_facts", [("",)])
    matches.create(
        template_df.crossJoin(spark.range(50_000)).withColumn(
            "id_match", F.expr("md5(string(id))")
        )
    )
    for row_no in range(18):
        matches.merge(
            make_input_df(spark, "match_rows", [scraped(row_no, 1, match_id="new")])
        )
    assert (
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()
        == 50_000 + 18
    )
    assert_rows(
        matches.read().groupBy("merge_action").count(),
        [("kept", 50_000), ("updated", 1)],
    )
