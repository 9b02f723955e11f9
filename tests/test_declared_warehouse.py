"""Tests for the declared warehouse build: table scans and handling of invalid ids."""

import re
from datetime import datetime

import pytest

from matchloom.plans import declared_warehouse
from matchloom.session import settings
from matchloom.sources.sinks import LOSSLESS_CSV_OPTIONS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    find_file_scans,
    recorded_plans,
    write_inputs,
)

# Synthetic data: a duplicate and a missing match id, and ids that are -1, null or orphaned.
MATCHES_CSV = (
    b"id,home,away\nm1,Port,Hill\nm1,Hill,Port\nm2,Hill,Vale\n,Port,Hill\nm3,,Port\n"
)
INPUT_TABLES = {
    "match_files": [("cup/x_2019.csv", datetime(2020, 1, 1), MATCHES_CSV)],
    "teams": [
        (1, "Port", 1, None, 7),
        (2, "Hill", 2, None, 99),
        (3, "Vale", -1, None, 7),
        (4, "Old Harbour", 1, None, None),
    ],
    "stadiums": [
        (1, 7, "Quay", None),
        (2, -1, "Nowhere", None),
        (3, 7, "Quay again", None),
    ],
    "seasons": [(1, 5, "2019-20"), (2, -1, "2020-21"), (3, None, "2021-22")],
    "rosters": [
        (1, "2019-20", "Port", "Ann", None, None, "1", "Keeper"),
        (2, "2019-20", " Port ", "Ann", None, None, "2", " Keeper"),
        (3, "2019-20", None, "Bo", None, None, "3", "Wing"),
        (4, "2019-20", "Hill", "Bo", None, None, "4", None),
    ],
    "scorers": [
        (1, "by_season", None, "5", "Ann", "3", None, 42),
        (2, "by_season", None, "6", "Bo", "2", "Hill", None),
    ],
    "honours": [(1, "cup.csv", "cup", "2019-20", "Port", "1-0", "Vale")],
}


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    """Build the warehouse and return its output tables by name and the executed plans."""
    data_dir = write_inputs(tmp_path_factory.mktemp("inputs"), **INPUT_TABLES)
    output_dir = tmp_path_factory.mktemp("warehouse")
    with settings(spark, LARGE_DATA_SETTINGS), recorded_plans(spark) as plans:
        declared_warehouse.run_build_declared_warehouse(
            spark, data_dir, str(output_dir)
        )
    reader = spark.read.options(**LOSSLESS_CSV_OPTIONS)
    return {
        folder.name: reader.csv(str(folder)) for folder in output_dir.iterdir()
    }, plans


def test_unknown_and_orphaned_ids_become_null(build):
    tables, _ = build
    matches_df = tables["F_Match"].select(
        "id_match", "id_home_team", "id_away_team", "id_stadium"
    )
    assert_rows(
        matches_df,
        [("m1", "1", "2", "7"), ("m2", "2", None, None), ("m3", None, "1", None)],
    )
    assert_rows(
        tables["D_Team"].select("id_team", "stadium_id"), [("1", "7"), ("2", None)]
    )
    assert_rows(tables["F_Champions"].select("winner_id", "runnerup_id"), [("1", None)])
    assert_rows(
        tables["F_TopScorers_By_Season"].select("season_id", "id_team"), [("5", None)]
    )


def test_rows_with_missing_or_duplicate_keys_are_rejected_with_reason(build):
    tables, _ = build
    expected = [
        ("D_Season", "missing_key", 1),
        ("D_Team", "missing_key", 1),
        ("D_Team", "repeated_key", 1),
        ("F_Match", "missing_key", 1),
        ("F_Match", "repeated_key", 1),
        ("F_Team_Player_Season", "missing_id", 2),
        ("F_Team_Player_Season", "repeated_key", 1),
        ("F_TopScorers_By_Season", "missing_key", 1),
    ]
    assert_rows(
        tables["Left_Out_Rows"].groupBy("table_name", "reason").count(), expected
    )


def test_orphaned_foreign_key_in_output_raises(build):
    tables, _ = build
    id_counts = declared_warehouse._count_ids(
        tables | {"D_Stadium": tables["D_Stadium"].limit(0)}
    )
    with pytest.raises(RuntimeError, match="D_Stadium was written without the id 7"):
        declared_warehouse._check_referential_integrity(
            declared_warehouse._aggregate_id_totals(id_counts)
        )


@pytest.mark.parametrize(
    ("table", "most_scans"),
    [("rosters.parquet", 4), ("teams.parquet", 9), ("name-keys-", 16)],
)
def test_table_scan_count_is_bounded(build, table, most_scans):
    _, plans = build
    scans = [
        scan for plan in plans for scan in find_file_scans(plan) if f"/{table}" in scan
    ]
    assert 1 <= len(scans) <= most_scans


def test_resolved_foreign_keys_are_not_rejoined_to_dimensions(build):
    _, plans = build
    resolved_keys = "id_date|id_home_team|id_away_team|winner_id|id_position|id_city"
    assert not re.findall(rf"Join \[({resolved_keys})#", "".join(plans))
