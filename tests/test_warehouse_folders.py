"""End-to-end tests for building, validating and loading a warehouse from directories via the CLI.

All clubs, players and malformed files are synthetic test data.
"""

import csv
from datetime import date
from decimal import Decimal

import pytest

from matchloom.cli import VALIDATION_FAILED, main
from matchloom.plans.dimensions import dim_stadium_from_master
from matchloom.plans.master_lists import read_master_lists
from matchloom.plans.scorers import top_scorers_all_time
from matchloom.session import settings
from matchloom.sources.database import embedded_database
from matchloom.sources.tables import create_empty_table
from tests.support import assert_rows, write_files

MATCH_FILES = {
    "matches/ligue_1/north_1_2019_2020.csv": (
        "matchId,status,date,home.name,away.name,result.home,result.away,information.venue\n"
        'm1,FINISHED,08.09.2019 16:00,US Port,ETOILE NORD,2,0,"Quay, East"\n'
        "m2,,15.09.2019 16:00,Zeta,US Port\n"
    ),
    "matches/cup/north_2019.csv": (
        "Away Team,Home Team,Away Score,Home Score\r\nZeta,Étoile Nord,1,1".encode(
            "latin-1"
        )
    ),
    "matches/cup/broken_2019.csv": 'home,away\n"US Port,Zeta\n',
    "matches/cup/empty_2019.csv": "",
    "matches/cup/north_2018.csv.bak": "home,away\nOld,Copy",
    "matches/notes.txt": "not a match file",
}
MASTER_LISTS = {
    "D_Team.csv": "Team_ID,Name,Ville,Stade_ID\n7,US Port,Port,3\n9,Étoile Nord,Nord,-1\n",
    "D_Season.csv": "season_id,season,Era.Name\n40,2019-20,After\n40,1900-01,x\n",
    "D_Stadium.csv": "id_stadium,stadium_name\n3,Quay\n8,Meadow\n3,Old Quay\n",
    "D_Competition.csv": "Name\nligue_1\ncup\n",
    "Team_Aliases.csv": "alias,canonical\nOld Port,US Port\n",
    "D_TopScorers_AllTime.csv": 'Name,Goals,Team\nAda Kem,13[a],"Old Port (9), Zeta (4)"\n',
    "D_TopScorers_By_Season.csv": "season_id,name,goals,team,id_team\n40,Bo Sur,7.0,Nowhere,9\n",
    "D_Champions.csv": "Saison,Champion.Name,Champion.Name\n2019–20, US Port ,x\n",
}


def read_csv_table(table_dir, *columns):
    rows = []
    for part_file in table_dir.glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += [
                tuple(row[name] for name in columns) for row in csv.DictReader(file)
            ]
    return sorted(rows)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("build")
    source_dir = write_files(root / "data", MATCH_FILES | MASTER_LISTS)
    assert main(["build", source_dir, str(root / "out"), "--keep-stadium-ids"]) == 0
    return root / "out"


def test_build_preserves_master_ids_and_appends_late_arriving_teams(built):
    teams = read_csv_table(built / "D_Team", "id_team", "team_name", "stadium_id")
    assert teams == [
        ("10", "Zeta", ""),
        ("7", "US Port", "3"),
        ("9", "Étoile Nord", ""),
    ]
    key_cols = (
        "id_match id_date id_home_team id_away_team id_competition season_id id_stadium"
    )
    assert read_csv_table(
        built / "F_Match", *key_cols.split(), "result_home", "venue"
    ) == [
        ("0", "-1", "9", "10", "2", "40", "", "1", ""),
        ("m1", "1", "7", "9", "1", "40", "3", "2", "Quay, East"),
        ("m2", "2", "10", "7", "1", "40", "", "", ""),
    ]
    standings = read_csv_table(
        built / "F_Team_Season", "id_team", "matches_total", "points"
    )
    assert standings == [("10", "2", "1"), ("7", "2", "3"), ("9", "2", "1")]


def test_build_writes_other_master_lists_and_reports_rejected_files(built):
    seasons = read_csv_table(built / "D_Season", "season_id", "season", "Era.Name")
    assert seasons == [("40", "2019-20", "After")]
    stadiums = read_csv_table(built / "D_Stadium", "id_stadium", "stadium_name")
    assert stadiums == [("3", "Quay"), ("8", "Meadow")]
    scorer_cols = ("player_name", "id_team", "goals")
    assert read_csv_table(built / "D_TopScorers_AllTime", *scorer_cols) == [
        ("Ada Kem", "7", "0")
    ]
    assert read_csv_table(built / "D_TopScorers_By_Season", *scorer_cols) == [
        ("Bo Sur", "9", "7")
    ]
    champions = read_csv_table(
        built / "D_Champions", "Saison", "Champion.Name", "column_3"
    )
    assert champions == [("2019–20", " US Port ", "x")]
    assert read_csv_table(built / "Rejected_Files", "file_path", "verdict") == [
        ("matches/cup/broken_2019.csv", "unclosed_quote"),
        ("matches/cup/empty_2019.csv", "empty"),
        ("matches/cup/north_2018.csv.bak", "ignored"),
    ]


def test_built_warehouse_validates_and_loads(spark, built, tmp_path):
    assert main(["validate", str(built)]) == 0
    with embedded_database(spark) as database:
        with settings(spark, {"spark.matchloom.database.url": database.url}):
            assert main(["load", str(built), str(tmp_path), "--publish"]) == 0
        assert (
            database.count("F_Match") == 3
            and database.count("D_Date", '"YEAR" = 2019') == 2
        )
    assert spark.read.parquet(str(tmp_path / "F_Match")).count() == 3
    dates_df = spark.read.parquet(str(tmp_path / "D_Date")).select("date", "time")
    assert_rows(
        dates_df, [(date(2019, 9, 8), "16:00:00"), (date(2019, 9, 15), "16:00:00")]
    )
    team_season_df = spark.read.parquet(str(tmp_path / "F_Team_Season")).where(
        "id_team = 7"
    )
    assert_rows(team_season_df.select("goals_per_match"), [(Decimal("1.000000"),)])


def test_rebuild_without_master_lists_overwrites_all_previous_output(spark, tmp_path):
    stale = {
        "D_Team/part-0.csv": "team_name,id_team\nGone,99",
        "D_Champions/part-0.csv": "a\n1",
    }
    output_dir = write_files(tmp_path / "out", stale)
    source_dir = write_files(tmp_path / "data", MATCH_FILES)
    assert (
        main(
            [
                "build",
                source_dir,
                output_dir,
                "--missing-score",
                "-1",
                "--ids-with-path",
            ]
        )
        == 0
    )
    teams = read_csv_table(tmp_path / "out/D_Team", "id_team", "team_name")
    assert teams == [
        ("1", "ETOILE NORD"),
        ("2", "US Port"),
        ("3", "Zeta"),
        ("4", "Étoile Nord"),
    ]
    matches = read_csv_table(tmp_path / "out/F_Match", "id_match", "result_home")
    assert matches == [("m1", "2"), ("m2", "-1"), ("matches/cup/north_2019.csv#0", "1")]
    assert read_csv_table(tmp_path / "out/D_Champions", "a") == []


def test_build_writes_nothing_without_readable_match_files(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "data", {"matches/cup/a_2019.csv": "home\n1,2\n"}
    )
    assert main(["build", source_dir, str(tmp_path / "out")]) == 0
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("content", [b'name\n"US Port', b"", b"name\n\xc9toile"])
def test_unreadable_master_list_raises(spark, tmp_path, content):
    with pytest.raises(ValueError, match="D_Team.csv"):
        read_master_lists(spark, write_files(tmp_path, {"D_Team.csv": content}))


def test_validation_fails_on_missing_columns_but_allows_extra_columns(spark, tmp_path):
    files = {
        "D_Team_clean.csv": " Team Name,note\n",
        "old/F_Match.csv": "x\n",
        "readme.txt": "",
    }
    export_dir = write_files(tmp_path / "exports", files)
    assert main(["validate", export_dir]) == 0
    write_files(export_dir, {"north/warehouse_output/f_champions.CSV": "winner_id\n"})
    assert (
        main(["validate", export_dir, "--save", str(tmp_path / "report")])
        == VALIDATION_FAILED
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "report")).drop("file_path"),
        [
            ("D_Team", "ok", "", "note", True),
            ("F_Champions", "missing_columns", "competition_id,season_id", "", False),
        ],
    )


def test_cli_lists_and_runs_job_by_name(spark, data_root, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "team_seasons" in capsys.readouterr().out.split()
    assert (
        main(["run", "team_seasons", f"{data_root}/sf0.001", "--output", str(tmp_path)])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "D_Team_Seasons")).columns == [
        "season_id",
        "id_team",
    ]


def test_id_column_is_not_mapped_to_name_column(spark, tmp_path):
    files = {
        "D_Team.csv": "id_team,team_name\n1,Union 1920\n",
        "D_TopScorers_AllTime.csv": "player_name,goals,id_team\nAda,9,0\n",
        "D_Season.csv": "season_id,label\n40,2019-20\n",
        "D_Stadium.csv": "id,name\n3,Quay\n",
    }
    master_lists = read_master_lists(spark, write_files(tmp_path, files))
    scorers_df = top_scorers_all_time(
        master_lists.scorers,
        master_lists.teams,
        create_empty_table(spark, "team_aliases"),
    )
    assert_rows(scorers_df, [(1, "Ada", -1, 9)])
    assert_rows(
        dim_stadium_from_master(master_lists.stadiums, keep_ids=True), [("Quay", 3, 3)]
    )
    assert master_lists.seasons is None


def test_keep_stadium_ids_raises_when_master_list_has_no_ids(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "data", MATCH_FILES | {"D_Stadium.csv": "name\nQuay\n"}
    )
    with pytest.raises(ValueError, match="no ids to keep"):
        main(["build", source_dir, str(tmp_path / "out"), "--keep-stadium-ids"])
