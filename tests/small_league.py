"""A synthetic league dataset, small enough to compute every expected result by hand.

The malformed files it includes are also synthetic.
"""

from datetime import date, datetime
from decimal import Decimal

OPENER = datetime(2004, 9, 1)
SECOND_DAY = datetime(2004, 9, 8)
RETURN_MATCH = datetime(2005, 9, 1)
CUP_FINAL = datetime(2006, 5, 1)
JANUARY, JULY, AUGUST = (datetime(2025, month, 1) for month in (1, 7, 8))

_SAMPLE_PLAYER = ("Ada", date(1983, 7, 1), "X", "9", "Forward")
_SCRAPED_COLUMNS = "match_id status date_raw home_name away_name result_home result_away venue capacity"


def make_scrape_timestamp(day):
    return datetime(2020, 3, day)


def _make_scraped_row(row_no, scrape_day, *values, possession=(None, None)):
    metadata = {
        "row_no": row_no,
        "scraped_at": make_scrape_timestamp(scrape_day),
        "source_file": "cup/x_2019.csv",
    }
    possession_fields = zip(
        ("ball_possession_home", "ball_possession_away"), possession
    )
    return (
        metadata | dict(zip(_SCRAPED_COLUMNS.split(), values)) | dict(possession_fields)
    )


SMALL_LEAGUE = {
    "teams": [
        (1, " Port ", 1, "Quay", 10),
        (2, "Hill", 2, "Top", -1),
        (3, "Vale", 3, "Quay", None),
        (4, "Old Port", 1, "Top", 11),
        (5, " ", 4),
        (6, "Hill", None),
    ],
    "seasons": [
        (1, 20, "2004-05", 2004, 2005, "After"),
        (2, 10, "2005-06", 2005, 2006, "After"),
        (3, 10, "1950-51", 1950, 1951, "Before"),
    ],
    "stadiums": [
        (1, 10, "Arène", "12 500"),
        (2, 12, "Arène", "7.0"),
        (3, -1, "Field", "2147483648"),
    ],
    "cities": [
        (1, "Quay", Decimal(0), Decimal(0)),
        (2, "Top", Decimal(1), Decimal(0)),
        (3, "Quay", Decimal(50), Decimal(50)),
    ],
    "match_facts": [
        ("a", OPENER, 1, 2, "ligue_1", 20, 10, None, "FINISHED", 2, 0),
        ("a", OPENER, 1, 2, "ligue_1", 20, 10, None, "FINISHED", 2, 0),
        ("b", SECOND_DAY, 2, 3, "ligue_1", 20, None, None, "FINISHED", 1, 1),
        ("c", RETURN_MATCH, 2, 1, "ligue_1", 10, -1, None, "FINISHED", 3, 0),
        (
            "d",
            CUP_FINAL,
            3,
            1,
            "cup",
            10,
            None,
            "FINAL",
            "AFTER PENALTIES",
            1,
            2,
            "1-0",
            "4-3",
        ),
        ("e", None, 1, -1, "ligue_1", 10, None, None, "FINISHED", None, 1),
        ("f", None, 9, 9, None, None, None, None, "AFTER PENALTIES", 0, 0),
    ],
    "honours": [
        (1, "cup.csv", "cup", "2005–06", "Port", "1–1 (4–3 p)", "Vale"),
        (2, "cup.csv", "cup", "2005–06", "Vale", None, "Port"),
        (3, "cup.csv", "cup", "2004/05", "Port", "2-0", "Hill"),
        (4, "league.csv", "ligue_1", "1950-51", "Hill"),
        (5, "league.csv", "ligue_1", "1951-52", "Not played"),
        (6, "league.csv", "ligue_1", "1952-53", "Zzz", None, "Hill"),
        (7, "league.csv", "ligue_1", "2004-05", "Hill"),
    ],
    "rosters": [
        (1, "2004-05", "Port", *_SAMPLE_PLAYER, 100),
        (2, "2005-06", "Hill", *_SAMPLE_PLAYER, 300),
        (3, "2005-06", "Vale", *_SAMPLE_PLAYER, 300),
        (4, "2004-05", "Port", "Bo", None, None, "12345678901", "Keeper", None),
        (5, "2005-06", "Port", "Bo", None, None, "1", "Keeper", 3_000_000_000),
        (6, "2005-06", "Port", "Bo", date(1990, 1, 1), "Y", "2", " ", 0),
        (7, "2004-05", "Port", *_SAMPLE_PLAYER, 999),
    ],
    "scorers": [
        (1, "all_time", None, None, "ADA", "13", "Port (9), Hill (4)", 1),
        (2, "by_season", "2004-05", "20", "Ada", "7", "Hill", 1),
        (3, "by_season", "2004-05", "20", " Ada ", "5", "Zzz", 1),
        (4, "by_season", "2004-05", "20", "Bo", "7", "Vale", 0),
        (5, "by_season", "2004-05", "20", "Cy", "2", None, 8),
        (6, "by_season", None, "x", "Ada", "4"),
    ],
    "match_rows": [
        _make_scraped_row(
            1,
            1,
            "m1",
            None,
            "01.03.2020 15:00",
            "Port",
            "Hill",
            None,
            None,
            " ARENE ",
            "1 500",
        ),
        _make_scraped_row(
            2,
            2,
            "m1",
            "FINISHED",
            "01.03.2020 15:00",
            "PORT",
            "Hill",
            "1",
            "0",
            "Field",
        ),
        _make_scraped_row(
            3,
            3,
            "m1",
            "FINISHED",
            "01.03.2020",
            "Port",
            "Hill",
            "2.7",
            "0",
            possession=["41%"],
        ),
        _make_scraped_row(
            4, 3, " ", None, "31.02.2020", "Hill", "Port", "w/o", "99999999999"
        ),
        _make_scraped_row(
            5,
            4,
            "m1",
            "FINISHED",
            "01.03.2020",
            "Port",
            "Hill",
            "2",
            "0",
            possession=["60%", "40"],
        ),
        _make_scraped_row(
            6, 1, "m2", None, None, "Vale", "Port", possession=["x", "45"]
        ),
    ],
    "match_files": [
        (
            "ligue_1/a_2004_2005.csv",
            JANUARY,
            b"Id,Date,Home,Away,Home Score,Away Score\n"
            b"m1,01.09.2004 15:00,Port,Zeta,2,0\nm1,01.09.2004 15:00,Hill,Port,NA\n",
        ),
        ("cup/b_2003.csv", JULY, b"home,away\nAlba,Port\n"),
        (
            "ligue_1/c_2004_2005.csv",
            AUGUST,
            b" ID ,date,home,away,home.score,away.score\nm2,01.08.2004 15:00,Zeta,,1,1",
        ),
        ("cup/broken.csv", JANUARY, b'a\n"'),
    ],
    "list_files": [
        (
            "n/data/D_TopScorers_AllTime.csv",
            b"player_name,goals,id_team,season\nAda,9,0,x\n,NA,4294967296.0",
        ),
        (
            "a/data/D_TopScorers_By_Season.csv",
            b"SEASON_ID,Team_Name,Goal_Count\n7, Port ,3[a]",
        ),
        ("n/data/D_Season.csv", b"season_id,label\n1,x"),
        (
            "a/data/D_Season.csv",
            b"ID,Season Name,Era\n7.0,,After\n7,2004-05\nx,2005-06",
        ),
        ("n/data/D_Stadium.csv", b"id,name\n9,Quay\n8,NA\n,Field\n3,Quay"),
        ("n/data/D_Competition.csv", b"id_competition,title\n5,cup"),
        ("x/data/D_Stadium.csv", b""),
    ],
}
