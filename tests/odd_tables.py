"""Small synthetic input tables in which nearly every value is an edge case.

Values are sampled from short lists of edge cases, so that nulls, duplicates, ties and conflicts
occur in many combinations. All names and malformed files are synthetic test data.
"""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

from matchloom.catalog import EXPORT_TABLES

TEAM_NAMES = [
    *(
        "US Port",
        "US Port B",
        " US Port\t",
        "us port b",
        "US  Port",
        "Port",
        "Utopia US Port B",
    ),
    *(
        "Étoile Nord",
        "E\N{COMBINING ACUTE ACCENT}toile Nord",
        "ETOILE NORD",
        "Etoile Nort",
    ),
    *(
        "Zeta",
        "Zeta\xa0",
        "Zetta",
        "ФК Север",
        "فريق Sud",
        "A",
        "\N{SOCCER BALL} 𝔉C",
        "ｚ Wide",
    ),
    *(
        "Old Port",
        "Older Port",
        "Loop One",
        "Loop Two",
        "Far Hill",
        "Long " + "name " * 60,
    ),
    *("", " ", None),
]
CLUB_CELLS = [
    *TEAM_NAMES,
    "US Port (40), Zeta (7)",
    "Zeta (1,2)",
    "(80)",
    ") Port (",
    "Old Port (Quay)",
]
IDS = [1, 1, 1, 2, 3, 4, 5, 6, 0, -1, 2**40, None]
SEASON_IDS = [1, 1, 2, 3, 4, -1, 99, None]
SEASONS = [
    *(
        "2009-10",
        "2009-10",
        "2010-11",
        "2010–11",
        " 2010/11",
        "2011-2012",
        "2011",
        "1954-55",
    ),
    *("1999-00", "2010-12", "2010-011", "0999", "Season", "", None),
]
NUMERIC_STRINGS = [
    *("0", "1", "1", "2", "3", " 2.0 ", "2.7", "+4", "-1", "-0.5", "007", "2147483647"),
    *("2147483648", "9" * 30, "2.", "1e2", "w/o", "13[a]", "٣", "", "\t", None),
]
DATE_STRINGS = [
    *("08.06.2011 16:00", "8.6.2011 16:00", "08/06/2011"),
    *("8 JUNE 2011 6:05:09", "2011-06-08T16:00"),
    *(
        "27.03.2011 02:30",
        " 01.01.1000\xa0",
        "29.02.2012 23:59:59",
        "29.02.2011",
        "8.6/2011",
    ),
    *(
        "08.06.2011 24:00",
        "08.06.2011T16:00",
        "8 Jun 2011",
        "2011-6-8",
        "01.01.0999",
        "2011",
    ),
    *(
        "00.06.2011 16:00",
        "08.13.2011 16:00",
        "08.06.2011 16:60",
        "01.01.0999 10:00",
        "",
        None,
    ),
]
PATHS = [
    *(
        "m/ligue_1/a_1_2009_2010.csv",
        "m/Cup/b_2010.csv",
        "m\\super_cup\\c_1999.csv",
        "m/cup/d.csv",
    ),
    *(
        "cup/supercup/e_2019.csv",
        "m/misc/f_2010-11 (1).csv",
        "m/2010_2011/ligue_1/g_2011",
    ),
    *(
        "m/ligue_1/h_12010_20115.csv",
        "m/cups/i_2010_201.csv",
        "m/ligue_1/j_2011.CSV",
        "m/x/cup",
    ),
]
TIMESTAMPS = [
    *(
        datetime(2009, 7, 31, 23, 59),
        datetime(2011, 3, 27, 2, 30),
        datetime(2011, 3, 27, 3, 10),
    ),
    *(
        datetime(2011, 3, 28),
        datetime(2011, 10, 30, 2, 30),
        datetime(1960, 1, 3, 1, 2, 3, 456789),
    ),
]
STATUSES = [
    "FINISHED",
    "FINISHED",
    "AFTER PENALTIES",
    "AFTER EXTRA TIME",
    " FINISHED",
    "",
    None,
]
STAGES = ["FINAL", "FINAL", "SEMI-FINALS", "1/8-FINALS", "ROUND 1", "final", "", None]
SCORE_PAIRS = ["4-3", " 3-4 ", "1-1", "01-1", "4–3", "100-1", "4-3 p", "", None]
VENUES = [
    "Quay (Port)",
    " QUAY (port)",
    "Pré (Nord)",
    'The "Pit", Zeta',
    "Two\r\nLines",
    "",
    None,
]
CAPACITIES = [
    "12 500",
    "12,500",
    "9\N{NARROW NO-BREAK SPACE}000",
    "1234567890",
    "n/a",
    "",
    None,
]
CITIES = ["Port", " Port", "port", "Nord", "Zeta", "Pole", "", None]
PLAYERS = ["Ada Kem", "Ada Kem", " Ada Kem", "ADA KÉM", "Bo Sur", "Cy Vax", "", None]
COMPETITIONS = ["ligue_1", "ligue_1", "cup", "cup", "super_cup", "a/b=c", "", None]
RESULTS = [0, 0, 1, 1, 2, 3, -1, 2**31 - 1, None]

MATCH_HEADERS = [
    "matchId,stage,status,date,home.name,home.image,away.name,result.home,result.away",
    " Match ID ,Away Team,Home Team,Away Score,Home Score, Kickoff ,Stadium,Stadium Capacity",
    "DATE,home.image,home.club,away.club,ft_home_score,ft_away_score,,venue,VENUE",
    "home_name,away_name,result_home,result_away",
]
MALFORMED_FILES = [
    *(b"", b"\xef\xbb\xbf\r\n\n", b"home,away"),
    *(b'a,b\n1,"2\n3,4', b"a,b\n1,2,3\n", b"\xff"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(n_rows, *value_pools):
        row_numbers = rng.sample(range(-5, 5 * n_rows), n_rows)
        return [
            (row_number, *map(rng.choice, value_pools)) for row_number in row_numbers
        ]

    match_ids = ["hot"] * 12 + [f"m{n}" for n in range(30)] + [" m1 ", "m1 ", "M1", ""]
    stat_pools = [["41%", " 7 ", "0", "1000", "4.5", "%", "", None]] * 10
    coordinates = [*map(Decimal, ("0", "0.5", "3.25", "-90", "90.000001", "180")), None]
    years = [2009, 2010, None]
    fact_rows = generate_rows(
        260,
        match_ids + [f"f{n}" for n in range(200)],
        [*TIMESTAMPS, None],
        *(IDS, IDS, COMPETITIONS, SEASON_IDS, IDS, STAGES, STATUSES, RESULTS, RESULTS),
        *(SCORE_PAIRS, SCORE_PAIRS, VENUES),
    )
    tables = {
        "match_rows": generate_rows(
            300,
            *(
                PATHS,
                TIMESTAMPS,
                [*match_ids, None],
                STAGES,
                STATUSES,
                DATE_STRINGS,
                TEAM_NAMES,
                [None],
                TEAM_NAMES,
            ),
            *(
                [None],
                NUMERIC_STRINGS,
                NUMERIC_STRINGS,
                SCORE_PAIRS,
                SCORE_PAIRS,
                [None],
                VENUES,
                CAPACITIES,
                *stat_pools,
            ),
        ),
        "match_facts": [row[1:] for row in fact_rows + fact_rows[:30]],
        "match_files": [
            (path, rng.choice(TIMESTAMPS), content)
            for path, content in _generate_match_files(rng)
        ],
        "export_files": list(_generate_export_files(rng)),
        "list_files": list(_generate_master_list_files(random.Random(seed))),
        "teams": generate_rows(
            18,
            TEAM_NAMES[:4] + TEAM_NAMES[7:8] + TEAM_NAMES[11:12] + TEAM_NAMES[-5:],
            IDS,
            CITIES,
            IDS,
        ),
        "team_aliases": generate_rows(30, TEAM_NAMES, TEAM_NAMES),
        "seasons": generate_rows(
            14, SEASON_IDS, [*SEASONS[:3], "2011-12", " ", None], years, years
        ),
        "stadiums": generate_rows(10, IDS, VENUES, CAPACITIES),
        "cities": generate_rows(10, CITIES, coordinates, coordinates),
        "scorers": generate_rows(
            150,
            ["all_time", "by_season", "by_season", "other"],
            *(
                SEASONS,
                NUMERIC_STRINGS[:5] + NUMERIC_STRINGS[-4:],
                PLAYERS,
                NUMERIC_STRINGS,
                CLUB_CELLS,
                IDS,
            ),
        ),
        "honours": generate_rows(
            200,
            *(
                ["roll a", "roll b", "roll c"],
                ["cup", "cup", "ligue_1", " cup"],
                SEASONS,
            ),
            CLUB_CELLS + ["US Port"] * 9 + [" Not Played"],
            ["1–1 (4–2 p)", " 3-0", "10-100", "100-1", "2 - 1", "w/o", None],
            CLUB_CELLS,
        ),
        "rosters": generate_rows(
            300,
            *(SEASONS, TEAM_NAMES, PLAYERS),
            [date(1989, 7, 1), date(1989, 7, 2), date(1979, 1, 1), None],
            *(["Vel", " Vel", "Zan", "", None], ["7", " 9 ", "x" * 11, "", None]),
            *(
                ["Back", " Back", "back", "Wing", "", None],
                [0, 1000, 25000, 5 * 10**9, -5, None],
            ),
        ),
    }
    # Every sampled player name is ambiguous, so add one player with a unique name.
    tables["rosters"].append((-9, "2010-11", "Zeta", "Dee Only"))
    for line_no, (list_name, season_id, goals) in enumerate(
        product(["all_time", "by_season"], ["1", "-1", None], ["3", "8.5", "x"]),
        start=1000,
    ):
        tables["scorers"].append(
            (line_no, list_name, None, season_id, "DEE ONLY", goals)
        )
    return tables


def _encode_csv(
    rng, header, rows, encodings=("utf-8", "utf-8", "utf-8-sig", "latin-1")
):
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(header)
    for row in rows:
        writer.writerow(row if rng.random() < 0.9 else row[: rng.randrange(len(row))])
    content = buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))
    return content.encode(rng.choice(encodings), errors="replace")


def _generate_match_files(rng):
    def sample_value(column_name):
        value_pools = {
            "score": NUMERIC_STRINGS,
            "result": NUMERIC_STRINGS,
            "dat": DATE_STRINGS,
            "kick": DATE_STRINGS,
            "ven": VENUES,
        }
        pool = next(
            (
                pool
                for keyword, pool in value_pools.items()
                if keyword in column_name.lower()
            ),
            TEAM_NAMES,
        )
        return rng.choice([*pool, "NA", " null "])

    for folder in ("one", "two"):
        for path in PATHS:
            header = rng.choice(MATCH_HEADERS).split(",")
            rows = [list(map(sample_value, header)) for _ in range(rng.randrange(25))]
            yield f"{folder}/{path}", _encode_csv(rng, header, rows)
    for i, content in enumerate(MALFORMED_FILES):
        yield f"m/cup/broken_{i}_2010.csv", content


def _generate_export_files(rng):
    values_by_type = {
        "int": [
            "1",
            "1.0",
            " 2",
            "+2",
            "3",
            "03",
            "4",
            "5",
            "-1",
            "-1.0",
            "",
            "2.5",
            "2147483648",
        ],
        "text": ["a", "A", " a", "b", "c", "d", "-1", "e,\n", "", "x" * 256],
        "date": [
            "2011-06-08",
            "2012-02-29",
            "2011-06-08",
            "2011-02-29",
            "2011-6-8",
            "",
        ],
        "time": ["16:00:00", "23:59:59", "", "", "24:00:00", "16:00"],
        "decimal": ["-10.5", "+179.123456", "7", "", "", "1000", "1.1234567"],
    }
    for district in ("north", "south", "far/east"):
        folder = f"{district}/warehouse_output"
        for name, table in EXPORT_TABLES.items():
            for suffix in rng.sample(
                [".csv", "_clean.csv", ".CSV"], rng.choice([1, 2])
            ):
                fields = [field for field in table.fields if rng.random() < 0.95]
                fields = rng.sample(fields, len(fields)) + [rng.choice(table.fields)]
                field_names = [field.name for field in fields]
                header = [
                    rng.choice([n, f" {n.replace('_', ' ').title()}"])
                    for n in field_names
                ]
                value_pools = [values_by_type[field.type] for field in fields]
                rows = [
                    list(map(rng.choice, value_pools)) for _ in range(rng.randrange(12))
                ]
                extra_columns = rng.choice([[], ["Load.Note", ""]])
                yield f"{folder}/{name}{suffix}", _encode_csv(
                    rng, header + extra_columns, rows
                )
    unexpected_files = "D_TopScorers_AllTime.csv d_team_alltime.csv notes.csv .csv old/D_Team.csv".split()
    for i, content in enumerate(MALFORMED_FILES):
        for name in [*unexpected_files, "F_Match.csv", "F_Match.txt"]:
            yield f"broken{i}/warehouse_output/{name}", content
        yield f"broken{i}/data/D_Team.csv", content
        yield f"broken{i}/data/champions/cup_champions.csv", content

    team_headers = (
        "Team_ID,Name,Ville,Stade_ID id,nom,ville Team,City club id x,ID".split()
    )
    for i, header in enumerate(team_headers):
        columns = header.split(",")
        rows = [
            [rng.choice(TEAM_NAMES[:9] + NUMERIC_STRINGS[:9] + [""]) for _ in columns]
            for _ in range(20)
        ]
        yield f"d{i}/data/D_Team.csv", _encode_csv(rng, columns, rows, ["utf-8"])
    honours_headers = [
        "Saison,Champion,RunnerUp",
        "Era,Champion, SEASON ,Winner,Score,Date",
        "Winner",
    ]
    for competition, header in zip(("ligue_1", "cup", "super_cup"), honours_headers):
        rows = [
            [rng.choice(CLUB_CELLS + SEASONS[:6]) for _ in range(7)] for _ in range(10)
        ]
        description = ["Season: as printed, if known"]
        content = _encode_csv(rng, description, [header.split(","), *rows], ["utf-8"])
        yield f"north/data/champions/{competition}_champions.csv", content


def _generate_master_list_files(rng):
    table_names = "D_TopScorers_AllTime D_TopScorers_By_Season D_Season D_Stadium D_Competition".split()
    column_names = "ID id_team Team team_name name Goals season season_id venue stadium_id title".split()
    values = TEAM_NAMES[:5] + NUMERIC_STRINGS + ["NA", "4294967296", "9" * 20]
    for table_name in table_names:
        for i in range(12):
            header = rng.choices(column_names, k=rng.randint(1, 5))
            rows = [
                rng.choices(values, k=len(header)) for _ in range(rng.randrange(12))
            ]
            yield f"d{i}/data/{table_name}.csv", _encode_csv(rng, header, rows)
        for i, content in enumerate(MALFORMED_FILES):
            yield f"broken{i}/data/{table_name}.csv", content
