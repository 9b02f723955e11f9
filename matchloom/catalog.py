"""Warehouse table schemas, grouped into catalogs that drive CSV validation and loading."""

from collections.abc import Mapping
from dataclasses import dataclass
from graphlib import TopologicalSorter

# Catalog type to Spark type. Spark has no time-of-day type, so times stay 'HH:mm:ss' strings.
SPARK_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "text": "string",
    "date": "date",
    "time": "string",
    "decimal": "decimal(9,6)",
}


@dataclass(frozen=True)
class Field:
    name: str
    type: str = "int"
    max_length: int | None = None
    # The column must be present in the file's header.
    required: bool = False
    # NOT NULL constraint; key columns are always non-nullable.
    mandatory: bool = False
    unique: bool = False
    # The table that this foreign key references.
    refers_to: str | None = None
    # Alternative header name accepted when loading.
    written_as: str | None = None


@dataclass(frozen=True)
class Table:
    key: tuple[str, ...]
    fields: tuple[Field, ...]


Catalog = Mapping[str, Table]


def get_load_order(catalog: Catalog) -> list[list[str]]:
    """Sort table names topologically into levels whose foreign keys reference earlier levels."""
    dependencies = {
        name: {field.refers_to for field in table.fields if field.refers_to}
        for name, table in catalog.items()
    }
    sorter = TopologicalSorter(dependencies)
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(sorted(sorter.get_ready()))
        sorter.done(*levels[-1])
    return levels


def _label_field(name: str, max_length: int, unique: bool = True) -> Field:
    return Field(name, "text", max_length, required=True, mandatory=True, unique=unique)


# Tables exported by the districts' legacy warehouses.
EXPORT_TABLES = {
    "D_City": Table(
        ("id_city",),
        (
            Field("id_city"),
            _label_field("city_name", 255),
            Field("latitude", "decimal"),
            Field("longitude", "decimal"),
        ),
    ),
    "D_Stadium": Table(
        ("id_stadium",),
        (Field("id_stadium"), _label_field("stadium_name", 255), Field("capacity")),
    ),
    "D_Team": Table(
        ("id_team",),
        (
            Field("id_team"),
            _label_field("team_name", 255),
            Field("id_city", refers_to="D_City"),
            Field("location", "text", 255),
        ),
    ),
    "D_Season": Table(
        ("season_id",),
        (
            Field("season_id"),
            _label_field("season", 50, unique=False),
            Field("start_year"),
            Field("end_year"),
            Field("beforeafterindependence", "text", 50),
        ),
    ),
    "D_Competition": Table(
        ("id_competition",), (Field("id_competition"), _label_field("competition", 255))
    ),
    "D_Date": Table(
        ("id_date",),
        (
            Field("id_date"),
            Field("date", "date", required=True, mandatory=True),
            Field("time", "time"),
            Field("year"),
            Field("month"),
            Field("day"),
        ),
    ),
    "D_Player": Table(
        ("id_player",),
        (
            Field("id_player"),
            _label_field("player_name", 255, unique=False),
            Field("birth_date", "date"),
            Field("nationality", "text", 100),
            Field("market_value"),
        ),
    ),
    "D_Position": Table(
        ("id_position",), (Field("id_position"), _label_field("position_name", 100))
    ),
    "F_Match": Table(
        ("id_match",),
        (
            Field("id_match", "text", 255),
            Field("id_date", refers_to="D_Date"),
            Field("id_home_team", required=True, refers_to="D_Team"),
            Field("id_away_team", required=True, refers_to="D_Team"),
            Field("id_competition", required=True, refers_to="D_Competition"),
            Field("season_id", required=True, refers_to="D_Season"),
            Field("id_stadium", refers_to="D_Stadium"),
            Field("result_home"),
            Field("result_away"),
            Field("penalties", "text", 50),
        ),
    ),
    "F_Champions": Table(
        ("season_id", "competition_id"),
        (
            Field("season_id", required=True, refers_to="D_Season"),
            Field("competition_id", required=True, refers_to="D_Competition"),
            Field("winner_id", required=True, refers_to="D_Team"),
            Field("runnerup_id", refers_to="D_Team"),
            Field("score", "text", 50),
        ),
    ),
    "F_Team_Player_Season": Table(
        ("season_id", "id_team", "id_player"),
        (
            Field("season_id", required=True, refers_to="D_Season"),
            Field("id_team", required=True, refers_to="D_Team"),
            Field("id_player", required=True, refers_to="D_Player"),
            Field("number", "text", 10),
            Field("id_position", mandatory=True, refers_to="D_Position"),
        ),
    ),
    "F_TopScorers_AllTime": Table(
        ("id_player",), (Field("id_player", required=True), Field("goals"))
    ),
    "F_TopScorers_By_Season": Table(
        ("season_id", "id_player"),
        (
            Field("season_id", required=True),
            Field("id_player", required=True),
            Field("goals", required=True),
        ),
    ),
}

# Standings measures, grouped and listed in published column order.
OUTCOME_MEASURES = """
    matches_total matches_home matches_away wins draws losses
    wins_home wins_away draws_home draws_away losses_home losses_away""".split()
POINT_MEASURES = "points points_home points_away".split()
GOAL_MEASURES = """
    goals_for goals_against goals_diff goals_for_home goals_for_away
    goals_against_home goals_against_away""".split()
RATE_MEASURES = "goals_per_match goals_against_per_match".split()
STANDINGS_MEASURES = [
    *OUTCOME_MEASURES,
    *POINT_MEASURES,
    *GOAL_MEASURES,
    *RATE_MEASURES,
]

_TEAM_SEASON_FIELDS = (
    Field("season_id", required=True),
    Field("id_team", required=True),
)
_SCORER_FIELDS = (
    Field("player_name", "text", 255, required=True),
    Field("id_team"),
    Field("goals"),
)
_CHAMPIONS_TABLE = Table(
    ("season_id", "competition_id"),
    (
        Field("season_id"),
        Field("competition_id"),
        Field("winner_id"),
        Field("runnerup_id"),
        Field("goal_winner"),
        Field("goal_runnerup"),
    ),
)


def _extend_table(name: str, *fields: Field) -> Table:
    table = EXPORT_TABLES[name]
    return Table(table.key, (*table.fields, *fields))


# The export tables plus the columns, summary tables and list tables that this library adds.
WAREHOUSE_TABLES = EXPORT_TABLES | {
    "D_Team": _extend_table("D_Team", Field("stadium_id")),
    "F_Match": _extend_table(
        "F_Match",
        *(
            Field(name, "text", 255)
            for name in ("stage", "status", "regulation_time", "venue")
        ),
    ),
    "F_Champions": _extend_table(
        "F_Champions", Field("goal_winner"), Field("goal_runnerup")
    ),
    "F_Team_Player_Season": _extend_table(
        "F_Team_Player_Season", Field("market_value")
    ),
    "D_Team_Seasons": Table(("season_id", "id_team"), _TEAM_SEASON_FIELDS),
    "F_Team_Season": Table(
        ("season_id", "id_team"),
        (
            *_TEAM_SEASON_FIELDS,
            *(Field(name) for name in STANDINGS_MEASURES if name not in RATE_MEASURES),
            *(Field(name, "decimal") for name in RATE_MEASURES),
        ),
    ),
    "D_Champions": _CHAMPIONS_TABLE,
    "D_Champions_All_time": _CHAMPIONS_TABLE,
    "D_TopScorers_AllTime": Table(
        ("id_topscorer",), (Field("id_topscorer"), *_SCORER_FIELDS)
    ),
    "D_TopScorers_By_Season": Table(
        ("id_topscorer_season",),
        (Field("id_topscorer_season"), Field("season_id"), *_SCORER_FIELDS),
    ),
    "Rejected_Files": Table(
        ("file_path",), (_label_field("file_path", 4096), Field("verdict", "text", 50))
    ),
}
