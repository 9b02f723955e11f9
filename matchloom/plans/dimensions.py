"""Warehouse dimension tables, derived from the matches or loaded from master lists.

Surrogate keys are consecutive and depend only on the data, so a rerun produces the same ids
regardless of partitioning.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.dates import calendar_fields, parse_kickoff
from matchloom.functions.keys import has_known_ids, unknown_to_null
from matchloom.functions.numbers import capacity
from matchloom.functions.seasons import LEAGUE
from matchloom.functions.text import trimmed
from matchloom.operators.lookup import lookup_join
from matchloom.operators.numbering import (
    number_first_seen,
    number_rows,
    number_distinct_values,
)
from matchloom.operators.reshape import (
    add_optimizer_barrier,
    first_per_key,
    union_all,
    with_expensive_columns,
)
from matchloom.operators.resolution import UNRESOLVED
from matchloom.plans.staging import with_path_fields
from matchloom.plans.team_names import (
    count_name_mentions,
    resolve_team_names,
    get_valid_team_entries,
)
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table, read_tables
from matchloom.sources.workspace import materialize

TEAM_COLUMNS = ("team_name", "id_team", "location", "stadium_id")


class TeamDimension(NamedTuple):
    """The team dimension and the lookup tables used to join facts to it."""

    # All dimension rows, including any duplicate names or ids from the master list.
    members: DataFrame
    # One row per known id_team, with the team_name and stadium_id of its first member.
    by_id: DataFrame
    # One row per scraped raw_name, with its id_team and that team's stadium_id.
    by_name: DataFrame


class CityDimension(NamedTuple):
    cities: DataFrame
    teams: DataFrame


def deduplicate_master_list(master_list: DataFrame, id_column: str) -> DataFrame:
    """Return the first row by line_no for each non-null id in a master list."""
    return first_per_key(master_list.dropna(subset=id_column), [id_column], ["line_no"])


def get_master_team_names(teams: DataFrame) -> DataFrame:
    """Return each id_team with the trimmed team_name from its first row."""
    unique_teams = deduplicate_master_list(
        teams.select("line_no", "id_team", "team_name"), "id_team"
    )
    return unique_teams.select("id_team", trimmed("team_name").alias("team_name"))


def dim_team(matches: DataFrame) -> TeamDimension:
    """Assign ids to the distinct home and away names in sorted order, without a master list."""
    names = count_name_mentions(matches).selectExpr("raw_name AS team_name")
    members = number_rows(names, "id_team", ["team_name"]).selectExpr(
        "*", "string(NULL) AS location", "bigint(NULL) AS stadium_id"
    )
    return build_team_dimension_by_name(members)


def build_team_dimension_by_name(members: DataFrame) -> TeamDimension:
    """Add the lookup tables to a dimension that treats each distinct name as a separate team."""
    by_id = members.select("id_team", "team_name", "stadium_id")
    return TeamDimension(
        members, by_id, by_id.withColumnRenamed("team_name", "raw_name")
    )


def extend_team_dimension(matches: DataFrame, teams: DataFrame) -> TeamDimension:
    """Build the team dimension from the master list and append unresolved scraped names.

    Existing ids never change. New members are flagged is_new and assigned ids in name order after
    the master list's maximum id, so rerunning with the result as the master list adds no rows.
    """
    resolved = materialize(resolve_team_names(matches, teams), "resolved-names")
    is_unresolved = F.col("tier") == UNRESOLVED
    max_id = teams.agg(F.coalesce(F.max("id_team"), F.lit(0))).first()[0]
    unresolved_names = resolved.where(is_unresolved).selectExpr("raw_name AS team_name")
    new_teams = number_rows(
        unresolved_names, "id_team", ["team_name"], first_id=max_id + 1
    )

    master_teams = get_valid_team_entries(teams).withColumn(
        "stadium_id", unknown_to_null("stadium_id")
    )
    members = union_all([master_teams, new_teams]).withColumn(
        "is_new", F.col("line_no").isNull()
    )
    by_id = deduplicate_master_list(members.where(has_known_ids("id_team")), "id_team")
    by_id = by_id.select("id_team", "team_name", "stadium_id")
    name_to_id = (
        resolved.where(~is_unresolved).select("raw_name", "id_team").union(new_teams)
    )
    by_name = lookup_join(name_to_id, by_id.drop("team_name"), "id_team")
    return TeamDimension(
        members.select(*TEAM_COLUMNS, "is_new", "line_no"), by_id, by_name
    )


def dim_competition(matches: DataFrame) -> DataFrame:
    """Assign ids to competitions in sorted order, defaulting a null competition to the league."""
    names = matches.select(
        F.coalesce("competition", F.lit(LEAGUE)).alias("competition")
    )
    return number_distinct_values(names, "competition", "id_competition")


def dim_competition_from_master(competitions: DataFrame) -> DataFrame:
    """Assign ids to the trimmed competition names in order of first appearance."""
    names = competitions.select("line_no", trimmed("competition").alias("competition"))
    return number_first_seen(names, "competition", "id_competition", "line_no").drop(
        "line_no"
    )


def dim_season(matches: DataFrame) -> DataFrame:
    """Assign ids to seasons in order of first appearance in the sorted source files.

    This order is not chronological, so reports must never sort by season_id.
    """
    season_files = add_optimizer_barrier(
        matches.selectExpr("season", "source_file AS first_file")
    )
    numbered = number_first_seen(season_files, "season", "season_id", "first_file")
    return numbered.select("season_id", "season", "first_file")


def dim_season_from_master(seasons: DataFrame) -> DataFrame:
    """Deduplicate the master list by season_id, keeping the first row with all its attributes.

    A season label may have several ids; for_lookup flags the last one, which facts reference.
    """
    members = deduplicate_master_list(seasons, "season_id")
    lookup_ids = season_ids(seasons).select(
        "season_id", F.lit(True).alias("for_lookup")
    )
    flagged = members.join(lookup_ids, "season_id", "left").fillna(
        {"for_lookup": False}
    )
    return flagged.drop("line_no")


def season_ids(seasons: DataFrame) -> DataFrame:
    """Map each season label in the master list to the season_id that facts reference."""
    members = deduplicate_master_list(
        seasons.select("line_no", "season_id", "season"), "season_id"
    ).dropna()
    return members.groupBy("season").agg(
        F.max_by("season_id", "line_no").alias("season_id")
    )


def dim_stadium(matches: DataFrame) -> DataFrame:
    """Assign ids to scraped venues in sorted order, keeping the maximum capacity of each."""
    raw_venues = (
        matches.select("venue", "capacity").where("venue IS NOT NULL").distinct()
    )
    venues = with_expensive_columns(raw_venues, stadium_name=trimmed("venue"))
    venues = venues.dropna(subset="stadium_name").groupBy("stadium_name")
    venues = venues.agg(F.max(capacity("capacity")).alias("capacity"))
    numbered = number_rows(venues, "id_stadium", ["stadium_name"])
    return numbered.select("stadium_name", "id_stadium", "capacity")


def dim_stadium_from_master(stadiums: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Assign new ids to the master list's stadiums in order of first appearance.

    listed_id preserves the original id, since team rows reference it. With ``keep_ids``, ids are
    not reassigned and the dimension contains the first row with a non-blank name per known id.
    """
    cleaned = stadiums.select(
        "line_no",
        trimmed("stadium_name").alias("stadium_name"),
        F.expr("id_stadium AS listed_id"),
    )
    if keep_ids:
        members = deduplicate_master_list(
            cleaned.dropna().where(has_known_ids("listed_id")), "listed_id"
        )
        return members.selectExpr(
            "stadium_name", "listed_id AS id_stadium", "listed_id"
        )
    numbered = number_first_seen(cleaned, "stadium_name", "id_stadium", "line_no")
    return numbered.select("stadium_name", "id_stadium", "listed_id")


def dim_date(matches: DataFrame) -> DataFrame:
    """Assign ids to distinct kickoffs in chronological order. Days without a match are omitted."""
    kickoffs = number_distinct_values(matches, "kickoff", "id_date")
    return kickoffs.select("id_date", "kickoff", *calendar_fields(F.col("kickoff")))


def with_date_and_time(dates: DataFrame) -> DataFrame:
    """Add the kickoff date and time columns required by the declared date dimension schema."""
    return dates.selectExpr("*", "date(kickoff) AS date", "time_of_day AS time")


def dim_city(teams: DataFrame, cities: DataFrame) -> CityDimension:
    """Normalize team locations into a city dimension with coordinates, and add id_city to teams."""
    team_locations = materialize(team_cities(teams, cities), "team-cities")
    city_rows = team_locations.dropna(subset="city_name").select(
        "city_name", "latitude", "longitude"
    )
    numbered = number_rows(city_rows.distinct(), "id_city", ["city_name"])
    teams_with_city_id = lookup_join(
        team_locations, numbered.select("city_name", "id_city"), "city_name"
    )
    return CityDimension(
        cities=numbered.select("id_city", *city_rows.columns),
        teams=teams_with_city_id.selectExpr(
            "id_team", "team_name", "id_city", "city_name AS location"
        ),
    )


def team_cities(teams: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each id_team with its name, its city_name and that city's first listed coordinates."""
    unique_teams = deduplicate_master_list(teams.drop("stadium_id"), "id_team").select(
        "id_team",
        trimmed("team_name").alias("team_name"),
        trimmed("location").alias("city_name"),
    )
    unique_cities = deduplicate_master_list(
        cities.withColumn("city_name", trimmed("city_name")), "city_name"
    )
    return lookup_join(unique_teams, unique_cities.drop("line_no"), "city_name")


def parse_distinct_source_files(match_rows: DataFrame) -> DataFrame:
    """Parse the competition and season once per distinct source_file."""
    return with_path_fields(match_rows.select("source_file").distinct())


def parse_distinct_kickoffs(match_rows: DataFrame) -> DataFrame:
    """Parse the kickoff once per distinct date_raw."""
    raw_dates = match_rows.select("date_raw").distinct()
    return with_expensive_columns(raw_dates, kickoff=parse_kickoff("date_raw"))


def run_dim_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the team dimension from the scraped names alone."""
    return dim_team(read_table(spark, data_dir, "match_rows")).members


def run_extend_team_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the team dimension from the master list, plus any scraped teams missing from it.

    Writes the dimension to D_Team and its new members to Added_Teams.
    """
    output = OutputFolder(spark, output_dir)
    dimension = extend_team_dimension(
        *read_tables(spark, data_dir, "match_rows", "teams")
    )
    members = output.write("D_Team", dimension.members.drop("line_no"))
    output.write("Added_Teams", members.where("is_new").select("id_team", "team_name"))
    return members


def run_dim_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the competition dimension from the folders of the scraped files."""
    return dim_competition(
        parse_distinct_source_files(read_table(spark, data_dir, "match_rows"))
    )


def run_dim_competition_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the competition dimension from the honours table, in order of first appearance."""
    return dim_competition_from_master(read_table(spark, data_dir, "honours"))


def run_dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the season dimension from the names of the scraped files."""
    return dim_season(
        parse_distinct_source_files(read_table(spark, data_dir, "match_rows"))
    )


def run_dim_season_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension from its master list."""
    return dim_season_from_master(read_table(spark, data_dir, "seasons"))


def run_dim_stadium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the stadium dimension from the scraped venues."""
    return dim_stadium(read_table(spark, data_dir, "match_rows"))


def run_dim_stadium_from_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stadium dimension from its master list."""
    return dim_stadium_from_master(read_table(spark, data_dir, "stadiums"))


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date dimension from the scraped kickoffs."""
    return dim_date(parse_distinct_kickoffs(read_table(spark, data_dir, "match_rows")))


def run_dim_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each team to its city and coordinates.

    Writes D_City and D_Team.
    """
    output = OutputFolder(spark, output_dir)
    dimension = dim_city(*read_tables(spark, data_dir, "teams", "cities"))
    written_tables = output.write_all(
        {"D_City": dimension.cities, "D_Team": dimension.teams}
    )
    return lookup_join(
        written_tables["D_Team"], written_tables["D_City"], "id_city"
    ).select("id_team", "team_name", *dimension.cities.columns)
