"""Player and position dimensions, the roster fact and squad reports, built from scraped rosters."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids
from matchloom.functions.seasons import season_label, season_start_year
from matchloom.functions.text import trimmed
from matchloom.operators.lookup import lookup_join_many
from matchloom.operators.numbering import number_rows, number_distinct_values
from matchloom.operators.reshape import (
    add_optimizer_barrier,
    first_per_key,
    with_expensive_columns,
)
from matchloom.operators.resolution import resolve_names
from matchloom.operators.skew import salted_join
from matchloom.plans.dimensions import season_ids
from matchloom.plans.team_names import build_team_lookup
from matchloom.session import run_concurrently
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table, read_tables
from matchloom.sources.workspace import materialize

# Inclusive upper bound of each age band, as of 1 July of the season's start year.
AGE_BANDS = {"under_21": 20, "21_to_25": 25, "26_to_30": 30}

_KEY = ["season_id", "id_team", "id_player"]
_IDS = [*_KEY, "id_position"]
_FACT_COLUMNS = [*_KEY, "start_year", "number", "id_position", "market_value"]


class RosterTables(NamedTuple):
    players: DataFrame
    positions: DataFrame
    # All roster rows, trimmed, with whichever of the four foreign keys could be resolved.
    lines: DataFrame

    @property
    def keyed_lines(self) -> DataFrame:
        """Rows with all foreign keys resolved, projected to ``line_no`` and the fact columns."""
        return self.lines.where(has_known_ids(*_IDS)).select("line_no", *_FACT_COLUMNS)

    @property
    def fact(self) -> DataFrame:
        """Fully resolved rows, deduplicated to the first row per season, team and player."""
        return first_per_key(self.keyed_lines, _KEY, ["line_no"]).select(*_FACT_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """Rows with unresolved foreign keys, which are listed in ``missing_ids``."""
        missing_ids = F.concat_ws(
            ",", *(F.when(~has_known_ids(name), name) for name in _IDS)
        )
        return self.lines.where(~has_known_ids(*_IDS)).withColumn(
            "missing_ids", missing_ids
        )


def dim_player(rosters: DataFrame) -> DataFrame:
    """Build the player dimension, keyed by name and birth date to separate same-named players.

    A null birth date counts as a distinct key value. ``nationality`` is the first non-null value.
    """
    named_df = _trim_columns(rosters, "player_name", "nationality").dropna(
        subset="player_name"
    )
    nationality_line_no = F.when(F.col("nationality").isNotNull(), F.col("line_no"))
    players = named_df.groupBy("player_name", "birth_date").agg(
        F.min_by("nationality", nationality_line_no).alias("nationality")
    )
    numbered_df = number_rows(
        players, "id_player", ["player_name", F.asc_nulls_last("birth_date")]
    )
    return numbered_df.select("id_player", *players.columns)


def dim_position(rosters: DataFrame) -> DataFrame:
    """Build the position dimension, assigning surrogate keys to the trimmed names in sort order."""
    names = add_optimizer_barrier(
        _trim_columns(rosters.select("position_name"), "position_name")
    )
    numbered_df = number_distinct_values(names, "position_name", "id_position")
    return numbered_df.select("id_position", "position_name")


def fact_roster(
    rosters: DataFrame, teams: DataFrame, seasons: DataFrame
) -> RosterTables:
    """Resolve the season, team, player and position keys of each roster row.

    Rosters never add teams or seasons, so a row with an unknown team or season is rejected.
    """
    roster_df = _trim_columns(
        rosters, "team_name", "player_name", "position_name", "number"
    )
    stack_expr = (
        "stack(2, team_name, NULL, NULL, position_name) AS (team_name, position_name)"
    )
    names = materialize(
        rosters.selectExpr(stack_expr).distinct(), "clubs-and-positions"
    )
    team_ids, players, positions = run_concurrently(
        rosters.sparkSession,
        lambda: _resolve_team_ids(_trim_columns(names, "team_name"), teams),
        lambda: dim_player(rosters),
        lambda: dim_position(names),
    )
    # Struct equality is null-safe per field, so players with a null birth date still match.
    player_key = F.struct("player_name", "birth_date").alias("player")
    roster_df = add_optimizer_barrier(
        roster_df.withColumn("start_year", season_start_year("season"))
    )
    joined_df = lookup_join_many(
        roster_df.select(
            "*", player_key, season_label(F.col("start_year")).alias("label")
        ),
        label=season_ids(seasons).withColumnRenamed("season", "label"),
        position_name=positions,
        team_name=team_ids,
        player=players.select(player_key, "id_player"),
    )
    return RosterTables(players, positions, joined_df.select(*roster_df.columns, *_IDS))


def aggregate_squad_values(fact: DataFrame) -> DataFrame:
    """Aggregate squad size and market value per club and season."""
    return fact.groupBy("id_team", "season_id", "start_year").agg(
        F.count("*").alias("squad_size"),
        F.count("market_value").alias("valued_players"),
        F.sum("market_value").alias("total_value"),
        F.expr("try_divide(sum(market_value), count(market_value)) AS mean_value"),
    )


def market_value_trend(fact: DataFrame) -> DataFrame:
    """Extend ``aggregate_squad_values`` with the change since the club's previous available season."""
    previous_value = F.lag("total_value").over(
        Window.partitionBy("id_team").orderBy("start_year")
    )
    change = F.col("total_value") - previous_value
    return aggregate_squad_values(fact).withColumns(
        {"value_change": change, "change_ratio": F.try_divide(change, previous_value)}
    )


def player_careers(fact: DataFrame, players: DataFrame) -> DataFrame:
    """Summarise each player's career span, club count, club with the most seasons and peak value."""
    # collect_set is safe for years, which are few per player, but a placeholder's clubs are unbounded.
    season_stats = fact.groupBy("id_player").agg(
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        F.size(F.collect_set("start_year")).cast("bigint").alias("n_seasons"),
        F.max("market_value").alias("peak_value"),
        F.expr("max_by(start_year, struct(market_value, -start_year)) AS best_year"),
    )
    club_stats = (
        fact.groupBy("id_player", "id_team")
        .agg(F.count("*").alias("seasons"), F.min("start_year").alias("joined"))
        .groupBy("id_player")
        .agg(
            F.count("*").alias("n_clubs"),
            F.expr(
                "min_by(id_team, struct(-seasons, joined, id_team)) AS main_id_team"
            ),
        )
    )
    careers = season_stats.join(club_stats, "id_player").join(players, "id_player")
    return careers.selectExpr(
        "id_player",
        "player_name",
        "first_year",
        "last_year",
        "n_seasons",
        "n_clubs",
        "main_id_team",
        "peak_value",
        "if(peak_value IS NULL, NULL, best_year) AS peak_year",
    )


def player_moves(fact: DataFrame) -> DataFrame:
    """Count moves between clubs in consecutive seasons and sum the players' new market values.

    A move pairs each of a player's clubs found only in the earlier season with each found only in
    the next. Clubs present in both are filtered out first, so the join produces only actual moves.
    """
    changes = (
        fact.selectExpr(
            "id_player",
            "id_team",
            "stack(2, start_year, 1, market_value, start_year + 1, -1, NULL)"
            " AS (start_year, change, market_value)",
        )
        .groupBy("id_player", "start_year", "id_team")
        .agg(
            F.sum("change").alias("change"), F.max("market_value").alias("market_value")
        )
        .where("change != 0")
    )
    changes = materialize(changes, "club-changes")
    departures = changes.where("change < 0").selectExpr(
        "id_player", "start_year", "id_team from_id_team"
    )
    arrivals = changes.where("change > 0").withColumnRenamed("id_team", "to_id_team")
    return (
        salted_join(
            departures,
            arrivals,
            ["id_player", "start_year"],
            spread_by=["from_id_team"],
        )
        .groupBy("start_year", "from_id_team", "to_id_team")
        .agg(
            F.count("*").alias("n_players"), F.sum("market_value").alias("moved_value")
        )
    )


def squad_profile(rosters: DataFrame) -> DataFrame:
    """Aggregate each season's distinct players by position, nationality and age band."""
    valid_df = _trim_columns(filter_valid_season_rows(rosters), "player_name").dropna(
        subset="player_name"
    )
    valid_df = valid_df.drop("season", "team_name", "number")
    players = first_per_key(
        valid_df, ["player_name", "birth_date", "start_year"], ["line_no"]
    )
    age_band = F.when(F.col("birth_date").isNull(), "unknown")
    for name, max_age in AGE_BANDS.items():
        age_band = age_band.when(age_at_season_start() <= max_age, name)
    return (
        _trim_columns(players, "position_name", "nationality")
        .withColumn("age_band", age_band.otherwise("over_30"))
        .groupBy("start_year", "position_name", "nationality", "age_band")
        .agg(
            F.count("*").alias("n_players"),
            F.count("market_value").alias("valued_players"),
            F.avg("market_value").alias("mean_value"),
            F.max("market_value").alias("highest_value"),
        )
    )


def filter_valid_season_rows(rosters: DataFrame) -> DataFrame:
    """Add ``start_year`` and drop rows whose season cannot be parsed."""
    parsed_df = with_expensive_columns(rosters, start_year=season_start_year("season"))
    return parsed_df.dropna(subset="start_year")


def age_at_season_start() -> Column:
    """Return the age in completed years on 1 July of ``start_year``."""
    is_birthday_after_cutoff = "month(birth_date) * 100 + day(birth_date) > 701"
    return F.expr(f"start_year - year(birth_date) - int({is_birthday_after_cutoff})")


def _trim_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: trimmed(name) for name in columns})


def _resolve_team_ids(df: DataFrame, teams: DataFrame) -> DataFrame:
    names = add_optimizer_barrier(df.select("team_name")).dropna().distinct()
    resolved_df = resolve_names(names, "team_name", build_team_lookup(teams))
    return materialize(
        resolved_df.selectExpr("team_name", "member_id AS id_team"), "roster-clubs"
    )


def read_roster_tables(spark: SparkSession, data_dir: str) -> RosterTables:
    return fact_roster(*read_tables(spark, data_dir, "rosters", "teams", "seasons"))


def run_dim_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension from the rosters."""
    return dim_player(read_table(spark, data_dir, "rosters"))


def run_dim_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the position dimension from the rosters."""
    return dim_position(read_table(spark, data_dir, "rosters"))


def run_fact_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the roster fact table, with one row per season, team and player.

    Writes D_Player, D_Position, F_Team_Player_Season and Rejected_Roster_Lines.
    """
    roster_tables = read_roster_tables(spark, data_dir)
    roster_tables = roster_tables._replace(
        lines=materialize(roster_tables.lines, "roster-lines")
    )
    output_tables = {
        "D_Player": roster_tables.players,
        "D_Position": roster_tables.positions,
        "F_Team_Player_Season": roster_tables.fact,
        "Rejected_Roster_Lines": roster_tables.rejected,
    }
    return OutputFolder(spark, output_dir).write_all(output_tables)[
        "F_Team_Player_Season"
    ]


def run_market_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each club's squad size and market value season over season."""
    return market_value_trend(read_roster_tables(spark, data_dir).fact)


def run_player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each player's seasons, clubs and peak value."""
    roster_tables = read_roster_tables(spark, data_dir)
    return player_careers(
        materialize(roster_tables.fact, "roster-fact"), roster_tables.players
    )


def run_player_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number and market value of players moving between clubs."""
    return player_moves(read_roster_tables(spark, data_dir).fact)


def run_squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each season's players by position, nationality and age band."""
    return squad_profile(read_table(spark, data_dir, "rosters"))
