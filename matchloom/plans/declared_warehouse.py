"""Build all seventeen warehouse tables in one run, with dimension keys shared across all facts."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.keys import unknown_to_null
from matchloom.operators.lookup import lookup_join, lookup_join_many
from matchloom.operators.reshape import union_all
from matchloom.plans import dimensions
from matchloom.plans.honours import fact_champions
from matchloom.plans.match_fact import MatchDimensions, fact_match
from matchloom.plans.match_files import ReadOptions, ingest_match_files
from matchloom.plans.rosters import RosterTables, fact_roster
from matchloom.plans.scorers import (
    ALL_TIME,
    BY_SEASON,
    clean_scorers,
    link_scorers_to_players,
)
from matchloom.plans.standings import team_season_stats, team_seasons
from matchloom.plans.warehouse import STAGING_COLUMN_MAP
from matchloom.session import run_concurrently
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.workspace import materialize, temporary_tables

INPUTS = "match_files teams team_aliases seasons stadiums cities scorers honours rosters".split()


@dataclass(frozen=True)
class _TableSpec:
    # The integer (ids) and string (labels) columns of the primary key.
    ids: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    # Column-to-dimension mappings for declared (references) and undeclared (mentions) foreign keys.
    references: Mapping[str, str] = field(default_factory=dict)
    mentions: Mapping[str, str] = field(default_factory=dict)
    # Foreign keys copied from an input table. The rest are looked up in the dimension or are -1.
    supplied: tuple[str, ...] = ()
    # Sort columns for deduplication; empty if the key is already unique.
    order: tuple[str, ...] = ()


# These are built with one row per known id, so none of their rows can be rejected.
_DIMENSIONS = {
    "D_City": _TableSpec(("id_city",)),
    "D_Stadium": _TableSpec(("id_stadium",)),
    "D_Competition": _TableSpec(("id_competition",)),
    "D_Date": _TableSpec(("id_date",)),
    "D_Player": _TableSpec(("id_player",)),
    "D_Position": _TableSpec(("id_position",)),
}
_MASTER_LIST_TABLES = {
    "D_Season": _TableSpec(("season_id",)),
    "D_Team": _TableSpec(
        ("id_team",),
        references={"id_city": "D_City"},
        mentions={"stadium_id": "D_Stadium"},
        supplied=("stadium_id",),
        order=("line_no",),
    ),
}
_FACTS = {
    "F_Match": _TableSpec(
        labels=("id_match",),
        references={
            "id_date": "D_Date",
            "id_home_team": "D_Team",
            "id_away_team": "D_Team",
            "id_competition": "D_Competition",
            "season_id": "D_Season",
            "id_stadium": "D_Stadium",
        },
        order=("source_file", "row_index"),
    ),
    "F_Champions": _TableSpec(
        ("season_id", "competition_id"),
        labels=("source_file",),
        references={
            "season_id": "D_Season",
            "competition_id": "D_Competition",
            "winner_id": "D_Team",
            "runnerup_id": "D_Team",
        },
        order=("line_no",),
    ),
    "F_Team_Player_Season": _TableSpec(
        ("season_id", "id_team", "id_player"),
        references={
            "season_id": "D_Season",
            "id_team": "D_Team",
            "id_player": "D_Player",
            "id_position": "D_Position",
        },
        order=("line_no",),
    ),
    "F_TopScorers_AllTime": _TableSpec(
        ("id_player",),
        mentions={"id_player": "D_Player", "id_team": "D_Team"},
        supplied=("id_team",),
        order=("line_no",),
    ),
    "F_TopScorers_By_Season": _TableSpec(
        ("season_id", "id_player"),
        mentions={
            "season_id": "D_Season",
            "id_player": "D_Player",
            "id_team": "D_Team",
        },
        supplied=("season_id", "id_team"),
        order=("line_no",),
    ),
}
_CHAMPIONS_COPIES = ("D_Champions", "D_Champions_All_time")
_SUMMARIES = {"F_Team_Season": team_season_stats, "D_Team_Seasons_clean": team_seasons}
_TABLES = (
    _DIMENSIONS
    | _MASTER_LIST_TABLES
    | _FACTS
    | dict.fromkeys(_CHAMPIONS_COPIES, _FACTS["F_Champions"])
    | dict.fromkeys(_SUMMARIES, _TableSpec(("season_id", "id_team")))
)


def build_declared_warehouse(
    inputs: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Build every declared table from the ``INPUTS`` tables and write it as CSV with a header.

    Ids that are -1 or missing from their dimension are set to null, and each table is deduplicated
    to the first row per non-null primary key. Rejected rows go to Left_Out_Rows with a reason, and
    unreadable match files to Rejected_Files. All output is overwritten, so an interrupted build is
    safe to rerun.

    Returns each table's n_rows, and the null_ids and id_total of its primary and declared foreign
    keys, computed from the written files. Raises if a written foreign key has no dimension row.
    """
    spark = output.spark
    with temporary_tables(spark):
        ingest = ingest_match_files(
            inputs["match_files"], ReadOptions(ids_with_path=True)
        )
        matches = ingest.matches.withColumnsRenamed(STAGING_COLUMN_MAP)
        drafts, rejected_roster_rows = _build_draft_tables(matches, inputs)
        # Read match keys from the ingested rows so that the F_Match joins run only once.
        key_sources = drafts | {"F_Match": ingest.matches}
        tables = {name: drafts[name] for name in _DIMENSIONS}
        validated: dict[str, DataFrame] = {}
        for specs in (_MASTER_LIST_TABLES, _FACTS):
            tasks = (
                partial(
                    _validate_constraints,
                    drafts[name],
                    key_sources[name],
                    specs[name],
                    tables,
                )
                for name in specs
            )
            validated |= zip(specs, run_concurrently(spark, *tasks))
            tables |= {name: _get_valid_rows(validated[name]) for name in specs}

        tables |= dict.fromkeys(_CHAMPIONS_COPIES, tables["F_Champions"])
        tables |= {
            name: summarize(tables["F_Match"]) for name, summarize in _SUMMARIES.items()
        }
        reject_sources = [
            *validated.items(),
            ("F_Team_Player_Season", rejected_roster_rows),
        ]
        tables["Left_Out_Rows"] = union_all(
            _get_rejected_rows(name, df) for name, df in reject_sources
        )
        written_tables = output.write_all(
            tables | {"Rejected_Files": ingest.rejected}, csv=True
        )
    totals = materialize(_aggregate_id_totals(_count_ids(written_tables)), "ids")
    _check_referential_integrity(totals)
    return _compute_table_checksums(totals)


def _build_draft_tables(
    matches: DataFrame, inputs: Mapping[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the tables before constraint validation, and the roster rows with a missing id."""
    teams = inputs["teams"]
    aliases = inputs["team_aliases"]
    seasons = inputs["seasons"]
    master_stadiums = dimensions.dim_stadium_from_master(
        inputs["stadiums"], keep_ids=True
    )
    team_dim, city_dim, dates, stadiums, roster, champions, cleaned_scorers = (
        run_concurrently(
            matches.sparkSession,
            lambda: dimensions.extend_team_dimension(matches, teams),
            lambda: dimensions.dim_city(teams, inputs["cities"]),
            lambda: dimensions.dim_date(matches),
            lambda: materialize(master_stadiums.drop("listed_id"), "stadiums"),
            lambda: _materialize_roster_lines(
                fact_roster(inputs["rosters"], teams, seasons)
            ),
            lambda: materialize(
                fact_champions(inputs["honours"], teams, aliases, seasons), "titles"
            ),
            lambda: clean_scorers(inputs["scorers"], teams, aliases),
        )
    )
    competition_names = matches.select("competition").union(
        champions.select("competition")
    )
    competitions = dimensions.dim_competition(competition_names)
    competition_lookup = competitions.withColumnRenamed(
        "id_competition", "competition_id"
    )
    # A match inherits its home team's stadium, so validate stadium ids per team, not per match.
    by_name = _nullify_orphan_ids(
        team_dim.by_name, stadium_id=stadiums.select("id_stadium")
    )
    team_dim = team_dim._replace(by_name=by_name)
    match_dims = MatchDimensions(
        team_dim, dates, competitions, dimensions.season_ids(seasons)
    )
    player_ids = link_scorers_to_players(inputs["scorers"], roster.players)
    player_ids = player_ids.select("line_no", "id_player").hint("merge")
    scorers = materialize(cleaned_scorers.join(player_ids, "line_no"), "scorers")
    city_lookup = city_dim.teams.select("id_team", "id_city")
    drafts = {
        "D_City": city_dim.cities,
        "D_Stadium": stadiums,
        "D_Season": dimensions.deduplicate_master_list(seasons, "season_id"),
        "D_Competition": competitions,
        "D_Date": dimensions.with_date_and_time(dates),
        "D_Player": roster.players,
        "D_Position": roster.positions,
        "D_Team": materialize(
            lookup_join(team_dim.members.drop("is_new"), city_lookup, "id_team"),
            "teams",
        ),
        "F_Match": fact_match(matches, match_dims, keep=["source_file", "row_index"]),
        "F_Champions": lookup_join(
            champions.drop("competition_id", "key_clash"),
            competition_lookup,
            "competition",
        ),
        "F_Team_Player_Season": roster.keyed_lines,
        "F_TopScorers_AllTime": scorers.where(F.col("list_name") == ALL_TIME).drop(
            "season_id"
        ),
        "F_TopScorers_By_Season": scorers.where(F.col("list_name") == BY_SEASON),
    }
    return drafts, roster.rejected.withColumn("reason", F.lit("missing_id"))


def _materialize_roster_lines(roster: RosterTables) -> RosterTables:
    """Materialize the roster rows so the fact and the rejected rows share one set of key lookups."""
    return roster._replace(lines=materialize(roster.lines, "squad-lines"))


def _nullify_orphan_ids(rows: DataFrame, **valid_ids: DataFrame) -> DataFrame:
    """Set orphan ids to null. Each keyword maps a column to a one-column DataFrame of valid ids."""
    lookups = {
        name: ids.select(ids.columns * 2).toDF(name, f"_{name}")
        for name, ids in valid_ids.items()
    }
    matched_ids = {name: F.col(f"_{name}") for name in valid_ids}
    return (
        lookup_join_many(rows, **lookups).withColumns(matched_ids).select(rows.columns)
    )


def _validate_constraints(
    rows: DataFrame,
    keys: DataFrame,
    declared: _TableSpec,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Set unknown and orphan ids to null, add a rejection reason to invalid rows, and materialize.

    ``keys`` has the key and sort columns of the same rows, and is cheap to rescan.
    """
    foreign_keys = {**declared.references, **declared.mentions}
    valid_ids = {
        column: tables[parent].select(*_TABLES[parent].ids)
        for column, parent in foreign_keys.items()
        if column in declared.supplied
    }
    normalized_ids = {
        name: unknown_to_null(name) for name in (*declared.ids, *foreign_keys)
    }
    cleaned_df = _nullify_orphan_ids(rows, **valid_ids).withColumns(normalized_ids)

    primary_key = [*declared.ids, *declared.labels]
    reason = F.when(
        F.expr(" OR ".join(f"{name} IS NULL" for name in primary_key)), "missing_key"
    )
    if declared.order:
        sort_key = F.struct(*declared.order)
        key_stats = keys.groupBy(*primary_key).agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
        cleaned_df = lookup_join(
            cleaned_df, key_stats.where("n > 1"), primary_key, keys_like=keys
        )
        reason = reason.when(sort_key != F.col("first"), "repeated_key")
    return materialize(
        cleaned_df.select(*rows.columns, reason.alias("reason")), "vetted"
    )


def _get_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.where("reason IS NULL").drop("reason", "line_no", "list_name")


def _get_rejected_rows(table_name: str, validated_df: DataFrame) -> DataFrame:
    row_json = F.to_json(F.struct(*validated_df.drop("reason").columns)).alias("cells")
    return validated_df.dropna(subset="reason").select(
        F.lit(table_name).alias("table_name"), "reason", row_json
    )


def _unpivot_ids(table_name: str, df: DataFrame) -> DataFrame:
    """Unpivot a written table's id columns into one row per value, with its column and dimension."""
    spec = _TABLES[table_name]
    foreign_keys = (
        {"season_id": "D_Season", "id_team": "D_Team"}
        if table_name in _SUMMARIES
        else {}
    )
    foreign_keys |= {**spec.references, **spec.mentions}
    id_structs = [
        F.struct(
            F.lit(column).alias("column"),
            F.lit(column in (*spec.ids, *spec.references)).alias("is_declared"),
            F.lit(foreign_keys.get(column, table_name)).alias("dimension"),
            F.col(column).cast("bigint").alias("id"),
        )
        for column in dict.fromkeys([*spec.ids, *foreign_keys])
    ]
    return df.select(
        F.lit(table_name).alias("table_name"), F.inline(F.array(*id_structs))
    )


def _count_ids(written_tables: Mapping[str, DataFrame]) -> DataFrame:
    ids_df = union_all(_unpivot_ids(name, written_tables[name]) for name in _TABLES)
    return ids_df.groupBy(ids_df.columns).agg(F.count("*").alias("n"))


def _aggregate_id_totals(counts: DataFrame) -> DataFrame:
    """Return one row of totals per declared key column, plus one row per orphan id."""
    per_column = ["table_name", "column", "is_declared"]
    per_id = ["dimension", "id"]
    totals = counts.groupingSets([per_column, per_id], *per_column, *per_id).agg(
        F.sum("n").alias("n"),
        F.expr("sum(if(id IS NULL, n, 0)) AS null_ids"),
        F.expr("sum(cast(id AS decimal(19, 0)) * n) AS id_total"),
        F.expr("bool_or(table_name = dimension) AS is_held"),
    )
    return totals.where("is_declared OR (id IS NOT NULL AND NOT is_held)")


def _check_referential_integrity(totals: DataFrame) -> None:
    if orphan := totals.dropna(subset="id").first():
        raise RuntimeError(f"{orphan.dimension} was written without the id {orphan.id}")


def _compute_table_checksums(totals: DataFrame) -> DataFrame:
    table_names = totals.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(_TABLES)))
    )
    return (
        union_all([table_names.toDF("table_name"), totals.where("is_declared")])
        .groupBy("table_name")
        .agg(
            F.expr("coalesce(sum(n) DIV nullif(count(`column`), 0), 0) AS n_rows"),
            F.expr("coalesce(sum(null_ids), 0) AS null_ids"),
            F.expr("cast(coalesce(sum(id_total), 0) AS decimal(38, 0)) AS id_total"),
        )
    )


def run_build_declared_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build all seventeen tables in one run and return their row counts and id checksums."""
    inputs = {name: read_table(spark, data_dir, name) for name in INPUTS}
    return build_declared_warehouse(inputs, OutputFolder(spark, output_dir))
