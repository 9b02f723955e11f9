"""Spark catalog registration for the match fact table, its dimensions and the standings view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.keys import has_known_ids
from matchloom.operators.lookup import lookup_join
from matchloom.plans.dimensions import dim_season_from_master, deduplicate_master_list
from matchloom.plans.standings import create_team_season_view
from matchloom.sources.filesystem import Location
from matchloom.sources.tables import create_empty_table, read_tables
from matchloom.sources.workspace import make_unique_path

_INPUT_TABLES = ("match_facts", "teams", "seasons")
_SUM_COLUMNS = (
    "matches_total",
    "wins",
    "draws",
    "losses",
    "goals_for",
    "goals_against",
    "points",
)


def register_warehouse(spark: SparkSession, namespace: str, folder: str) -> None:
    """Register external tables D_Team, D_Season and F_Match in ``folder``, and view V_Team_Season.

    No data is modified, so a new process can call this to re-register an existing warehouse. The
    definitions are visible to every session sharing the catalog, for the catalog's lifetime.
    """
    root = Location(spark, folder).full_path()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{root}}", root=root)
    for name, df in _tables(
        *(create_empty_table(spark, source) for source in _INPUT_TABLES)
    ).items():
        Location(spark, f"{root}/{name}").make_folder()
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.catalog.createTable(
            f"{namespace}.{name}", f"{root}/{name}", "parquet", df.schema
        )
    view_name = f"{namespace}.V_Team_Season"
    create_team_season_view(spark, f"{namespace}.F_Match", view_name, temporary=False)


def load_warehouse(
    namespace: str, fact_df: DataFrame, teams_df: DataFrame, seasons_df: DataFrame
) -> None:
    """Overwrite the registered tables, dimensions first."""
    for name, df in _tables(fact_df, teams_df, seasons_df).items():
        table_name = f"{namespace}.{name}"
        df.select(fact_df.sparkSession.table(table_name).columns).write.insertInto(
            table_name, overwrite=True
        )


def get_all_time_records(spark: SparkSession, namespace: str) -> DataFrame:
    """Aggregate each known team's season standings by era, reading only from the catalog."""

    def refresh_and_read(name: str) -> DataFrame:
        # Sessions cache file listings, which go stale when another session writes to the table.
        spark.catalog.refreshTable(f"{namespace}.{name}")
        return spark.table(f"{namespace}.{name}")

    fact_df = refresh_and_read("F_Match")
    standings_df = refresh_and_read("V_Team_Season").where(
        has_known_ids("season_id", "id_team")
    )
    eras_df = refresh_and_read("D_Season").select("season_id", "era")
    totals_df = (
        lookup_join(standings_df, eras_df, "season_id", keys_like=fact_df)
        .groupBy("id_team", "era")
        .agg(
            F.count("*").alias("n_seasons"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    labelled_df = totals_df.join(
        refresh_and_read("D_Team").select("id_team", "team_name"), "id_team", "left"
    )
    return labelled_df.select("id_team", "era", "team_name", "n_seasons", *_SUM_COLUMNS)


def _tables(
    fact_df: DataFrame, teams_df: DataFrame, seasons_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "D_Team": deduplicate_master_list(teams_df, "id_team").drop("line_no"),
        "D_Season": dim_season_from_master(seasons_df),
        "F_Match": fact_df,
    }


def run_register_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str = "matchloom",
) -> DataFrame:
    """Register and load the warehouse, then query the all-time records from a new session."""
    register_warehouse(
        spark, namespace, output_dir or make_unique_path(spark, "catalog")
    )
    load_warehouse(namespace, *read_tables(spark, data_dir, *_INPUT_TABLES))
    return get_all_time_records(spark.newSession(), namespace)
