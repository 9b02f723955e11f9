"""Schemas and readers for the warehouse's input tables."""

from pyspark.sql import DataFrame, SparkSession

from matchloom.sources.filesystem import Location

INPUT_SCHEMAS = {
    # Scraped match rows. Each file is scraped repeatedly, so a match can have multiple versions.
    "match_rows": """
        row_no bigint, source_file string, scraped_at timestamp_ntz, match_id string,
        stage string, status string, date_raw string, home_name string, home_image string,
        away_name string, away_image string, result_home string, result_away string,
        regulation_time string, penalties string, referee string, venue string, capacity string,
        ball_possession_home string, ball_possession_away string,
        total_shots_home string, total_shots_away string,
        shots_on_target_home string, shots_on_target_away string,
        corner_kicks_home string, corner_kicks_away string,
        yellow_cards_home string, yellow_cards_away string""",
    # Raw files, one per row: scraped matches, legacy warehouse exports, and manually curated lists.
    "match_files": "file_path string, landed_at timestamp_ntz, file_bytes binary",
    "export_files": "file_path string, file_bytes binary",
    "list_files": "file_path string, file_bytes binary",
    # The existing match fact table from previous loads.
    "match_facts": """
        id_match string, kickoff timestamp_ntz, id_home_team bigint, id_away_team bigint,
        competition string, season_id bigint, id_stadium bigint, stage string, status string,
        result_home int, result_away int, regulation_time string, penalties string,
        venue string""",
    # Reference lists. line_no is a row's position in its list and is always the tiebreaker.
    "teams": "line_no bigint, team_name string, id_team bigint, location string, stadium_id bigint",
    "team_aliases": "line_no bigint, alias_name string, canonical string",
    "seasons": """
        line_no bigint, season_id bigint, season string, start_year int, end_year int,
        era string""",
    "stadiums": "line_no bigint, id_stadium bigint, stadium_name string, capacity string",
    "cities": "line_no bigint, city_name string, latitude decimal(9,6), longitude decimal(9,6)",
    "scorers": """
        line_no bigint, list_name string, season string, season_id string, player_name string,
        goals string, team string, id_team bigint""",
    "honours": """
        line_no bigint, source_file string, competition string, season string, winner string,
        score string, runner_up string, final_date string, venue string""",
    "rosters": """
        line_no bigint, season string, team_name string, player_name string, birth_date date,
        nationality string, number string, position_name string, market_value bigint""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a directory, with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read a table, or return None if it does not exist in ``data_dir``."""
    exists = Location(spark, table_path(data_dir, name)).exists()
    return read_table(spark, data_dir, name) if exists else None


def create_empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the table's schema, as a placeholder for a missing input."""
    return spark.createDataFrame([], INPUT_SCHEMAS[name]).limit(0)
