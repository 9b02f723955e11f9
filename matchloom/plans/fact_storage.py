"""Write the match fact table as portable CSV and as Parquet partitioned for selective reads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.results import result_aggregates
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table


def write_partitioned_facts(fact: DataFrame, output: OutputFolder) -> DataFrame:
    """Write F_Match partitioned by season and competition, sorted by home team and kickoff.

    This layout replaces database indexes: filters on season or competition prune partitions, and
    filters on team or date skip files and row groups. Partition paths cannot distinguish an empty
    string from null, so an empty competition is stored as null.
    """
    rows = fact.withColumn("competition", F.nullif("competition", F.lit("")))
    return output.write_partitioned(
        "F_Match",
        rows,
        ["season_id", "competition"],
        ["id_home_team", "kickoff", "id_match"],
    )


def summarize_partitions(fact: DataFrame) -> DataFrame:
    """Return the row count, distinct match count, goals and kickoff range of each partition."""
    return fact.groupBy("season_id", "competition").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id_match").alias("n_match_ids"),
        *result_aggregates("goals"),
        F.min("kickoff").alias("first_kickoff"),
        F.max("kickoff").alias("last_kickoff"),
    )


def run_export_facts_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the match fact table to CSV as F_Match and return the data read back from it."""
    fact = read_table(spark, data_dir, "match_facts")
    return OutputFolder(spark, output_dir).write_csv("F_Match", fact)


def run_write_partitioned_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the partitioned match fact table and return a summary of each partition."""
    fact = read_table(spark, data_dir, "match_facts")
    return summarize_partitions(
        write_partitioned_facts(fact, OutputFolder(spark, output_dir))
    )
