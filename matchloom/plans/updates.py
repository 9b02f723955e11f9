"""Incremental processing of re-scraped files: upserts, reloads and match version history."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.text import trimmed
from matchloom.operators.lookup import lookup_join
from matchloom.operators.reshape import last_per_key
from matchloom.operators.runs import find_consecutive_runs
from matchloom.operators.skew import build_hot_key_predicate
from matchloom.plans.staging import get_latest_versions, stage_matches
from matchloom.session import run_concurrently
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table, read_tables
from matchloom.sources.versioned import VersionedTable

MERGED_COLUMNS = ("id_match", "kickoff", "status", "result_home", "result_away")

_VERSIONED_COLUMNS = ("status", "result_home", "result_away")


class MergedMatches:
    """A merge-on-read match table that supports upserts.

    Each merge writes only its updates, as a new version, without reading the table. An
    interrupted merge leaves the existing table unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = VersionedTable(spark, folder, self._latest_merges)

    def create(self, fact_df: DataFrame) -> None:
        """Initialize the table from the match fact table if it does not already exist."""
        if self._table.last_version() < 0:
            self._table.replace(self._stamped(fact_df, -1))

    def merge(self, match_rows: DataFrame) -> None:
        """Upsert each match id's latest scrape, overwriting all its rows, even with null values."""
        staged_df = stage_matches(match_rows)
        staged_df = staged_df.select(
            "row_no", "scraped_at", "match_id", "kickoff", *_VERSIONED_COLUMNS
        )
        updates_df = get_latest_versions(staged_df).withColumnRenamed(
            "match_id", "id_match"
        )
        merge_no = self._table.last_version() + 1
        self._table.apply(self._stamped(updates_df, merge_no), merge_no)

    def read(self) -> DataFrame:
        """Return all rows, labelled 'kept', 'updated' or 'inserted' by the last merge."""
        merge_action = (
            F.when(F.col("merge_no") < self._table.last_version(), "kept")
            .when(F.col("replaces"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().select(
            *MERGED_COLUMNS, merge_action.alias("merge_action")
        )

    @staticmethod
    def _stamped(rows: DataFrame, merge_no: int) -> DataFrame:
        return rows.selectExpr(
            *MERGED_COLUMNS, f"{merge_no} AS merge_no", "false AS replaces"
        )

    @staticmethod
    def _latest_merges(rows: DataFrame) -> DataFrame:
        merge_ranges_df = rows.groupBy("id_match").agg(
            F.min("merge_no").alias("first"), F.max("merge_no").alias("last")
        )
        joined_df = lookup_join(rows, merge_ranges_df.where("first < last"), "id_match")
        latest_df = joined_df.where("last IS NULL OR merge_no = last")
        return latest_df.withColumn("replaces", F.col("last").isNotNull()).select(
            *rows.columns
        )


def open_rescrape_store(spark: SparkSession, folder: str) -> VersionedTable:
    """Open a staging table that exposes only the latest scrape of each source file.

    Load batches with ``apply``. Batch boundaries and scrape order do not matter: a newer scrape
    replaces all rows of its file, an older one has no effect, and batches of the same scrape
    accumulate.
    """
    return VersionedTable(spark, folder, _filter_latest_scrapes)


def _filter_latest_scrapes(rows: DataFrame) -> DataFrame:
    latest_df = rows.groupBy("source_file").agg(F.max("scraped_at").alias("latest"))
    joined_df = lookup_join(rows, latest_df, "source_file")
    return joined_df.where("scraped_at = latest").select(*rows.columns)


def reload_rescraped_files(
    store: VersionedTable, match_rows: DataFrame, num_batches: int = 3
) -> None:
    """Load the rows above the store's row_no high-water mark, batched into equal row_no ranges.

    ``store`` comes from ``open_rescrape_store``. Rerunning resumes an interrupted load or picks up
    new input. Any row that is loaded twice belongs to a superseded scrape and has no effect.
    """
    version = store.last_version()
    high_water_mark = (
        store.read().agg(F.max("row_no")).first()[0] if version >= 0 else None
    )
    pending_df = (
        match_rows
        if high_water_mark is None
        else match_rows.where(F.col("row_no") > high_water_mark)
    )
    min_row, max_row = (
        pending_df.agg(F.min("row_no"), F.max("row_no")).fillna(0).first()
    )
    bounds = [
        min_row + (max_row - min_row + 1) * batch // num_batches
        for batch in range(num_batches + 1)
    ]
    for batch_id, (start, end) in enumerate(
        pairwise(sorted(set(bounds))), start=version + 1
    ):
        store.apply(pending_df.where(F.col("row_no").between(start, end - 1)), batch_id)


def build_reload_report(stored_df: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Compare each file's stored scrape with its history to count superseded rows and dropped ids."""
    stored_stats_df = stored_df.groupBy("source_file").agg(
        F.max("scraped_at").alias("scraped_at"), F.count("*").alias("rows_stored")
    )
    scrape_counts_df = match_rows.groupBy("source_file", "scraped_at").agg(
        F.count("*").alias("n_rows")
    )
    last_seen_counts_df = (
        match_rows.groupBy("source_file", trimmed("match_id").alias("match_id"))
        .agg(F.max("scraped_at").alias("scraped_at"))
        .groupBy("source_file", "scraped_at")
        .agg(F.count("match_id").alias("last_seen"))
    )
    history_df = (
        scrape_counts_df.join(
            last_seen_counts_df, ["source_file", "scraped_at"], "left"
        )
        .fillna({"last_seen": 0})
        .groupBy("source_file")
        .agg(
            F.count("*").alias("scrapes"),
            F.sum("n_rows").alias("rows_loaded"),
            (F.sum("last_seen") - F.max_by("last_seen", "scraped_at")).alias(
                "ids_gone"
            ),
        )
    )
    return stored_stats_df.join(history_df, "source_file").selectExpr(
        *stored_stats_df.columns,
        "scrapes",
        "rows_loaded - rows_stored AS rows_superseded",
        "ids_gone",
    )


def match_version_history(match_rows: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each match's status and score.

    valid_to is null for the current version. Reverting to earlier values creates a new version.
    """
    staged_df = stage_matches(match_rows).dropna(subset="match_id")
    staged_df = staged_df.select(
        "match_id", "scraped_at", "row_no", *_VERSIONED_COLUMNS
    )
    scrapes_df = last_per_key(staged_df, ["match_id", "scraped_at"], ["row_no"])
    # A placeholder id can appear in every scrape, so bucket hot keys by hour to avoid skew.
    epoch_hour = F.expr("unix_date(date(scraped_at)) * 24 + hour(scraped_at)")
    bucket = F.when(build_hot_key_predicate(staged_df, ["match_id"]), epoch_hour)
    return find_consecutive_runs(
        scrapes_df, "match_id", "scraped_at", _VERSIONED_COLUMNS, bucket
    ).selectExpr(
        "match_id",
        "int(run_no) AS version_no",
        *_VERSIONED_COLUMNS,
        "first AS valid_from",
        "following AS valid_to",
        "length AS scrapes",
    )


def run_merge_match_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the scraped rows into Matches, which is initialized from the match fact table.

    Rows without a match id cannot be merged and are written to Rows_Without_Id.
    """
    fact_df, match_rows = read_tables(spark, data_dir, "match_facts", "match_rows")
    output = OutputFolder(spark, output_dir)
    matches = MergedMatches(spark, output.table_path("Matches"))
    matches.create(fact_df)
    run_concurrently(
        spark,
        lambda: matches.merge(match_rows),
        lambda: output.write(
            "Rows_Without_Id", match_rows.where(trimmed("match_id").isNull())
        ),
    )
    return matches.read()


def run_reload_rescraped_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the scraped rows into the Staging table in batches and return a per-file report."""
    match_rows = read_table(spark, data_dir, "match_rows")
    store = open_rescrape_store(
        spark, OutputFolder(spark, output_dir).table_path("Staging")
    )
    reload_rescraped_files(store, match_rows)
    return build_reload_report(store.read(), match_rows)


def run_match_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each match's status and score history from its scrapes."""
    return match_version_history(read_table(spark, data_dir, "match_rows"))
