"""Structured Streaming jobs. Each job stores its output tables and checkpoint in one folder.

Scraped rows can arrive years late and must still be counted, so no job sets a watermark. Output
is written exactly once and does not depend on arrival order, batch boundaries or restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import batched

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matchloom.functions.dates import week_start
from matchloom.functions.results import is_played, points, result_aggregates
from matchloom.functions.text import folded, trimmed
from matchloom.operators.reshape import add_optimizer_barrier, unpivot_sides
from matchloom.operators.skew import get_shuffle_partitions
from matchloom.plans.match_files import (
    IngestResult,
    read_match_files,
    split_ingest_result,
)
from matchloom.plans.staging import stage_matches
from matchloom.sources.filesystem import Location
from matchloom.sources.folders import list_folder, with_file_bytes
from matchloom.sources.tables import read_table
from matchloom.sources.versioned import VersionedTable
from matchloom.sources.workspace import make_unique_path, temporary_tables
from matchloom.streaming.replay import replay

# Match columns used by the standings, mapped to their JSON field name and type. The field names
# are short because they are repeated in every version in the state store.
_COUNTED = {
    "competition": ("c", "string"),
    "season": ("s", "string"),
    "home_name": ("h", "string"),
    "away_name": ("a", "string"),
    "result_home": ("rh", "int"),
    "result_away": ("ra", "int"),
}
# Widths of the timestamp and of the full sort key that prefix an encoded version.
_MOMENT_WIDTH, _ORDER_WIDTH = 26, 42
# Spark creates a JSON parser per row, so pack up to this many results into each row.
_RESULTS_PER_ROW = 256
# Each call into Python takes milliseconds, so matches are hashed into shared state shards.
_SHARDS_PER_PARTITION = 64


class StreamingJob(ABC):
    """Base class for jobs checkpointed in ``folder``; reusing the folder resumes the job."""

    # Required columns of the input stream.
    input_columns: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or make_unique_path(spark, "stream")

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute', or else ``availableNow``."""
        return self.prepare(stream_df, every).start()

    def prepare(
        self, stream_df: DataFrame, every: str | None = None
    ) -> DataStreamWriter:
        """Return the configured writer without starting it, e.g. to set a query name."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream_df.select(*self.input_columns)).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/progress")

    def backfill(self, source_df: DataFrame) -> DataFrame:
        """Stream the unprocessed rows of a stored table through the job and return the result."""
        replay(
            source_df.select(*self.input_columns), self.prepare, f"{self.folder}/replay"
        )
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the result as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream_df`` and configure its sink."""


class FileIngestionJob(StreamingJob):
    """Appends incoming match files to a staging table and records rejected files."""

    input_columns = ("file_path", "file_bytes")

    def catch_up(self, landing_folder: str) -> IngestResult:
        """Recursively ingest files added since the last call and return the cumulative result."""

        def make_writer(paths_df: DataFrame) -> DataStreamWriter:
            repartitioned_df = paths_df.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )
            return self.prepare(with_file_bytes(repartitioned_df, landing_folder))

        with temporary_tables(self.spark):
            paths_df = list_folder(self.spark, landing_folder).select("file_path")
            replay(
                paths_df,
                make_writer,
                f"{self.folder}/replay",
                deliveries=1,
                may_shrink=True,
            )
        return self.ingested()

    def ingested(self) -> IngestResult:
        return split_ingest_result(self.spark.read.parquet(f"{self.folder}/Staging"))

    def result(self) -> DataFrame:
        """Summarise the staged rows per competition and season."""
        return (
            self.ingested()
            .matches.groupBy("competition", "season")
            .agg(
                F.count_if(F.col("row_index") == 0).alias("n_files"),
                F.count("*").alias("n_rows"),
                *result_aggregates("played", "goals"),
                F.max("kickoff").alias("last_kickoff"),
            )
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        parsed_df = read_match_files(stream_df)
        return parsed_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/Staging"
        )


class DistinctResultsJob(StreamingJob):
    """Deduplicates a stream of scraped results; a corrected score counts as a new result.

    ``dropDuplicates`` would shuffle all duplicates of a result to one task. Partial aggregation
    combines them first: a result is new when its earliest and latest batch times are equal.
    """

    input_columns = ("row_no", "match_id", "result_home", "result_away")

    def result(self) -> DataFrame:
        return self._results().read()

    def _results(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/Results")

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        key_cols = ["match_id", "result_home", "result_away"]
        new_results_df = (
            add_optimizer_barrier(stage_matches(stream_df).select(*key_cols))
            .where(is_played() & F.col("match_id").isNotNull())
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(*key_cols)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .where("is_new")
            .select(*key_cols)
        )
        return new_results_df.writeStream.outputMode("update").foreachBatch(
            self._results().apply
        )


class WeeklyGoalsJob(StreamingJob):
    """Aggregates match facts by calendar week and competition, upserting totals on late data."""

    input_columns = ("id_match", "kickoff", "competition", "result_home", "result_away")

    def result(self) -> DataFrame:
        return self._weeks().read()

    def _weeks(self) -> VersionedTable:
        key_cols = ["week_start", "competition"]
        return VersionedTable.keyed(self.spark, f"{self.folder}/Weekly_Goals", key_cols)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        weekly_df = (
            stream_df.dropna(subset="kickoff")
            .groupBy(week_start(F.col("kickoff")).alias("week_start"), "competition")
            .agg(*result_aggregates())
        )
        return weekly_df.writeStream.outputMode("update").foreachBatch(
            self._weeks().apply
        )


class UnlistedTeamsJob(StreamingJob):
    """Collects for review the scraped team names not in the master list after normalisation."""

    input_columns = ("scraped_at", "home_name", "away_name")

    def __init__(
        self, spark: SparkSession, teams: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        valid_teams_df = teams.dropna(subset="id_team")
        self._listed = valid_teams_df.select(
            folded("team_name").alias("folded_name")
        ).distinct()

    def result(self) -> DataFrame:
        return self._review_list().read()

    def _review_list(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/Unlisted_Teams", self._combine
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        spelling = F.explode(F.array(trimmed("home_name"), trimmed("away_name"))).alias(
            "spelling"
        )
        mentions = stream_df.select("scraped_at", spelling).dropna(subset="spelling")
        return mentions.writeStream.foreachBatch(self._record)

    def _record(self, mentions: DataFrame, batch_id: int) -> None:
        # Aggregate first to normalise each spelling only once and avoid hot keys in the join.
        spellings_df = mentions.groupBy("spelling").agg(
            F.count("*").alias("mentions"),
            F.min("scraped_at").alias("first_scraped_at"),
            F.max("scraped_at").alias("last_scraped_at"),
        )
        spellings_df = spellings_df.withColumn("folded_name", folded("spelling"))
        unlisted_df = spellings_df.join(self._listed, "folded_name", "left_anti")
        self._review_list().apply(unlisted_df, batch_id)

    @staticmethod
    def _combine(mention_counts_df: DataFrame) -> DataFrame:
        return mention_counts_df.groupBy("folded_name").agg(
            F.min("spelling").alias("spelling"),
            F.sum("mentions").alias("mentions"),
            F.min("first_scraped_at").alias("first_scraped_at"),
            F.max("last_scraped_at").alias("last_scraped_at"),
        )


class LiveStandingsJob(StreamingJob):
    """Incrementally updates standings from the latest scraped version of each match.

    Each match's latest version is stored in Spark's keyed state. When a newer one arrives, the job
    retracts the old version's contribution and adds the new one's. A micro-batch therefore touches
    only the state shards of its own matches and writes only deltas.
    """

    input_columns = """
        row_no scraped_at source_file match_id home_name away_name result_home result_away
    """.split()

    _KEY = ("competition", "season", "team_name")
    _MEASURES = (
        "played",
        "wins",
        "draws",
        "losses",
        "goals_for",
        "goals_against",
        "points",
    )

    def result(self) -> DataFrame:
        return self._standings().read()

    def _standings(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/Standings",
            lambda df: self._sum(df).where("played > 0"),
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # These functions are nested so that executors do not need this package installed.
        def keep_latest_versions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                by_match = pa.Table.from_batches([batch]).group_by(
                    "match_id", use_threads=False
                )
                latest = by_match.aggregate([("version", "max")])
                columns = {
                    "match_id": latest["match_id"],
                    "version": latest["version_max"],
                }
                yield from pa.table(columns).to_batches()

        def compute_deltas(
            previous: dict[str, str], updates: dict[str, str]
        ) -> pd.DataFrame:
            """Return added (sign 1) and retracted (sign -1) results as JSON arrays."""
            added, retracted = [], []
            for match_id, version in updates.items():
                new = version[_ORDER_WIDTH:]
                old = previous.get(match_id, "")[_ORDER_WIDTH:]
                if new and new != old:
                    added.append(new)
                if old and new != old:
                    retracted.append(old)
            rows = [
                (f"[{','.join(chunk)}]", sign)
                for results, sign in ((added, 1), (retracted, -1))
                for chunk in batched(results, _RESULTS_PER_ROW)
            ]
            return pd.DataFrame(rows, columns=["results", "sign"])

        def update_state(
            _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous = dict(zip(*state.get)) if state.exists else {}
            updates = {}
            for pdf in pdfs:
                for match_id, version in zip(
                    pdf["match_id"].tolist(), pdf["version"].tolist()
                ):
                    if version > updates.get(match_id, previous.get(match_id, "")):
                        updates[match_id] = version
            if updates:
                merged = previous | updates
                state.update((list(merged), list(merged.values())))
                yield compute_deltas(previous, updates)

        # Deduplicate before the shuffle so that a placeholder id cannot skew one task.
        changes_df = (
            self._versions(stream_df)
            .mapInArrow(keep_latest_versions, "match_id string, version string")
            .withColumn("shard", F.pmod(F.xxhash64("match_id"), self._n_shards()))
            .groupBy("shard")
            .applyInPandasWithState(
                update_state,
                outputStructType="results string, sign int",
                stateStructType="match_ids array<string>, versions array<string>",
                outputMode="append",
                timeoutConf=GroupStateTimeout.NoTimeout,
            )
        )
        return changes_df.writeStream.foreachBatch(self._update)

    def _n_shards(self) -> int:
        """Return the shard count, which is fixed on the first run like Spark's state partitions."""
        marker_dir = Location(self.spark, f"{self.folder}/shards")
        if not marker_dir.names():
            n_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(self.spark)
            Location(self.spark, f"{self.folder}/shards/{n_shards}").touch()
        return int(marker_dir.names()[-1])

    def _versions(self, stream_df: DataFrame) -> DataFrame:
        """Encode each version as a sortable string: scrape time, row number, then JSON payload."""
        # Use the timestamp's string form, since arithmetic would depend on the session time zone.
        time_key = F.rpad(
            F.concat_ws("", F.col("scraped_at").cast("string")), _MOMENT_WIDTH, " "
        )
        unsigned_row_no = F.coalesce(F.col("row_no").bitwiseXOR(-(1 << 63)), F.lit(0))
        row_key = F.lpad(F.hex(unsigned_row_no), _ORDER_WIDTH - _MOMENT_WIDTH, "0")
        record = F.struct(
            *(F.col(name).alias(alias) for name, (alias, _) in _COUNTED.items())
        )
        payload = F.when(is_played(), F.to_json(record)).otherwise("")
        staged_df = stage_matches(stream_df).dropna(subset="match_id")
        return staged_df.select(
            "match_id", F.concat(time_key, row_key, payload).alias("version")
        )

    def _update(self, changes_df: DataFrame, batch_id: int) -> None:
        # For backward compatibility, also accept the full column names used in older saved state.
        fields = (
            f"{alias}: {dtype}, {name}: {dtype}"
            for name, (alias, dtype) in _COUNTED.items()
        )
        results = F.from_json("results", f"array<struct<{', '.join(fields)}>>")
        match_cols = (
            F.coalesce(alias, name).alias(name) for name, (alias, _) in _COUNTED.items()
        )
        signed_df = changes_df.select(F.inline(results), "sign").select(
            *match_cols, "sign"
        )
        self._standings().apply(self._sum(self._contributions(signed_df)), batch_id)

    def _contributions(self, signed_df: DataFrame) -> DataFrame:
        sides_df = unpivot_sides(
            signed_df.where(is_played()),
            team_name=("home_name", "away_name"),
            scored=("result_home", "result_away"),
            conceded=("result_away", "result_home"),
        )
        scored = F.col("scored")
        conceded = F.col("conceded")
        outcomes = [scored > conceded, scored == conceded, scored < conceded]
        measures = [F.lit(1), *outcomes, scored, conceded, points(scored, conceded)]
        deltas = (measure.cast("bigint") * F.col("sign") for measure in measures)
        valid_df = sides_df.dropna(subset=self._KEY)
        return valid_df.select(*self._KEY, *deltas).toDF(*self._KEY, *self._MEASURES)

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self._MEASURES)
        )


def run_ingest_arriving_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream each match file into staging exactly once and return a summary."""
    return FileIngestionJob(spark, output_dir).backfill(
        read_table(spark, data_dir, "match_files")
    )


def run_stream_distinct_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stream of scraped results."""
    return DistinctResultsJob(spark, output_dir).backfill(
        read_table(spark, data_dir, "match_rows")
    )


def run_stream_weekly_goals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update weekly totals from a stream of match facts."""
    return WeeklyGoalsJob(spark, output_dir).backfill(
        read_table(spark, data_dir, "match_facts")
    )


def run_stream_unlisted_teams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect the streamed team names that are missing from the master list."""
    job = UnlistedTeamsJob(spark, read_table(spark, data_dir, "teams"), output_dir)
    return job.backfill(read_table(spark, data_dir, "match_rows"))


def run_stream_live_standings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update standings from a stream of scraped rows and their corrections."""
    return LiveStandingsJob(spark, output_dir).backfill(
        read_table(spark, data_dir, "match_rows")
    )
