"""Test output folders, versioned tables and the workspace."""

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchloom.plans.fact_storage import write_partitioned_facts
from matchloom.session import run_concurrently
from matchloom.sources import workspace
from matchloom.sources.sinks import OutputFolder
from matchloom.sources.tables import read_table
from matchloom.sources.versioned import VersionedTable
from tests.support import assert_rows, make_df


def test_csv_round_trip_is_lossless_except_for_empty_strings(spark, tmp_path):
    texts = [
        *(
            'a,"b"',
            '"',
            '""',
            " padded\t",
            "two\nlines",
            "cr\r\nlf",
            "lone\rcr",
            "end\r",
            "\n",
        ),
        *(
            "#comment",
            "back\\slash\\",
            '\\"',
            "null",
            "\\N",
            "é𝔉",
            "nul\0char",
            " ",
            "x" * 70_000,
        ),
    ]
    timestamps = [datetime(2011, 3, 27, 2, 30), datetime(1000, 1, 1, 0, 0, 0, 1), None]
    rows = [
        (text, timestamps[n % 3], 2**63 - 1 - n, text) for n, text in enumerate(texts)
    ]
    rows += [(None, None, None, None), rows[0]]
    schema = "first string, at timestamp_ntz, id bigint, last string"
    output = OutputFolder(spark, str(tmp_path))
    output.write_csv("table", make_df(spark, schema, rows))
    stored_df = output.write_csv(
        "table", make_df(spark, schema, [*rows, ("", None, -1, "")])
    )
    assert_rows(stored_df, [*rows, (None, None, -1, None)])


def test_partitioned_facts_are_sorted_pruned_and_overwritten(
    spark, data_root, tmp_path, as_if_large
):
    fact_df = read_table(spark, f"{data_root}/sf0.001", "match_facts")
    output = OutputFolder(spark, str(tmp_path))
    write_partitioned_facts(fact_df.withColumn("season_id", F.lit(12345)), output)
    stored_df = write_partitioned_facts(fact_df, output)

    assert_rows(stored_df, fact_df.collect())
    for file in tmp_path.rglob("*.parquet"):
        rows = pq.ParquetFile(file).read(["id_home_team", "kickoff"]).to_pylist()
        sort_keys = [
            [(value is not None, value) for value in row.values()] for row in rows
        ]
        assert sort_keys == sorted(sort_keys)
    season_id = fact_df.agg(F.max("season_id")).first()[0]
    for file in tmp_path.rglob("*.parquet"):
        if f"season_id={season_id}" not in file.parts:
            file.write_bytes(b"made unreadable for the test")
    partition_filter = F.col("season_id") == season_id
    assert_rows(
        stored_df.where(partition_filter), fact_df.where(partition_filter).collect()
    )


def test_versioned_table_ignores_replayed_and_uncommitted_batches(spark, tmp_path):
    def make_batch(*rows):
        return make_df(spark, "key string, value int", rows)

    table = VersionedTable.keyed(spark, str(tmp_path), ["key"])
    table.apply(make_batch(("a", 1), (None, 1)), 0)
    table.apply(make_batch(("a", 99)), 0)
    with pytest.raises(Exception, match="stopped"):
        table.apply(
            make_batch(("a", 98)).withColumn(
                "value", F.raise_error("stopped").cast("int")
            ),
            1,
        )
    assert_rows(table.read(), [("a", 1), (None, 1)])

    table.apply(make_batch((None, 2), ("b", 2)), 1)
    assert_rows(table.read(), [("a", 1), (None, 2), ("b", 2)])
    assert_rows(table.read(up_to=0), [("a", 1), (None, 1)])


def test_versioned_table_compaction_preserves_data(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), lambda df: df.agg(F.sum("id").alias("id")), max_changes=2
    )
    for version in range(7):
        table.apply(spark.range(version, version + 1), version)
    assert_rows(table.read(), [(21,)])
    assert_rows(table.read(up_to=5), [(15,)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3


def test_temporary_tables_cleanup_preserves_existing_tables(spark):
    def get_table_dir(df):
        return Path(urlsplit(df.inputFiles()[0]).path).parent

    existing_dir = get_table_dir(workspace.materialize(spark.range(1), "test"))
    with workspace.temporary_tables(spark):
        temp_dir = get_table_dir(workspace.materialize(spark.range(1), "test"))
    assert existing_dir.exists() and not temp_dir.exists()
    assert str(existing_dir).startswith(
        urlsplit(workspace.get_workspace_dir(spark)).path
    )


def test_temporary_tables_cleanup_covers_concurrent_steps_but_not_other_threads(spark):
    def materialize_table():
        return workspace.materialize(spark.range(1), "test")

    def exists(df):
        return Path(urlsplit(df.inputFiles()[0]).path).exists()

    with ThreadPoolExecutor(1) as thread_pool, workspace.temporary_tables(
        spark
    ) as retain:
        other_thread_df = thread_pool.submit(materialize_table).result()
        [scoped_df] = run_concurrently(spark, materialize_table)
        retained_df = retain(scoped_df, "test")
    assert (exists(other_thread_df), exists(scoped_df), exists(retained_df)) == (
        True,
        False,
        True,
    )


def test_workspace_requires_shared_storage_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.not.set")
    monkeypatch.setattr(workspace, "is_local", lambda spark: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(ValueError, match="all executors share"):
        workspace.make_unique_path(spark, "test")
