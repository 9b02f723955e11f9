"""Shared workspace directory for intermediate tables.

DataFrames that are reused or built on iteratively are materialized here as Parquet. Unlike cached
blocks, a materialized table survives executor loss, and its size on disk lets downstream joins
decide whether to broadcast it.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from matchloom.session import is_local
from matchloom.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Thread-local Spark property holding the directory of the innermost ``temporary_tables`` block.
_BLOCK_FOLDER = "matchloom.temporaryFolder"

_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def get_workspace_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/matchloom-{sc.applicationId}"


def make_unique_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent`` or the workspace, with ``label`` as its name prefix."""
    return f"{parent or get_workspace_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, label: str, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to the workspace and read it back, so that it is computed only once.

    The table is partitioned by ``folders_by``, which enables partition pruning on those columns.
    """
    temp_dir = df.sparkSession.sparkContext.getLocalProperty(_BLOCK_FOLDER)
    return _write_and_read_back(df, label, temp_dir, folders_by)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables materialized inside the ``with`` block when it exits.

    Each block has its own directory, inherited by ``run_concurrently`` steps and isolated from
    other threads. DataFrames are lazy and may depend on those tables, so write or collect results
    inside the block. Yields a ``materialize`` function for tables that must outlive the block.
    """
    sc = spark.sparkContext
    outer_dir = sc.getLocalProperty(_BLOCK_FOLDER)
    temp_dir = make_unique_path(spark, "temporary")
    sc.setLocalProperty(_BLOCK_FOLDER, temp_dir)
    try:
        yield lambda df, label: _write_and_read_back(df, label, outer_dir)
    finally:
        sc.setLocalProperty(_BLOCK_FOLDER, outer_dir)
        Location(spark, temp_dir).delete()


def _write_and_read_back(
    df: DataFrame, label: str, parent: str | None, folders_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    path = make_unique_path(spark, label, parent)
    df.write.options(**_WRITE_OPTIONS).parquet(
        path, partitionBy=list(folders_by) or None
    )
    return spark.read.schema(df.schema).parquet(path)
