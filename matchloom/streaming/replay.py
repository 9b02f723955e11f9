"""Replay a stored table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from matchloom.sources.filesystem import Location
from matchloom.sources.workspace import make_unique_path

_DELIVERY_COLUMN = "delivery"


def replay(
    df: DataFrame,
    make_writer: Callable[[DataFrame], DataStreamWriter],
    folder: str,
    deliveries: int = 3,
    may_shrink: bool = False,
) -> None:
    """Stream the unprocessed rows of ``df`` through a job and block until it has caught up.

    Rows are written to ``folder`` in up to ``deliveries`` batches to limit the work lost on
    failure, and the job restarts from its checkpoint after each batch. Calling again with the same
    folder resumes the replay and picks up any new rows, including new duplicates of earlier ones.
    A stream cannot retract rows, so a ``ValueError`` is raised if previously delivered rows have
    been deleted or changed, unless ``may_shrink`` is set.
    """
    spark = df.sparkSession
    staging_dir = make_unique_path(spark, "waiting", folder)
    landing_dir = f"{folder}/landed"
    options = {"recursiveFileLookup": True}
    if Location(spark, landing_dir).exists():
        delivered_df = spark.read.schema(df.schema).parquet(landing_dir, **options)
        if not may_shrink and not delivered_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"rows delivered to {folder} have left the table; use a new folder"
            )
        df = df.exceptAll(delivered_df)
    else:
        # Write an empty file so the job runs one batch and creates its output even with no input.
        df.limit(0).write.parquet(f"{landing_dir}/no-rows")
    bucket = F.pmod(F.xxhash64(df.columns[0]), F.lit(deliveries))
    df.withColumn(_DELIVERY_COLUMN, bucket).write.partitionBy(_DELIVERY_COLUMN).parquet(
        staging_dir
    )

    writer = make_writer(
        spark.readStream.schema(df.schema).parquet(landing_dir, **options)
    )
    partitions = [
        name
        for name in Location(spark, staging_dir).names()
        if name.startswith(_DELIVERY_COLUMN)
    ]
    for name in partitions:
        Location(spark, f"{staging_dir}/{name}").move_to(
            make_unique_path(spark, _DELIVERY_COLUMN, landing_dir)
        )
        writer.start().awaitTermination()
    if not partitions:
        # Even with no new rows, the job may still have an unfinished batch.
        writer.start().awaitTermination()
    Location(spark, staging_dir).delete()
