"""Write output tables to a directory as Parquet or as CSV with a header."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchloom.session import run_concurrently
from matchloom.sources.filesystem import Location
from matchloom.sources.workspace import make_unique_path

# Standard, lossless CSV: doubles quotes and preserves whitespace, line breaks and microseconds.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable across tasks, so cap the size of each file.
CSV_ROWS_PER_FILE = 1_000_000


class OutputFolder:
    """An output directory with one subdirectory per table. Writing a table overwrites it.

    Every write returns the table as read back from storage, so a job reports exactly what it
    wrote.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or make_unique_path(spark, "output")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet."""
        df.write.mode("overwrite").parquet(self.table_path(name))
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    def write_all(
        self, tables: Mapping[str, DataFrame], csv: bool = False
    ) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        write_fn = self.write_csv if csv else self.write
        steps = (partial(write_fn, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *steps)))

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV files, each with a header. Empty strings are read back as null."""
        writer = df.write.options(
            maxRecordsPerFile=CSV_ROWS_PER_FILE, **LOSSLESS_CSV_OPTIONS
        )
        writer.mode("overwrite").csv(self.table_path(name))
        return self.read_csv(name, df.schema)

    def empty_csv(self, name: str) -> None:
        """Truncate a CSV table to its header, if the table exists, so that no stale rows remain."""
        path = self.table_path(name)
        if any(file.endswith(".csv") for file in Location(self.spark, path).names()):
            schema = (
                self.spark.read.options(multiLine=True, **LOSSLESS_CSV_OPTIONS)
                .csv(path)
                .schema
            )
            self.write_csv(name, self.spark.createDataFrame([], schema).limit(0))

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        reader = self.spark.read.options(
            multiLine=True, mode="FAILFAST", **LOSSLESS_CSV_OPTIONS
        )
        return reader.schema(schema).csv(self.table_path(name))

    def write_partitioned(
        self,
        name: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        sort_cols: Sequence[str],
    ) -> DataFrame:
        """Write ``df`` as Parquet, partitioned by ``partition_cols`` and sorted within each file.

        Rows are range-partitioned over the full sort order instead of one task per table partition.
        A large partition is therefore written by many tasks, a small one gets a single file, and a
        partition's files cover disjoint ranges, which enables data skipping on file statistics.
        """
        # Break ties on the source partition ID so heavily duplicated keys also spread across tasks.
        (
            df.withColumn("_origin", F.spark_partition_id())
            .orderBy(*partition_cols, *sort_cols, "_origin")
            .drop("_origin")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy(*partition_cols)
            .parquet(self.table_path(name))
        )
        written_df = self.spark.read.schema(df.schema).parquet(self.table_path(name))
        return written_df.select(*df.columns)
