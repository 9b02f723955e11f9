"""Read a directory tree into a file table with columns file_path, landed_at and file_bytes.

Spark's file sources list files on the driver, ignore names that start with '_' or '.', skip empty
files, and fail on a file too large for a single value. This module lists and reads files on the
executors instead, using PyArrow's file systems: a shared disk, HDFS, S3, GCS or Azure.
"""

import codecs
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import count

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.operators.reshape import union_all
from matchloom.sources.csv_files import TOTAL_BYTES, COMPLETE_LINE_PATTERN
from matchloom.sources.filesystem import Location, get_byte_setting
from matchloom.sources.workspace import materialize

SPLIT_BYTES = 256 << 20

_MAX_VALUE_BYTES = (1 << 31) - (1 << 20)
_BATCH_BYTES = 8 << 20


def read_folder(
    spark: SparkSession,
    root_dir: str,
    pattern: str = "*",
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Recursively read every file under ``root_dir`` whose name matches the glob ``pattern``.

    file_path starts with the base name of ``root_dir``, so it is independent of the absolute path.
    See ``with_file_bytes`` for how files larger than ``piece_bytes`` are split.
    """
    listing_df = list_folder(spark, root_dir, pattern)
    n_files, n_bytes = listing_df.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    min_partitions = (
        n_bytes // get_byte_setting(spark, "spark.sql.files.maxPartitionBytes") + 1
    )
    n_partitions = max(
        min_partitions, min(n_files, spark.sparkContext.defaultParallelism)
    )
    files_df = with_file_bytes(
        listing_df.drop("size").repartition(n_partitions, "file_path"),
        root_dir,
        piece_bytes,
    )
    return files_df.withMetadata("file_path", {TOTAL_BYTES: n_bytes})


def read_optional_file(spark: SparkSession, path: str) -> DataFrame | None:
    """Read one file as a single-row file table, or return None if it does not exist."""
    file = Location(spark, path)
    if not file.exists():
        return None
    if file.size() > _MAX_VALUE_BYTES:
        raise ValueError(f"{path} is too large to be read as one value")
    file_path_col = F.lit(file.full_path().rpartition("/")[2]).alias("file_path")
    listing_df = spark.range(1, numPartitions=1).select(file_path_col)
    return materialize(with_file_bytes(listing_df, path, _MAX_VALUE_BYTES), "file")


def list_folder(spark: SparkSession, root_dir: str, pattern: str = "*") -> DataFrame:
    """Return each file's file_path, landed_at and size, listing each tree level in parallel."""
    if not Location(spark, root_dir).exists():
        raise FileNotFoundError(root_dir)
    filesystem, parent, name = _resolve_path(spark, root_dir)
    schema = pa.schema(
        {"file_path": "string", "micros": "int64", "size": "int64", "is_folder": "bool"}
    )

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            parent + path for batch in batches for path in batch[0].to_pylist()
        ):
            info = filesystem.get_file_info(path)
            entries = (
                [info]
                if info.is_file
                else filesystem.get_file_info(fs.FileSelector(path))
            )
            rows = [
                {
                    "file_path": entry.path.removeprefix(parent),
                    "micros": entry.mtime_ns and entry.mtime_ns // 1_000,
                    "size": entry.size,
                    "is_folder": not entry.is_file,
                }
                for entry in entries
                if entry.type == fs.FileType.Directory
                or (entry.is_file and fnmatchcase(entry.base_name, pattern))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    level_dfs = []
    dirs_df = spark.range(1, numPartitions=1).select(F.lit(name).alias("file_path"))
    n_dirs = 1
    while n_dirs:
        repartitioned_df = dirs_df.repartition(
            min(n_dirs, spark.sparkContext.defaultParallelism), "file_path"
        )
        level_df = repartitioned_df.mapInArrow(
            list_entries, "file_path string, micros long, size long, is_folder boolean"
        )
        level_dfs.append(materialize(level_df, "listing"))
        dirs_df = level_dfs[-1].where("is_folder").select("file_path")
        n_dirs = dirs_df.count()
    landed_at = F.timestamp_micros("micros").cast("timestamp_ntz").alias("landed_at")
    return (
        union_all(level_dfs)
        .where("NOT is_folder")
        .select("file_path", landed_at, "size")
    )


def with_file_bytes(
    listing_df: DataFrame, root_dir: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Add file_bytes to a batch or streaming ``list_folder`` result; null if the file is missing.

    A file larger than ``piece_bytes`` is split on CSV record boundaries. Each split starts with
    the file's header and is treated as a separate file, 'x.csv/part-1.x.csv' and so on. If a single
    record exceeds the split size, the rest of the file becomes a final split with null file_bytes.
    """
    filesystem, parent, _ = _resolve_path(listing_df.sparkSession, root_dir)
    header_regex = re.compile(rf"[\r\n]*+{COMPLETE_LINE_PATTERN}".encode())
    complete_lines_regex = re.compile(f"(?:{COMPLETE_LINE_PATTERN})*+".encode())

    def split_file(file: pa.NativeFile) -> Iterator[bytes | None]:
        header = b""
        buffer = file.read(piece_bytes).removeprefix(codecs.BOM_UTF8)
        while file.tell() < file.size():
            end = complete_lines_regex.match(buffer).end()
            if end == 0:
                yield None
                return
            yield header + buffer[:end]
            if not header and (header_match := header_regex.match(buffer)):
                header = header_match[0]
            buffer = buffer[end:] + file.read(end)
        yield header + buffer

    def read_file(path: str) -> Iterator[tuple[str, bytes | None]]:
        try:
            file = filesystem.open_input_file(parent + path)
        except FileNotFoundError:
            yield path, None
            return
        with file:
            if file.size() <= piece_bytes:
                yield path, file.read()
            else:
                split_paths = (
                    f"{path}/part-{number}.{path.rpartition('/')[2]}"
                    for number in count(1)
                )
                yield from zip(split_paths, split_file(file))

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = batch.schema.append(pa.field("file_bytes", pa.binary()))
            rows, n_bytes = [], 0
            for row in batch.to_pylist():
                for path, content in read_file(row["file_path"]):
                    rows.append(row | {"file_path": path, "file_bytes": content})
                    n_bytes += len(content or b"")
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return listing_df.mapInArrow(
        read_batches, listing_df.withColumn("file_bytes", F.expr("binary(NULL)")).schema
    )


def _resolve_path(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str, str]:
    """Resolve a path to its PyArrow file system, parent directory and base name."""
    scheme, host, uri_path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", Location(spark, path).full_path()
    ).groups("")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    parent, _, name = (root.rstrip("/") + uri_path).rpartition("/")
    return filesystem, f"{parent}/", name
