"""A versioned Parquet table with atomic, crash-safe batch writes.

Each version is a separate directory that becomes visible only once its commit marker exists.
Readers therefore never see a partial write, and replaying a batch is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.operators.reshape import last_per_key
from matchloom.sources.filesystem import Location, get_stored_size

_COMMIT_MARKER = "_COMMITTED"
_VERSION_COLUMN = "_version"
_WHOLE, _CHANGES = "whole", "changes"


class VersionedTable:
    """A merge-on-read table made of its latest snapshot and the deltas written since.

    ``merge_fn`` resolves those rows into the table's state, for example by keeping the latest row
    per key. Merging early must not change the result, because the merged rows are compacted into a
    new snapshot once at least ``max_changes`` deltas make up a quarter of the table's size. The
    amortized cost of a batch is therefore proportional to its own size, regardless of table size.
    Directories older than the latest snapshot are left for a retention job to clean up.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self._settle = merge_fn
        self._max_changes = max_changes

    @classmethod
    def keyed(
        cls, spark: SparkSession, folder: str, key_cols: Sequence[str]
    ) -> "VersionedTable":
        """Return a table that upserts rows by ``key_cols``."""
        return cls(
            spark, folder, lambda df: last_per_key(df, key_cols, [_VERSION_COLUMN])
        )

    def last_version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        parts = self._parts()
        return _parse_version(parts[-1]) if parts else -1

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with a snapshot of ``df``, which may be derived from it."""
        self._write(df, self.last_version() + 1, _WHOLE)

    def apply(self, changes_df: DataFrame, version: int) -> None:
        """Write one batch unless it is already committed. Versions must be in ascending order."""
        parts = self._parts()
        if parts and version <= _parse_version(parts[-1]):
            # A stateful stream only commits state when its batch is consumed, so consume it anyway.
            changes_df.write.format("noop").mode("append").save()
            return
        if len(parts) > self._max_changes and 4 * self._size(parts[1:]) >= self._size(
            parts
        ):
            self._write(self.read(), _parse_version(parts[-1]), _WHOLE)
        self._write(changes_df, version, _CHANGES)

    def changes(self, version: int) -> DataFrame:
        """Return the batch that was applied as ``version``."""
        return self._load([_format_part_name(version, _CHANGES)]).drop(_VERSION_COLUMN)

    def read(self, up_to: int | None = None) -> DataFrame:
        """Return the table's contents, as of version ``up_to`` if given."""
        parts = self._parts(up_to)
        if not parts:
            raise FileNotFoundError(f"{self.folder} holds no complete version")
        return self._settle(self._load(parts)).drop(_VERSION_COLUMN)

    def _size(self, parts: Sequence[str]) -> int:
        return get_stored_size(self._load(parts))

    def _parts(self, up_to: int | None = None) -> list[str]:
        """List the committed version directories from the latest snapshot onward."""
        parts = []
        for name in reversed(Location(self.spark, self.folder).names()):
            if not name.endswith((_WHOLE, _CHANGES)):
                continue
            if up_to is not None and _parse_version(name) > up_to:
                continue
            if Location(self.spark, f"{self.folder}/{name}/{_COMMIT_MARKER}").exists():
                parts.append(name)
                if name.endswith(_WHOLE):
                    break
        return parts[::-1]

    def _load(self, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.folder}/{name}" for name in parts))

    def _write(self, df: DataFrame, version: int, part_type: str) -> None:
        part_dir = f"{self.folder}/{_format_part_name(version, part_type)}"
        versioned_df = df.withColumn(_VERSION_COLUMN, F.lit(version).cast("bigint"))
        versioned_df.write.mode("overwrite").parquet(part_dir)
        Location(self.spark, f"{part_dir}/{_COMMIT_MARKER}").touch()


def _format_part_name(version: int, part_type: str) -> str:
    """Build a directory name that sorts by version, with a version's delta before its snapshot."""
    return f"{version:012d}-{part_type}"


def _parse_version(name: str) -> int:
    return int(name.partition("-")[0])
