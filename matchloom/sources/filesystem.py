"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re

from pyspark.sql import DataFrame, SparkSession

_BYTE_UNITS = {"": 0, "k": 10, "m": 20, "g": 30, "t": 40, "p": 50}
_FILE_SCAN_NODE = "LogicalRelation"


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme, as Spark's file sources do."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path, True).close()

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def move_to(self, path: str) -> None:
        target = Location(self._spark, path)._path
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._path, target):
            raise OSError(f"could not move {self.full_path()} to {path}")


def get_stored_size(df: DataFrame) -> int | None:
    """Return the total size in bytes of the source files of ``df``, or None if there are none.

    Sizes come from the query plan's file scans, so no file I/O is needed.
    """
    if df.isStreaming:
        return None
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [leaves.apply(index) for index in range(leaves.size())]
    relations = {
        scan.relation() for scan in scans if scan.nodeName() == _FILE_SCAN_NODE
    }
    return sum(relation.sizeInBytes() for relation in relations) if relations else None


def is_table_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is only a projection of one stored table, and so is cheap to rescan."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == _FILE_SCAN_NODE


def get_byte_setting(spark: SparkSession, config_key: str) -> int:
    """Parse a Spark config size such as ``10485760b``, ``64MB`` or ``-1`` into bytes."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(config_key).lower()
    ).groups()
    return int(amount) << _BYTE_UNITS[unit]


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
