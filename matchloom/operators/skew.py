"""Skew handling: hot key detection, salting, and repartitioning of under-parallelized scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.sources.filesystem import get_byte_setting, get_stored_size

# Minimum row count for a key to be considered hot. The session setting overrides the default.
HOT_KEY_ROWS_SETTING = "spark.matchloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

SALT_COLUMN = "_salt"

# Expected number of sampled rows for a key exactly at the threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# A key is hot only if this many keys of its size would fill an average shuffle partition.
_HOT_KEYS_PER_PARTITION = 4
# With this many scan tasks per core, a single straggler no longer delays the stage.
_DEFAULT_TASK_WAVES = 16


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Count the rows of ``df`` and return the number of tasks needed, at least one per core."""
    n_rows = sum(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )
    return max(
        df.sparkSession.sparkContext.defaultParallelism, -(-n_rows // rows_per_task)
    )


def build_hot_key_predicate(df: DataFrame, key_cols: Sequence[Column | str]) -> Column:
    """Return a predicate on ``key_cols`` that is true for the hot keys of ``df``.

    A key is hot if it reaches the row threshold and would also fill a large fraction of a shuffle
    partition by itself, which bounds the number of hot keys. Null counts as a key. Counts are
    estimated from a sample, which affects only partitioning and never a job's results.
    """
    return build_hot_key_predicates(df, [key_cols])[0]


def build_hot_key_predicates(
    df: DataFrame, keys: Sequence[Sequence[Column | str]]
) -> list[Column]:
    """Return the ``build_hot_key_predicate`` result for each key, in one pass over ``df``."""
    if not keys:
        return []
    spark = df.sparkSession
    min_hot_rows = _get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_hot_rows)
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    key_hashes = [
        F.xxhash64(F.lit(index), *key_cols) for index, key_cols in enumerate(keys)
    ]
    sample_df = df.select(F.array(*key_hashes).alias("hashes")).sample(fraction, seed=0)
    # The rollup adds a grand total row with a null hash.
    counts_df = (
        sample_df.select(F.explode("hashes").alias("hash")).rollup("hash").count()
    )
    top_counts = dict(
        counts_df.orderBy(F.desc("count"), "hash").take(max_hot_keys * len(keys) + 1)
    )
    threshold = max(
        min_hot_rows * fraction, top_counts.pop(None, 0) / len(keys) / max_hot_keys
    )
    hot_hashes = [
        hash_value for hash_value, count in top_counts.items() if count >= threshold
    ]
    return [
        key_hash.isin(hot_hashes) if hot_hashes else F.lit(False)
        for key_hash in key_hashes
    ]


def with_salt(df: DataFrame, is_hot: Column) -> DataFrame:
    """Add ``SALT_COLUMN`` to distribute each hot key's rows across all shuffle partitions.

    The salt is derived from the row's input partition id. Unlike a random salt, it is stable
    across task retries; unlike a row hash, it also splits large sets of identical rows.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % n_partitions).otherwise(0)
    )


def replicate_hot_keys(df: DataFrame, is_hot: Column) -> DataFrame:
    """Replicate only the hot-key rows, once per salt value, to join with ``with_salt`` output."""
    max_salt = F.when(is_hot, get_shuffle_partitions(df.sparkSession) - 1).otherwise(0)
    return df.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Run a many-to-many inner join, salting the hot keys.

    A key is hot if it produces many output rows, even from few input rows. Its ``left_df`` rows
    are salted by a hash of ``spread_by``, and its ``right_df`` rows are replicated for each salt.
    """
    spark = left_df.sparkSession
    max_hot_keys = _HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark)
    keys_df = left_df.select(*join_keys, F.lit(1).alias("_left")).union(
        right_df.select(*join_keys, F.lit(0))
    )
    key_hash = F.xxhash64(
        *(F.col(name).cast(keys_df.schema[name].dataType) for name in join_keys)
    )
    n_pairs = F.sum("_left").cast("double") * F.sum(1 - F.col("_left"))
    counts_df = keys_df.groupBy(key_hash.alias("hash")).agg(n_pairs.alias("pairs"))
    hot_keys_df = counts_df.where(
        F.col("pairs") >= _get_hot_key_threshold(spark)
    ).orderBy(F.desc("pairs"), "hash")
    hot_hashes = [row.hash for row in hot_keys_df.take(max_hot_keys)]
    if not hot_hashes:
        return left_df.join(right_df, list(join_keys))
    is_hot = key_hash.isin(hot_hashes)
    salt = F.when(
        is_hot, F.pmod(F.hash(*spread_by), get_shuffle_partitions(spark))
    ).otherwise(0)
    # An explicit partition count stops AQE from coalescing partitions with small input but large output.
    salted_df = left_df.withColumn(SALT_COLUMN, salt).repartition(
        get_shuffle_partitions(spark), *join_keys, SALT_COLUMN
    )
    return salted_df.join(
        replicate_hot_keys(right_df, is_hot).hint("merge"), [*join_keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def repartition_for_parallelism(
    df: DataFrame,
    *partition_cols: str,
    waves: int = _DEFAULT_TASK_WAVES,
    n_bytes: int | None = None,
) -> DataFrame:
    """Repartition ``df`` across all cores before expensive per-row work.

    An input that already yields at least ``waves`` tasks per core is returned unchanged, so only
    small inputs are shuffled. Partitions are sized to be no larger than a scan task's. Pass
    ``n_bytes`` if the input's size differs from that of its underlying files.

    Rows with equal ``partition_cols`` are co-located. With no columns, partitioning is round-robin,
    which also splits large sets of identical rows; Spark sorts first, so retries are deterministic.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = n_bytes or get_stored_size(df) or 0
    n_tasks = n_bytes // get_byte_setting(spark, "spark.sql.files.maxPartitionBytes")
    if n_tasks >= waves * n_cores:
        return df
    # Partition by a hash so Spark doesn't reuse, then coalesce, an earlier shuffle on these columns.
    partition_exprs = [F.xxhash64(*partition_cols)] if partition_cols else []
    return df.repartition(max(n_cores, n_tasks + 1), *partition_exprs)


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
