"""Gap-free surrogate keys without a single-task sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.operators.lookup import lookup_join
from matchloom.operators.reshape import first_per_key
from matchloom.sources.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores a row's position in its partition.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, id_column: str, order_by: Sequence[Column | str], first_id: int = 1
) -> DataFrame:
    """Assign consecutive ids to the rows of ``df`` in ``order_by`` order, which must have no ties.

    The rows are range-partitioned, sorted and materialized with their position in the partition.
    Each id is that position plus the row count of all preceding partitions. Because the positions
    are materialized, ids are stable across task retries and the result is cheap to reuse.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    sorted_df = materialize(sorted_df, f"numbered-{id_column}")
    position = F.col("_place") % (1 << _POSITION_BITS)
    return sorted_df.withColumn(
        id_column, first_id + _partition_row_offset(sorted_df) + position
    ).drop("_place")


def _partition_row_offset(sorted_df: DataFrame) -> Column:
    """Return the total row count of all partitions preceding each row's partition."""
    if len(sorted_df.inputFiles()) == 1:
        return F.lit(0)
    partition_id = F.shiftright("_place", _POSITION_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    return nested_literal(list(accumulate(ordered_sizes, initial=0)), "array<bigint>")[
        partition_id
    ]


def number_distinct_values(
    df: DataFrame, column: str, id_column: str, first_id: int = 1
) -> DataFrame:
    """Number the distinct non-null values of ``column`` in ascending order."""
    distinct_df = df.select(column).dropna().distinct()
    return number_rows(distinct_df, id_column, [column], first_id)


def number_first_seen(
    df: DataFrame, column: str, id_column: str, order_column: str
) -> DataFrame:
    """Keep the first row per non-null value of ``column`` and number them by ``order_column``."""
    deduped_df = first_per_key(df.dropna(subset=column), [column], [order_column])
    return number_rows(deduped_df, id_column, [order_column, column])


def number_within_groups(
    df: DataFrame, key: str, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Number each key's rows from 1 and add group_size. Scales to groups of any size."""
    numbered_df = number_rows(df, id_column, [key, *order_by])
    group_stats_df = numbered_df.groupBy(key).agg(
        F.min(id_column).alias("_first"), F.count("*").alias("group_size")
    )
    row_number = F.col(id_column) - F.col("_first") + 1
    return (
        lookup_join(numbered_df, group_stats_df, key)
        .withColumn(id_column, row_number)
        .drop("_first")
    )
