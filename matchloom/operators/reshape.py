"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order_by`` order.

    Uses an aggregate rather than a window, so partial aggregation emits one row per key per task
    and hot keys cause no skew.
    """
    return _pick_per_key(df, key_cols, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row in ``order_by`` order."""
    return _pick_per_key(df, key_cols, order_by, F.max_by)


def unpivot_sides(matches: DataFrame, **columns: tuple[str, str]) -> DataFrame:
    """Unpivot each match into a 'home' and an 'away' row, labeled by ``side``, in a single scan.

    Each keyword argument maps an output column to its (home, away) source columns.
    """
    side_structs = [
        F.struct(
            F.lit(side).alias("side"),
            *(
                F.col(source_cols[index]).alias(name)
                for name, source_cols in columns.items()
            ),
        )
        for index, side in enumerate(("home", "away"))
    ]
    return matches.select("*", F.inline(F.array(*side_structs)))


def with_expensive_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns that are too expensive to evaluate more than once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter and
    lambda that references its column. It never inlines through a generator, so the values are
    produced by a single-row generator instead.
    """
    values_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [_quoted(name) for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(values_struct)))


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Prevent downstream filters and joins from re-evaluating the columns of ``df``."""
    return df.select(F.inline(F.array(F.struct("*"))))


def _pick_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    non_key_struct = F.struct(
        *(_quoted(name) for name in df.columns if name not in key_cols)
    )
    deduped_df = df.groupBy(*key_cols).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_picked")
    )
    return deduped_df.select(*key_cols, "_picked.*").select(*map(_quoted, df.columns))


def _quoted(name: str) -> str:
    """Backtick-quote a column name so that dots from file headers aren't parsed as field access."""
    return "`" + name.replace("`", "``") + "`"
