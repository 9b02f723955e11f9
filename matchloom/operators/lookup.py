"""Many-to-one joins that avoid both broadcasting large tables and skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.operators.skew import (
    SALT_COLUMN,
    build_hot_key_predicates,
    replicate_hot_keys,
    with_salt,
)
from matchloom.sources.filesystem import (
    get_byte_setting,
    is_table_scan,
    get_stored_size,
)
from matchloom.sources.workspace import materialize

# Up to this on-disk size, broadcasting a table is cheaper than any shuffle.
_ALWAYS_BROADCAST_BYTES = 1 << 20
# Broadcasts go through the driver, so a larger table is broadcast only if that avoids shuffling
# at least this many times as much data.
_BROADCAST_SIZE_RATIO = 16


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to the lookup ``table``, which must have one row per join key.

    ``table`` is broadcast only if its on-disk size is within the session's broadcast threshold,
    judged by its source files or, failing that, by its own files once materialized. Unless those
    files are tiny, they must also be much smaller than the files of ``df``. Otherwise a shuffle
    join is used, with the hot keys salted.

    Detecting hot keys requires a pass over the key columns. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with the same keys as ``keys_like``.
    """
    key = (on,) if isinstance(on, str) else tuple(on)
    return _join_lookup_tables(df, {key: table}, df if keys_like is None else keys_like)


def lookup_join_many(df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Left-join several lookup tables to ``df``, each on the column named by its keyword.

    Hot keys for all the tables are detected in a single pass over ``df``.
    """
    return _join_lookup_tables(df, {(key,): table for key, table in tables.items()}, df)


def _join_lookup_tables(
    df: DataFrame, tables: dict[tuple[str, ...], DataFrame], keys_like: DataFrame
) -> DataFrame:
    df_size = get_stored_size(df)
    tables = {key: _ensure_known_size(table, df_size) for key, table in tables.items()}
    shuffle_keys = [
        key for key, table in tables.items() if not _should_broadcast(table, df_size)
    ]
    predicates = build_hot_key_predicates(
        keys_like, [_coerce_join_keys(df, tables[key], key) for key in shuffle_keys]
    )
    is_hot = dict(zip(shuffle_keys, predicates))
    for key, table in tables.items():
        if key in is_hot:
            replicated = replicate_hot_keys(table, is_hot[key]).hint("merge")
            df = (
                with_salt(df, is_hot[key])
                .join(replicated, [*key, SALT_COLUMN], "left")
                .drop(SALT_COLUMN)
            )
        else:
            df = df.join(F.broadcast(table), list(key), "left")
    return df


def _ensure_known_size(table: DataFrame, df_size: int | None) -> DataFrame:
    if is_table_scan(table) or _should_broadcast(table, df_size):
        return table
    return materialize(table, "lookup-table")


def _should_broadcast(table: DataFrame, df_size: int | None) -> bool:
    if not fits_broadcast(table):
        return False
    return df_size is None or get_stored_size(table) <= max(
        _ALWAYS_BROADCAST_BYTES, df_size / _BROADCAST_SIZE_RATIO
    )


def _coerce_join_keys(
    df: DataFrame, table: DataFrame, key: Sequence[str]
) -> list[Column]:
    """Cast join keys to a common type (e.g. int to bigint) so both sides agree on the hot keys."""
    common_schema = df.select(*key).union(table.select(*key)).schema
    return [F.col(field.name).cast(field.dataType) for field in common_schema]


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the size of the source files of ``table`` is within the broadcast threshold."""
    size = get_stored_size(table)
    threshold = get_byte_setting(
        table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return size is not None and size <= threshold
