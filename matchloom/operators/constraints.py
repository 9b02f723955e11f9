"""Database constraint checks that report every violation instead of failing on the first.

Each check scans a table once, regardless of how many of its columns are constrained.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.functions.keys import UNKNOWN_ID
from matchloom.functions.numbers import extract_integer_digits
from matchloom.functions.text import stripped
from matchloom.operators.reshape import union_all


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent: str
    parent_key: str


def find_duplicate_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """Return key_columns, key_value and n_rows for each duplicated key value.

    As with a SQL unique constraint, key values that contain a null are ignored.
    """
    key_structs = [
        F.struct(
            F.lit(",".join(key)).alias("key_columns"),
            F.array(*(F.col(name).cast("string") for name in key)).alias("parts"),
        )
        for key in keys
    ]
    return (
        df.select(F.inline(F.array(*key_structs)))
        .groupBy("key_columns", "parts")
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1 AND size(array_compact(parts)) = size(parts)")
        .select("key_columns", F.array_join("parts", "|").alias("key_value"), "n_rows")
    )


def count_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows, nulls, blank strings and unknown IDs per column, including zero counts."""
    dtypes = dict(df.dtypes)

    def build_counts(name: str) -> Column:
        is_string = dtypes[name] == "string"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("null_cells"),
            F.count_if(stripped(name) == "" if is_string else F.lit(False)).alias(
                "blank_cells"
            ),
            F.count_if(F.lit(False) if is_string else F.col(name) == UNKNOWN_ID).alias(
                "unknown_ids"
            ),
        )

    return df.agg(F.array(*map(build_counts, columns)).alias("counts")).select(
        F.inline("counts")
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return table_name, column_name, orphan_id and n_rows for each ID missing from its parent.

    Nulls are not violations. IDs are aggregated before the join, so hot keys do not skew it.
    """

    def unpivot_foreign_keys(table: str) -> DataFrame:
        key_structs = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(key.column).alias("column_name"),
                F.lit(f"{key.parent}.{key.parent_key}").alias("target"),
                F.col(key.column).alias("orphan_id"),
            )
            for key in foreign_keys
            if key.table == table
        ]
        return tables[table].select(F.inline(F.array(*key_structs)))

    child_keys = union_all(
        map(unpivot_foreign_keys, sorted({key.table for key in foreign_keys}))
    ).dropna()
    parent_keys = union_all(
        tables[parent].select(F.lit(f"{parent}.{key}"), key).toDF("target", "orphan_id")
        for parent, key in sorted(
            {(key.parent, key.parent_key) for key in foreign_keys}
        )
    )
    return (
        child_keys.groupBy(*child_keys.columns)
        .agg(F.count("*").alias("n_rows"))
        .join(parent_keys.distinct(), ["target", "orphan_id"], "left_anti")
        .select("table_name", "column_name", "orphan_id", "n_rows")
    )


def find_type_violations(
    df: DataFrame,
    row_id: str,
    integer_columns: Sequence[str],
    max_lengths: Mapping[str, int],
) -> DataFrame:
    """Return row_id, column_name, cell_value and reason for each value that violates its type.

    The reason is 'not_integer' or 'out_of_range' (beyond 32 bits) for ``integer_columns``, where
    blanks are allowed, and 'too_long' for strings that exceed their limit in ``max_lengths``.
    """
    reasons = {
        name: _integer_violation_reason(F.col(name).cast("string"))
        for name in integer_columns
    }
    for name, limit in max_lengths.items():
        reasons[name] = F.when(F.length(name) > limit, "too_long")
    cells = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("cell_value"),
            reason.alias("reason"),
        )
        for name, reason in reasons.items()
    ]
    checked_cells = df.select(F.col(row_id).alias("row_id"), F.inline(F.array(*cells)))
    return checked_cells.where("reason IS NOT NULL")


def _integer_violation_reason(text: Column) -> Column:
    digits = extract_integer_digits(text)
    return (
        F.when(text.isNull() | digits.try_cast("int").isNotNull(), None)
        .when(digits.isNotNull(), "out_of_range")
        .when(stripped(text) != "", "not_integer")
    )
