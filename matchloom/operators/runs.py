"""Runs of consecutive rows (gaps and islands), for keys that may be too large for one task.

Each key's ordered rows are split into parts. Runs are detected within each part, then a few summary
rows per part are combined to merge the runs that span a part boundary.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchloom.operators.skew import estimate_task_count


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    order_col: str,
    value_cols: Sequence[str],
    part: Column | None = None,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with equal ``value_cols`` (null-safe).

    ``order_col`` must be unique within a key. Each run has a 1-based run_no, its values, its
    length, and the ``order_col`` value of its first row, its last row and the following row.

    ``part`` splits large keys and must be non-decreasing in ``order_col``. Where it is null, the
    key is processed as a single part with no extra overhead.
    """
    part = F.lit(None).cast("int") if part is None else part
    df = df.select(
        key,
        F.col(order_col).alias("at"),
        F.struct(*value_cols).alias("state"),
        part.alias("part"),
    )
    part_window = Window.partitionBy(key, "part").orderBy("at")
    df = df.withColumns(
        {
            "changed": F.lag("state").over(part_window) != df.state,
            "next": F.lead("at").over(part_window),
        }
    ).withColumn("changes", F.count_if("changed").over(part_window))
    return (
        df.join(
            _compute_part_boundaries(df.where("part IS NOT NULL"), key),
            [key, "part"],
            "left",
        )
        .groupBy(
            key, F.expr("1 + coalesce(changes_before, 0) + changes AS run_no"), "state"
        )
        .agg(
            F.count("*").alias("length"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max_by(F.coalesce("next", "next_part_at"), "at").alias("following"),
        )
        .select(key, "run_no", "state.*", "length", "first", "last", "following")
    )


def _compute_part_boundaries(df: DataFrame, key: str) -> DataFrame:
    """For each part, count the state changes up to its first row and find the next part's start."""
    parts_df = df.groupBy(key, "part").agg(
        F.min("at").alias("at"),
        F.min_by("state", "at").alias("opens_with"),
        F.max_by("state", "at").alias("ends_with"),
        F.max("changes").alias("changes"),
    )
    key_window = Window.partitionBy(key).orderBy("part")
    parts_df = parts_df.withColumn(
        "changed", F.lag("ends_with").over(key_window) != F.col("opens_with")
    )
    changes_before = (
        F.count_if("changed").over(key_window)
        + F.sum("changes").over(key_window)
        - F.col("changes")
    )
    return parts_df.select(
        key,
        "part",
        changes_before.alias("changes_before"),
        F.lead("at").over(key_window).alias("next_part_at"),
    )


def find_longest_runs(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    conditions: Mapping[str, Column],
    rows_per_part: int = 50_000,
    rows_per_task: int = 250_000,
) -> DataFrame:
    """Find each key's longest run of consecutive rows satisfying each of ``conditions``.

    Duplicate rows are dropped, after which ``order_by`` must be unique within a key. Returns one
    row per key and kind (the condition's name), with the key's n_rows and the run's length.
    ``first`` and ``last`` are the leading ``order_by`` column's values at the run's start and end,
    or null if the length is 0. Ties go to the earliest run. Each task sorts and aggregates about
    ``rows_per_task`` rows, regardless of table size.
    """
    n_tasks = estimate_task_count(df, rows_per_task)
    # Deduplicate after the shuffle, or each scan task would hold all its rows in a hash table.
    deduped_df = df.repartitionByRange(n_tasks, key, *order_by).distinct()
    # Split the global sort order into fixed-size parts, so a hot key gets as many as it needs.
    part = F.expr(f"monotonically_increasing_id() div {rows_per_part}")
    parts_df = deduped_df.sortWithinPartitions(key, *order_by).withColumn("part", part)
    partial_runs_df = _summarize_part_runs(
        parts_df.repartition(n_tasks, key, "part"), key, order_by, conditions
    )

    # A run's id is the number of breaks before it, so its segments in adjacent parts share an id.
    preceding_window = Window.partitionBy(key, "kind").orderBy("part")
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    run_offset = F.coalesce(
        F.sum(F.expr("if(run = breaks, breaks, 0)")).over(preceding_window), F.lit(0)
    )
    runs_df = (
        partial_runs_df.repartition(n_tasks, key)
        .withColumn("run", F.col("run") + run_offset)
        .groupBy(key, "kind", "run")
        .agg(*map(F.expr, _RUN_MERGE_AGGS))
    )
    return _select_longest_run(runs_df, key, "kind")


_RUN_MERGE_AGGS = (
    "sum(n_rows) AS n_rows",
    "sum(length) AS length",
    "min(first) AS first",
    "max(last) AS last",
)


def _summarize_part_runs(
    parts_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Reduce each part and kind to its first run, its last run and the longest run in between."""
    part_window = Window.partitionBy(key, "part").orderBy(*order_by)
    running_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_structs = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.count_if(~condition).over(running_window).alias("run"),
            F.count_if(~condition).over(full_window).alias("breaks"),
            condition.cast("int").alias("length"),
            F.when(condition, F.col(order_by[0])).alias("first"),
        )
        for kind, condition in conditions.items()
    ]
    runs_df = (
        parts_df.select(key, "part", F.array(*run_structs).alias("marked"))
        .selectExpr(key, "part", "inline(marked)")
        .selectExpr("*", "first AS last", "1 AS n_rows")
        .groupBy(key, "part", "kind", "breaks", "run")
        .agg(*map(F.expr, _RUN_MERGE_AGGS))
        .withColumn("slot", F.expr("if(run IN (0, breaks), run, 1)"))
    )
    return _select_longest_run(
        runs_df, key, "part", "kind", "breaks", "slot"
    ).withColumnRenamed("slot", "run")


def _select_longest_run(runs_df: DataFrame, *group_cols: str) -> DataFrame:
    longest_run = F.expr(
        "max_by(struct(length, first, last), struct(length, -run)) AS best"
    )
    longest_df = runs_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"), longest_run
    )
    return longest_df.select(*group_cols, "n_rows", "best.*")
