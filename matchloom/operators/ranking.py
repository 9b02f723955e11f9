"""Order statistics for groups too large for a window function, such as all teams in a season.

Rows are pre-aggregated to a count per distinct score. The window runs over those counts only, so
its input size depends on the cardinality of the scores rather than the size of the group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchloom.operators.lookup import lookup_join


def score_counts(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """For each group and score, count the tied rows, the higher-ranked rows and the group's rows.

    Higher scores rank first, and later ``score_cols`` break ties in earlier ones. ``best`` is the
    group's maximum of the first score column.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(*map(F.desc, score_cols))
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts_df = df.groupBy(*group_cols, *score_cols).agg(F.count("*").alias("tied"))
    return counts_df.withColumns(
        {
            "ahead": F.sum("tied").over(rank_window) - F.col("tied"),
            "group_size": F.sum("tied").over(group_window),
            "best": F.first(score_cols[0]).over(group_window),
        }
    )


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str]
) -> DataFrame:
    """Add ``place`` (as in SQL rank()) and the group's ``best`` score to a materialized ``df``."""
    counts_df = score_counts(df, group_cols, score_cols)
    ranks_df = counts_df.select(
        *group_cols, *score_cols, (F.col("ahead") + 1).alias("place"), "best"
    )
    return lookup_join(df, ranks_df, [*group_cols, *score_cols])


def compute_dispersion(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's size, mean, population stddev, exact median and Gini coefficient."""
    counts_df = score_counts(df, group_cols, [value_col]).withColumnRenamed(
        value_col, "value"
    )
    group_window = Window.partitionBy(*group_cols)
    mean = F.sum(F.col("value") * F.col("tied")).over(group_window) / F.col(
        "group_size"
    )
    # For Gini, weighting each value by the number of rows below it minus the number above it gives
    # the sum of pairwise differences without a self-join.
    return (
        counts_df.withColumn("mean", mean)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(tied) AS size"),
            F.expr("max(mean) AS mean"),
            F.expr("sqrt(sum(tied * pow(value - mean, 2)) / sum(tied)) AS stddev"),
            F.expr(
                "avg(if(group_size / 2 BETWEEN ahead AND ahead + tied, value, NULL)) AS median"
            ),
            F.expr("""try_divide(
                    sum(value * tied * (group_size - tied - 2 * ahead)),
                    sum(tied) * sum(value * tied)) AS gini"""),
        )
    )
