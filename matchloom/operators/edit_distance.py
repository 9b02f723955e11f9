"""Fuzzy join on names within edit distance 2, without a cross join.

Each name is split into a fixed number of segments. Two edits affect at most two segments, leaving
the text before, between and after them unchanged. Each pair of segments therefore yields a blocking
key, similar names share at least one key, and the number of keys does not grow with name length.

Names that share a word such as 'Sporting', or a whole template, can produce an oversized bucket.
They differ only in that key's two segments, which are split recursively until the bucket is small
or the segments are single characters. Only those names incur the extra keys of a finer split.
"""

from itertools import combinations, pairwise, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.operators.lookup import lookup_join
from matchloom.operators.reshape import union_all
from matchloom.operators.skew import salted_join, repartition_for_parallelism
from matchloom.sources.workspace import materialize

MAX_DISTANCE = 2

# Keys per name grow quadratically with this. With four, each split halves the unmatched text.
_NUM_SEGMENTS = 4
# Change in segment length after a deletion, substitution or insertion.
_LENGTH_DELTAS = (-1, 0, 1)
# A bucket is oversized (is_crowded) if it yields more than this many candidate pairs per name.
_PAIRS_PER_NAME = 16


def edit_distance_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct pairs of left and right texts within Levenshtein distance 2.

    Each input must be a single column of distinct, non-null strings; ``left`` should be the
    smaller one. The result has those two columns and their ``distance`` in code points.
    """
    (left_name,), (right_name,) = left.columns, right.columns
    keys = generate_blocking_keys(left, right)
    sides = (
        keys.where(F.col("is_left") == is_left).select("key", F.col("text").alias(name))
        for name, is_left in ((left_name, True), (right_name, False))
    )
    distance = F.levenshtein(left_name, right_name, MAX_DISTANCE)
    return (
        salted_join(*sides, ["key"], spread_by=[left_name])
        .select(left_name, right_name, distance.alias("distance"))
        .where("distance >= 0")
        .distinct()
    )


def generate_blocking_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return text, is_left and key, such that left and right texts within distance 2 share a key."""
    sides = left.withColumn("_left", F.lit(True)).union(
        right.withColumn("_left", F.lit(False))
    )
    pending = sides.toDF("text", "is_left").selectExpr(
        "*", "0L AS key", "text AS rest", "bigint(NULL) AS rest_size"
    )
    final_keys = []
    while True:
        keys = _keys(pending.where("is_left"), _LENGTH_DELTAS)
        keys = keys.union(_keys(pending.where("NOT is_left"), (0,)))
        n_left = F.count_if("is_left")
        n_right = F.count_if(~F.col("is_left"))
        is_splittable = F.expr(
            f"bool_or(NOT is_left AND length(rest) > {MAX_DISTANCE})"
        )
        is_oversized = is_splittable & (
            n_left * n_right > _PAIRS_PER_NAME * (n_left + n_right)
        )
        buckets = keys.groupBy("key").agg(
            F.when(n_left * n_right > 0, is_oversized).alias("is_crowded")
        )
        shared_buckets = materialize(buckets.dropna(), "shared-keys")
        matched_keys = materialize(
            lookup_join(keys, shared_buckets, "key").dropna(subset="is_crowded"),
            "name-keys",
        )
        final_keys.append(
            matched_keys.where("NOT is_crowded").select("text", "is_left", "key")
        )
        pending = matched_keys.where("is_crowded")
        if pending.isEmpty():
            return union_all(final_keys)


def _keys(texts: DataFrame, length_deltas: tuple[int, ...]) -> DataFrame:
    """Refine each key by hashing in ``rest`` minus two segments, which become the new ``rest``.

    Either segment's length may differ by any of ``length_deltas``; for adjacent segments only the
    total matters. All right texts with a given key have a ``rest`` of length ``rest_size``, so
    further splits consider only that length.
    """
    gaps = {
        (i, j, delta_i if j > i + 1 else 0, delta_i + delta_j)
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for delta_i, delta_j in product(length_deltas, repeat=2)
    }
    fields = ("one", "two", "one_grew", "both_grew")
    gap_type = f"array<struct<{', '.join(f'{name}: int' for name in fields)}>>"

    def start_sql(segment: str) -> str:
        return f"(({segment}) * size div n_blocks)"

    def width_sql(segment: str) -> str:
        return f"({start_sql(f'{segment} + 1')} - {start_sql(segment)})"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, ({end}) - ({start}))"

    boundaries = [
        "0",
        start_sql("one"),
        f"{start_sql('one + 1')} + one_grew",
        f"{start_sql('two')} + one_grew",
        f"{start_sql('two + 1')} + both_grew",
        "length",
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        substring_sql(*span) for span in pairwise(boundaries)
    )
    return (
        repartition_for_parallelism(texts, "text")
        .withColumn("length", F.length("rest"))
        .select(
            "*",
            F.inline(
                nested_literal(
                    [dict(zip(fields, gap)) for gap in sorted(gaps)], gap_type
                )
            ),
        )
        .withColumn("size", F.expr("bigint(length) - both_grew"))
        .withColumn("n_blocks", F.expr(f"least({_NUM_SEGMENTS}, greatest(size, 2))"))
        .where("two < n_blocks AND (rest_size IS NULL OR size = rest_size)")
        .selectExpr(
            "text",
            "is_left",
            f"xxhash64(key, size, one, two, {prefix}, {middle}, {suffix}) AS key",
            f"concat({first_segment}, {second_segment}) AS rest",
            f"{width_sql('one')} + {width_sql('two')} AS rest_size",
        )
    )
