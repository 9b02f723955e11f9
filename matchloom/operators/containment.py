"""Substring containment join on names, without a cross join.

A text that contains a name also contains that name's prefix. Each text is split into short sliding
windows, which are looked up in a prefix index of the other side's names. A match gives the lengths
of the names with that prefix, and the substring of each length at that offset must then equal a
full name. Both steps are many-to-one equi-joins, so the cost scales with the amount of text, however
many names share a prefix such as 'Union'. Windows and substrings carry a bounded-size key
(``handle``) instead of the full text, which keeps the shuffle size linear in the length of a name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchloom.operators.lookup import lookup_join
from matchloom.operators.skew import repartition_for_parallelism
from matchloom.sources.workspace import materialize

# Each name is indexed by the largest of these prefix widths that does not exceed its length.
_PREFIX_WIDTHS = (0, 1, 4)
# Texts up to this length are their own key; longer ones use their 64-character SHA-256 digest.
_MAX_SHORT_LENGTH = 63

_TEXT_KEY = ["handle", "is_left"]


def containment_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct pairs of left and right texts where one is a substring of the other.

    Each input must be a single column of distinct, non-null strings, and is read once. The result
    has those two columns.
    """
    (left_name,), (right_name,) = left.columns, right.columns
    texts = left.select(
        F.col(left_name).alias("text"), F.lit(True).alias("is_left")
    ).union(right.select(right_name, F.lit(False)))
    texts = texts.withColumns(
        {"handle": _text_key(F.col("text")), "length": F.length("text")}
    )
    texts = materialize(texts, "texts")
    patterns = texts.selectExpr(
        "text AS piece", "NOT is_left AS is_left", "handle AS piece_handle"
    )
    prefix_index = materialize(_build_prefix_index(patterns), "openings")
    is_short = F.col("length") <= _MAX_SHORT_LENGTH
    long_texts = materialize(texts.where(~is_short), "long-texts")
    substrings = _extract_short_substrings(texts.where(is_short), prefix_index).union(
        _extract_long_substrings(long_texts, prefix_index)
    )
    # Equal texts match in both directions; keep only the left match to avoid a duplicate pair.
    matches = lookup_join(substrings, patterns, ["piece_handle", "is_left"]).where(
        "piece IS NOT NULL AND (is_left OR piece_handle != handle)"
    )
    text_sql = "coalesce(text, handle)"
    return lookup_join(matches, long_texts, _TEXT_KEY, keys_like=texts).select(
        F.expr(f"if(is_left, {text_sql}, piece)").alias(left_name),
        F.expr(f"if(is_left, piece, {text_sql})").alias(right_name),
    )


def _text_key(text: Column) -> Column:
    return F.when(F.length(text) <= _MAX_SHORT_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def _build_prefix_index(patterns: DataFrame) -> DataFrame:
    widths = F.lit(list(_PREFIX_WIDTHS))
    prefix_width = F.array_max(
        F.filter(widths, lambda width: width <= F.length("piece"))
    )
    return patterns.groupBy(
        "is_left", F.left("piece", prefix_width).alias("opening")
    ).agg(F.collect_set(F.length("piece")).alias("lengths"))


def _find_candidate_positions(texts: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return each text key with the substring offsets and lengths that match the prefix index."""
    # Taking a substring scans from the start of the string, which is slow for very long texts.
    # One regex pass instead captures a lookahead at every offset, enough for nearly all substrings.
    lookaheads = F.regexp_extract_all(
        "text", F.lit(f"(?s)(?=(.{{0,{_MAX_SHORT_LENGTH}}})).?"), 1
    )
    windows = (
        repartition_for_parallelism(texts, "text")
        .select(
            *_TEXT_KEY, "length", F.posexplode(lookaheads).alias("skipped", "ahead")
        )
        .withColumn("width", F.explode(F.lit(list(_PREFIX_WIDTHS))))
        .where("skipped + width <= length AND (width > 0 OR skipped = 0)")
        .withColumn("opening", F.left("ahead", "width"))
    )
    # There are far fewer prefixes than names, so the index can still be broadcast long after the
    # names exceed the threshold. That avoids shuffling the much larger windows table.
    candidates = lookup_join(windows, prefix_index, ["is_left", "opening"]).withColumn(
        "size", F.explode("lengths")
    )
    return candidates.where("skipped + size <= length")


def _extract_short_substrings(texts: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return the candidate substrings of short texts, deduplicated by first occurrence."""
    substrings = _find_candidate_positions(texts, prefix_index).withColumn(
        "piece_handle", F.left("ahead", "size")
    )
    return substrings.where("instr(handle, piece_handle) = skipped + 1").select(
        *_TEXT_KEY, "piece_handle"
    )


def _extract_long_substrings(texts: DataFrame, prefix_index: DataFrame) -> DataFrame:
    """Return the distinct candidate substrings of long texts, collecting positions per text."""
    by_text = _find_candidate_positions(texts, prefix_index).groupBy(*_TEXT_KEY)
    candidates = by_text.agg(
        F.expr(
            f"collect_set(if(size <= {_MAX_SHORT_LENGTH}, left(ahead, size), NULL)) AS short"
        ),
        F.expr(
            f"collect_list(if(size > {_MAX_SHORT_LENGTH}, struct(skipped, size), NULL)) AS long"
        ),
    )
    long_keys = F.transform(
        "long", lambda span: _text_key(F.substring("text", span.skipped + 1, span.size))
    )
    return candidates.join(texts, _TEXT_KEY).select(
        *_TEXT_KEY, F.explode(F.array_union("short", long_keys))
    )
