"""Remove boilerplate lines that repeat across a site's pages, such as menus, banners and footers."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.functions.text import stripped
from matchloom.llm.batches import Ragged, from_lists, broadcast_and_cache, concat_ranges
from matchloom.llm.jaccard_join import similarity_classes
from matchloom.llm.tables import read_corpus_table
from matchloom.operators.lookup import fits_broadcast, lookup_join
from matchloom.operators.reshape import with_expensive_columns
from matchloom.sources.workspace import materialize, temporary_tables

MAX_RATIO = 0.01
MIN_PAGES = 5
COPY_SIMILARITY = 0.8
MIN_UNIQUE_WORDS = 10

_PAGE_KEY = ["site", "content"]
_GROUP_KEY = ["site", "copy_group"]


def drop_boilerplate_lines(
    pages: DataFrame,
    site: Column | str,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copy_share: float | None = None,
    min_unique_words: int = MIN_UNIQUE_WORDS,
) -> DataFrame:
    """Remove lines that appear on more than ``max_ratio`` of a site's pages.

    ``site`` is a host or any other source identifier. A line must also appear on at least
    ``min_pages`` pages, so that small sites do not lose all their content. Text is split on line
    feeds, and lines are trimmed and compared by 64-bit hash. A line counts once per page, and blank
    lines are always kept. All rows and columns are preserved; n_lines and n_dropped_lines are added
    or overwritten.

    By default, a widely duplicated article also counts as boilerplate and is removed from every
    copy. With ``copy_share``, each group of duplicates counts as one page in both the line and the
    site counts. Duplicates have identical text or are linked by a Jaccard similarity of at least
    ``copy_share`` (rounded to a whole percent), as in ``similarity_classes``. Because a large
    template can also link different articles, a page is removed from its group if it has at least
    ``min_unique_words`` words in lines that are neither boilerplate nor minor edits of the group's
    text. Those pages are regrouped using only these lines. Duplicates therefore lose the site's
    menus and footers but keep their article, so that a later step can deduplicate them.

    Null text stays null and has zero lines, and a page containing only boilerplate becomes empty.
    Both still count as pages, as does every duplicate row unless ``copy_share`` is set. Pages with
    a null site are treated as one site. A line at exactly ``max_ratio`` is kept. Runtime is linear
    in text length. Empty input produces empty output.

    The boilerplate table grows with the number of sites, not pages. If its hashes are small enough
    to broadcast, the texts are cleaned without a shuffle; otherwise they are shuffled once.
    """
    # Encode as JSON so that a null site is a valid join key.
    site_key = F.to_json(F.array(site)).alias("site")
    keyed = pages.select(
        site_key, F.unhex(F.md5("text")).alias("content"), F.struct("*").alias("row")
    )
    lines = F.split("row.text", "\n")
    line_hashes = F.transform(
        F.transform(lines, stripped), lambda line: F.when(line != "", F.xxhash64(line))
    )
    hashed = materialize(
        keyed.select(*_PAGE_KEY, line_hashes.alias("lines")), "line-hashes"
    )
    with temporary_tables(pages.sparkSession) as persist:
        if copy_share is None:
            frequent_lines = _find_frequent_lines(hashed, None, max_ratio, min_pages)
        else:
            texts = _add_row_ids(keyed.select(*_PAGE_KEY, "row.text"))
            groups = _assign_copy_groups(texts, copy_share, 0)
            # The texts get shorter with each iteration, so the loop terminates.
            for iteration in count(1):
                frequent_lines = _find_frequent_lines(
                    hashed, groups, max_ratio, min_pages
                )
                frequent_lines = materialize(frequent_lines, "frequent-lines")
                boilerplate = _find_boilerplate_positions(hashed, frequent_lines)
                texts = _extract_unique_content(
                    texts, groups, boilerplate, min_pages, min_unique_words
                )
                if texts is None:
                    break
                regrouped = _assign_copy_groups(texts, copy_share, iteration)
                unchanged = groups.join(regrouped, _PAGE_KEY, "left_anti")
                groups = materialize(unchanged.unionByName(regrouped), "copy-groups")
        frequent_lines = persist(frequent_lines, "frequent-lines")

    if fits_broadcast(frequent_lines):
        flagged = with_expensive_columns(
            keyed, dropped=_frequent_line_positions(frequent_lines, line_hashes)
        )
    else:
        flagged = lookup_join(
            keyed,
            _find_boilerplate_positions(hashed, frequent_lines),
            _PAGE_KEY,
            keys_like=hashed,
        )
    flagged = flagged.withColumn("lines", lines)
    n_dropped = F.coalesce(F.array_size("dropped"), F.lit(0))
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda pos: F.col("lines")[pos]), "\n"
    )
    cleaned_row = (
        F.col("row")
        .withField(
            "text", F.when(n_dropped == 0, F.col("row.text")).otherwise(cleaned_text)
        )
        .withField("n_lines", F.coalesce(F.array_size("lines"), F.lit(0)))
        .withField("n_dropped_lines", n_dropped)
    )
    return flagged.select(cleaned_row.alias("row")).select("row.*")


def _find_frequent_lines(
    hashed: DataFrame, groups: DataFrame | None, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return one row per site and boilerplate line hash.

    Each duplicate group in ``groups`` counts as one page. If ``groups`` is None, each row does.
    """
    line = F.explode(F.array_distinct(F.array_compact("lines"))).alias("line")
    if groups is None:
        pages = hashed
        page_lines = hashed.select("site", line)
    else:
        pages = groups.select(_GROUP_KEY).distinct()
        page_lines = (
            lookup_join(hashed, groups, _PAGE_KEY).select(*_GROUP_KEY, line).distinct()
        )
    site_sizes = materialize(
        pages.groupBy("site").agg(F.count("*").alias("site_pages")), "sites"
    )
    repeated = (
        page_lines.groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .where(F.col("line_pages") >= min_pages)
    )
    ratio = F.col("line_pages") / F.col("site_pages")
    return lookup_join(repeated, site_sizes, "site", keys_like=hashed).where(
        ratio > max_ratio
    )


def _frequent_line_positions(frequent_lines: DataFrame, line_hashes: Column) -> Column:
    """Return each page's boilerplate line positions via a broadcast lookup on site and line."""
    keys = (
        frequent_lines.select(F.xxhash64("site", "line")).toArrow().column(0).to_numpy()
    )
    get_sorted_keys = broadcast_and_cache(frequent_lines.sparkSession, np.sort, keys)

    def find_positions(pages: pa.Array) -> pa.Array:
        lines = from_lists(pages)
        sorted_keys = get_sorted_keys()
        is_frequent = sorted_keys.searchsorted(
            lines.values, "right"
        ) > sorted_keys.searchsorted(lines.values)
        positions = concat_ranges(np.zeros_like(lines.sizes), lines.sizes).astype(
            np.int32
        )
        return Ragged(positions, lines.bounds).where(is_frequent).to_arrow()

    lookup_keys = F.transform(line_hashes, lambda line: F.xxhash64("site", line))
    return F.arrow_udf(find_positions, "array<int>")(F.coalesce(lookup_keys, F.array()))


def _find_boilerplate_positions(
    hashed: DataFrame, frequent_lines: DataFrame
) -> DataFrame:
    """Return the boilerplate line positions for each distinct page that has any."""
    exploded = hashed.select(*_PAGE_KEY, F.posexplode("lines").alias("place", "line"))
    joined = lookup_join(
        exploded.where("line IS NOT NULL"), frequent_lines, ["site", "line"]
    )
    matched = joined.where("line_pages IS NOT NULL")
    return matched.groupBy(*_PAGE_KEY).agg(F.collect_set("place").alias("dropped"))


def _add_row_ids(texts: DataFrame) -> DataFrame:
    """Add a unique id to each row and materialize, so that duplicates do not create a hot key."""
    return materialize(
        texts.withColumn("doc_id", F.monotonically_increasing_id()), "page-texts"
    )


def _assign_copy_groups(
    texts: DataFrame, copy_share: float, iteration: int
) -> DataFrame:
    """Materialize each distinct page with its duplicate group id, namespaced by ``iteration``."""
    clusters = similarity_classes(texts, round(100 * copy_share))
    group_id = F.xxhash64(F.min("component_id"), F.lit(iteration)).alias("copy_group")
    return materialize(
        texts.join(clusters, "doc_id").groupBy(_PAGE_KEY).agg(group_id), "copy-groups"
    )


def _extract_unique_content(
    texts: DataFrame,
    groups: DataFrame,
    boilerplate: DataFrame,
    min_pages: int,
    min_unique_words: int,
) -> DataFrame | None:
    """Materialize the pages wrongly grouped as duplicates, with non-unique lines blanked out.

    A line is unique if most of its word bigrams appear on at most half of the group's pages.
    Content shared by fewer than ``min_pages`` pages is not treated as a template. Returns None if
    no page qualifies.
    """
    group_sizes = groups.groupBy(_GROUP_KEY).agg(F.count("*").alias("group_pages"))
    large_groups = materialize(
        group_sizes.where(F.col("group_pages") >= max(min_pages, 2)), "crowded-groups"
    )
    if large_groups.isEmpty():
        return None
    members = lookup_join(groups, large_groups, _GROUP_KEY).where(
        "group_pages IS NOT NULL"
    )
    members = materialize(members.join(boilerplate, _PAGE_KEY, "left"), "crowded-pages")
    pages = (
        lookup_join(texts, members, _PAGE_KEY)
        .where("group_pages IS NOT NULL")
        .dropDuplicates(_PAGE_KEY)
    )
    with_lines = pages.withColumn("lines", F.split("text", "\n"))
    positions = F.sequence(F.lit(0), F.size("lines") - 1)
    kept_positions = F.array_except(positions, F.coalesce("dropped", F.array()))
    exploded = with_lines.withColumn("place", F.explode(kept_positions))
    lines = exploded.selectExpr(
        *_PAGE_KEY, "copy_group", "group_pages", "place", "lines[place] AS line"
    )
    lines = materialize(lines, "crowded-lines")

    next_words = F.slice("words", 2, F.size("words"))
    bigram_hashes = F.zip_with(
        "words", next_words, lambda word, next_word: F.xxhash64(word, next_word)
    )
    bigrams = (
        lines.withColumn("words", F.array_remove(F.split(F.lower("line"), r"\s+"), ""))
        .withColumn("pair", F.explode(bigram_hashes))
        .drop("line", "words")
    )
    common_bigrams = (
        bigrams.groupBy(*_GROUP_KEY, "group_pages", "pair")
        .agg(F.count_distinct("content").alias("pair_pages"))
        .where("2 * pair_pages > group_pages")
        .drop("group_pages")
    )
    line_stats = (
        lookup_join(
            bigrams, materialize(common_bigrams, "common-pairs"), [*_GROUP_KEY, "pair"]
        )
        .groupBy(*_PAGE_KEY, "place")
        .agg(
            F.count("*").alias("n_words"),
            F.count_if(F.isnull("pair_pages")).alias("n_new"),
        )
    )
    is_unique = 2 * F.col("n_new") > F.col("n_words")
    unique_lines = F.sort_array(
        F.collect_list(F.when(is_unique, F.struct("place", "line")))
    )
    unique_pages = (
        line_stats.join(lines, [*_PAGE_KEY, "place"])
        .groupBy(_PAGE_KEY)
        .agg(
            unique_lines.alias("own"),
            F.sum(F.when(is_unique, F.col("n_new"))).alias("n_own"),
            F.bool_or(~is_unique).alias("is_shorter"),
        )
        .where((F.col("n_own") >= min_unique_words) & F.col("is_shorter"))
    )

    def pad_to_position(entry: Column, index: Column) -> Column:
        prev_position = F.coalesce(F.get("own", index - 1).place, F.lit(0))
        return F.concat(F.repeat(F.lit("\n"), entry.place - prev_position), entry.line)

    text = F.array_join(F.transform("own", pad_to_position), "").alias("text")
    unique_texts = _add_row_ids(unique_pages.select(*_PAGE_KEY, text))
    return None if unique_texts.isEmpty() else unique_texts


def run_drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with per-source boilerplate lines removed."""
    cleaned = drop_boilerplate_lines(
        read_corpus_table(spark, data_dir, "documents"), "source"
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


TEXTS_WITHOUT_BOILERPLATE_SQL = rf"""
WITH lines AS (
    SELECT doc_id, source, line, place,
        regexp_replace(line, '^[\s\v\x85\p{{Z}}]+|[\s\v\x85\p{{Z}}]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))
), boilerplate AS (
    SELECT source, bare FROM lines l WHERE bare != '' GROUP BY source, bare
    HAVING count(DISTINCT doc_id) >= {MIN_PAGES} AND count(DISTINCT doc_id)
        / (SELECT count(*) FROM documents d WHERE d.source IS NOT DISTINCT FROM l.source)
        > {MAX_RATIO}
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(b.bare) AS n_dropped_lines,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.bare IS NULL), '') AS text
    FROM lines l
    LEFT JOIN boilerplate b ON b.source IS NOT DISTINCT FROM l.source AND b.bare = l.bare
    GROUP BY doc_id
)
SELECT doc_id, c.text, lang, source, length(c.text) AS n_chars,
    coalesce(n_lines, 0)::INT AS n_lines, coalesce(n_dropped_lines, 0)::INT AS n_dropped_lines
FROM documents LEFT JOIN cleaned c USING (doc_id)
"""
