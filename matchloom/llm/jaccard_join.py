"""Exact Jaccard similarity self-join on word shingles, using a token-group matrix.

Based on Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A token is a
hashed shingle. A set's overlap with a union of sets is an upper bound on its overlap with each one.

1. Identical sets are deduplicated. The bound is first applied against the union of all other
   documents, which prunes most of a corpus.
2. The remaining sets are sorted by their minimum token and split into groups of bounded size. Each
   group is materialized with the union of its tokens.
3. The matrix maps tokens to the groups that contain them. Only rare tokens generate candidate group
   pairs, so boilerplate shared across the corpus produces no candidates.
4. A query is compared with a group's members only if its overlap with the group's union reaches the
   threshold.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchloom.llm.batches import (
    SLICE_BYTES,
    Ragged,
    map_texts,
    slice_texts,
    sanitize_text,
)
from matchloom.llm.bloom import build_bloom_predicate
from matchloom.llm.tables import read_corpus_table
from matchloom.llm.token_groups import (
    GROUP_TYPE,
    LINKS_SCHEMA,
    TokenSet,
    build_groups,
    groups_to_arrow,
    links_between,
    links_within,
    lists_to_arrow,
    prune_group,
    read_group,
)
from matchloom.llm.words import SHINGLE_WORDS, between_spaces, shingles, split_words
from matchloom.operators.graphs import connected_components
from matchloom.operators.lookup import lookup_join, lookup_join_many
from matchloom.operators.reshape import first_per_key
from matchloom.operators.skew import salted_join, repartition_for_parallelism
from matchloom.session import settings
from matchloom.sources.workspace import materialize, temporary_tables

MIN_JACCARD_PERCENT = 80
MAX_GROUP_MEMBERS = 256
MAX_GROUP_TOKENS = 1 << 17

# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# The prefilter samples this multiple of the fraction of tokens that may be unique to a linked set.
_PREFILTER_MARGIN = 1.6


def similarity_classes(
    documents: DataFrame,
    min_percent: int = MIN_JACCARD_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    group_members: int = MAX_GROUP_MEMBERS,
    group_tokens: int = MAX_GROUP_TOKENS,
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text), linking pairs with shingle Jaccard >= ``min_percent``.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. Returns one row per doc_id: n_shingles,
    component_id (the minimum doc_id in its connected component) and n_links (the number of directly
    linked documents). Links are exact except for 64-bit hash collisions. The group limits only
    bound per-task memory and do not affect the result.

    Null texts and texts without words have no shingles or links. Long texts are not truncated. Rows
    with a null doc_id are excluded. Rows with the same doc_id are deduplicated, keeping the text
    with the lowest hash. Other columns are ignored, and empty input produces empty output.
    """
    clusters = _cluster_documents(
        documents, min_percent, shingle_words, group_members, group_tokens
    )
    return clusters.drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame, min_percent: int = MIN_JACCARD_PERCENT
) -> DataFrame:
    """Keep one row per connected component, the one with the lowest doc_id, with all its columns.

    Rows with a null doc_id belong to no component and are all kept.
    """
    clusters = _cluster_documents(documents, min_percent)
    canonical_keys = clusters.where("doc_id = component_id").select(
        "doc_id", "text_hash"
    )
    rows = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    canonical_rows = rows.join(canonical_keys, ["doc_id", "text_hash"], "left_semi")
    canonical_rows = canonical_rows.withColumn(
        "row_hash", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    deduplicated = first_per_key(canonical_rows, ["doc_id", "text_hash"], ["row_hash"])
    return deduplicated.select("row.*").union(documents.where("doc_id IS NULL"))


def _cluster_documents(
    documents: DataFrame,
    percent: int,
    shingle_words: int = SHINGLE_WORDS,
    group_members: int = MAX_GROUP_MEMBERS,
    group_tokens: int = MAX_GROUP_TOKENS,
) -> DataFrame:
    if not 0 < percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    spark = documents.sparkSession
    texts = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("text_hash")
    )
    with settings(spark, _SHUFFLE_CLEANUP_CONF), temporary_tables(
        spark
    ) as materialize_result:
        profiles = _build_profiles(texts, percent, shingle_words)
        doc_profiles = _deduplicate_profiles(profiles)
        sets = _deduplicate_sets(doc_profiles)
        candidate_sets = _prefilter_sets(sets, profiles, percent)
        groups = _materialize_groups(
            texts, candidate_sets, shingle_words, group_members, group_tokens
        )
        links = materialize(_find_links(groups, percent), "links")
        return materialize_result(
            _assign_components(doc_profiles, sets, links), "similarity-classes"
        )


def _build_token_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    tokens, bounds = shingles(
        split_words(texts, between_spaces).hashes(), shingle_words
    )
    return Ragged(tokens.view(np.int64), bounds).distinct()


def _build_profiles(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """Materialize each row's set size, digest, minimum token and token sample for the prefilter."""
    sample_fraction = min(1.0, _PREFILTER_MARGIN * (101 - percent) / 100)

    def profile_batch(batch: pa.Array) -> pa.Array:
        sets = _build_token_sets(batch, shingle_words)
        fields = {
            "size": pa.array(sets.sizes),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets.lists()), pa.binary()),
            "signature": pa.array(
                [tokens[:1].sum() for tokens in sets.lists()], pa.int64()
            ),
            "screened": sets.where(
                (sets.values & 0xFF) < 256 * sample_fraction
            ).to_arrow(),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    data_type = "struct<size: bigint, digest: binary, signature: bigint, screened: array<bigint>>"
    profiles = repartition_for_parallelism(texts, "doc_id", waves=1).withColumn(
        "profile", map_texts("text", profile_batch, data_type)
    )
    return materialize(profiles.select("doc_id", "text_hash", "profile.*"), "profiles")


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    deduplicated = profiles.groupBy("doc_id").agg(
        F.min(F.struct("text_hash", "size", "digest", "signature")).alias("chosen"),
        (F.count("*") == 1).alias("has_one_row"),
    )
    return materialize(
        deduplicated.select("doc_id", "chosen.*", "has_one_row"), "members"
    )


def _deduplicate_sets(doc_profiles: DataFrame) -> DataFrame:
    """Materialize each distinct non-empty set with its lowest doc_id and its document count."""
    first_doc = F.min(
        F.struct("doc_id", "text_hash", "size", "signature", "has_one_row")
    )
    distinct_sets = (
        doc_profiles.where("size > 0")
        .groupBy("digest")
        .agg(first_doc.alias("first"), F.count("*").alias("copies"))
    )
    return materialize(distinct_sets.select("digest", "first.*", "copies"), "sets")


def _prefilter_sets(sets: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Drop sets that have too many unique tokens to reach the similarity threshold.

    Only a hash-based sample of tokens is counted, across all documents. Unsampled tokens are
    assumed to be shared, so the bound causes no false negatives.
    """
    docs_by_token = profiles.select(
        "doc_id", F.explode("screened").alias("token")
    ).groupBy("token")
    unique_tokens = docs_by_token.agg(
        F.max("doc_id").alias("doc_id"), F.count("*").alias("n")
    ).where("n = 1")
    sets_with_counts = sets.join(
        unique_tokens.groupBy("doc_id").agg(F.count("*").alias("n_own")),
        "doc_id",
        "left",
    )
    max_overlap = F.col("size") - F.expr("if(has_one_row, coalesce(n_own, 0), 0)")
    candidate_sets = sets_with_counts.where(
        100 * max_overlap >= percent * F.col("size")
    )
    return materialize(
        candidate_sets.select("doc_id", "text_hash", "signature", "size", "copies"),
        "linkable-sets",
    )


def _materialize_groups(
    texts: DataFrame,
    candidate_sets: DataFrame,
    shingle_words: int,
    max_members: int,
    max_tokens: int,
) -> DataFrame:
    """Group sets by minimum token (MinHash), which matches with probability equal to the Jaccard."""

    def iter_token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenSet]:
        for batch in batches:
            for chunk in slice_texts(batch["text"]):
                metadata_columns = (
                    batch[name][chunk].to_pylist() for name in TokenSet._fields[:-1]
                )
                yield from map(
                    TokenSet,
                    *metadata_columns,
                    _build_token_sets(batch["text"][chunk], shingle_words).lists(),
                )

    def build_group_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for group in build_groups(iter_token_sets(batches), max_members, max_tokens):
            buffer.append(group)
            n_bytes += group.places.nbytes
            if n_bytes >= SLICE_BYTES:
                yield pa.record_batch({"members": groups_to_arrow(buffer)})
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch({"members": groups_to_arrow(buffer)})

    sort_columns = ["signature", "size", "doc_id"]
    groups = (
        texts.where(build_bloom_predicate(candidate_sets, "doc_id"))
        .join(candidate_sets, ["doc_id", "text_hash"])
        .select(*sort_columns, "copies", sanitize_text("text").alias("text"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .mapInArrow(build_group_batches, f"members {GROUP_TYPE}")
    )
    return materialize(
        groups.selectExpr("members.ids[0] AS group_id", "members"), "token-groups"
    )


def _find_links(groups: DataFrame, percent: int) -> DataFrame:
    """Return one ``LINKS_SCHEMA`` row per linked set in each group comparison."""
    pruned_groups = _prune_groups(groups, percent)
    pairs = lookup_join_many(
        _find_candidate_group_pairs(pruned_groups, percent),
        query_group=pruned_groups.selectExpr(
            "group_id AS query_group", "members AS queries"
        ),
        target_group=pruned_groups.selectExpr(
            "group_id AS target_group", "members AS target"
        ),
    )
    multi_member_groups = groups.where("size(members.ids) > 1").select("members")
    intra_group_links = multi_member_groups.mapInArrow(
        partial(_compare_groups, links_within, percent), LINKS_SCHEMA
    )
    group_pairs = pairs.select("queries", "target")
    return intra_group_links.union(
        group_pairs.mapInArrow(
            partial(_compare_groups, links_between, percent), LINKS_SCHEMA
        )
    )


def _compare_groups(
    links_of: Callable[..., np.ndarray], percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [
            links_of(*map(read_group, row), percent) for row in zip(*batch.columns)
        ]
        yield pa.record_batch(
            list(np.concatenate(links).T.copy()), ["doc_id", "root", "n_links"]
        )


def _prune_groups(groups: DataFrame, percent: int) -> DataFrame:
    """Materialize the groups that may link to other groups, with their shared and probe tokens."""
    matrix = groups.select("group_id", F.explode("members.tokens").alias("token"))
    frequencies = (
        matrix.groupBy("token")
        .agg(F.count("*").alias("n_groups"))
        .where("n_groups > 1")
    )
    shared_tokens = (
        lookup_join(matrix, materialize(frequencies, "token-frequencies"), "token")
        .where("n_groups IS NOT NULL")
        .groupBy("group_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("token", "n_groups"))).alias("shared")
        )
    )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                prune_group(
                    read_group(group_struct),
                    tokens.values.to_numpy(),
                    counts.values.to_numpy(),
                    percent,
                )
                for group_struct, tokens, counts in zip(*batch.columns)
            ]
            pruned, probes = map(list, zip(*results))
            yield pa.record_batch(
                {"members": groups_to_arrow(pruned), "probes": lists_to_arrow(probes)}
            )

    pruned_groups = (
        groups.join(shared_tokens, "group_id")
        .select("members", "shared.token", "shared.n_groups")
        .mapInArrow(prune_batches, f"members {GROUP_TYPE}, probes array<bigint>")
        .where("size(probes) > 0")
    )
    return materialize(
        pruned_groups.withColumn("group_id", F.col("members.ids")[0]), "narrowed-groups"
    )


def _find_candidate_group_pairs(pruned_groups: DataFrame, percent: int) -> DataFrame:
    """Return pairs of groups that share a probe token and pass the set size filter."""
    probes = pruned_groups.select(
        F.explode("probes"),
        "group_id",
        F.array_min("members.sizes"),
        F.array_max("members.sizes"),
    )
    queries = probes.toDF("token", "query_group", "query_least", "query_most")
    targets = probes.toDF("token", "target_group", "target_least", "target_most")
    pairs = salted_join(queries, targets, ["token"], spread_by=["query_group"]).where(
        f"""query_group < target_group AND 100 * query_most >= {percent} * target_least
        AND 100 * target_most >= {percent} * query_least"""
    )
    return materialize(
        pairs.select("query_group", "target_group").distinct(), "group-pairs"
    )


def _assign_components(
    doc_profiles: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    roots = connected_components(links.select("doc_id", "root")).toDF("doc_id", "root")
    degrees = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links"))
    set_components = (
        sets.join(roots, "doc_id", "left")
        .join(degrees, "doc_id", "left")
        .selectExpr(
            "digest",
            "coalesce(root, doc_id) AS root",
            "copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        .where("n_links > 0")
    )
    return lookup_join(doc_profiles, set_components, "digest").selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )


def run_similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return similarity_classes(read_corpus_table(spark, data_dir, "documents"))
