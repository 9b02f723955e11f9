"""Exact top-k inner product search using an index of distances to pivots.

Based on Jagadish et al., "iDistance" (2005). Each vector is keyed by its nearest pivot and its
distance to that pivot, so a key range is an annulus. By the triangle inequality, the distance from
a query to an annulus is a lower bound on its distance to any vector inside, and
2 q.x = |q|^2 + |x|^2 - |q - x|^2 turns that into an upper bound on the score. The choice of pivots
only affects how much is pruned, never the results.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchloom.functions.constants import nested_literal
from matchloom.llm.batches import Ragged, sizes_to_offsets, from_binary
from matchloom.llm.learning import bounded_sample
from matchloom.llm.tables import read_corpus_table
from matchloom.operators.skew import get_shuffle_partitions
from matchloom.sources.workspace import materialize

QUANTIZATION_SCALE = 256
MAX_PIVOTS = 256
MAX_ANNULI_PER_PIVOT = 64

_QUERIES_PER_BLOCK = 1_024
_ROWS_PER_STEP = 512
_CLUSTERING_PASSES = 8
# Bounds are widened by this fraction of the squared norms involved to absorb rounding error.
_BOUND_TOLERANCE = 1e-6
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1

_SHARD_KEY = ["annulus", "split"]
_REQUEST_SCHEMA = """annulus bigint, split bigint, query_ids array<bigint>, floors array<bigint>,
    queries array<binary>"""
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


class _AnnulusStats(NamedTuple):
    """Per-annulus statistics, used to prune annuli without scanning them."""

    annulus: np.ndarray
    n_splits: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray


class PivotIndex(NamedTuple):
    """Materialized shards of sorted vectors, plus in-memory pivot and annulus metadata.

    The metadata size is bounded by ``MAX_PIVOTS`` and ``MAX_ANNULI_PER_PIVOT``.
    """

    shards: DataFrame
    pivots: np.ndarray
    annuli: _AnnulusStats
    scale: int


def build_pivot_index(
    vectors: DataFrame,
    scale: int = QUANTIZATION_SCALE,
    sample_rows: int = 10_000,
    shard_rows: int = 16_384,
) -> PivotIndex:
    """Index ``vectors`` (vec_id, embedding), quantizing each component x to floor(scale * x).

    Pivots and annulus radii are fitted on at most ``sample_rows`` rows. An annulus with more than
    ``shard_rows`` rows, for example due to many duplicates, is hash-partitioned by id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. For duplicate
    ids, the lexicographically smallest vector is kept. Shorter vectors are zero-padded.
    """
    valid_vectors = materialize(_clean_vectors(vectors), "vectors")
    n_rows, n_dims = valid_vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sampled = bounded_sample(valid_vectors, "vec_id", sample_rows).toArrow()[
        "embedding"
    ]
    sample = _quantize(sampled.combine_chunks(), scale, n_dims or 1)
    pivots = _fit_pivots(sample, min(MAX_PIVOTS, math.isqrt(n_rows) // 8 + 1))
    n_annuli = min(MAX_ANNULI_PER_PIVOT, n_rows // (len(pivots) * shard_rows) + 2)
    pivot_dists = np.append(_pairwise_distances(sample, pivots).min(axis=1), 0)
    radii = np.quantile(pivot_dists, np.arange(1, n_annuli) / n_annuli)

    keyed = materialize(
        _add_index_keys(valid_vectors, pivots, radii, scale), "keyed-vectors"
    )
    stats = keyed.groupBy("annulus").agg(
        F.ceil(F.count("*") / shard_rows),
        F.min("distance"),
        F.max("distance"),
        F.max("length"),
    )
    annuli = _AnnulusStats(
        *(column.to_numpy() for column in stats.toArrow().sort_by("annulus"))
    )
    n_splits = np.ones(len(pivots) * MAX_ANNULI_PER_PIVOT, np.int64)
    n_splits[annuli.annulus] = annuli.n_splits
    n_splits_col = nested_literal(n_splits.tolist(), "array<bigint>")[F.col("annulus")]
    shards = (
        keyed.withColumn("split", F.pmod(F.xxhash64("vec_id"), n_splits_col))
        .groupBy(*_SHARD_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance", "vec_id", "vector"))
            ).alias("rows")
        )
        .select(*_SHARD_KEY, "rows.distance", "rows.vec_id", "rows.vector")
    )
    return PivotIndex(materialize(shards, "pivot-index"), pivots, annuli, scale)


def search_top_k(index: PivotIndex, queries: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's ``k`` highest inner products: query_id, rank, vec_id and score.

    ``queries`` (vec_id, embedding) are cleaned and quantized like the indexed rows, and never match
    the row with the same id. Ties are broken by the smaller vec_id. If there are fewer than ``k``
    candidates, all are returned. Scores are exact integers, clamped to the 64-bit range. Other
    columns are ignored, and the result is empty if there are no queries or the index is empty.

    Queries are processed in blocks. The first pass searches each query's home (nearest) annulus to
    set a score threshold. The second pass searches only the annuli whose upper bound meets that
    threshold. Neither side is broadcast.
    """
    keyed = _add_index_keys(
        _clean_vectors(queries), index.pivots, np.zeros(0), index.scale
    )
    keyed_queries = materialize(
        keyed.withColumnRenamed("vec_id", "query_id"), "queries"
    )
    unbounded = keyed_queries.withColumn("floor", F.lit(_LOWEST))
    home_top_k = materialize(
        _top_k_per_query(_search_shards(index, unbounded, k, at_home=True), k), "nearby"
    )
    thresholds = home_top_k.where(F.col("rank") == k).selectExpr(
        "query_id", "score AS floor"
    )
    bounded = keyed_queries.join(thresholds, "query_id", "left")
    bounded = bounded.withColumn("floor", F.coalesce("floor", F.lit(_LOWEST)))
    return _top_k_per_query(
        _search_shards(index, bounded, k, at_home=False).union(home_top_k.drop("rank")),
        k,
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.where(F.col("vec_id").isNotNull() & is_finite)
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _quantize(embeddings: pa.ListArray, scale: int, n_dims: int) -> np.ndarray:
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return np.floor(scale * matrix[:, :n_dims])


def _pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (
        (vectors**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(squared, 0))


def _fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    pivots = sample[:n_pivots]
    for _ in range(_CLUSTERING_PASSES):
        nearest = _pairwise_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _add_index_keys(
    df: DataFrame, pivots: np.ndarray, radii: np.ndarray, scale: int
) -> DataFrame:
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _quantize(batch["embedding"], scale, pivots.shape[1])
            distances = _pairwise_distances(vectors, pivots)
            pivot = distances.argmin(axis=1)
            distance = distances.min(axis=1)
            packed = Ragged(
                vectors.ravel(), sizes_to_offsets([pivots.shape[1]] * len(vectors))
            )
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": packed.to_binary(),
                    "annulus": pivot * MAX_ANNULI_PER_PIVOT
                    + np.searchsorted(radii, distance),
                    "distance": distance,
                    "length": np.linalg.norm(vectors, axis=1),
                }
            )

    schema = (
        "vec_id bigint, vector binary, annulus bigint, distance double, length double"
    )
    return df.mapInArrow(add_keys, schema)


def _unpack_vectors(vectors: pa.Array) -> np.ndarray:
    return from_binary(vectors, np.float64).values.reshape(len(vectors), -1)


def _score_upper_bounds(
    queries: np.ndarray,
    pivot_dists: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score of each query (rows) in each annulus (columns)."""
    query_norms = np.linalg.norm(queries, axis=1)[:, None]
    min_dists = np.maximum(
        np.maximum(pivot_dists - outer_radii, inner_radii - pivot_dists), 0
    )
    bounds = np.minimum(
        (query_norms**2 + max_norms**2 - min_dists**2) / 2, query_norms * max_norms
    )
    return bounds + _BOUND_TOLERANCE * (query_norms + max_norms + pivot_dists) ** 2


def _search_shards(
    index: PivotIndex, queries: DataFrame, k: int, at_home: bool
) -> DataFrame:
    """Search the first shard of each query's nearest annulus if ``at_home``, else all others."""
    build_requests = partial(_build_shard_requests, index.pivots, index.annuli, at_home)
    requests = queries.sortWithinPartitions("annulus", "distance").mapInArrow(
        build_requests, _REQUEST_SCHEMA
    )
    # An explicit partition count stops Spark from coalescing small but compute-heavy partitions.
    repartitioned = requests.repartition(
        get_shuffle_partitions(queries.sparkSession), *_SHARD_KEY
    )
    joined = repartitioned.join(index.shards.hint("merge"), _SHARD_KEY)
    return joined.mapInArrow(
        partial(_process_shard_requests, index.pivots, k), _RESULT_SCHEMA
    )


def _build_shard_requests(
    pivots: np.ndarray,
    annuli: _AnnulusStats,
    at_home: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(
            0, len(batch) if len(annuli.annulus) else 0, _QUERIES_PER_BLOCK
        ):
            block = batch.slice(start, _QUERIES_PER_BLOCK).select(
                ["query_id", "floor", "vector"]
            )
            queries = _unpack_vectors(block["vector"])
            pivot_dists = _pairwise_distances(queries, pivots)[
                :, annuli.annulus // MAX_ANNULI_PER_PIVOT
            ]
            bounds = _score_upper_bounds(
                queries, pivot_dists, annuli.inner, annuli.outer, annuli.longest
            )
            is_candidate = bounds >= block["floor"].to_numpy()[:, None]
            home_annuli = _find_home_annuli(
                batch.slice(start, _QUERIES_PER_BLOCK), annuli
            )
            for annulus_idx in (
                np.unique(home_annuli)
                if at_home
                else np.flatnonzero(is_candidate.any(axis=0))
            ):
                for split in range(1 if at_home else annuli.n_splits[annulus_idx]):
                    is_home = (home_annuli == annulus_idx) & (split == 0)
                    routed = block.filter(
                        is_candidate[:, annulus_idx] & (is_home == at_home)
                    )
                    if len(routed):
                        list_cols = [
                            pa.ListArray.from_arrays([0, len(routed)], c)
                            for c in routed.columns
                        ]
                        yield pa.record_batch(
                            [[annuli.annulus[annulus_idx]], [split], *list_cols],
                            [*_SHARD_KEY, "query_ids", "floors", "queries"],
                        )


def _find_home_annuli(queries: pa.RecordBatch, annuli: _AnnulusStats) -> np.ndarray:
    """Find each query's nearest annulus from its stored key, so that both passes agree on it."""
    pivot = queries["annulus"].to_numpy()[:, None] // MAX_ANNULI_PER_PIVOT
    distance = queries["distance"].to_numpy()[:, None]
    gap = np.maximum(distance - annuli.outer, annuli.inner - distance)
    return np.where(
        annuli.annulus // MAX_ANNULI_PER_PIVOT == pivot, gap, np.inf
    ).argmin(axis=1)


def _process_shard_requests(
    pivots: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            yield _scan_shard(
                row, pivots[row["annulus"].as_py() // MAX_ANNULI_PER_PIVOT], k
            )


def _scan_shard(request: pa.StructScalar, pivot: np.ndarray, k: int) -> pa.RecordBatch:
    """Return each query's top ``k`` candidates from one shard.

    The shard is scanned in chunks, in descending order of summed score upper bound. A query skips
    any chunk whose bound is below its current threshold.
    """
    query_ids, thresholds, vec_ids, distances = (
        request[name].values.to_numpy()
        for name in ("query_ids", "floors", "vec_id", "distance")
    )
    queries = _unpack_vectors(request["queries"].values)
    vectors = _unpack_vectors(request["vector"].values)
    chunk_starts = np.arange(0, len(vec_ids), _ROWS_PER_STEP)
    outer_radii = np.maximum.reduceat(distances, chunk_starts)
    max_norms = np.maximum.reduceat(np.linalg.norm(vectors, axis=1), chunk_starts)
    pivot_dists = _pairwise_distances(queries, pivot[None])
    bounds = _score_upper_bounds(
        queries, pivot_dists, distances[chunk_starts], outer_radii, max_norms
    )
    best_scores = np.full((len(queries), k), _LOWEST)
    best_ids = np.zeros_like(best_scores)
    for chunk in np.argsort(-bounds.sum(axis=0)):
        active = np.flatnonzero(bounds[:, chunk] >= thresholds)
        rows = slice(chunk_starts[chunk], chunk_starts[chunk] + _ROWS_PER_STEP)
        scores = _inner_products(queries[active], vectors[rows])
        scores[query_ids[active, None] == vec_ids[rows]] = _LOWEST
        has_candidate = (scores >= thresholds[active, None]).any(axis=1)
        active = active[has_candidate]
        scores = scores[has_candidate]
        candidate_ids = np.hstack(
            [best_ids[active], np.broadcast_to(vec_ids[rows], scores.shape)]
        )
        scores = np.hstack([best_scores[active], scores])
        order = np.lexsort((candidate_ids, ~scores))[:, :k]
        best_scores[active] = np.take_along_axis(scores, order, axis=1)
        best_ids[active] = np.take_along_axis(candidate_ids, order, axis=1)
        thresholds = np.maximum(thresholds, best_scores[:, -1])
    query_idx, rank_idx = np.nonzero(
        (best_scores > _LOWEST) & (best_scores >= thresholds[:, None])
    )
    columns = [
        query_ids[query_idx],
        best_ids[query_idx, rank_idx],
        best_scores[query_idx, rank_idx],
    ]
    return pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products in float64 if guaranteed exact, otherwise with Python integers."""
    if np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max() < 1 << 52:
        return (queries @ vectors.T).astype(np.int64)
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(queries) @ to_int(vectors).T, _LOWEST + 1, _HIGHEST).astype(
        np.int64
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies this limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def run_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours by inner product for each vec_id divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_top_k(build_pivot_index(vectors), vectors.where("vec_id % 50 = 0"))


NEAREST_VECTORS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""
