import math

import numpy as np
import pyarrow as pa

from matchloom.llm import pivot_search
from matchloom.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import assert_rows, make_df


def make_vectors_df(spark, rows):
    vectors_df = make_df(spark, CORPUS_SCHEMAS["embeddings"], rows)
    return with_conflicting_columns(
        vectors_df, "score", "distance", "vector", "query_id"
    )


def brute_force_top_k(rows, query_ids, k):
    quantized = {
        vec_id: [math.floor(256 * float(np.float32(x))) for x in vector]
        for vec_id, vector in rows
    }
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(quantized[query_id], vector))
            for vec_id, vector in quantized.items()
        }
        top_ids = sorted(
            set(scores) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        )


def generate_clustered_vectors(n_rows, seed):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(6, 8))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(6, size=n_rows)] + 0.05 * rng.normal(size=(n_rows, 8))


def test_top_k_matches_brute_force(spark, as_if_large):
    scales = np.random.default_rng(0).uniform(0.5, 1.5, size=(3_000, 1))
    vectors = (generate_clustered_vectors(3_000, seed=1) * scales).tolist()
    vectors += [[-2.0] * 8] * 1_500 + [[0.0] * 8, [], [1.0], [1e-3] * 8]
    rows = list(enumerate(vectors, start=-100))
    invalid_rows = [
        (9_000, None),
        (9_001, [None] * 8),
        (9_002, [math.nan]),
        (9_003, [-math.inf]),
    ]
    vectors_df = make_vectors_df(
        spark, [*rows, *invalid_rows, (None, [9.0] * 8), *rows[:50], (0, [9.0] * 8)]
    )
    query_ids = [vec_id for vec_id, _ in rows[::40] + rows[-4:]]
    queries_df = vectors_df.where(
        vectors_df.vec_id.isin(query_ids) | (vectors_df.vec_id >= 9_000)
    )
    index = pivot_search.build_pivot_index(
        vectors_df, sample_rows=300, shard_rows=1_000
    )
    assert_rows(
        pivot_search.search_top_k(index, queries_df),
        brute_force_top_k(rows, query_ids, 5),
    )


def test_handles_fewer_than_k_candidates_and_keeps_large_scores_exact(spark):
    rows = [(1, [3e6, 1 / 256]), (2, [3e6, 3 / 256]), (3, [-1.0, 0.5])]
    vectors_df = make_vectors_df(spark, rows)
    result_df = pivot_search.search_top_k(
        pivot_search.build_pivot_index(vectors_df), vectors_df
    )
    assert_rows(result_df, brute_force_top_k(rows, [1, 2, 3], 5))


def test_bounds_prune_distant_annuli(spark):
    vectors = generate_clustered_vectors(3_000, seed=2)
    index = pivot_search.build_pivot_index(
        make_vectors_df(spark, enumerate(vectors.tolist()))
    )
    query = np.floor(256 * vectors[0])
    query_row = {
        "query_id": 0,
        "vector": query.tobytes(),
        "annulus": 0,
        "distance": 0.0,
    }
    query_batch = pa.RecordBatch.from_pylist(
        [{**query_row, "floor": int(query @ query)}]
    )
    shard_requests = list(
        pivot_search._build_shard_requests(
            index.pivots, index.annuli, False, iter([query_batch])
        )
    )
    assert 0 < len(shard_requests) <= len(index.annuli.annulus) / 2


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1.0])])
    assert (
        pivot_search.search_top_k(
            pivot_search.build_pivot_index(empty_df), single_row_df
        ).count()
        == 0
    )
    assert (
        pivot_search.search_top_k(
            pivot_search.build_pivot_index(single_row_df), empty_df
        ).count()
        == 0
    )


def test_sample_embeddings_match_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    result_df = pivot_search.run_nearest_vectors(spark, data_dir)
    assert_matches_sql(result_df, pivot_search.NEAREST_VECTORS_SQL, data_dir)
