import math
import random
from itertools import zip_longest

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from campaign_engine.frames import create_local_df
from campaign_engine.llm import queries
from campaign_engine.llm.kd_tree import (
    MAX_ID,
    Euclidean,
    InnerProduct,
    KdTree,
    TopKResults,
)
from campaign_engine.llm.queries_sql import HIGHEST_INNER_PRODUCTS
from campaign_engine.llm.vector_search import SearchConfig, quantize, top_k
from tests.llm.support import fetch_duckdb_rows

SCHEMA = "vec_id long, vector array<long>, score int, shard int"


def brute_force_knn(query_vectors, candidates, k, metric):
    def score(left, right):
        pairs = zip_longest(left, right, fillvalue=0)
        return sum(
            x * y if metric is InnerProduct else -((x - y) ** 2) for x, y in pairs
        )

    rows = []
    for query_id, vector in sorted(query_vectors.items()):
        ranked = sorted(
            (-score(vector, other), n)
            for n, other in candidates.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, -cost)
            for rank, (cost, n) in enumerate(ranked[:k], start=1)
        ]
    return rows


def run_knn_search(points, n_queries, k, metric, leaf_size):
    ids = np.arange(len(points))
    tree = KdTree.from_bytes(KdTree.build(ids, points, leaf_size).to_bytes())
    min_scores = np.full(n_queries, -np.inf, tree.exact_type(points))
    results = TopKResults(min_scores, np.full(n_queries, MAX_ID), k)
    tree.search(points[:n_queries], ids[:n_queries], results, metric)
    return list(zip(*(column.tolist() for column in results.won())))


def make_vectors_df(spark, pairs):
    return create_local_df(spark, [(*pair, 7, 7) for pair in pairs], SCHEMA)


@given(
    st.integers(1, 60),
    st.integers(1, 4),
    st.integers(1, 9),
    st.sampled_from([1, 5, 2**29]),
    st.sampled_from([InnerProduct, Euclidean]),
)
def test_kd_tree_matches_brute_force_with_ties_and_large_values(
    n_points, n_dims, k, max_abs, metric
):
    points = np.random.default_rng(n_points).integers(
        -max_abs, max_abs + 1, (n_points, n_dims)
    )
    vectors = dict(enumerate(points.tolist()))
    expected = [
        (q, n, score) for q, _, n, score in brute_force_knn(vectors, vectors, k, metric)
    ]
    assert run_knn_search(points, n_points, k, metric, leaf_size=3) == expected


@pytest.mark.parametrize("metric", [InnerProduct, Euclidean])
def test_bounding_boxes_prune_most_points_in_low_dimensions(metric):
    n_scored = []

    class CountingMetric(metric):
        @staticmethod
        def scores(query_vectors, points):
            n_scored.append(len(query_vectors) * len(points))
            return metric.scores(query_vectors, points)

    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    run_knn_search(points, 50, 5, CountingMetric, leaf_size=32)
    assert sum(n_scored) < 0.1 * 50 * len(points)


def test_search_over_small_shards_matches_brute_force_on_edge_cases(strained_spark):
    rng = random.Random(0)
    vectors = {n: [rng.randrange(-3, 4) for _ in range(4)] for n in range(-20, 200)}
    vectors |= {n: [3, 3, 3, 3] for n in range(200, 300)} | {
        300: [],
        301: [200],
        302: [0] * 4,
    }
    query_vectors = {n: vector for n, vector in vectors.items() if n % 10 == 0}
    edge_cases = [
        (None, [9] * 4),
        (400, None),
        (401, [9, None]),
        (0, vectors[0]),
        (0, [9] * 4),
    ]
    result_df = top_k(
        make_vectors_df(strained_spark, [*query_vectors.items(), *edge_cases]),
        make_vectors_df(strained_spark, [*vectors.items(), *edge_cases]),
        SearchConfig(k=6, shard_values=128, leaf_size=4),
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        query_vectors, vectors, 6, InnerProduct
    )


@pytest.mark.parametrize("shards_per_task", [8, 256])
def test_kth_score_stays_exact_across_trees_with_small_and_large_values(
    spark, shards_per_task
):
    vectors = {n: [n % 7 - 3, n % 5] for n in range(60)} | {
        n: [2**57 + n, 1] for n in (60, 61, 62)
    }
    query_vectors = {n: vectors[n] for n in range(12)}
    config = SearchConfig(
        k=5, shard_values=8, leaf_size=2, shards_per_task=shards_per_task
    )
    result_df = top_k(
        make_vectors_df(spark, query_vectors.items()),
        make_vectors_df(spark, vectors.items()),
        config,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_knn(
        query_vectors, vectors, 5, InnerProduct
    )


def test_top_k_handles_small_and_empty_inputs(spark):
    two_row_df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    empty_df = make_vectors_df(spark, [])
    assert sorted(map(tuple, top_k(two_row_df, two_row_df).collect())) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        top_k(two_row_df, empty_df).collect()
        == top_k(empty_df, two_row_df).collect()
        == []
    )


def test_quantize_floors_values_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], None, [0.1, None], [math.nan], [math.inf], [-math.inf]]
    df = create_local_df(
        spark, enumerate(embeddings), "vec_id long, embedding array<float>"
    )
    assert list(map(tuple, quantize(df, 64).collect())) == [(0, [32, -1])]


def test_report_matches_reference_sql(spark, large_sample_dir):
    rows = queries.highest_inner_products(spark, large_sample_dir).collect()
    assert sorted(map(tuple, rows)) == sorted(
        fetch_duckdb_rows(large_sample_dir, HIGHEST_INNER_PRODUCTS)
    )
