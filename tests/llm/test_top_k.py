"""Tests for the top-k threshold algorithm against brute-force scoring of every vector."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from stockwarden.llm.top_k import EMPTY_SCORE, SortedLists, top_inner_products
from tests.llm.corpora import table
from tests.support import assert_same_rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan]),
    (93, [-math.inf]),
    (94, [math.inf]),
]


def run_top_k_search(spark, queries, vectors, **options):
    schema = {"vec_id": "bigint", "embedding": "array<double>"}
    input_dfs = (table(spark, schema, rows) for rows in (queries, vectors))
    return top_inner_products(*input_dfs, **options).collect()


def reference_top_k(queries, vectors):
    for query_id, query in queries:
        neg_scores = (
            (
                -sum(
                    math.floor(1024 * x) * math.floor(1024 * y)
                    for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:10], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("options", [{}, {"shard_values": 200, "block_queries": 7}])
def test_handles_ties_duplicates_ragged_and_invalid_vectors_regardless_of_tiling(
    spark, options
):
    rng = random.Random(14)
    values = [-1.0, -0.0001, 0.0, 0.3, 1.0]
    vectors = [(vec_id, rng.choices(values, k=4)) for vec_id in range(100, 400)]
    vectors += [(vec_id, [1.0, 0.3, 0.0, 1.0]) for vec_id in range(400, 550)]
    edge_cases = [(1, []), (2, [0.0] * 4), (3, [2.0]), (4, [0.5] * 6), (5, [1e6, -1e6])]
    queries = vectors[::15] + edge_cases
    vectors = vectors + edge_cases + edge_cases[2:3]
    invalid_rows = [*INVALID_VECTORS, (None, [9.0])]
    result = run_top_k_search(
        spark, queries + queries[:2] + invalid_rows, vectors + invalid_rows, **options
    )
    assert_same_rows(result, reference_top_k(queries, vectors))


@pytest.mark.parametrize("options", [{}, {"shard_values": 30, "block_queries": 2}])
def test_supports_queries_and_candidates_of_any_norm(spark, options):
    rng = random.Random(21)
    low_norm = [(vec_id, [rng.uniform(-1, 1), 0.5, 0.5]) for vec_id in range(40)]
    high_norm = [
        (50, [3e6]),
        (51, [-8e12, 0.001]),
        (52, [2.0, 1e30, -1e30]),
        (53, [1.0] * 3 + [1e308]),
    ]
    for queries, vectors in (
        (low_norm, low_norm + high_norm),
        (high_norm, low_norm),
        (high_norm[1:2], low_norm + high_norm[1:2]),
    ):
        result = run_top_k_search(spark, queries, vectors, **options)
        assert sorted(map(tuple, result)) == sorted(reference_top_k(queries, vectors))


def test_int64_overflow_raises_only_for_scores_in_top_k(spark):
    queries = [(0, [1.0])]
    small_vectors = [(vec_id, [0.5]) for vec_id in range(1, 11)]
    for vectors in (
        [*small_vectors, (94, [1e30])],
        [*small_vectors[1:], (94, [-1e30])],
    ):
        with pytest.raises(Exception, match="does not fit into 64 bits"):
            run_top_k_search(spark, queries, vectors)
    result = run_top_k_search(spark, queries, [*small_vectors, (94, [-1e30])])
    assert_same_rows(result, reference_top_k(queries, small_vectors))


def test_search_terminates_early_when_upper_bound_drops_quickly():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2))
    query = np.array([3, -2])
    index = SortedLists(np.arange(20_000), vectors)
    (ids,), (scores,), (num_scored,) = index.top(query[None], 10, np.array([-1]))
    assert ids.tolist() == np.argsort(-(vectors @ query), kind="stable")[:10].tolist()
    assert scores.tolist() == (vectors[ids] @ query).tolist() and num_scored < 2_000


def test_batched_queries_terminate_independently():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    queries = np.array([[1, 0, 0], [3, -2, 2], [0, 0, 0]])
    *_, num_scored = SortedLists(np.arange(20_000), vectors).top(
        queries, 10, np.full(3, -1)
    )
    assert num_scored[0] < num_scored[1] < num_scored[2] == 20_000


@pytest.mark.parametrize("base", [0, 10**9])
@pytest.mark.parametrize("size", [1, 7, 6000])
def test_scores_keep_integer_precision_at_any_magnitude(base, size):
    rng = np.random.default_rng(size)
    ids = rng.permutation(size) - 3
    vectors = base + rng.integers(-2, 3, (size, 4))
    top_ids, top_scores, _ = SortedLists(ids, vectors).top(vectors[:40], 10, ids[:40])
    for query, query_id, neighbor_ids, neighbor_scores in zip(
        vectors, ids, top_ids, top_scores
    ):
        candidate_mask = ids != query_id
        valid_mask = neighbor_scores != EMPTY_SCORE
        expected = sorted(zip(-(vectors[candidate_mask] @ query), ids[candidate_mask]))[
            :10
        ]
        assert (
            list(zip(-neighbor_scores[valid_mask], neighbor_ids[valid_mask]))
            == expected
        )


def test_fewer_than_k_vectors_and_empty_input(spark):
    vectors = [(1, [0.5]), (2, [-0.25])]
    assert run_top_k_search(spark, vectors[:1], vectors) == [(1, 1, 2, -131_072)]
    assert (
        run_top_k_search(spark, vectors[:1], vectors[:1])
        == run_top_k_search(spark, vectors, [])
        == run_top_k_search(spark, [], vectors)
        == []
    )
