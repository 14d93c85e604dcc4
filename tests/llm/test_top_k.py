"""Tests for threshold-based top-k vector search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparison import collect_sorted_tuples
from tests.llm import corpus
from tests.shuffles import get_shuffle_stats, capture_saved_table_plans
from ticketmill.llm import queries
from ticketmill.llm.top_k import quantize, top_k


def brute_force_top_k(query_vectors, vectors, k, exclude_self=True):
    results = []
    for query_id, query in query_vectors:
        candidates = [
            (n, vector) for n, vector in vectors if n != query_id or not exclude_self
        ]
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query, vector)), n) for n, vector in candidates
        )[:k]
        results += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(neighbors, start=1)
        ]
    return sorted(results)


def run_top_k(spark, query_vectors, vectors, k, **options):
    query_vectors = corpus.table(
        spark, "query_id long, vector array<long>, score string", query_vectors
    )
    vectors = corpus.table(
        spark, "vec_id long, vector array<long>, slice string", vectors
    )
    return collect_sorted_tuples(top_k(query_vectors, vectors, k, **options))


@pytest.mark.parametrize(
    ("spread", "slices", "exclude_self"), [(1, 3, True), (2**28, 2, False)]
)
def test_handles_ties_duplicates_and_large_scores_across_blocks(
    spark, spread, slices, exclude_self
):
    rng = random.Random(spread)
    vectors = [[rng.randint(-spread, spread) for _ in range(7)] for _ in range(200)]
    vectors += [vectors[0]] * 100 + [[0] * 7, [], [1, 1], [-spread] * 9]
    vectors = list(enumerate(vectors, start=-20))
    query_vectors = vectors[::9] + vectors[-4:-1]
    query_vectors = list(dict(query_vectors).items())
    options = {"slices": slices, "queries_per_block": 10, "vectors_per_block": 30}
    actual = run_top_k(
        spark, query_vectors, vectors, 5, exclude_self=exclude_self, **options
    )
    assert actual == brute_force_top_k(query_vectors, vectors, 5, exclude_self)


def test_tile_scored_in_multiple_batches_matches_brute_force(spark):
    matrix = np.random.default_rng(0).integers(-9, 10, (2500, 6))
    scores = matrix @ matrix.T
    expected = [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id, neighbor_ids in enumerate(
            np.argsort(-scores, kind="stable")[:, :3]
        )
        for rank, vec_id in enumerate(neighbor_ids, start=1)
    ]
    vectors = list(enumerate(matrix.tolist()))
    assert run_top_k(spark, vectors, vectors, 3, exclude_self=False) == expected


def test_does_not_shuffle_one_row_per_partial_score(spark, monkeypatch):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-99, 100, (600, 16)).tolist())
    )
    query_vectors = vectors[::6]
    plan_nodes = capture_saved_table_plans(monkeypatch)
    assert run_top_k(spark, query_vectors, vectors, 5) == brute_force_top_k(
        query_vectors, vectors, 5
    )
    assert max(shuffle.rows for shuffle in get_shuffle_stats(plan_nodes)) == len(
        vectors
    ) + len(query_vectors)
    assert sum("Arrow" in node.nodeName() for node in plan_nodes) == 2


def test_duplicate_id_uses_smallest_valid_vector_and_slices_may_be_empty(spark):
    vectors = [
        (1, None),
        (1, [None]),
        (1, [-(2**40)]),
        (1, [7]),
        (1, [2]),
        (2, []),
        (3, [-1]),
    ]
    expected = [(0, 1, 1, 6), (0, 2, 2, 0), (0, 3, 3, -3), (2, 1, 1, 0), (2, 2, 3, 0)]
    assert (
        run_top_k(spark, [(0, [3]), (0, [4]), (2, [])], vectors, 3, slices=3)
        == expected
    )


def test_finds_top_match_not_ranked_first_in_any_slice(spark):
    vectors = [(1, [10, -9]), (2, [-9, 10]), (3, [4, 4])]
    assert run_top_k(spark, [(0, [1, 1])], vectors, 1) == [(0, 1, 3, 8)]


def test_skips_invalid_rows_and_returns_all_matches_when_fewer_than_k(spark):
    vectors = [
        (1, [1]),
        (2, [-3]),
        (2, [-3]),
        (3, None),
        (4, [None]),
        (None, [9]),
        (5, [2**40]),
    ]
    assert run_top_k(spark, vectors, vectors, 5) == [(1, 1, 2, -3), (2, 1, 1, -3)]


def test_empty_tables_return_no_rows(spark):
    assert (
        run_top_k(spark, [(1, [1])], [], 5) == run_top_k(spark, [], [(1, [1])], 5) == []
    )


def test_quantize_rounds_down_and_nulls_non_finite_or_out_of_range_values(spark):
    values = [0.999, -0.001, None, math.nan, math.inf, -3e38]
    vectors = corpus.table(spark, "x array<float>", [(values,)])
    assert collect_sorted_tuples(vectors.select(quantize(col("x")))) == [
        ([255, -1, None, None, None, None],)
    ]


def test_sample_nearest_vectors_match_brute_force(spark, sample_dir):
    embeddings = collect_sorted_tuples(
        queries.read(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = [(n, [math.floor(256 * x) for x in vector]) for n, vector in embeddings]
    expected = brute_force_top_k(
        [row for row in vectors if row[0] % 50 == 0], vectors, 5
    )
    assert collect_sorted_tuples(queries.nearest_vectors(spark, sample_dir)) == expected
