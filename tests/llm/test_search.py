import math

import numpy as np
import pytest

from claimlake.llm import ball_tree, queries
from claimlake.llm.search import quantize_vector, top_k_inner_products
from claimlake.operators.shaping import create_literal_df
from claimlake.plain_sql import build_plain_sql
from tests.support import assert_same_rows, fetch_sql_rows

VECTORS_SCHEMA = "vec_id long, vector array<bigint>, score string"


def reference_top_k(
    vectors: list[tuple], query_vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors.items():
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def test_query_matches_reference_sql(spark, sample):
    actual = queries.nearest_embeddings(spark, sample).collect()
    assert_same_rows(
        actual, fetch_sql_rows(sample, build_plain_sql("nearest_embeddings"))
    )


def test_top_k_matches_brute_force_with_many_shards_blocks_and_ties(spark):
    vectors = list(
        enumerate(np.random.default_rng(1).integers(-3, 4, (900, 4)).tolist())
    )
    vectors += [(vec_id, [3, 3, 3, 3]) for vec_id in range(-300, 0)]
    vectors += [(900, []), (901, [9]), (901, [9]), (902, [2**30 + 1, 2**30, 1, 1])]
    query_vectors = dict(vectors[::9]) | {900: [], 5_000: [2**30 + 1, -(2**30), 0, 1]}
    inputs = [
        [*vectors, (None, [9] * 4), (903, None)],
        [*query_vectors.items(), vectors[0], (904, None)],
    ]
    input_dfs = (
        create_literal_df(spark, [(*row, "clash") for row in rows], VECTORS_SCHEMA)
        for rows in inputs
    )
    result_df = top_k_inner_products(
        *input_dfs, k=5, shard_components=400, block_components=200
    )
    assert_same_rows(result_df.collect(), reference_top_k(vectors, query_vectors, 5))


@pytest.mark.parametrize("size", [0, 3])
def test_returns_all_neighbors_when_fewer_than_k(spark, size):
    vectors = [(vec_id, [vec_id - 1]) for vec_id in range(size)]
    vectors_df = create_literal_df(
        spark, [(*row, None) for row in vectors], VECTORS_SCHEMA
    )
    actual = top_k_inner_products(vectors_df, vectors_df).collect()
    assert_same_rows(actual, reference_top_k(vectors, dict(vectors), 10))


def test_invalid_vectors_quantize_to_null(spark):
    valid_cases = [([0.5, -0.0001, 0.99999], [512, -1, 1023]), ([], [])]
    invalid_cases = [
        (v, None) for v in (None, [1.0, None], [math.nan], [-math.inf, 1.0], [1e30])
    ]
    cases_df = create_literal_df(
        spark, valid_cases + invalid_cases, "given array<float>, wanted array<bigint>"
    )
    for actual, expected in cases_df.select(
        quantize_vector("given"), "wanted"
    ).collect():
        assert actual == expected


def test_ball_tree_prunes_and_score_lower_bound_improves_pruning():
    rng = np.random.default_rng(1)
    points = rng.integers(-999, 999, (40, 8)).repeat(200, axis=0)
    points += rng.integers(9, size=points.shape)
    ids = np.arange(8_000)
    query_vectors = points[::400]
    expected = np.sort(query_vectors @ points.T)[:, :-6:-1]

    def run_search(lower_bounds: np.ndarray) -> tuple[int, np.ndarray]:
        top_k = ball_tree.TopKMatches(lower_bounds, 5)
        return (
            ball_tree.search(ids, points, -1 - ids[:20], query_vectors, top_k, 32),
            top_k.scores,
        )

    n_products_unbounded, scores = run_search(np.full(20, ball_tree.NO_SCORE))
    assert (scores == expected).all() and n_products_unbounded < 20 * 8_000 / 3
    n_products_bounded, scores = run_search(expected[:, -1])
    assert (scores == expected).all() and n_products_bounded < n_products_unbounded


def test_duplicates_tied_with_lower_bound_are_pruned_by_id():
    ids = np.arange(100, 5_100)
    points = np.full((5_000, 4), 7)

    def run_search(cutoff_id: int) -> tuple[int, list[int]]:
        top_k = ball_tree.TopKMatches(np.array([4 * 7 * 7]), 5, cutoff_id)
        n_products = ball_tree.search(ids, points, np.array([-1]), points[:1], top_k)
        return n_products, top_k.ids[top_k.scores != ball_tree.NO_SCORE].tolist()

    assert run_search(100) == (0, [])
    n_products, matched_ids = run_search(102)
    assert matched_ids == [100, 101] and n_products <= 2 * ball_tree.LEAF_SIZE


def test_heavily_duplicated_row_is_ranked_once_per_occurrence(spark):
    vectors = list(
        enumerate(np.random.default_rng(2).integers(-3, 4, (200, 4)).tolist())
    )
    vectors += [(50, [3, 0, 3, 0])] * 100
    query_vectors = dict(vectors[:200:5])
    inputs = (
        [(*row, None) for row in rows] for rows in (vectors, query_vectors.items())
    )
    input_dfs = (create_literal_df(spark, rows, VECTORS_SCHEMA) for rows in inputs)
    result_df = top_k_inner_products(*input_dfs, k=8, shard_components=80)
    assert_same_rows(result_df.collect(), reference_top_k(vectors, query_vectors, 8))
