"""Tests for threshold-algorithm top-k search against a brute-force reference."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from proportia.llm import jobs_sql
from proportia.llm.jobs import best_matching_vectors
from proportia.llm.threshold_search import SortedLists, quantize_vectors, top_k
from proportia.runtime import create_small_df
from tests.helpers import assert_matches_sql, assert_rows
from tests.llm.corpora import with_clashing_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries: dict, vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        candidates = [(i, vector) for i, vector in vectors.items() if i != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v, strict=False)), i)
            for i, v in candidates
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return rows


def test_sample_matches_reference_sql(spark, medium_data):
    result_df = best_matching_vectors(spark, medium_data)
    assert_matches_sql(result_df, medium_data, jobs_sql.BEST_MATCHING_VECTORS)


def test_top_k_across_many_tiles_with_ties_and_duplicate_vectors(spark):
    matrix = np.random.default_rng(0).integers(-3, 4, (300, 6))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist())) | {-5: [0] * 6, 400: [2, 1], 405: []}
    vectors_df = with_clashing_columns(
        create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    )
    result_df = top_k(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 4, block_rows=70, lane_rows=25
    )
    assert_rows(
        result_df,
        brute_force_top_k({i: v for i, v in vectors.items() if i % 5 == 0}, vectors, 4),
    )


@pytest.mark.parametrize("k", [1, 40])
def test_lower_bounds_propagated_across_rounds_preserve_ties(spark, k):
    matrix = np.random.default_rng(k).integers(-1, 2, (300, 3))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = create_small_df(spark, vectors.items(), VECTORS_SCHEMA)
    result_df = top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k, block_rows=3)
    assert_rows(
        result_df,
        brute_force_top_k(
            {i: v for i, v in vectors.items() if i % 20 == 0}, vectors, k
        ),
    )


def test_invalid_and_duplicate_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (1, [2.0, 2.0]),
        (None, [1.0]),
    ]
    rows += [(2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [-math.inf, 1.0])]
    vectors_df = quantize_vectors(
        create_small_df(spark, rows, "vec_id bigint, x array<float>"), "x", 256
    )
    assert_rows(
        top_k(vectors_df, vectors_df, 5), [(0, 1, 1, 127 * 256), (1, 1, 0, 127 * 256)]
    )
    assert not top_k(vectors_df.limit(0), vectors_df, 5).collect()
    assert not top_k(vectors_df, vectors_df.limit(0), 5).collect()


@settings(max_examples=200, deadline=None)
@given(st.data(), st.integers(1, 40), st.integers(1, 4), st.integers(1, 6))
def test_sorted_lists_search_returns_top_k_rows(data, num_items, num_dims, k):
    small_ints = st.integers(-4, 4)
    items, weights = (
        data.draw(arrays(np.int64, (n, num_dims), elements=small_ints))
        for n in (num_items, 3)
    )
    rows, _ = SortedLists(items).search(weights, k)
    assert (
        rows[:, :num_items] == np.argsort(-weights @ items.T, kind="stable")[:, :k]
    ).all()


def test_threshold_terminates_search_early():
    rng = np.random.default_rng(1)
    index = SortedLists((rng.normal(size=(20_000, 3)) * 256).astype(np.int64))
    index.search(np.array([[200, -90, 40]]), 5)
    assert index.random_accesses < 2000


def test_lower_bound_from_other_blocks_reduces_random_accesses():
    items = (np.random.default_rng(1).normal(size=(400_000, 4)) * 256).astype(np.int64)
    weights = np.array([[200, -90, 40, 120]])
    lower_bound = np.sort(items @ weights[0])[-5]
    baseline = SortedLists(items[:5000])
    bounded = SortedLists(items[:5000])
    (_, scores), (_, bounded_scores) = baseline.search(weights, 5), bounded.search(
        weights, 5, lower_bound
    )
    assert (
        scores[scores >= lower_bound].tolist()
        == bounded_scores[bounded_scores >= lower_bound].tolist()
    )
    assert bounded.random_accesses < baseline.random_accesses / 2


def test_scores_are_exact_beyond_double_precision_and_raise_on_int64_overflow():
    items = np.array([[2**30, 1], [2**30, 2], [2**30, 0]])
    rows, scores = SortedLists(items).search(np.array([[2**30, 1]]), 1)
    assert (rows.item(), scores.item()) == (1, 2**60 + 2)
    with pytest.raises(OverflowError):
        SortedLists(items).search(np.array([[2**40, 1]]), 1)
