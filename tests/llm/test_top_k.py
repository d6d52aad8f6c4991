"""Test threshold-based top-k search against brute-force ranking of all pairs."""

import math

import numpy as np
import pytest

from tests.support import assert_rows_equal
from tunegrove.llm.top_k import quantize, top_inner_products
from tunegrove.session import create_small_table

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def rank_all_pairs(vectors: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in vectors.items():
        scores = sorted(
            (-sum(left * right for left, right in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, i, -score)
            for rank, (score, i) in enumerate(scores[:k], start=1)
        ]
    return rows


@pytest.mark.parametrize(
    ("lists", "block_rows", "largest"), [(2, 40, 3), (5, 1_000, 10**8)]
)
def test_handles_multiple_blocks_ties_and_large_scores(
    spark, lists, block_rows, largest
):
    matrix = np.random.default_rng(lists).integers(-largest, largest, (150, 7))
    matrix[::3], matrix[1] = matrix[0], 0
    vectors = dict(enumerate(matrix.tolist(), start=-20))
    df = create_small_table(spark, vectors.items(), VECTORS_SCHEMA)
    assert_rows_equal(
        top_inner_products(df, df, 5, lists, block_rows), rank_all_pairs(vectors, 5)
    )


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [-1.0, 0.25, 2.0]),
        (3, []),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan, 1.0]),
        (7, [-math.inf, 1.0]),
        (8, [1e30, 1.0]),
        (None, [1.0, 1.0]),
    ]
    df = create_small_table(spark, rows, "vec_id bigint, embedding array<float>")
    vectors_df = quantize(df.selectExpr("*", "1 AS vector", "2 AS score"))
    expected = rank_all_pairs({1: [128, -1], 2: [-256, 64, 512], 3: []}, 5)
    assert_rows_equal(top_inner_products(vectors_df, vectors_df, 5), expected)


def test_empty_queries_or_candidates(spark):
    vectors_df = create_small_table(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_small_table(spark, [], VECTORS_SCHEMA)
    assert top_inner_products(vectors_df, empty_df, 5).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 5).isEmpty()
