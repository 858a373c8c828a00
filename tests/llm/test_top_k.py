"""Test k-d tree top-k search against brute-force scoring."""

import math
import random

import duckdb
import numpy as np
import pytest

from millrace.llm import kd_tree, queries, top_k
from tests.support import assert_same_rows, make_df, collect_sorted

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [math.nan]),
    (903, [-math.inf]),
    (None, [1.0]),
]


def brute_force_top_k(rows, k):
    vectors = [
        (vec_id, [math.floor(64 * x) for x in values]) for vec_id, values in rows
    ]
    for query_id, query in dict(sorted(vectors, reverse=True)).items():
        if query_id % 5 == 0:
            products = [
                (vec_id, sum(map(math.prod, zip(query, vector))))
                for vec_id, vector in vectors
            ]
            neighbors = sorted(
                (-score, vec_id) for vec_id, score in products if vec_id != query_id
            )[:k]
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(neighbors, 1)
            )


@pytest.mark.parametrize(
    ("count", "shard_rows"), [(600, 50), (600, 1000), (3, 50), (0, 50)]
)
def test_top_k_matches_brute_force(spark, count, shard_rows):
    rng = random.Random(0)
    rows = [
        (i - 20, [rng.gauss(0, 0.1) for _ in range(6)] if i % 3 else [0.3] * 6)
        for i in range(count)
    ]
    if count:
        rows += [rows[0], (800, []), (805, [0.0] * 6), (810, [-1.0]), (810, [2.0] * 9)]
        rows += [(815, [3e6 + 1 / 64] * 6), (816, [3e6 + 3 / 64] * 6)]
    embeddings_df = make_df(spark, rows + INVALID_ROWS, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 vector", "2 score"
    )
    vectors_df = top_k.quantize(embeddings_df, 64).selectExpr(
        "*", "3 shard", "4 query_id"
    )
    result_df = top_k.top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 20, shard_rows, 50
    )
    assert collect_sorted(result_df) == sorted(brute_force_top_k(rows, 20))


def test_nearest_vectors_match_reference_sql_on_sample_embeddings(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(queries.NEAREST_VECTORS_SQL)
    assert_same_rows(queries.nearest_vectors(spark, data_dir), expected)


def test_search_prunes_by_bounding_box_and_kth_score():
    vectors = np.random.default_rng(0).integers(-64, 64, (20_000, 3))
    tree = kd_tree.build_tree(np.arange(len(vectors)), vectors, leaf_rows=32)
    query_ids = np.full(1, -1)
    query_vectors = np.array([[40, -25, 9]])
    scores = np.full((1, 5), -kd_tree.INT64_MAX)
    ids = np.full((1, 5), kd_tree.INT64_MAX)
    assert (
        kd_tree.search_tree(tree, query_ids, query_vectors, scores, ids)
        < len(vectors) / 20
    )
    assert scores[0].tolist() == sorted(vectors @ query_vectors[0], reverse=True)[:5]
    assert (
        kd_tree.search_tree(
            tree, query_ids, query_vectors, np.full((1, 5), 64 * 75), ids
        )
        == 0
    )


def test_inner_products_saturate_on_int64_overflow():
    products = kd_tree.inner_products(
        np.array([[2**62], [1]]), np.array([[-(2**62)], [1]])
    )
    assert products.tolist() == [[-kd_tree.INT64_MAX, 2**62], [-(2**62), 1]]
