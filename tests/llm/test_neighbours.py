"""Test nearest-neighbour search on the sharded graph index against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import read_sample_rows
from tests.support import table, collect_sorted_tuples
from wattloom.llm import neighbours, queries

EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors, query_ids, k=10):
    nearest = []
    for query_id in query_ids:
        candidates = [
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        nearest += [
            (query_id, rank, vec_id, pytest.approx(score))
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return nearest


def test_recall_with_dense_cluster_and_many_duplicates(spark, as_if_large):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(3000, 32))
    points[:600] = points[0] + 1e-3 * points[:600]
    points[600:1600] = points[600]
    vectors = dict(enumerate(points.astype(np.float32).tolist()))
    df = table(spark, EMBEDDING_SCHEMA, list(vectors.items()))
    index = neighbours.build_index(df, shard_size=1000)
    query_df = df.filter("vec_id % 50 = 0")
    approx_df = neighbours.search_index(index, query_df, beam=32, block_size=25)
    exact_df = neighbours.search_brute_force(index, query_df)
    assert collect_sorted_tuples(index, "count(*)", "sum(size(ids))") == [(3, 3000)]
    assert collect_sorted_tuples(exact_df) == brute_force_knn(
        vectors, range(0, 3000, 50)
    )
    assert neighbours.recall(approx_df, exact_df) > 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 0.0],
        -5: [2.0**127, 2.0**127],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = table(
        spark,
        EMBEDDING_SCHEMA,
        [
            *valid_vectors.items(),
            *enumerate(invalid_vectors, 10),
            (2, valid_vectors[2]),
            (None, [1.0, 1.0]),
        ],
    )
    df = df.withColumns(
        {name: lit("own") for name in ("shard", "block", "rank", "score")}
    )
    assert collect_sorted_tuples(
        neighbours.search_index(neighbours.build_index(df), df)
    ) == brute_force_knn(valid_vectors, sorted(valid_vectors))


def test_empty_input_has_no_neighbours(spark):
    df = table(spark, EMBEDDING_SCHEMA, [])
    assert neighbours.search_index(neighbours.build_index(df), df).isEmpty()


def test_recall_on_sample_embeddings(spark, data_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_dir / "sf0.1", "embeddings")
    }
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(
            vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
    }
    actual = queries.nearest_embeddings(spark, str(data_dir / "sf0.1")).collect()
    assert (
        len(actual) == len(expected)
        and np.mean([(row.query_id, row.vec_id) in expected for row in actual]) > 0.95
    )
    for row in actual:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
