from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.corpus import read_corpus_table
from shelfcast.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from shelfcast.llm.neighbours import SearchSettings, find_nearest_neighbours
from shelfcast.sources.small_tables import create_small_table


def table(spark, rows):
    schema = "vec_id long, embedding array<double>, id string, vector string"
    return create_small_table(
        spark, [(*row, "clash", None) for row in rows], schema
    ).repartition(3)


def recall(results, matrix, query_ids, k) -> float:
    """Return recall@k against exact cosine search, also asserting the scores and their order."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        scores[query_id] = -2
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[r.vec_id for r in neighbours]], 1e-12
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


def test_fast_transform_matches_hadamard_matrix():
    base = np.array([[1, 1], [1, -1]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(base, np.kron(base, base)) / math.sqrt(8)
    )


def test_multiprobe_starts_at_primary_bucket_and_covers_all_buckets():
    vectors = np.random.default_rng(0).standard_normal((20, 12))
    hasher = CrossPolytopeHash(12, bits=7, tables=3, seed=0)
    probes = hasher.buckets(vectors, probes=500)
    assert (probes[:, :, :1] == hasher.buckets(vectors)).all()
    assert (np.sort(probes).reshape(20, -1) == np.arange(3 * 128)).all()
    assert (hasher.buckets(-vectors) != hasher.buckets(vectors)).all()


def test_recall_with_skewed_buckets_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 24))
    matrix[::3] = matrix[0] + 0.05 * rng.standard_normal((1000, 24))
    matrix[1:600:3] = matrix[1]
    vectors = table(spark, list(enumerate(matrix.tolist())))
    settings = SearchSettings(tile_rows=40, tuning_queries=100)
    results = find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, 4, settings
    ).collect()
    assert recall(results, matrix, range(0, 3000, 20), 4) >= 0.9
    assert sorted(row.vec_id for row in results if row.query_id == 580) == [1, 4, 7, 10]


def test_outlier_query_returns_k_neighbours(spark):
    cluster = 1 + 0.01 * np.random.default_rng(2).standard_normal((400, 8))
    vectors = table(spark, [*enumerate(cluster.tolist()), (400, [-1.0] * 8)])
    results = find_nearest_neighbours(vectors, vectors, 3)
    assert set(dict(results.groupBy("query_id").count().collect()).items()) == {
        (query_id, 3) for query_id in range(401)
    }


def test_edge_case_rows_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1e-300]),
        (4, [2.0, 0.0]),
    ]
    rows += [(4, [0.0, 1.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors = table(spark, rows)
    results = find_nearest_neighbours(
        vectors.filter("vec_id = 1 OR vec_id >= 10"), vectors, 5
    ).collect()
    diagonal_score = pytest.approx(math.sqrt(0.5))
    assert sorted(map(tuple, results)) == [
        (1, 1, 4, 1.0),
        (1, 2, 2, diagonal_score),
        (1, 3, 3, -1.0),
    ]


def test_empty_table_and_single_vector(spark):
    for rows in ([], [(1, [1.0])]):
        assert (
            find_nearest_neighbours(table(spark, rows), table(spark, rows), 3).count()
            == 0
        )


def test_similar_embeddings_report_meets_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    results = queries.similar_embeddings(spark, data_dir).collect()
    matrix = np.array([row.embedding for row in rows])
    assert recall(results, matrix, range(0, len(rows), 50), 5) >= 0.9
