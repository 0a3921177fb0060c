"""Test the permutation index against brute-force search."""

import math

import numpy as np
import pytest

from askmill.llm import permutation_index, queries
from askmill.llm.permutation_index import (
    InvertedIndex,
    build_index,
    depth_for_recall,
    measure_recall,
    search,
)
from askmill.sources.tables import create_small_table
from tests.llm.corpora import read_rows, with_conflicting_columns
from tests.support import sorted_rows


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_small_table(spark, rows, "vec_id bigint, embedding array<double>")
    )


def assert_recall(neighbours, matrix, k=20):
    """Check ordering, exact scores and recall@k, using every twentieth row as a query."""
    products = matrix @ matrix.T
    rows = sorted_rows(neighbours)
    np.fill_diagonal(products, -np.inf)
    query_ids = range(0, len(matrix), 20)
    assert [row[:2] for row in rows] == [
        (q, rank + 1) for q in query_ids for rank in range(k)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    np.testing.assert_allclose(
        [r[3] for r in rows], [products[r[0], r[2]] for r in rows], 1e-12
    )
    ground_truth = {
        (q, vec_id)
        for q in query_ids
        for vec_id in np.argsort(-products[q], kind="stable")[:k]
    }
    recall = len(ground_truth & {(row[0], row[2]) for row in rows}) / len(ground_truth)
    assert recall >= 0.9
    return recall


def test_inverted_index_computes_footrule_distance():
    rng = np.random.default_rng(1)
    prefixes = np.array([rng.permutation(30)[:6] for _ in range(2_000)])
    ranks = np.full((2_000, 30), 6)
    np.put_along_axis(ranks, prefixes, np.arange(6), axis=1)
    index = InvertedIndex(prefixes, 30)
    np.testing.assert_array_equal(
        index.footrule(prefixes[0]), abs(ranks - ranks[0]).sum(axis=1)
    )
    assert index.footrule(prefixes[0]).mean() == pytest.approx(
        index.unrelated_distance(), rel=0.01
    )


def test_recall_with_varying_norms_tight_cluster_and_many_cells(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 100)
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(6_000, 24)) * rng.lognormal(0, 0.3, size=(6_000, 1))
    matrix[::3] = matrix[0] + rng.normal(0, 0.05, size=(2_000, 24))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, shard_rows=2_000)
    query_vectors = vectors.filter("vec_id % 20 = 0")

    depth = depth_for_recall(index, query_vectors, 20, probes=60)
    neighbours = search(index, query_vectors, 20, depth)
    # Pivots cannot distinguish cluster members, so all of them (a third of a shard) are reranked.
    assert index.shards == 3 and 600 < depth < 750
    recall = assert_recall(neighbours, matrix)
    assert measure_recall(
        neighbours, search(index, query_vectors, 20, None)
    ) == pytest.approx(recall)


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (3, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (1, [2.0]),
        (4, [-1.0, 5.0]),
    ]
    vectors = embeddings(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours = search(
        build_index(vectors), vectors.filter("vec_id NOT IN (2, 3)"), 5, depth=1
    )
    assert sorted_rows(neighbours.drop("depth")) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -2.0)],
        *[(4, 1, 2, -1.0), (4, 2, 3, -1.0), (4, 3, 1, -2.0)],
    ]


def test_reranks_all_duplicate_vectors(spark):
    vectors = embeddings(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(500)])
    neighbours = search(build_index(vectors), vectors.filter("vec_id = 1"), 3, depth=5)
    assert sorted_rows(neighbours.select("rank", "vec_id")) == [(1, 0), (2, 2), (3, 3)]


def test_query_meets_recall_target(spark, large_dir, empty_corpus_dir):
    rows = sorted(read_rows(large_dir, "embeddings"), key=lambda row: row["vec_id"])
    matrix = np.array([row["embedding"] for row in rows])
    assert_recall(queries.nearest_embeddings(spark, large_dir), matrix)
    assert queries.nearest_embeddings(spark, empty_corpus_dir).isEmpty()


def test_block_count_decreases_with_shards_and_increases_with_dimension():
    def count_blocks(n_queries, dimension, shards):
        index = permutation_index.PermutationIndex(
            np.ones((1, dimension)), None, shards
        )
        return permutation_index._block_count(index, n_queries, cores=100)

    assert count_blocks(0, 64, shards=1) == 1
    assert count_blocks(30_000, 64, shards=4) == 50
    assert count_blocks(30_000, 64, shards=4_000) == 1
    assert count_blocks(30_000, 4_096, shards=4_000) == 30


def test_results_are_independent_of_block_size(spark, monkeypatch):
    matrix = np.random.default_rng(3).normal(size=(900, 16))
    vectors = embeddings(spark, enumerate(matrix.tolist()))
    index = build_index(vectors, shard_rows=400)
    query_vectors = vectors.filter("vec_id % 20 = 0")
    single_block_rows = sorted_rows(search(index, query_vectors, 5, depth=30))
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 7)
    assert sorted_rows(search(index, query_vectors, 5, depth=30)) == single_block_rows
