"""Tests for approximate nearest-neighbour search with the hash-prefix forest, checked against brute force."""

import math

import numpy as np
import pytest

from tests.llm.support import read_sample_table, with_conflicting_columns
from tests.support import get_data_dir, collect_sorted_rows
from tillstar.llm import queries
from tillstar.llm.neighbours import PrefixForest, find_nearest_neighbours
from tillstar.operators.frames import create_literal_df


def create_vectors_df(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def compute_recall(neighbours_df, vectors, query_ids):
    """Validate the reported scores and ranks, then return recall@5 against exact cosine search."""
    table = vectors.orderBy("vec_id").toArrow()
    matrix = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows, hits = collect_sorted_rows(neighbours_df), 0
    assert len(rows) == 5 * len(query_ids)
    for query_id, start in zip(query_ids, range(0, len(rows), 5)):
        scores = matrix @ matrix[query_id]
        scores[query_id] = -2
        actual_query_ids, ranks, neighbour_ids, actual_scores = zip(
            *rows[start : start + 5]
        )
        assert (
            set(actual_query_ids) == {query_id}
            and ranks == (1, 2, 3, 4, 5)
            and list(actual_scores) == sorted(actual_scores, reverse=True)
        )
        assert actual_scores == pytest.approx(scores[list(neighbour_ids)], abs=1e-14)
        hits += len(set(neighbour_ids) & set(np.argsort(-scores)[:5]))
    return hits / len(rows)


def test_recall_on_sample_embeddings(spark):
    neighbours_df = queries.forest_neighbours(spark, get_data_dir("sf0.1"))
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    vectors = read_sample_table(spark, "embeddings", "sf0.1")
    assert compute_recall(neighbours_df, vectors, range(0, vectors.count(), 50)) >= 0.9


def test_recall_with_multiple_shards_and_query_blocks(spark):
    vectors = create_vectors_df(
        spark, enumerate(np.random.default_rng(1).standard_normal((900, 24)).tolist())
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 2 = 0"), shard_rows=300
    )
    assert compute_recall(neighbours_df, vectors, range(0, 900, 2)) >= 0.9


def test_clustered_data_needs_few_comparisons():
    rng = np.random.default_rng(2)
    vectors = np.repeat(
        rng.standard_normal((500, 32)), 10, axis=0
    ) + 0.1 * rng.standard_normal((5000, 32))
    forest = PrefixForest(np.arange(5000), vectors, trees=32)
    neighbours = forest.search(
        np.arange(0, 5000, 50), vectors[::50], np.full(100, -np.inf), k=5, recall=0.9
    )
    assert (
        len(neighbours) == 500
        and (neighbours["id"] // 10 == neighbours["query"] // 10).all()
    )
    assert forest.comparisons < 0.01 * 100 * 5000

    # The search is pruned for queries that already have close neighbours in other shards.
    assert not len(
        forest.search(
            np.arange(100), rng.standard_normal((100, 32)), np.full(100, 0.95), 5, 0.9
        )
    )
    assert forest.comparisons < 0.01 * 100 * 5000


def test_breaks_ties_by_smallest_id_among_many_identical_vectors(spark):
    vectors = create_vectors_df(
        spark, [(vec_id, [0.3, -1.7, 2.0]) for vec_id in range(400)]
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IN (2, 300)"), shard_rows=150
    )
    assert [row[2] for row in collect_sorted_rows(neighbours_df)] == [
        0,
        1,
        3,
        4,
        5,
        0,
        1,
        2,
        3,
        4,
    ]


def test_handles_edge_case_rows(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (1, [0.0, 1.0]),
        (2, [-1e-320, 0.0]),
        (3, [1.0]),
    ]
    vectors = with_conflicting_columns(
        create_vectors_df(
            spark, [*rows, (None, [1.0, 0.0]), *enumerate(invalid_embeddings, 10)]
        )
    )
    neighbours_df = find_nearest_neighbours(
        vectors, vectors.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 1, pytest.approx(math.sqrt(0.5))),
        (0, 2, 2, -1.0),
    ]
    assert find_nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert find_nearest_neighbours(vectors, vectors.limit(0)).count() == 0
