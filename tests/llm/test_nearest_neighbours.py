"""Test nearest neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from shelfcast.functions.frames import create_local_dataframe
from shelfcast.llm.nearest_neighbours import SearchSettings, find_nearest_neighbours
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def test_high_recall_and_exact_scores_on_unclustered_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3000, 48)) * rng.uniform(0.1, 10, (3000, 1))).astype(
        np.float32
    )
    vectors = create_local_dataframe(spark, enumerate(matrix.tolist()), SCHEMA)
    search_settings = SearchSettings(vectors_per_block=1500, queries_per_block=40)
    actual = find_nearest_neighbours(
        vectors, vectors.filter("vec_id < 100"), 5, search_settings
    ).collect()

    unit_vectors = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    cosines = unit_vectors[:100] @ unit_vectors.T
    expected_ids = np.argsort(-cosines, axis=1)[:, 1:6]
    assert len(actual) == 500
    assert np.mean([row.vec_id in expected_ids[row.query_id] for row in actual]) >= 0.95
    assert [row.score for row in actual] == pytest.approx(
        [cosines[r.query_id, r.vec_id] for r in actual], abs=1e-12
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row.query_id, -row.score))


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [2.0, 0.0]),
        (8, [2.0, 0.0]),
        (8, [2.0, 0.0]),
        (7, [-1e30, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
    vectors = with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    actual = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 8, 1.0),
        (0, 2, 9, 1.0),
        (0, 3, 7, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df).collect() == []
