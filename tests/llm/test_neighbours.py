"""Test prefix forest nearest-neighbour search for high recall, exact scores and candidate pruning on clustered data."""

from __future__ import annotations

import math

import numpy as np
import pytest

from civicmill.llm.forest import PrefixForest
from civicmill.llm.neighbours import measure_recall, find_nearest_neighbours
from tests.llm.corpus import with_colliding_columns
from tests.rows import make_df, collect_as_dict


def embeddings(spark, rows):
    return make_df(spark, "vec_id long, embedding array<double>", rows)


def clustered(rng, num_vectors):
    return rng.standard_normal((num_vectors // 20, 32)).repeat(
        20, axis=0
    ) + 0.2 * rng.standard_normal((num_vectors, 32))


@pytest.mark.parametrize("shape", ["clustered", "even", "one crowded spot"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(0)
    vectors = (
        clustered(rng, 3_000)
        if shape == "clustered"
        else rng.standard_normal((3_000, 32))
    )
    if shape == "one crowded spot":
        vectors[::3] = vectors[0] + 1e-3 * vectors[::3]
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    neighbours_df = find_nearest_neighbours(embeddings_df, queries_df, shard_rows=1_000)

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    expected_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 20)
        for vec_id in np.argsort(-similarities[query_id])[:5].tolist()
    }
    rows = sorted(neighbours_df.collect())
    recall = len(expected_pairs & {(row.query_id, row.vec_id) for row in rows}) / len(
        expected_pairs
    )
    assert recall >= 0.95 and measure_recall(
        neighbours_df, embeddings_df, queries_df
    ) == pytest.approx(recall)
    assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5] * 150
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in rows] == pytest.approx(
        [similarities[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )


def test_clustered_vectors_need_few_candidates():
    vectors = clustered(np.random.default_rng(1), 8_000)
    forest = PrefixForest(
        np.arange(8_000), vectors, count=5, trees=64, recall=0.96, probes=50
    )
    assert np.mean(
        [len(candidates) for candidates in forest.candidates(vectors[::100])]
    ) < 0.03 * len(vectors)


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (7, [1e300, 0.0]),
        (3, [5e-324, 0.0]),
        (5, [0.0, 1.0]),
        (5, [3.0, 4.0]),
    ]
    rows = [
        *valid_rows,
        (9, [-2.0, 0.0]),
        (None, [1.0, 0.0]),
        (20, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, start=30),
    ]
    embeddings_df = with_colliding_columns(embeddings(spark, rows))
    neighbours_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 0 OR vec_id >= 20 OR vec_id IS NULL"),
        shard_rows=4,
    )
    assert collect_as_dict(neighbours_df, "rank", "query_id", "vec_id", "score") == {
        1: (0, 3, 1.0),
        2: (0, 7, 1.0),
        3: (0, 5, 0.6),
        4: (0, 9, -1.0),
    }


def test_identical_vectors_break_ties_by_smallest_id(spark):
    embeddings_df = embeddings(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)]
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id = 2"), shard_rows=300
    )
    assert collect_as_dict(neighbours_df, "rank", "vec_id") == {
        1: 0,
        2: 1,
        3: 3,
        4: 4,
        5: 5,
    }


def test_empty_input_or_self_match_returns_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert all(
        find_nearest_neighbours(*inputs).isEmpty()
        for inputs in (
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        )
    )
