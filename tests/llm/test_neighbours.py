"""Recall of graph-based approximate nearest neighbour search, measured against brute-force search."""

import math

import numpy as np
import pytest

from refrain.llm.neighbours import descent
from refrain.llm.neighbours.descent import build_graph
from refrain.llm.neighbours.search import find_nearest_neighbours
from tests.helpers import measure_shuffle_bytes
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 16)) * rng.uniform(0.5, 2, size=(3_000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    neighbours = find_nearest_neighbours(
        build_graph(embeddings_df, degree=12),
        embeddings_df.filter("vec_id % 20 = 0"),
        k=10,
        beam=48,
    ).collect()

    scores = np.einsum("ik,jk->ij", vectors, vectors)
    np.fill_diagonal(scores, -np.inf)
    assert [row.score for row in neighbours] == pytest.approx(
        [scores[row.query_id, row.vec_id] for row in neighbours], rel=1e-12
    )
    assert sorted(neighbours) == sorted(
        neighbours, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert sorted(row[:2] for row in neighbours) == [
        (query_id, rank) for query_id in range(0, 3_000, 20) for rank in range(1, 11)
    ]
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3_000, 20)
        for vec_id in np.argsort(-scores[query_id], kind="stable")[:10]
    }
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(ground_truth)


def compute_recall(spark, vectors):
    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    neighbours = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 20 = 0")
    ).collect()
    query_ids = np.arange(0, len(vectors), 20)
    scores = np.einsum("ik,jk->ij", vectors[query_ids], vectors)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    ground_truth = {
        (query_id, vec_id)
        for query_id, row in zip(query_ids, scores)
        for vec_id in np.argsort(-row, kind="stable")[:20]
    }
    assert len(neighbours) == len(ground_truth)
    return len(ground_truth & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        ground_truth
    )


def test_vectors_are_not_reshuffled_every_iteration(spark):
    vectors = np.random.default_rng(2).normal(size=(5_000, 64))
    recall, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: compute_recall(spark, vectors)
    )
    assert recall >= 0.9
    assert vectors.nbytes < shuffle_bytes < 5 * vectors.nbytes


def test_recall_with_isolated_clusters_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(descent, "_BLOCK_BYTES", 2**17)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(20, 16)).repeat(300, axis=0) + 0.05 * rng.normal(
        size=(6_000, 16)
    )
    assert (
        compute_recall(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        >= 0.9
    )


def test_recall_with_near_duplicates_indistinguishable_in_float32(spark):
    vectors = np.random.default_rng(4).normal(size=(4_000, 16))
    vectors[:3_000] = vectors[-1] + 1e-5 * vectors[:3_000]
    assert (
        compute_recall(
            spark, 1e60 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        >= 0.9
    )


def test_returns_duplicates_as_neighbours_when_all_vectors_are_identical(spark):
    embeddings_df = table(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(50)], VECTOR_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id = 1"), k=3
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (1, 1, 0, 5.0),
        (1, 2, 2, 5.0),
        (1, 3, 3, 5.0),
    ]


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(20 * (i + 1), vector) for i, vector in enumerate(invalid_vectors)] + [
        (None, [9.0, 9.0])
    ]
    rows += [
        (-20, [1.0, 2.0]),
        (7, [1.0, 1.0]),
        (3, [3.0]),
        (3, [3.0]),
        (2**62 + 1, [-1.0, 0.0]),
    ]
    embeddings_df = table(spark, rows, VECTOR_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        build_graph(embeddings_df), embeddings_df.filter("vec_id % 20 = 0")
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (-20, 1, 3, 3.0),
        (-20, 2, 7, 3.0),
        (-20, 3, 2**62 + 1, -1.0),
    ]


def test_empty_table(spark):
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert find_nearest_neighbours(build_graph(empty_df), empty_df).collect() == []
