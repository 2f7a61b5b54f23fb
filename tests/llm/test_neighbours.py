"""Tests for vector search recall against a brute-force baseline."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm import queries
from millrace.llm.dimension_scan import partial_distance_limits, prune_pairs
from millrace.llm.neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    nearest_neighbours,
    filter_valid_vectors,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import add_conflicting_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def find_exact_neighbours(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id]).sum(axis=1)
        top_k_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        rows += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k_ids, start=1)
        ]
    return rows


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    data_dir = sample_dir / "sf0.1"
    vectors = np.array(
        pq.read_table(data_dir / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    actual = collect_sorted_rows(queries.embedding_neighbours(spark, str(data_dir)))
    expected = find_exact_neighbours(vectors, range(0, len(vectors), 20), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert all(
        score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
        for query_id, _, vec_id, score in actual
    )


def test_index_handles_many_duplicate_vectors_and_varying_norms(table):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(12, 40))[rng.integers(12, size=1500)] + rng.normal(
        size=(1500, 40)
    )
    vectors = (vectors * rng.lognormal(sigma=0.5, size=(1500, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    vectors_df = filter_valid_vectors(table(VECTOR_SCHEMA, enumerate(vectors.tolist())))
    index = build_index(
        vectors_df, IndexSettings(40 * 800, shard_rows=150, queries_per_task=25)
    )
    query_filter = "id % 20 = 0"
    assert max(size for _, size in index.rows.groupBy("shard").count().collect()) < 220

    expected = find_exact_neighbours(vectors, range(0, 1500, 20), 10)
    assert_rows(
        index.search(
            vectors_df.filter(query_filter), 10, target_recall=1, significance=0
        ),
        expected,
    )
    assert measure_recall(index, vectors_df.filter(query_filter), 10) >= 0.9


def test_pruning_on_half_the_dimensions_reduces_candidates_and_preserves_recall():
    unit_vectors = np.random.default_rng(1).normal(size=(4100, 64))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    query_vectors = unit_vectors[:100]
    candidates = unit_vectors[100:]
    distances = 2 - 2 * query_vectors @ candidates.T
    radii = np.broadcast_to(np.sort(distances)[:, [20]], distances.shape)
    dimension_blocks = [
        np.hsplit(vectors[:, :32], 2) for vectors in (query_vectors, candidates)
    ]
    left, right = prune_pairs(
        *dimension_blocks, radii, partial_distance_limits([16, 32], 64, 0.001)
    )
    assert (
        len(left) < 0.6 * distances.size
        and (distances < radii)[left, right].sum() >= 0.99 * 2000
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(table):
    rows = [
        (0, [1, 0, 0]),
        (0, [1, 0, 0]),
        (1, [2, 5, 0]),
        (2, [2]),
        (3, [-1, 0, 4]),
        (3, [-1, 0, 4]),
    ]
    rows += [
        (10, None),
        (20, []),
        (30, [0, 0, 0]),
        (40, [1, None, 0]),
        (50, [math.nan, 1, 0]),
        (60, [math.inf, 0, 0]),
    ]
    vectors_df = add_conflicting_columns(
        table(VECTOR_SCHEMA, [*rows, (None, [9, 9, 9])])
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), k=20
    )
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows(
        neighbours_df, [(0, 1, 1, 2), (0, 2, 2, 2), (0, 3, 3, -1), (0, 4, 3, -1)]
    )


def test_empty_vectors_or_queries_return_no_neighbours(table):
    empty_df = table(VECTOR_SCHEMA, [])
    single_row_df = table(VECTOR_SCHEMA, [(1, [1.0, 2.0])])
    assert (
        nearest_neighbours(empty_df, single_row_df, 3).isEmpty()
        and nearest_neighbours(single_row_df, empty_df, 3).isEmpty()
    )
