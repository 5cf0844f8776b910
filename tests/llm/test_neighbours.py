"""Tests for approximate nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from dockhand.llm import neighbours
from dockhand.llm.neighbours import build_index, search_index
from dockhand.llm.queries import nearest_neighbours
from dockhand.llm.small_world import NO_NODE, SmallWorldGraph
from tests.llm.texts import with_conflicting_columns
from tests.support import to_sorted_rows, sample_folder

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    """Generate random unit vectors, a third of which form one tight cluster."""
    vectors = np.random.default_rng(count).normal(size=(count, dimensions))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_graph_search_meets_recall_target_with_narrow_beam():
    vectors = make_unit_vectors(4200, 24).astype(np.float32)
    indexed, queries = vectors[:4000], vectors[4000:]
    graph = SmallWorldGraph.build(indexed, degree=12, beam=48)
    assert list(np.bincount(np.diff(graph.offsets) // 12)[2:]) == [3667, 306, 25, 2]
    assert set(graph.neighbours) - {NO_NODE} <= set(range(4000))

    exact = np.argsort(-queries @ indexed.T, axis=1)[:, :5]
    approximate = graph.search(queries, beam=48)[:, :5]
    assert (
        np.mean([len(set(a) & set(b)) / 5 for a, b in zip(exact, approximate)]) >= 0.95
    )


def test_sharded_search_meets_recall_target_with_exact_scores(table):
    vectors = make_unit_vectors(3000, 64) * np.arange(1, 3001)[:, None]
    df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=1000)
    assert (
        index.rows.count() == 3000 and index.rows.select("cell").distinct().count() == 4
    )
    results = to_sorted_rows(
        search_index(index, df.where("vec_id % 50 = 0"), block_rows=25, beam=64)
    )
    assert [row[:2] for row in results] == [
        (q, r) for q in range(0, 3000, 50) for r in range(1, 6)
    ]

    unit_vectors = make_unit_vectors(3000, 64)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(3000)
    assert all(
        score == pytest.approx(similarities[q, n], 1e-12) for q, _, n, score in results
    )
    assert (
        np.mean([n in np.argsort(-similarities[q])[:5] for q, _, n, _ in results])
        >= 0.95
    )


def compute_recall(results: list[tuple], vectors: np.ndarray, stride: int) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    query_ids = range(0, len(vectors), stride)
    assert [row[:2] for row in results] == [
        (query, rank) for query in query_ids for rank in range(1, 6)
    ]
    exact = {
        query: np.argsort(-unit_vectors @ unit_vectors[query])[1:6]
        for query in query_ids
    }
    return np.mean([neighbour in exact[query] for query, _, neighbour, _ in results])


def test_query_meets_recall_target_with_default_settings(spark):
    folder = sample_folder("sf0.1")
    rows = to_sorted_rows(
        spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding"
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        compute_recall(to_sorted_rows(nearest_neighbours(spark, folder)), vectors, 50)
        >= 0.98
    )


def test_row_replication_scales_subquadratically_on_clustered_data(table, monkeypatch):
    replicate = neighbours._once_for_each
    row_counts = []

    def replicate_and_count(*args):
        replicated_df = replicate(*args)
        row_counts.append(replicated_df.count())
        return replicated_df

    monkeypatch.setattr(neighbours, "_once_for_each", replicate_and_count)
    for count in (1500, 6000):
        rng = np.random.default_rng(count)
        centroids = rng.normal(size=(count // 50, 16))
        vectors = rng.choice(centroids, count) + 0.2 * rng.normal(size=(count, 16))
        df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
        index = build_index(df, shard_rows=250)
        results = to_sorted_rows(
            search_index(index, df.where("vec_id % 5 = 0"), block_rows=20, beam=32)
        )
        assert (
            index.rows.count() == count and compute_recall(results, vectors, 5) >= 0.95
        )
    assert row_counts[2] < 6 * row_counts[0] and row_counts[3] < 6 * row_counts[1]


def test_tie_break_prefers_smallest_ids_among_many_duplicates(table):
    vectors = make_unit_vectors(1500, 8)
    vectors[::3] = vectors[0]
    df = table(VECTOR_SCHEMA, *enumerate(vectors.tolist()))
    index = build_index(df, shard_rows=500)
    assert (
        max(
            size
            for *_, size in to_sorted_rows(index.rows.groupBy("cell", "shard").count())
        )
        < 580
    )
    result = search_index(index, df.where("vec_id IN (6, 99)"))
    assert [row[2] for row in to_sorted_rows(result)] == [
        0,
        3,
        9,
        12,
        15,
        0,
        3,
        6,
        9,
        12,
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, table
):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [3.0, 4.0]),
    ]
    edge_cases = [(3, [3.0, 4.0]), (None, [1.0, 0.0]), (50, [1.0, 0.0, 0.0])]
    df = table(
        VECTOR_SCHEMA,
        *valid_rows,
        *edge_cases,
        *zip(range(100, 1000, 50), invalid_vectors),
    )
    result = nearest_neighbours(spark, {"embeddings": with_conflicting_columns(df)})
    assert to_sorted_rows(result) == [(0, 1, 3, 0.6), (0, 2, 2, 0.0), (0, 3, 1, -1.0)]


def test_empty_input_returns_no_neighbours(spark, table):
    assert (
        nearest_neighbours(spark, {"embeddings": table(VECTOR_SCHEMA)}).collect() == []
    )
