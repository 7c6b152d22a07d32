"""Test the vector search against brute-force k-NN."""

import numpy as np
import pytest

from stammwerk.llm import multi_index, queries
from stammwerk.llm.multi_index import MultiIndex, cells_by_distance
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors: np.ndarray, stride: int) -> list[tuple]:
    """Return (query, rank, neighbour, distance) rows, using each vector's array index as its ID."""
    results = []
    for query in range(0, len(vectors), stride):
        distances = np.sqrt(np.sum((vectors - vectors[query]) ** 2, axis=1))
        nearest = [
            neighbour
            for neighbour in np.argsort(distances, kind="stable").tolist()
            if neighbour != query
        ][:10]
        results += [
            (query, rank, neighbour, distances[neighbour])
            for rank, neighbour in enumerate(nearest, 1)
        ]
    return results


def compute_recall(actual: list[tuple], expected: list[tuple]) -> float:
    neighbours = {
        (query, neighbour, distance) for query, _, neighbour, distance in actual
    }
    return np.mean(
        [
            (query, neighbour, distance) in neighbours
            for query, _, neighbour, distance in expected
        ]
    )


def test_orders_cells_by_summed_distance():
    row_distances, column_distances = np.random.default_rng(0).random((2, 12))
    cells = [(row, column) for row in range(12) for column in range(12)]
    assert list(cells_by_distance(row_distances, column_distances)) == sorted(
        cells, key=lambda cell: row_distances[cell[0]] + column_distances[cell[1]]
    )


def test_searches_clustered_vectors_with_many_duplicates(documents, monkeypatch):
    monkeypatch.setattr(multi_index, "TILE_ENTRIES", 300)
    monkeypatch.setattr(multi_index, "TILE_QUERIES", 25)
    rng = np.random.default_rng(1)
    vectors = (
        1000
        + 5 * rng.normal(size=(30, 15))[rng.integers(30, size=3000)]
        + rng.normal(size=(3000, 15))
    )
    vectors[::3] = vectors[0]
    embeddings = documents(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = MultiIndex.build(embeddings, sample_rows=1500)
    query_vectors = embeddings.filter("vec_id % 50 = 0")
    expected = brute_force_knn(vectors, 50)

    assert sorted(rows(index.search(query_vectors, scan_share=1))) == expected
    assert index.scan_share < 0.3 and index.entries.count() == 3000
    assert (
        0.9
        <= compute_recall(rows(index.search(query_vectors)), expected)
        == pytest.approx(index.recall(query_vectors))
    )


def test_ignores_invalid_vectors(documents):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (10, [3.0, 4.0]),
        (10, [3.0, 4.0]),
        (11, [6.0, 8.0]),
        (12, [3.0, 9.0]),
    ]
    embeddings = documents(
        [*enumerate(invalid_vectors), *valid_rows, (None, [3.0, 4.0])], VECTORS_SCHEMA
    )
    result = MultiIndex.build(embeddings).search(embeddings.filter("vec_id <= 10"))
    assert sorted(rows(result)) == [(10, 1, 11, 5.0), (10, 2, 12, 5.0)]


@pytest.mark.parametrize("values", [[], [(0, [2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(documents, values):
    embeddings = documents(values, VECTORS_SCHEMA)
    assert MultiIndex.build(embeddings).search(embeddings).isEmpty()


def test_recall_on_sample_data(spark, samples):
    data_dir = str(samples / "sf0.1")
    embeddings = queries.read_table(spark, data_dir, "embeddings")
    vectors = np.array(
        [vector for _, vector in sorted(rows(embeddings, "vec_id", "embedding"))]
    )
    actual = rows(queries.nearest_neighbours(spark, data_dir))
    expected = brute_force_knn(vectors, 100)
    assert len(actual) == len(expected) and compute_recall(actual, expected) >= 0.9
