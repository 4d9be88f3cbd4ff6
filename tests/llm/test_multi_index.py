"""Tests for the inverted multi-index against brute-force nearest neighbour search."""

import numpy as np
import pandas as pd
import pytest

from rainloom.llm import queries
from rainloom.llm.multi_index import Codebooks, MultiIndex, nearest_neighbours
from rainloom.sources.tables import create_local_dataframe
from tests.helpers import INF, NAN
from tests.llm import corpus


def _table(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, embedding array<double>")


def _recall(neighbours: list, vectors: np.ndarray) -> float:
    """Validate ranks and distances, and return recall@10. IDs are row indices into ``vectors``."""
    hits = []
    for query_id, rows in pd.DataFrame(
        sorted(neighbours), columns=["query", "place", "id", "distance"]
    ).groupby("query"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert (
            rows.place.tolist() == list(range(1, 11))
            and rows.distance.is_monotonic_increasing
            and rows.id.is_unique
        )
        np.testing.assert_allclose(rows.distance, distances[rows.id], rtol=1e-12)
        hits += np.isin(rows.id, np.argsort(distances, kind="stable")[:10]).tolist()
    return np.mean(hits)


def test_traverse_yields_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 2)), rng.normal(size=(5, 3)))
    query = rng.normal(size=5)
    centroids = np.array(
        [[*first, *second] for first in codebooks.first for second in codebooks.second]
    )
    assert (
        list(codebooks.traverse(query))
        == np.argsort(np.linalg.norm(centroids - query, axis=1)).tolist()
    )


def test_query_recall_is_at_least_90_percent(spark, large_tables):
    embeddings = pd.read_parquet(f"{large_tables}/embeddings.parquet").sort_values(
        "vec_id"
    )
    vectors = np.stack(embeddings.embedding).astype(float)
    result_df = queries.multi_index_neighbours(spark, large_tables)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    rows = result_df.collect()
    assert {row.query_id for row in rows} == set(
        range(0, len(vectors), 100)
    ) and _recall(rows, vectors) >= 0.9


def test_sharded_search_needs_few_candidates_for_clustered_vectors_with_duplicates(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = (10 * rng.normal(size=(60, 7)))[rng.integers(0, 60, 3000)] + rng.normal(
        size=(3000, 7)
    )
    vectors[::3] = vectors[0]
    embeddings = _table(spark, enumerate(vectors))
    index = MultiIndex.build(embeddings, sample_rows=1000)
    n_candidates = index.candidates_for(0.97, k=10)
    assert index.cell_sizes.sum() == 3000 and n_candidates < 300
    neighbours = index.search(
        embeddings.where("vec_id % 20 = 0"), 10, n_candidates, shard_rows=100
    ).collect()
    assert len(neighbours) == 1500 and _recall(neighbours, vectors) >= 0.9


def test_handles_edge_cases(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (2, [1.0, 1.0]),
        (3, [1.0, -1.0]),
        (3, [9.0, 9.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [NAN, 1.0],
        [-INF, 1.0],
        [None, 1.0],
        [1.0, 0.0, 0.0],
    ]
    embeddings = corpus.with_conflicting_columns(
        _table(
            spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.0])]
        )
    )
    neighbours = nearest_neighbours(
        embeddings.where("vec_id = 1 OR vec_id >= 10"), embeddings
    ).collect()
    assert sorted(neighbours) == [(1, 1, 4, 0.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])], [(1, None)]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert nearest_neighbours(_table(spark, rows), _table(spark, rows)).isEmpty()
