"""Test near-duplicate vector detection against a brute-force all-pairs comparison."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from citemill.llm.embeddings import measure_recall, similar_vectors
from citemill.llm.multi_index import MultiIndex
from tests.helpers import to_multiset
from tests.llm.brute_force import find_connected_components

SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def table(spark, vectors):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()}
    return spark.createDataFrame(pa.table(columns))


def exact_adjacency_matrix(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_nearest_cells_are_sorted_by_distance():
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, n_cells=25)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (index.nearest_cells(vectors, 25) == distances.argsort()).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = l2_normalize(
        orthogonal - base * (orthogonal * base).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(1500) < 1000, 0.95001, 0.94999)[:, None]
    vectors = np.concatenate(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )

    embeddings_df = table(spark, vectors)
    result_df = similar_vectors(embeddings_df, cell_size=10, sample_size=1000)
    actual = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert (
        measure_recall(embeddings_df, result_df, every=2)
        == actual[::2].sum() / expected[::2].sum()
    )


@pytest.mark.parametrize("tile_visitors", [8192, 700])
def test_skewed_cell_counts_each_link_once(spark, monkeypatch, tile_visitors):
    monkeypatch.setattr("citemill.llm.embeddings._TILE_VISITORS", tile_visitors)
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(300, 16))
    near_duplicates = centroids[[*range(300), *range(100), *[0] * 2500]] + rng.normal(
        0, 0.002, (2900, 16)
    )
    vectors = np.concatenate([near_duplicates, near_duplicates[[1] * 50 + [200] * 2]])
    adjacency = exact_adjacency_matrix(vectors)
    component_by_id = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency[:300]))
    )
    expected = [
        (n, adjacency[n].sum(), root, n == root) for n, root in component_by_id.items()
    ]
    assert to_multiset(
        similar_vectors(table(spark, vectors), cell_size=1000)
    ) == to_multiset(expected)


def test_recall_for_cluster_spanning_many_cells(spark):
    rng = np.random.default_rng(3)
    vectors = l2_normalize(rng.normal(size=(10_000, 64)))
    vectors[:1500] = vectors[0] + rng.normal(0, 0.015, (1500, 64))
    result_df = similar_vectors(table(spark, vectors), cell_size=1)
    actual = result_df.toArrow().sort_by("vec_id")["n_links"].to_numpy()[:1500]
    expected = exact_adjacency_matrix(vectors[:1500]).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.97


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [1.0, 0.0]),
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
    ]
    name_collision_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {"id": F.lit(0), "kept": F.lit(1)}
    )
    singletons = [(n, 0, n, True) for n in (*range(12), 22, 23, None)]
    expected = [*singletons, (20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    assert to_multiset(similar_vectors(name_collision_df)) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
