"""Tests for pivot-index embedding deduplication against brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from statefold.llm.embedding_dedup import PivotIndex, embedding_groups
from statefold.llm.queries import MIN_COSINE, group_embeddings
from tests.compare import to_tuples
from tests.llm.corpus import label_connected_components, store, with_clashing_columns
from tests.samples import frame

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def build_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    is_similar = l2_normalize(vectors) @ l2_normalize(vectors).T >= MIN_COSINE
    return is_similar & (labels[:, None] == labels) & ~np.eye(len(vectors), dtype=bool)


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return frame(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )


@pytest.mark.parametrize(("dimensions", "count"), [(64, 1000), (3, 150)])
def test_recall_near_similarity_threshold(spark, tmp_path, dimensions, count):
    anchors, directions = map(
        l2_normalize, np.random.default_rng(5).normal(size=(2, count, dimensions))
    )
    orthogonal = l2_normalize(
        directions - anchors * (anchors * directions).sum(1, keepdims=True)
    )
    cosines = MIN_COSINE + np.where(np.arange(count) % 4, 1e-9, -1e-9)[:, None]
    vectors = np.vstack(
        [anchors, 7 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    labels = np.tile(np.arange(count) % 5, 2)

    data_dir = store(tmp_path, embeddings=table(spark, vectors, labels))
    actual_degrees = np.array(
        [row[1] for row in sorted(to_tuples(group_embeddings(spark, data_dir)))]
    )
    expected_degrees = build_adjacency_matrix(vectors, labels).sum(1)
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() / expected_degrees.sum() >= 0.98


def test_tiling_counts_each_edge_once_in_dense_cluster(spark):
    rng = np.random.default_rng(6)
    centroids = rng.normal(size=(3, 32))
    clustered = centroids[[0] * 150 + [1] * 20 + [2] * 5] + 0.05 * rng.normal(
        size=(175, 32)
    )
    vectors = np.vstack(
        [clustered, clustered[:30], clustered[:4], rng.normal(size=(100, 32))]
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    embeddings_df = table(spark, vectors, labels)
    index = PivotIndex(tile_rows=32)

    adjacency = build_adjacency_matrix(vectors, labels)
    assert sorted(
        to_tuples(embedding_groups(embeddings_df, label_column="label", index=index))
    ) == [
        (vec_id, adjacency[vec_id].sum(), component_id, vec_id == component_id)
        for vec_id, component_id in enumerate(label_connected_components(adjacency))
    ]


def test_handles_edge_case_vectors(large_scale_spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    isolated_rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    isolated_rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0], 0),
    ]
    connected_rows = [(30, [1.0, 1.0], 0)] * 2 + [
        (31, [1e300, 1e300], 0),
        (None, [1e-300, 1e-300], 0),
    ]
    embeddings_df = with_clashing_columns(
        frame(large_scale_spark, isolated_rows + connected_rows, VECTOR_SCHEMA)
    )

    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in isolated_rows]
    expected += [(vec_id, 3, 30, vec_id == 30) for vec_id, _, _ in connected_rows]
    actual = to_tuples(embedding_groups(embeddings_df, label_column="label"))
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(frame(spark, [], VECTOR_SCHEMA)).count() == 0
