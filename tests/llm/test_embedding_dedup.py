import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import collect_sorted_columns, find_connected_components
from ullage.llm.embedding_dedup import cosine_components
from ullage.llm.hnsw import Graph


def embeddings(spark, vectors, ids=None, **columns):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    embedding_array = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": embedding_array, **columns})
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors():
    """Generate singletons, pairs on both sides of the threshold, and a cluster of 1/3 of all rows."""
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.standard_normal((1200, 48)))
    neighbors = base_vectors[:400] + 0.047 * rng.standard_normal((400, 48))
    cluster = base_vectors[-1] + 0.02 * rng.standard_normal((800, 48))
    return rng.permutation(
        np.vstack([base_vectors, neighbors, cluster, cluster[:30], base_vectors[:30]])
    )


def test_narrow_beam_search_finds_neighbors_despite_dense_cluster():
    vectors = normalize_vectors(make_clustered_vectors()).astype(np.float32)
    queries = normalize_vectors(
        vectors[:250] + 0.03 * np.random.default_rng(5).standard_normal((250, 48))
    )
    cosines, nodes = Graph.build(vectors).search(queries.astype(np.float32), 32)
    assert np.mean(cosines[:, 0] > 0.95) > 0.95
    assert all(len(set(row)) == 32 for row in nodes)


def test_links_are_symmetric_with_high_recall_and_no_false_positives(spark):
    vectors = make_clustered_vectors()
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    expected_counts = adjacency.sum(axis=1) - 1
    expected_components = np.array(
        find_connected_components(len(vectors), zip(*np.nonzero(np.triu(adjacency, 1))))
    )
    actual = collect_sorted_columns(
        cosine_components(embeddings(spark, vectors), shard_values=32_000), "vec_id"
    )
    assert (actual["n_links"] <= expected_counts).all() and sum(
        actual["n_links"]
    ) % 2 == 0
    is_low_degree = expected_counts < 10
    assert (
        np.array(actual["n_links"])[is_low_degree].sum()
        >= 0.98 * expected_counts[is_low_degree].sum()
    )
    assert (actual["n_links"] == expected_counts)[~is_low_degree].all()
    assert (expected_components[actual["component_id"]] == expected_components).all()
    assert np.mean(actual["component_id"] == expected_components) > 0.995


def test_invalid_vectors_have_no_links_and_magnitude_is_ignored(spark):
    invalid = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [math.inf, 1],
    ]
    valid = [
        [1e200, 1e200],
        [1e-200, 1e-200],
        [3, 3],
        [3, 3],
        [-3, -3],
        [3, 3, 0],
        [2],
        [5],
    ]
    ids = [*range(16), 11, None]
    df = embeddings(spark, [*invalid, *valid, [3, 3], [3, 3]], ids, kept=[0] * 18)
    actual = collect_sorted_columns(cosine_components(df), "vec_id")
    assert actual["n_links"] == [0] * 8 + [3, 3, 3, 3, 3, 0, 0, 1, 1, 0]
    assert actual["component_id"] == [*range(8), 8, 8, 8, 8, 8, 12, 13, 14, 14, None]
    assert actual["kept"] == [True] * 9 + [False] * 4 + [True, True, True, False, True]


def test_empty_input_returns_no_rows(spark):
    assert cosine_components(embeddings(spark, [])).collect() == []
