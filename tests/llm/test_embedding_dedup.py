"""Tests for HNSW-based embedding deduplication against a brute-force all-pairs baseline."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import expected_components, read_rows
from tests.records import create_df
from tidelog.llm.embedding_dedup import SearchConfig, find_embedding_duplicates
from tidelog.llm.hnsw import Graph
from tidelog.llm.queries import similar_embeddings

SCHEMA = "vec_id bigint, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def generate_embeddings(seed: int) -> np.ndarray:
    """Generate unrelated vectors, pairs around the threshold, duplicates and a dense cluster."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(1500, 32))
    perturbed = base[:500] + rng.normal(size=(500, 32)) * rng.uniform(
        0.1, 0.5, (500, 1)
    )
    cluster = base[600] + 0.05 * rng.normal(size=(300, 32))
    return rng.permutation(np.vstack([base, perturbed, cluster, base[:50]]))


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    return adjacency


@pytest.mark.parametrize(
    "search",
    [SearchConfig(), SearchConfig(shard_rows=500), SearchConfig(degree=2, beam=2)],
    ids=["one shard", "many shards", "beam that must widen"],
)
def test_search_has_high_recall_and_no_false_positives(spark, search):
    vectors = generate_embeddings(0)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    embeddings_df = create_df(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    actual = (
        find_embedding_duplicates(embeddings_df, 0.93, search)
        .orderBy("vec_id")
        .toPandas()
    )

    adjacency = brute_force_adjacency(vectors, labels)
    degrees = adjacency.sum(axis=1)
    has_edges = adjacency.any(axis=1)
    components = expected_components(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )
    assert (actual.n_links <= degrees).all()
    assert (actual.n_links[has_edges] / degrees[has_edges]).mean() > 0.95
    assert (actual.component_id.map(components) == actual.vec_id.map(components)).all()
    assert (actual.component_id == actual.vec_id.map(components)).mean() > 0.98
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_graph_has_layers_and_finds_neighbours_with_a_narrow_beam():
    vectors = normalize(generate_embeddings(1)).astype(np.float32)
    graph = Graph.build(vectors[200:], degree=16, beam=32)
    candidates, _ = graph.nearest(vectors[:200], beam=32)
    true_nearest = (vectors[:200] @ vectors[200:].T).argmax(axis=1)
    assert [len(layer) for layer in graph.layers] == [8, 134, 2150]
    assert (candidates == true_nearest[:, None]).any(axis=1).mean() > 0.9


def test_handles_edge_cases_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], None)
    ] * 2
    singletons += [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    connected = [
        (50, [1.0, 0.0]),
        (50, [1.0, 0.0]),
        (51, [1e300, 3e299]),
        (None, [1e-300, 7e-301]),
    ]
    rows = [(i, *row) for i, row in enumerate(singletons)] + [
        (*row, 1) for row in connected
    ]
    embeddings_df = create_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS vector", "3 AS kept"
    )
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, 0.93).select(RESULT_COLUMNS),
        [(i, 0, i, True) for i in range(len(singletons))]
        + [
            (50, 2, 50, True),
            (50, 2, 50, False),
            (51, 3, 50, False),
            (None, 1, 50, False),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_df(spark, [], SCHEMA), 0.93).collect() == []


def test_sample_embedding_neighbour_counts_match_brute_force(spark, sample_dir):
    ids, vectors, labels = zip(
        *read_rows(sample_dir, "embeddings", "vec_id", "embedding", "label")
    )
    degrees = (
        brute_force_adjacency(np.array(vectors), np.array(labels)).sum(axis=1).tolist()
    )
    actual_df = similar_embeddings(spark, sample_dir).select("vec_id", "n_links")
    assert_same_rows(actual_df, list(zip(ids, degrees)))
