from math import inf, nan

import numpy as np
import pytest

from podium.llm import hnsw, jobs
from podium.llm.embedding_dedup import cluster_embeddings
from podium.llm.vector_shard import SearchConfig, VectorShard
from tests.llm.corpus import (
    reference_components,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows, make_dataframe


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_test_vectors(rng, dimensions=32):
    """Generate random vectors, pairs on both sides of the threshold, a dense cluster, exact duplicates and a chain."""
    base = l2_normalise(rng.normal(size=(700, dimensions)))
    pairs = (
        base[:200]
        + l2_normalise(rng.normal(size=(200, dimensions)))
        * np.linspace(0.1, 0.6, 200)[:, None]
    )
    dense_cluster = base[300] + 0.25 * l2_normalise(rng.normal(size=(400, dimensions)))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * base[500] + np.sin(angles) * base[501]
    return np.vstack(
        [base, pairs, dense_cluster, np.tile(base[0], (50, 1)), chain]
    ).astype(np.float32)


@pytest.mark.parametrize("shard_size", [16_384, 300])
def test_clustering_matches_brute_force_for_single_and_multiple_shards(
    spark, shard_size
):
    rng = np.random.default_rng(1)
    vectors = generate_test_vectors(rng)
    ids = rng.permutation(len(vectors))
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    normalised = l2_normalise(vectors.astype(float))
    adjacency = (normalised @ normalised.T >= 0.93) & (labels[:, None] == labels)
    embeddings = table(
        spark, "embeddings", list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    )

    clusters = cluster_embeddings(
        with_conflicting_columns(embeddings, "vector", "node", "content", "n_links"),
        shard_size=shard_size,
    )

    assert_same_rows(
        clusters,
        zip(
            ids.tolist(),
            (adjacency.sum(axis=1) - 1).tolist(),
            reference_components(ids, adjacency),
        ),
    )


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_clustered(
    spark, tmp_path
):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 0.0], label) for label in (None, None, 2)
    ]
    singletons += [([1.0, 0.0, 0.0], 1), ([-1.0, 0.0], 1), ([2.0], 1), ([-2.0], 1)]
    duplicates = [
        (101, [3e38, 1e37], 1),
        (100, [1e-40, 0.0], 1),
        (100, [1e-40, 0.0], 1),
        (None, [1.0, 0.1], 1),
    ]
    rows = [(i, *row) for i, row in enumerate(singletons)] + duplicates

    actual = jobs.embedding_duplicates(spark, write_corpus(tmp_path, embeddings=rows))

    expected = [(i, 0, i, True) for i in range(len(singletons))]
    assert_same_rows(
        actual,
        expected + [(vec_id, 3, 100, vec_id == 100) for vec_id, _, _ in duplicates],
    )


def test_double_precision_vectors_are_not_rounded(spark):
    above, below = np.arccos([0.93 + 1e-12, 0.93 - 1e-12]).tolist()
    vectors = 1e200 * np.array(
        [[np.cos(angle), np.sin(angle)] for angle in (0, above, -below)]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]

    clusters = cluster_embeddings(
        make_dataframe(spark, rows, "vec_id bigint, embedding array<double>, label int")
    )

    assert_same_rows(clusters, [(0, 1, 0), (1, 1, 0), (2, 0, 2)])


@pytest.mark.parametrize("size", [1, 2, 40])
def test_beam_wider_than_graph_returns_each_node_once_with_cosine_similarity(size):
    vectors = l2_normalise(np.random.default_rng(5).normal(size=(size, 8)))

    nodes, similarities = hnsw.search(hnsw.build(vectors, 1.0), -vectors, 48)

    valid_mask = nodes != hnsw.NO_NODE
    assert (np.sort(nodes[valid_mask].reshape(size, size)) == np.arange(size)).all()
    assert np.allclose(
        similarities[valid_mask],
        np.take_along_axis(-vectors @ vectors.T, nodes, 1)[valid_mask],
        atol=1e-6,
    )
    assert np.isneginf(similarities[~valid_mask]).all()


def test_beam_widens_until_min_recall_is_met_on_unseen_queries():
    rng = np.random.default_rng(2)
    vectors = l2_normalise(rng.normal(size=(3000, 64)))
    shard = VectorShard(vectors, hnsw.build(vectors, 0.93), SearchConfig(beam=4))
    queries = l2_normalise(
        vectors[-1000:] + 0.3 * l2_normalise(rng.normal(size=(1000, 64)))
    )

    actual = {
        pair
        for query_ids, neighbour_ids in shard.links(queries, own=False)
        for pair in zip(query_ids, neighbour_ids)
    }

    expected = set(zip(*np.nonzero(queries @ vectors.T >= 0.93)))
    assert [len(layer) for layer in shard.graph.layers] == [12, 188, 3000]
    assert (
        shard.recall(queries, 4) < shard.search.min_recall
        and 4 < shard.audited_beam(queries) < 300
    )
    assert actual <= expected and len(actual) >= shard.search.min_recall * len(expected)


def test_dense_near_duplicate_cluster_does_not_require_wider_beam():
    rng = np.random.default_rng(3)
    vectors = l2_normalise(rng.normal(size=(1500, 64)))
    vectors[::2] = l2_normalise(vectors[0] + 0.05 * vectors[::2])

    assert (
        VectorShard(vectors, hnsw.build(vectors, 0.93), SearchConfig()).audited_beam(
            vectors
        )
        == SearchConfig().beam
    )


def test_finds_all_edges_when_graph_fails_every_recall_check():
    vectors = l2_normalise(
        generate_test_vectors(np.random.default_rng(4)).astype(float)[::5]
    )
    graph = hnsw.build(vectors, 0.93)
    shard = VectorShard(
        vectors,
        graph._replace(layers=[np.full_like(graph.layers[-1], hnsw.NO_NODE)]),
        SearchConfig(),
    )

    actual = [
        pair
        for query_ids, neighbour_ids in shard.links(vectors, own=True)
        for pair in zip(query_ids, neighbour_ids)
    ]

    assert sorted(actual) == sorted(
        zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.93, 1)))
    )
