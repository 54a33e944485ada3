"""Tests for embedding-based near-duplicate detection against a brute-force reference."""

import numpy as np
import pytest

from airtally.llm import embedding_dedup, inputs, queries, recall_audit
from airtally.llm.common.staging import stored
from airtally.llm.common.union_find import find_roots
from airtally.llm.embedding_dedup import GraphIndexConfig, embedding_duplicates
from airtally.llm.flat_graph import (
    build_graph,
    range_search,
    robust_prune,
    build_adjacency_table,
)
from airtally.sources.inputs import small_table
from tests.llm.corpus import sorted_rows, with_conflicting_columns
from tests.support import physical_plan, sample_dir

VECTOR_SCHEMA = "vec_id long, embedding array<float>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each input unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=points.shape)
    orthogonal = normalize(noise - (noise * points).sum(axis=1, keepdims=True) * points)
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    points = normalize(vectors.astype(np.float32).astype(float))
    adjacency = points @ points.T >= 0.95
    roots = find_roots(len(points), *np.nonzero(adjacency)).tolist()
    return [
        (i, int(adjacency[i].sum()) - 1, root, i == root)
        for i, root in enumerate(roots)
    ]


def test_robust_prune_drops_occluded_neighbours():
    positions = np.array([0.0, 1.0, 2.0, -1.5, 30.0])
    distances = np.abs(positions[:, None] - positions)
    assert robust_prune(distances, distances > 0, degree=4, alpha=1.2)[0].tolist() == [
        1,
        3,
        4,
        -1,
    ]


def test_adjacency_table_deduplicates_edges():
    adjacency = build_adjacency_table(
        3, np.array([2, 0, 0, 2, 0]), np.array([0, 2, 1, 0, 2])
    )
    assert adjacency.tolist() == [[1, 2], [-1, -1], [0, -1]]


def test_greedy_search_from_medoid_finds_neighbours_of_unindexed_queries():
    rng = np.random.default_rng(0)
    points = normalize(rng.normal(size=(1000, 64)))
    query_vectors = vectors_at_cosine(points[:300], 0.96, rng).astype(np.float32)
    points = points.astype(np.float32)
    matches = range_search(
        points, build_graph(points, 16, 1.2), query_vectors, 0.95, beam=16
    )
    assert matches.sum() == matches.diagonal().sum() >= 270


def test_clusters_chains_and_near_misses_match_brute_force(any_session):
    rng = np.random.default_rng(1)
    points = normalize(rng.normal(size=(500, 32)))
    cluster = vectors_at_cosine(np.repeat(points[:1], 400, axis=0), 0.995, rng)
    angles = np.arange(8) * 0.2
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
    )
    neighbours = [
        vectors_at_cosine(points[1:40], 0.99, rng),
        vectors_at_cosine(points[40:80], 0.9499, rng),
        points[:9],
        3 * points[:5],
    ]
    vectors = rng.permutation(np.vstack([points, cluster, chain, *neighbours]))
    df = small_table(any_session, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    result = embedding_duplicates(df, index=GraphIndexConfig(shard_rows=150))
    assert sorted_rows(result, *RESULT_COLUMNS) == sorted_rows(
        brute_force_dedup(vectors)
    )


@pytest.mark.parametrize("overlap", [1, 3])
def test_audit_measures_recall_and_widens_search_when_low(spark, overlap, monkeypatch):
    monkeypatch.setattr(recall_audit, "_QUERIES_PER_BLOCK", 1000)
    rng = np.random.default_rng(2)
    points = normalize(rng.normal(size=(1500, 64)))
    vectors = np.vstack([points, vectors_at_cosine(points, 0.9501, rng)])
    df = small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index_config = GraphIndexConfig(overlap=overlap, shard_rows=200)
    result = (
        embedding_duplicates(df, index=index_config, audit_every=1)
        .orderBy("vec_id")
        .toArrow()
    )
    n_links = result["n_links"].to_numpy()
    assert n_links.max() == 1
    assert result["recall"][0].as_py() == n_links.mean() >= 0.9


def test_large_cluster_does_not_mask_missed_pairs_in_audit(spark):
    rng = np.random.default_rng(4)
    points = normalize(rng.normal(size=(1001, 64)))
    cluster = vectors_at_cosine(np.repeat(points[:1], 200, axis=0), 0.9999, rng)
    vectors = np.vstack(
        [points[1:], vectors_at_cosine(points[1:], 0.9501, rng), cluster]
    )
    df = small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index_config = GraphIndexConfig(overlap=1, shard_rows=300)
    result = (
        embedding_duplicates(df, index=index_config, audit_every=1)
        .orderBy("vec_id")
        .toArrow()
    )
    pair_link_counts = result["n_links"].to_numpy()[:2000]
    assert pair_link_counts.max() == 1
    assert pair_link_counts.mean() >= 0.9
    assert result["recall"][0].as_py() == pytest.approx(
        pair_link_counts.mean(), abs=0.01
    )
    assert set(result["component_id"].to_pylist()[2000:]) == {2000}


def test_recall_weights_clusters_equally_regardless_of_size(spark):
    audit_df = small_table(
        spark, [(999, 999)] * 1000 + [(0, 1)] * 6, "links long, true_links long"
    )
    assert recall_audit.recall(audit_df) == pytest.approx(1 / 4)


def test_index_build_and_search_reuse_vector_shuffle(spark, monkeypatch):
    staged_dfs = {}

    def stored_spy(df):
        staged_dfs[tuple(df.columns)] = df
        return stored(df)

    monkeypatch.setattr(embedding_dedup, "stored", stored_spy)
    vectors = np.random.default_rng(3).normal(size=(200, 8))
    embedding_duplicates(
        small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    )
    search_df = staged_dfs["node", "links", "root"]
    search_df.collect()
    final_plan = physical_plan(search_df).partition("== Initial Plan ==")[0]
    assert [
        line
        for line in final_plan.splitlines()
        if "ReusedExchange" in line and "embedding" in line
    ]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [3e38, 0.0]),
        (21, [1e-44, 0.0]),
    ]
    rows += [(22, [-1.0, 0.0]), (100, [1.0, 0.0, 0.0]), (23, [2.0]), (200, [5.0])]
    expected = [(i, 0, i, True) for i in [*range(12), 22, 100]] + [
        (20, 3, 20, True)
    ] * 2
    expected += [
        (None, 3, 20, False),
        (21, 3, 20, False),
        (23, 1, 23, True),
        (200, 1, 23, False),
    ]
    df = with_conflicting_columns(small_table(spark, rows, VECTOR_SCHEMA))
    assert sorted_rows(
        embedding_duplicates(df, min_cosine=1.0), *RESULT_COLUMNS
    ) == sorted_rows(expected)


def test_handles_empty_input(spark):
    assert embedding_duplicates(small_table(spark, [], VECTOR_SCHEMA)).isEmpty()


def test_audit_uses_synthetic_neighbours_when_sample_has_no_links(spark):
    rng = np.random.default_rng(5)
    points = normalize(rng.normal(size=(1000, 64)))
    vectors = np.vstack([points, vectors_at_cosine(points, 0.98, rng)])
    df = small_table(
        spark,
        [(2 * i + 1, vector) for i, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )
    result = embedding_duplicates(
        df, index=GraphIndexConfig(overlap=1, shard_rows=200), min_recall=0
    ).toArrow()
    assert (
        result["audited_links"][0].as_py() == 0
        and result["n_links"].to_numpy().max() == 1
    )
    assert (
        0.9
        > result["recall"][0].as_py()
        == pytest.approx(result["n_links"].to_numpy().mean(), abs=0.15)
    )


def test_falls_back_to_exact_search_when_search_cannot_be_widened(spark):
    rng = np.random.default_rng(6)
    points = normalize(rng.normal(size=(150, 64)))
    vectors = np.vstack([points, vectors_at_cosine(points, 0.9501, rng)])
    df = small_table(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index_config = GraphIndexConfig(overlap=1, shard_rows=64, beam=64)
    result = embedding_duplicates(df, index=index_config, min_recall=1, audit_every=1)
    assert sorted_rows(result, *RESULT_COLUMNS) == sorted_rows(
        brute_force_dedup(vectors)
    )


def test_sample_embeddings_match_brute_force(spark):
    rows = (
        inputs.read_corpus(spark, sample_dir("sf0.001"), "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    expected = brute_force_dedup(np.array([row.embedding for row in rows]))
    assert sorted_rows(
        queries.embedding_dedup(spark, sample_dir("sf0.001")), *RESULT_COLUMNS
    ) == sorted_rows(expected)
