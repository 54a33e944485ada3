"""Tests for block-matrix whitening against a NumPy reference on the full matrix."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from airtally.llm import block_matrices, queries
from airtally.llm.whitening import covariance, identity_error, whiten
from airtally.sources.inputs import small_table
from tests.llm.corpus import sorted_rows
from tests.support import fail_first_attempt, sample_dir

INVALID_EMBEDDINGS = [
    None,
    [],
    [1.0, None, 2.0],
    [1.0, math.nan, 2.0],
    [-math.inf, 0.0, 0.0],
    [1.0, 2.0],
]


def make_embeddings(spark, rows):
    return small_table(spark, list(rows), "vec_id long, embedding array<double>")


def collect_whitened_matrix(df):
    return np.array([row.whitened for row in df.orderBy("vec_id").collect()])


def reference_whitening(vectors, components):
    """Whiten using the SVD of the centred rows, without computing a covariance matrix."""
    u, _, vt = np.linalg.svd(vectors - vectors.mean(axis=0), full_matrices=False)
    signs = np.sign([axis[np.abs(axis).argmax()] for axis in vt])
    return (u * signs * math.sqrt(len(vectors)))[:, :components]


def make_correlated_vectors(count, dim, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(count, dim)) @ rng.normal(size=(dim, dim))


def test_matches_reference_with_many_blocks_and_panels_and_large_mean(
    strained, monkeypatch
):
    monkeypatch.setattr(block_matrices, "BLOCK_BYTES", 11 * 7 * 8)
    monkeypatch.setattr(block_matrices, "BLOCKS_PER_PANEL", 30)
    vectors = make_correlated_vectors(500, 7) + 1e9
    whitened_df, model = whiten(
        make_embeddings(strained, enumerate(vectors.tolist())).repartition(5),
        components=4,
    )
    np.testing.assert_allclose(
        collect_whitened_matrix(whitened_df), reference_whitening(vectors, 4), atol=1e-5
    )
    variances = np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[::-1]
    np.testing.assert_allclose(model.explained, variances[:4] / variances.sum())


def test_fit_and_apply_handle_edge_case_rows(spark):
    vectors = make_correlated_vectors(40, 3)
    vectors[1] = vectors[2]
    rows = [
        *zip([None, 2, *range(2, 40)], vectors.tolist()),
        *enumerate(INVALID_EMBEDDINGS, 100),
    ]
    conflicting_columns = dict.fromkeys(
        ["vector", "whitened", "block", "ids", "matrix", "pos", "col"], lit("extra")
    )
    whitened_df, model = whiten(
        make_embeddings(spark, rows).withColumns(conflicting_columns)
    )
    expected = reference_whitening(vectors, 3)
    np.testing.assert_allclose(
        collect_whitened_matrix(whitened_df), expected, atol=1e-9
    )
    np.testing.assert_allclose(
        collect_whitened_matrix(model.apply(make_embeddings(spark, rows[30:]))),
        expected[30:],
        atol=1e-9,
    )
    assert model.apply(make_embeddings(spark, rows[40:])).count() == 0


def test_handles_equal_eigenvalues_and_drops_zero_variance_components(spark):
    rank_deficient = [[x, y, x + y, 0.1] for x in (-1.0, 1.0) for y in (-1.0, 1.0)] + [
        [2.0, -2.0, 0.0, 0.1]
    ]
    isotropic = [[x, y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    for vectors in (rank_deficient, isotropic):
        whitened_df, model = whiten(
            make_embeddings(spark, enumerate(vectors)).coalesce(1)
        )
        assert len(model.variances) == 2 and identity_error(whitened_df) < 1e-12


def test_handles_identical_vectors_and_empty_input(spark):
    assert sorted_rows(
        whiten(make_embeddings(spark, enumerate([[0.1, 0.7]] * 3))).rows
    ) == [(0, []), (1, []), (2, [])]
    whitened_df, model = whiten(make_embeddings(spark, []))
    assert (whitened_df.count(), model.count, identity_error(whitened_df)) == (0, 0, 0)


def test_whitened_sample_embeddings_have_identity_covariance(spark):
    whitened_df = queries.whitened_embeddings(spark, sample_dir("sf0.001"))
    assert np.cov(collect_whitened_matrix(whitened_df).T, bias=True) == pytest.approx(
        np.eye(32), abs=1e-9
    )
    assert covariance(whitened_df, "whitened") == pytest.approx(np.eye(32), abs=1e-9)


def test_passthrough_columns_stay_aligned_with_duplicate_ids(spark):
    vectors = make_correlated_vectors(30, 3)
    rows = [
        (pos % 2 or None, vector, pos, None)
        for pos, vector in enumerate(vectors.tolist())
    ]
    input_df = small_table(
        spark, rows, "vec_id long, embedding array<double>, place int, labels string"
    )
    whitened_df, model = whiten(input_df.repartition(3), keep=["place", "labels"])
    for result_df in (whitened_df, model.apply(input_df, keep=["place", "labels"])):
        actual = result_df.orderBy("place").collect()
        assert [row[:3] for row in actual] == [
            (vec_id, pos, None) for vec_id, _, pos, _ in rows
        ]
        np.testing.assert_allclose(
            [row.whitened for row in actual], reference_whitening(vectors, 3), atol=1e-9
        )
    with pytest.raises(ValueError, match="vector"):
        whiten(input_df.withColumnRenamed("place", "vector"), keep=["vector"])


def test_covariance_with_large_mean_counts_retried_tasks_once(strained):
    vectors = make_correlated_vectors(300, 4) + 1e9
    input_df = fail_first_attempt(
        make_embeddings(
            strained, enumerate(vectors.tolist() + INVALID_EMBEDDINGS)
        ).repartition(2)
    )
    np.testing.assert_allclose(
        covariance(input_df), np.cov(vectors.T, bias=True), atol=1e-9
    )
