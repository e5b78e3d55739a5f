"""Test whitening against a dense eigendecomposition. The small vectors are synthetic."""

import math

import numpy as np
import pytest

from caremart.llm.queries import whitened_embeddings
from caremart.llm.subspace import compute_leading_eigenpairs
from caremart.llm.whitening import (
    FixedPoint,
    fit_whitening,
    identity_error,
    whiten,
    with_deviation,
)
from caremart.operators.frames import literal_table
from tests.llm.support import INTERNAL_COLUMN_NAMES, read_table_rows

SPECTRA = {
    "flat": np.linspace(1.1, 1, 200),
    "steep": 0.2 ** np.arange(200),
    "tied": np.repeat([3.0, 2.0, 1.0, 0.5], 50),
    "one giant": np.append(1e6, np.linspace(2, 1, 199)),
    "of rank three": np.pad([3.0, 2.0, 1.0], (0, 197)),
}


@pytest.fixture(scope="module")
def vectors(spark):
    return lambda *rows: literal_table(
        spark, enumerate(rows), "id long, embedding array<double>"
    )


def assert_matches_dense_result(actual, rows):
    valid_rows = [
        (i, v)
        for i, v in rows
        if v and all(c is not None and math.isfinite(c) for c in v)
    ]
    quantized = np.array(
        [[math.floor(1024 * c) + 100_000 for c in vector] for _, vector in valid_rows]
    )
    n = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    eigenvalues, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / n)
    )
    deviations = np.square(n * quantized - quantized.sum(axis=0)).sum(axis=1)
    num_components = min(8, len(eigenvalues))

    assert len(actual) == n * num_components
    for component in range(num_components):
        component_rows = sorted(row for row in actual if row.component == component + 1)
        assert [(row.vec_id, row.n, row.deviation) for row in component_rows] == [
            (vec_id, n, deviation)
            for (vec_id, _), deviation in zip(valid_rows, deviations)
        ]
        whitened = np.array([row.whitened for row in component_rows])
        expected = (
            centred @ eigenvectors[:, component] / math.sqrt(eigenvalues[component])
        )
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-8
        )
        (explained_ratio,) = {row.explained for row in component_rows}
        assert explained_ratio == pytest.approx(
            eigenvalues[component] / eigenvalues.sum()
        )
    (error,) = {row.identity_error for row in actual}
    assert error < 1e-10


@pytest.mark.parametrize("name", SPECTRA)
def test_eigensolver_converges_to_leading_eigenpairs(name):
    spectrum = SPECTRA[name]
    basis, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(200, 200)))
    covariance = basis * spectrum @ basis.T
    block_widths = []

    def apply_covariance(block):
        block_widths.append(block.shape[1])
        return covariance @ block

    eigenvalues, eigenvectors, residuals = compute_leading_eigenpairs(
        apply_covariance, 200, 8, 32, 1e-12
    )
    tolerance = 1e-11 * spectrum[0]
    assert eigenvalues == pytest.approx(spectrum[:8], abs=tolerance)
    assert eigenvectors.T @ eigenvectors == pytest.approx(np.eye(8))
    assert (
        np.linalg.norm(
            covariance @ eigenvectors - eigenvectors * eigenvalues, axis=0
        ).max()
        <= tolerance
    )
    assert (
        residuals.max() <= tolerance
        and len(block_widths) < 80
        and max(block_widths) <= 80
    )


def test_samples_match_dense_decomposition(spark, samples):
    rows = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(samples, "embeddings")
    )
    assert_matches_dense_result(whitened_embeddings(spark, samples).collect(), rows)


def test_drops_invalid_vectors_and_keeps_duplicates(spark, corpus_of):
    valid = np.random.default_rng(1).normal(size=(20, 3)).astype(np.float32).tolist()
    invalid = [None, [], [1, None, 2], [1, math.nan, 2], [-math.inf, 0, 0]]
    rows = [(0, valid[0])] * 5 + list(
        enumerate([*valid, [-1 / 1024, 0.5, -0.0], *invalid])
    )
    result_df = whitened_embeddings(
        spark, corpus_of(INTERNAL_COLUMN_NAMES, embeddings=rows)
    )
    assert_matches_dense_result(result_df.collect(), rows)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.1, 0.7])] * 3], ids=range(3))
def test_zero_variance_input_returns_no_components(spark, corpus_of, rows):
    result_df = whitened_embeddings(spark, corpus_of(embeddings=rows))
    assert result_df.collect() == []
    assert [
        dtype for _, dtype in result_df.dtypes
    ] == "bigint int bigint bigint".split() + ["double"] * 3


def test_drops_zero_variance_components_and_returns_null_on_dimension_mismatch(vectors):
    df = vectors([0, 0, 5], [2, 2, 5], [1.0], None).selectExpr("*", "'x' AS whitened")
    actual = [
        row.whitened for row in whiten(df, fit_whitening(df)).orderBy("id").collect()
    ]
    assert actual == [pytest.approx([-1]), pytest.approx([1]), None, None]


def test_whitens_data_with_repeated_eigenvalues_and_large_mean(vectors):
    points = np.vstack([np.eye(12), -np.eye(12)]) + 1e9
    df = vectors(*points.tolist()).repartition(5)
    model = fit_whitening(df, components=4, spare=2)
    assert model.explained == pytest.approx([1 / 12] * 4)
    assert identity_error(whiten(df, model)) < 1e-9


@pytest.mark.parametrize("gap", [3, 3_037_000_499, 3_037_000_500, 2**32 + 1, 2**70])
def test_deviation_is_exact_within_int64_and_null_on_overflow(vectors, gap):
    df = vectors([0.0, 1.0], None, [float(gap), 1.0], [math.nan, 1.0])
    result_df = with_deviation(df, fit_whitening(df, scale=FixedPoint(1))).orderBy("id")
    expected = gap**2 if gap**2 < 2**63 else None
    assert [row.deviation for row in result_df.collect()] == [
        expected,
        None,
        expected,
        None,
    ]


def test_preserves_double_precision_values(vectors):
    df = vectors([1 + 2**-30], [1.0], [1.0], [1 - 2**-30]).repartition(4)
    model = fit_whitening(df)
    assert model.total_variance == 2**-61
    with pytest.raises(ValueError, match="fixed point"):
        with_deviation(df, model)
