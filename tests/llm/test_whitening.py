"""Whitening against a dense eigenvalue decomposition, on vectors made up by the tests."""

import numpy as np
import pytest

from pricelens.llm import whitening


@pytest.mark.parametrize("spectrum", [
    np.linspace(100, 101, 64), np.r_[5000.0, np.linspace(100, 102, 63)], np.r_[np.full(5, 3.0), np.zeros(20)],
    np.r_[9.0, 9.0, 9.0, np.full(60, 2.0)], np.ones(1), 2.0 ** -np.arange(30)])
def test_eigenpairs_match_a_full_decomposition(spectrum):
    random = np.random.default_rng(5)
    turned, _ = np.linalg.qr(random.normal(size=(len(spectrum),) * 2))
    matrix = (turned * spectrum) @ turned.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    expected = np.sort(spectrum)[::-1][:8]
    assert np.allclose(values, expected[expected > 1e-12], rtol=1e-11)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11 * spectrum.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    for shift in (0.3, 2.5, 100.4):
        assert whitening.eigenvalues_above(matrix, shift) == (spectrum > shift).sum()


def test_whitened_vectors_have_unit_covariance(spark):
    random = np.random.default_rng(2)
    x = np.floor(random.normal(size=(300, 12)) * np.arange(1, 13) * 50).astype(int) + 100_000
    vectors = [row.tolist() for row in x] + [None, [], [None] + [1] * 11]
    docs = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<long>, n int")
    found = whitening.whiten(docs, 4).toPandas()
    assert len(found) == 300 * 4 and set(found["n"]) == {300}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9) and np.allclose(got.T @ got / 300, np.eye(4), atol=1e-9)
    assert found["identity_error"].max() < 1e-9
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    exact = [sum((300 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert found[found["component"] == 1].sort_values("vec_id")["deviation"].tolist() == exact


def test_vectors_without_variance_have_no_components(spark):
    shape = "vec_id long, embedding array<float>"
    same = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [float("nan"), 1.0])], shape)
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == whitening.whiten(same.limit(1)).count() == 0
    assert whitening.whiten(same.limit(0)).columns == whitening.whiten(same).columns
