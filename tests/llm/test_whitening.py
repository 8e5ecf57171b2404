"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from lantern.llm.eigen import eigenvalues_below, greatest_eigenpairs
from lantern.llm.whitening import whitening_report

ROWS = "vec_id long, embedding array<float>, whitened string, n string, place string"


def rows_of(vectors: list) -> list[tuple]:
    return [(k, x, "a", "b", "c") for k, x in enumerate(vectors)]


@pytest.mark.parametrize("spread", [np.linspace(3, 1, 40), np.r_[np.ones(30), np.zeros(10)], np.r_[1e4, np.ones(39)]])
def test_eigenpairs_of_even_tied_and_missing_variances(spread):
    turned = np.linalg.qr(np.random.default_rng(2).standard_normal((40, 40)))[0]
    matrix = turned * spread @ turned.T
    values, vectors = greatest_eigenpairs((matrix + matrix.T) / 2, 32)
    assert np.allclose(values, np.sort(spread)[::-1][:32][: (spread > 0).sum()], rtol=1e-10)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-10 * spread.max())
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-10)


def test_inertia_counts_smaller_eigenvalues():
    rng = np.random.default_rng(3)
    for _ in range(200):
        size = rng.integers(1, 12)
        matrix = rng.integers(-3, 4, (size, size)).astype(float)
        matrix += matrix.T
        assert eigenvalues_below(matrix, 0.25) == (np.linalg.eigvalsh(matrix) < 0.25).sum()


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((300, 40)) * np.linspace(2, 0.5, 40) + 5).astype("f4")
    vectors = [x.tolist() for x in good] + [good[0].tolist()] * 3
    odd = [None, [], [None, *vectors[0][1:]], [float("nan"), *vectors[0][1:]], [float("inf"), *vectors[0][1:]], [1.0, 2.0], [1e30] * 40]
    found = whitening_report(spark.createDataFrame(rows_of(vectors + odd), ROWS).repartition(5)).toPandas()

    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov((x - total / n).T, bias=True))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    wanted = (x - total / n) @ axes / np.sqrt(values)
    assert len(found) == 32 * n and set(found.vec_id) == set(range(n)) and set(found.n) == {n}
    deviation = dict(enumerate(((n * x - total) ** 2).sum(1).tolist()))
    assert (found.deviation == found.vec_id.map(deviation)).all()
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(table * np.sign((table * wanted).sum(0)), wanted, atol=1e-9)
    explained = found.groupby("component").explained.first().to_numpy()
    assert np.allclose(explained, values / np.cov(x.T, bias=True).trace(), rtol=1e-9)
    assert 0 <= found.identity_error.iloc[0] < 1e-9 and found.identity_error.nunique() == 1


def test_vectors_without_variance_have_no_components(spark):
    assert whitening_report(spark.createDataFrame(rows_of([]), ROWS)).count() == 0
    assert whitening_report(spark.createDataFrame(rows_of([[1.0, 2.0]] * 3), ROWS)).count() == 0
