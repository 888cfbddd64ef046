"""Whitened components against a plain eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np
import pytest

from airlytics.llm import whitening

VECTORS = "vec_id long, vector array<long>, component string"


def table(spark, vectors):
    return spark.createDataFrame(
        [(i, None if v is None else [int(x) for x in v], "x") for i, v in enumerate(vectors)],
        VECTORS).repartition(5)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64])
def test_axes_equal_a_plain_eigendecomposition(size):
    own = np.random.default_rng(size)
    spread = own.standard_normal((size, 200)) * np.exp(own.uniform(-4, 4, size))[:, None]
    covariance = np.cov(own.standard_normal((size, size)) @ spread).reshape(size, size)
    values, axes = whitening.principal_axes(covariance)
    want, vectors = np.linalg.eigh(covariance)
    assert np.allclose(values, want[::-1], rtol=1e-10, atol=1e-13 * want[-1])
    for i in range(size):
        gap = np.abs(np.delete(want, size - 1 - i) - want[size - 1 - i]).min(initial=np.inf)
        away = 1 - abs(axes[:, i] @ vectors[:, size - 1 - i])
        assert away < (1e-13 * want[-1] / gap) ** 2 + 1e-13


@pytest.mark.parametrize("values", [[3, 3, 3, 3], [5, 5, 1, 1, 1], [1, 0, 0], [0, 0], [2, 1, 1 - 1e-12, 1]])
def test_equal_eigenvalues_get_axes_of_their_space(values):
    turn, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))
    covariance = turn @ np.diag(values) @ turn.T
    covariance = (covariance + covariance.T) / 2
    found, axes = whitening.principal_axes(covariance)
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)
    assert np.allclose(axes @ np.diag(found) @ axes.T, covariance, atol=1e-12)


def test_rows_equal_brute_force(spark):
    own = np.random.default_rng(1)
    data = (own.standard_normal((300, 12)) @ own.standard_normal((12, 12)) * 400).astype(int) + 100_000
    data[7] = data[8]
    odd = [None, [], [1, 2]]
    got = whitening.whiten(table(spark, [*data, *odd])).collect()
    assert len(got) == 300 * 8
    away = data - data.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / 300)
    want = away @ vectors[:, ::-1] / np.sqrt(values[::-1])
    white = np.zeros((300, 8))
    for row in got:
        white[row.vec_id, row.component - 1] = row.whitened
        x = [300 * int(v) - int(s) for v, s in zip(data[row.vec_id], data.sum(axis=0))]
        assert row.n == 300 and row.deviation == sum(v * v for v in x)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)
        assert row.identity_error < 1e-9
    signs = np.sign((white * want[:, :8]).sum(axis=0))
    assert np.allclose(white * signs, want[:, :8], atol=1e-8)


def test_constant_huge_and_missing_vectors(spark):
    assert whitening.whiten(table(spark, [None, []])).count() == 0
    same = whitening.whiten(table(spark, [[5, 5], [5, 5]])).collect()
    assert {(r.component, r.whitened, r.deviation, r.explained) for r in same} == {
        (1, None, 0, 0.0), (2, None, 0, 0.0)}
    huge = whitening.whiten(table(spark, [[2 ** 62, 0], [0, 1], [3, 5]])).collect()
    assert {r.deviation for r in huge if r.component == 1} == {None}
    assert all(r.identity_error < 1e-6 for r in huge)


def test_components_become_whole_numbers(spark):
    rows = spark.createDataFrame(
        [(0, [0.5, -0.0001]), (1, [float("nan"), 1.0]), (2, [None, 1.0]), (3, None), (4, [1e300, 0.0])],
        "vec_id long, e array<double>")
    got = rows.select("vec_id", whitening.whole_numbers(rows.e).alias("v")).collect()
    assert {r.vec_id: r.v for r in got} == {0: [100512, 99999], 1: None, 2: None, 3: None,
                                            4: [2 ** 40 + 100_000, 100_000]}
