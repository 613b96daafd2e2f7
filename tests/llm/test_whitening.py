"""Whitening against known matrices and a plain computation, on small invented vectors."""

from __future__ import annotations

import numpy as np

from nightledger.llm.whitening import characteristic_polynomial, largest_roots, null_vectors, whiten

SCHEMA = "vec_id long, embedding array<double>, x string, n string"


def test_polynomial_roots_and_vectors(spark):
    matrix = [[2, 1, 0, 0], [1, 2, 0, 0], [0, 0, 3, 0], [0, 0, 0, 0]]
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [1, -7, 15, -9, 0]
    roots = largest_roots(polynomial, 4)
    assert np.allclose([float(x) for x in roots], [3, 3, 1], rtol=1e-15)
    vectors = null_vectors(matrix, roots).astype(float)
    assert np.allclose(vectors @ vectors.T, np.eye(3)) and np.allclose(vectors @ matrix, [[3], [3], [1]] * vectors)
    large = [[10**30 + 1, 10**30], [10**30, 10**30 + 1]]
    assert characteristic_polynomial(spark, large) == [1, -2 * (10**30 + 1), 2 * 10**30 + 1]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    given = rng.normal(size=(60, 5)) * [9, 5, 3, 1, 0]
    rows = [(i, v.tolist()) for i, v in enumerate(given)] + [(100, given[0].tolist())] * 30
    odd = [None, [], [1.0], [float("nan")] * 5, [float("inf")] * 5, [None, 1.0, 1.0, 1.0, 1.0]]
    rows += [(200 + i, v) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame([(*row, "x", "x") for row in rows], SCHEMA)).collect()
    x = np.floor(64 * given).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert len(found) == 90 * 4 and {row.n for row in found} == {60}
    for row in found:
        i, k = row.vec_id % 100, row.component - 1
        assert abs(abs(row.whitened) - abs(expected[i, k])) < 1e-9
        assert int(row.deviation) == int(((60 * x[i] - x.sum(axis=0)) ** 2).sum())
        assert abs(row.explained - values[k] / x.var(axis=0).sum()) < 1e-12 and row.identity_error < 1e-9


def test_without_variance_there_is_no_component(spark):
    for rows in ([], [(1, [1.0, 2.0], "x", "x")] * 3, [(1, None, "x", "x")]):
        assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
