"""Whitened components against a dense eigensolver, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from basketlens.llm.whitening import leading_components, sturm_count, tridiagonal, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string, x int"


def _rotated(values: list[float], seed: int) -> np.ndarray:
    axes, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [
    [9, 5, 4, 1, 0.5], [7, 7, 7, 1, 1], [3, 3 - 1e-9, 3 - 2e-9, 2, 1e-5], [2, 1, 0, 0, 0], [4], [4, 1], [1e6, 1, 1e-3, 1e-4, 1e-8],
])
def test_leading_components(values):
    matrix = _rotated(values, 1)
    found, axes = leading_components(matrix, 4)
    expected = sorted((x for x in values if x > 1e-11 * max(values)), reverse=True)[:4]
    assert np.allclose(found, expected, rtol=0, atol=1e-14 * max(values) * len(values) * 4)
    assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * found, atol=1e-13 * max(values) * 10)


def test_diagonal_and_empty_matrices():
    found, axes = leading_components(np.diag([1.0, 3.0, 2.0]), 2)
    assert np.allclose(found, [3, 2]) and np.allclose(np.abs(axes), [[0, 0], [1, 0], [0, 1]])
    assert leading_components(np.zeros((3, 3)), 2)[1].shape == (3, 0)
    diagonal, beside, _ = tridiagonal(_rotated([1, 2, 3, 4, 5, 6], 2))
    assert sturm_count(diagonal, beside, np.array([0.5, 2.5, 5.5, 7])).tolist() == [0, 2, 5, 6]


def test_whitened_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(200, 6)).astype(np.float32) * [3, 2, 1, 0.5, 0.2, 0.1]
    rows = [(i, [float(x) for x in v], "", 0) for i, v in enumerate(vectors)]
    # Copies, a short vector, and vectors that are left out.
    odd = [(7, rows[7][1], "", 0), (500, rows[8][1], "", 0), (None, rows[9][1], "", 0), (501, [1.0, 2.0], "", 0)]
    bad = [(600, None, "", 0), (601, [None] * 6, "", 0), (602, [float("nan")] * 6, "", 0), (603, [float("inf"), *[0.0] * 5], "", 0)]
    found = whiten(spark.createDataFrame(rows + odd + bad, SCHEMA)).toPandas()
    whole = np.floor(np.array([r[1] + [0.0] * (6 - len(r[1])) for r in rows + odd], dtype=np.float32).astype(float) * 256).astype(int)
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * len(whole) and (found["n"] == n).all() and n == 201
    assert (found["identity_error"] < 1e-12).all()
    for k in range(4):
        own = found[found["component"] == k + 1]
        expected = (whole - sums / n) @ axes[:, k] / np.sqrt(values[k])
        assert np.allclose(own["explained"], values[k] / values.sum(), rtol=1e-12)
        same = np.sort(own["whitened"])
        assert np.allclose(same, np.sort(expected), atol=1e-9) or np.allclose(same, np.sort(-expected), atol=1e-9)
        assert sorted(own["deviation"]) == sorted(((n * whole - sums) ** 2).sum(axis=1))


def test_nothing_to_whiten(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.5], "", 0), (2, [0.5, 0.5], "", 0), (3, None, "", 0)], SCHEMA)
    for table in (rows, rows.limit(0), rows.filter("vec_id = 3")):
        assert whiten(table).isEmpty()
    assert whiten(rows).columns[:2] == ["vec_id", "component"]
