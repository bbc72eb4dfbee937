"""Whitened vectors against a direct solution, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from quarry.llm import whitening


def _random_rotation(rng, size):
    return np.linalg.qr(rng.standard_normal((size, size)))[0]


@pytest.mark.parametrize("values", [
    np.arange(1, 13.0), [5, 5, 5, 2, 2, 1], [3, 3 - 1e-7, 3 - 2e-7, 1, 1e-9, 0], [1 + 1e-12, 1, 1, 0.5], [0, 0, 0], [7],
])
def test_refined_eigen(values):
    values = np.sort(np.array(values, dtype=float))[::-1]
    turn = _random_rotation(np.random.default_rng(len(values)), len(values))
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigen(matrix)
    assert np.allclose(found, values, rtol=0, atol=1e-14 * max(values.max(), 1))
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), rtol=0, atol=1e-15 * 4)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-14 * max(values.max(), 1))


def test_whiten(spark):
    rng = np.random.default_rng(3)
    clean = (rng.standard_normal((200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] @ _random_rotation(rng, 6) + 5).astype(np.float32).tolist()
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [1.0, math.inf, 0.0, 0.0, 0.0, 0.0]]
    rows = [(i, v, "a") for i, v in enumerate([*clean, *odd, clean[0], clean[0], clean[1]])]
    docs = spark.createDataFrame([*rows, rows[2]], "vec_id long, embedding array<float>, whitened string").repartition(5)
    model, error = whitening.fit_whitening(docs)
    found = whitening.whiten(docs, model)
    assert found.columns == ["vec_id", "component", "deviation", "whitened", "explained"]
    assert error < 1e-10

    x = np.floor(256 * np.array(clean, dtype=np.float64)).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    result = found.collect()
    assert len(result) == 4 * (200 + 4)
    wanted = dict(zip([*range(200), 204, 205, 206], [*x, x[0], x[0], x[1]], strict=True))
    signs = {}
    for row in result:
        c, own = row.component - 1, wanted[row.vec_id]
        z = (own - sums / n) @ vectors[:, c] / np.sqrt(values[c])
        signs.setdefault(c, np.sign(z * row.whitened))
        assert row.whitened == pytest.approx(signs[c] * z, abs=1e-9)
        assert row.deviation == sum(int(y) ** 2 for y in n * own - sums)
        assert row.explained == pytest.approx(values[c] / np.trace(np.cov(distinct.T, bias=True)))


def test_vectors_without_variance(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None), (4, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model, error = whitening.fit_whitening(docs)
    found = whitening.whiten(docs, model).collect()
    assert error is None
    assert sorted((r.vec_id, r.component, int(r.deviation), r.whitened, r.explained) for r in found) == [
        (1, 1, 0, None, 0.0), (1, 2, 0, None, 0.0), (2, 1, 0, None, 0.0), (2, 2, 0, None, 0.0)]
    line = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], docs.schema)
    model, error = whitening.fit_whitening(line)
    assert error < 1e-12
    assert sorted((r.component, r.whitened and round(abs(r.whitened), 9)) for r in whitening.whiten(line, model).collect()) == [
        (1, 1.0), (1, 1.0), (2, None), (2, None)]
    for empty in (docs.limit(0), docs.where("vec_id > 2")):
        model, error = whitening.fit_whitening(empty)
        assert error is None
        assert whitening.whiten(empty, model).collect() == []
    with pytest.raises(ValueError, match="length"):
        whitening.fit_whitening(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0])], docs.schema))
