"""Whitening against NumPy's own eigenvalues and exact whole-number sums."""

import math

import numpy as np
import pytest

from tastemeter.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component int"


def _matrices():
    draw = np.random.default_rng(2)
    a = draw.normal(size=(40, 40))
    turn = np.linalg.qr(a)[0]
    yield a @ a.T
    yield turn @ np.diag([9.0] * 3 + [4.0] * 10 + [1.0] * 27) @ turn.T  # eigenvalues that repeat
    yield np.diag([1.0, 5.0, 5.0, 0.0])
    yield np.array([[3.0]])
    yield np.array([[2.0, 1.0], [1.0, 2.0]])
    yield np.zeros((5, 5))


@pytest.mark.parametrize("matrix", _matrices(), ids=range(6))
def test_leading_components(matrix):
    values, vectors = whitening.leading_components(matrix, 8)
    size = max(np.abs(matrix).max(), 1e-300)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12 * size, rtol=1e-12)
    assert np.abs(matrix @ vectors.T - vectors.T * values).max() < 1e-12 * size * len(matrix)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-12


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(300, 12)) * np.linspace(0.1, 2, 12)).astype(np.float32)
    good[:90] = good[0]
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] * 12, [1.0] * 5, [1e30] * 12]
    rows = [(i, v.tolist(), "x", 3) for i, v in enumerate(good)] + [(500 + i, v, None, 3) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    whole = np.floor(1024 * good.astype(np.float64)).astype(int) + 100_000
    n, sums = len(good), whole.sum(axis=0)
    away = whole - sums / n
    values, vectors = np.linalg.eigh(away.T @ away / n)
    want = away @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    got = np.zeros((n, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[r.vec_id], sums))
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)
        assert r.identity_error < 1e-9
    assert len(found) == n * 8
    sign = np.sign((got * want).sum(axis=0))
    assert np.abs(got * sign - want).max() < 1e-8


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (None, [1.0, 2.0], "", 0)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0], "", 0) for i in range(9)], SCHEMA)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_deviations_beyond_a_long():
    fitted = whitening.Whitening(10 ** 10, [0, 0], np.ones(1), np.eye(1, 2), 1.0)
    assert fitted.deviations(np.array([[1, 0], [10 ** 6, 3]])) == [None, None]
    assert whitening.Whitening(3, [3, 6], np.ones(1), np.eye(1, 2), 1.0).deviations(np.array([[2, 2]])) == [9]
