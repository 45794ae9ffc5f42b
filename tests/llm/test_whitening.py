"""Whitening against dense eigenvectors and exact integers."""

import math

import numpy as np
import pytest

from tenantflow.llm import whitening as wh


def spectra():
    rng = np.random.default_rng(1)
    yield "spread", 10.0 ** rng.uniform(-6, 3, 40)
    yield "equal", np.full(30, 2.0)
    yield "groups", np.repeat([5.0, 5.0 + 1e-6, 1.0, 0.0], 8)
    yield "dense", np.linspace(50, 60, 64)
    yield "single", np.array([3.0])


@pytest.mark.parametrize("name,values", list(spectra()))
def test_components_match_a_dense_solver(name, values):
    q, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values), len(values))))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    got, vectors = wh.principal_components(a, 20)
    want = np.sort(values[values > 0])[::-1][:20]
    assert len(got) == len(want) and np.abs(got - want).max() < 1e-11 * want[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(got))).max() < 1e-12
    assert np.abs(a @ vectors - vectors * got).max() < 1e-12 * want[0]


def test_inertia_counts_eigenvalues():
    a = np.diag([1.0, 2.0, 2.0, 7.0]) + 0.01
    parts = wh.tridiagonal(a)
    for shift in (0.5, 1.5, 2.005, 5.0, 9.0):
        assert wh.count_below(*parts, shift) == (np.linalg.eigvalsh(a) < shift).sum()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(700, 6)) @ rng.normal(size=(6, 9)) * 0.3).astype(np.float32)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(3, x[3].tolist(), 1)]
    odd = [(900, None, 1), (901, [None] * 9, 1), (902, [float("nan")] * 9, 1), (903, [float("inf")] + [0.0] * 8, 1), (904, [1.0], 1), (905, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component int").repartition(5)
    model = wh.fit(table)
    fixed = [[math.floor(64 * float(c)) + 1_000_000 for c in v] for _, v, _ in rows]
    n, total = len(fixed), [sum(c) for c in zip(*fixed)]
    assert model.n == n and model.total.tolist() == total and model.identity_error < 1e-9
    out = wh.whiten(table, model).collect()
    k = len(model.variance)
    assert len(out) == n * k and {r.component for r in out} == set(range(1, k + 1))
    centred = (np.array(fixed) * n - np.array(total)) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1][:k]
    held = {(r.vec_id, r.component): r for r in out}
    y = np.array([[held[i, c].whitened for c in range(1, k + 1)] for i, _, _ in rows])
    assert np.abs(y.T @ y / n - np.eye(k)).max() < 1e-9
    for i, v in enumerate(fixed[:-1]):
        assert held[i, 1].deviation == sum((n * c - t) ** 2 for c, t in zip(v, total))
    assert np.allclose([held[0, c].explained for c in range(1, k + 1)], values / np.trace(covariance), rtol=1e-9)


def test_tables_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(i, [0.5, 0.25]) for i in range(9)]):
        table = spark.createDataFrame(rows, schema)
        assert wh.whiten(table, wh.fit(table)).count() == 0
