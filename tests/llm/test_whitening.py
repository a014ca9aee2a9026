"""The eigenvalue solver and the whitening of vectors against numpy's own."""

from __future__ import annotations

import numpy as np
import pytest

from stockflow.llm.eigen import count_below, leading_components, tridiagonal
from stockflow.llm.whitening import whiten


def matrices():
    rng = np.random.default_rng(0)
    wide = rng.standard_normal((300, 40))
    turn = np.linalg.qr(rng.standard_normal((48, 48)))[0]
    return {"plain": wide.T @ wide / 300, "low rank": wide[:7].T @ wide[:7], "identity": np.eye(12), "zero": np.zeros((4, 4)),
            "one": np.array([[3.0]]), "two": np.array([[2.0, 1], [1, 2]]), "blocks": np.kron(np.eye(4), [[2.0, 1], [1, 2]]),
            "clusters": turn @ np.diag(np.repeat([5, 4, 3, 3 - 1e-9, 1, 0], 8)) @ turn.T}


@pytest.mark.parametrize("name", list(matrices()))
def test_components_equal_those_of_numpy(name):
    matrix = matrices()[name]
    values, vectors = leading_components(matrix, 20)
    expected, size = np.linalg.eigvalsh(matrix)[::-1][:20], max(1.0, np.abs(matrix).max())
    assert np.abs(values - expected).max() < 1e-13 * size * len(matrix)
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * size * len(matrix)


def test_sturm_counts():
    matrix = matrices()["plain"]
    main, side, _ = tridiagonal(matrix)
    values = np.linalg.eigvalsh(matrix)
    assert count_below(main, side, (values[:-1] + values[1:]) / 2).tolist() == list(range(1, len(values)))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((900, 40)) @ rng.standard_normal((40, 40)) + 5).astype(np.float32)
    odd = [None, [None] * 40, [float("nan")] * 40, [float("inf")] * 40, [1e20] * 40, [1.0] * 3, []]
    rows = [(k, v.tolist(), k) for k, v in enumerate(vectors)] + [(10_000 + k, v, k) for k, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, n int").repartition(5)
    found = {r["vec_id"]: r for r in whiten(df).collect()}
    assert sorted(found) == list(range(900))
    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1][:32], axes[:, ::-1][:, :32]
    white = np.array([found[k]["whitened"] for k in range(900)])
    expected = (x - x.mean(axis=0)) @ axes / np.sqrt(values)
    assert np.abs(white * np.sign((white * expected).sum(axis=0)) - expected).max() < 1e-8
    assert np.abs(np.cov(white.T, bias=True) - np.eye(32)).max() < 1e-9
    row = found[5]
    assert row["n"] == 900 and row["deviation"] == sum((900 * int(a) - int(s)) ** 2 for a, s in zip(x[5], x.sum(axis=0)))
    assert row["explained"] == pytest.approx(values / np.trace(np.cov(x.T.astype(float), bias=True)))
    assert 0 <= row["identity_error"] < 1e-9


def test_few_and_equal_vectors(spark):
    schema = "vec_id bigint, embedding array<double>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    for rows in ([(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0, 2.0])]):
        found = whiten(spark.createDataFrame(rows, schema)).collect()
        assert len(found) == len(rows) and all(r["whitened"] == [] and r["deviation"] == 0 for r in found)
    pair = whiten(spark.createDataFrame([(1, [0.0, 0.0]), (2, [3.0, 4.0])], schema)).collect()
    assert [abs(v) for r in pair for v in r["whitened"]] == pytest.approx([1.0, 1.0])
