from __future__ import annotations

import numpy as np
import pytest

from tabulon.llm.eigen import leading_eigenvectors
from tabulon.llm.whitening import whiten


@pytest.mark.parametrize("spectrum", [np.arange(1.0, 41), np.repeat([5.0, 2.0, 1.0], [3, 30, 7]), np.r_[1e9, np.ones(39)], np.r_[np.ones(3), np.zeros(37)]])
def test_eigenvectors_of_spread_equal_and_missing_eigenvalues(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = leading_eigenvectors((matrix + matrix.T) / 2, 12)
    assert np.allclose(values, np.sort(spectrum)[::-1][:12], rtol=1e-12, atol=1e-12 * spectrum.max())
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-10)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum.max() * 40


def test_values_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) + 50).astype(np.float32)
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1e12] * 8, [1.0, 2.0]]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(data)] + [(1000 + i, v, "clash") for i, v in enumerate(odd)] + [(0, data[0].tolist(), "again")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whiten(table, components=5).toPandas()
    used = np.vstack([data, data[:1]]).astype(float)
    x = np.floor(64 * used).astype(int) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 5 and set(got["id"]) == set(range(300)) and set(got["n"]) == {n}
    assert got["identity_error"].max() < 1e-9
    for k in range(5):
        part = got[got["component"] == k + 1].drop_duplicates("id").sort_values("id")
        expected = (x[:300] - sums / n) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        sign = np.sign(expected @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"], sign * expected, atol=1e-9)
        assert np.allclose(part["explained"], values[-1 - k] / values.sum())
        assert part["deviation"].tolist() == [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x[:300]]


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], schema)).count() == 0
