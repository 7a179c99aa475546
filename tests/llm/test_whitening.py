"""Leading components against a full eigenvalue decomposition, and whitened rows against a plain projection."""

from __future__ import annotations

import numpy as np
import pytest

from tallyspark.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, x string, n long"


def _matrices():
    rnd = np.random.default_rng(5)
    for case in range(60):
        dims = int(rnd.integers(1, 25))
        if case % 3:
            data = rnd.standard_normal((int(rnd.integers(1, 50)), dims)) * rnd.choice([1, 10, 1e-3], dims)
            yield data.T @ data / len(data)
        else:  # repeated eigenvalues and zeros
            turned, _ = np.linalg.qr(rnd.standard_normal((dims, dims)))
            yield turned * rnd.choice([0, 1, 1, 2, 5.0], dims) @ turned.T


def test_components_match_a_full_decomposition():
    for matrix in _matrices():
        matrix = (matrix + matrix.T) / 2
        every = np.linalg.eigvalsh(matrix)[::-1]
        scale = max(every[0], 1e-300)
        values, vectors = whitening.leading_components(matrix, 4)
        assert len(values) == min(4, (every > 1e-13 * scale).sum()) or every[len(values)] < 1e-12 * scale
        np.testing.assert_allclose(values, every[: len(values)], rtol=1e-10, atol=1e-12 * scale)
        np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
        np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12 * scale)
        for shift in (-1.0, scale / 3, scale * 0.99):
            assert whitening.count_above(matrix, shift) == (every > shift).sum()


def test_whitened_rows_match_a_plain_projection(spark):
    rnd = np.random.default_rng(6)
    good = [(i, v.tolist()) for i, v in enumerate(rnd.standard_normal((80, 6)) * [3, 2, 1, 0.5, 0.2, 0.1])]
    good += [(3, good[3][1]), (None, good[4][1]), (200, good[5][1])]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] + [0.0] * 5), (304, [])]
    rows = [(i, v, "clash", 1) for i, v in good + odd]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(3)).toPandas()
    assert len(got) == 4 * len(good)
    x = np.floor(np.array([v for _, v in good]) * 256).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviations = ((n * x - sums) ** 2).sum(axis=1)
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(4):
        part = got[got["component"] == k + 1]
        sign = np.sign(part[part["vec_id"] == 0]["whitened"].iloc[0] * want[0, k])
        pairs = sorted(zip(part["deviation"], part["whitened"] * sign))
        np.testing.assert_allclose(pairs, sorted(zip(deviations, want[:, k])), atol=1e-9)
        np.testing.assert_allclose(part["explained"], values[::-1][k] / values.sum())


def test_vectors_without_variance_give_no_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "", 1) for i in range(3)], SCHEMA)
    assert whitening.whiten(same).collect() == []
    assert whitening.whiten(same.where("false")).collect() == []


def test_vectors_of_different_lengths_are_refused(spark):
    mixed = spark.createDataFrame([(1, [1.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA)
    with pytest.raises(Exception, match="length|shape|dimensions"):
        whitening.whiten(mixed).collect()
