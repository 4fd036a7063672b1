"""Whitened components against a dense eigendecomposition."""

import numpy as np
import pytest

from lexispark.llm.whitening import leading_components, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string"


def table(spark, vectors: list):
    return spark.createDataFrame([(i, v, "x", "y") for i, v in enumerate(vectors)], SCHEMA)


def check(got: list, vectors: np.ndarray, ids: list[int], k: int):
    """Compare all rows with exact sums and a dense decomposition of the same vectors."""
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = (n * x - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    values, components = values[::-1], components[:, ::-1]
    want = centred @ components[:, :k] / np.sqrt(values[:k])
    got = sorted(got, key=lambda r: (r.vec_id, r.component))
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i in ids for c in range(1, k + 1)]
    assert [r.deviation for r in got[::k]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    whitened = np.array([r.whitened for r in got]).reshape(-1, k)
    signs = np.sign((whitened * want).sum(axis=0))
    assert np.allclose(whitened, want * signs, atol=1e-7)
    assert np.allclose([r.explained for r in got[:k]], values[:k] / values.sum(), rtol=1e-9)
    assert {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9


def test_components_equal_dense_decomposition(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(1, 2, 12)).astype(np.float32)
    rows = [v.tolist() for v in vectors]
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0] * 3]
    check(whiten(table(spark, rows + odd)).collect(), vectors, list(range(300)), 8)
    check(whiten(table(spark, rows), k=3).collect(), vectors, list(range(300)), 3)


def test_filter_finds_leading_vectors_of_wide_matrices():
    """Far more dimensions than trial vectors, with close and with vanishing eigenvalues."""
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((200, 200)))[0]
    for spectrum in (np.linspace(1, 2, 200), np.r_[np.zeros(150), np.linspace(0.1, 1, 50)], np.r_[np.ones(199), 50.0]):
        matrix = turn * spectrum @ turn.T
        values, components = leading_components(lambda q: matrix @ q, 200, 8)
        assert np.allclose(values, np.sort(spectrum)[::-1][:8], rtol=1e-10)
        assert np.abs(matrix @ components - components * values).max() < 1e-9


@pytest.mark.parametrize(
    "vectors, rows",
    [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[0.0, 1.0], [0.0, 2.0], [0.0, 2.0]], 3), ([None], 0), ([[1.0], [2.0]], 2)],
)
def test_directions_without_spread_have_no_rows(spark, vectors, rows):
    got = whiten(table(spark, vectors))
    assert got.count() == rows
    assert got.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
