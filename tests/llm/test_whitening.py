import numpy as np
import pytest

from realty_lake.llm.whitening import polar_factor, spectral_components, whiten


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.RandomState(seed).standard_normal((len(values),) * 2))
    return (q * values) @ q.T


SPECTRA = {
    "falling": 2.0 ** -np.arange(40),
    "clusters": np.repeat([5.0, 5.0 + 1e-9, 1.0, 0.0], 6),
    "one value": np.full(7, 3.0),
    "at the mean": np.array([-1.0, 0.0, 0.0, 1.0, 2.0, -2.0]),
    "zero": np.zeros(4),
    "single": np.array([2.5]),
    "random": np.random.RandomState(1).standard_normal(64) ** 2,
}


@pytest.mark.parametrize("name", SPECTRA)
def test_components_rebuild_the_matrix(name):
    a = symmetric(SPECTRA[name])
    values, vectors = spectral_components(a)
    scale = max(1.0, np.abs(SPECTRA[name]).max())
    assert np.allclose(values, np.linalg.eigvalsh(a)[::-1], atol=1e-13 * scale * len(a), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-13)
    assert np.allclose((vectors * values) @ vectors.T, a, atol=1e-13 * scale * len(a), rtol=0)


def test_polar_factor_is_the_sign_of_the_matrix():
    values = np.array([3.0, 1e-9, -1e-6, -2.0])
    assert np.allclose(polar_factor(symmetric(values)), symmetric(np.sign(values)), atol=1e-5)


def table(spark, vectors):
    rows = [(i, v, "clash") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(3)


def test_matches_direct_computation(spark):
    rng = np.random.RandomState(5)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6))).astype(np.float32).tolist()
    good += [good[0]] * 40
    odd = [None, [None] + good[0][1:], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], []]
    rows = whiten(table(spark, odd + good), components=4).collect()
    x = np.floor(64 * np.array(good, dtype=np.float32).astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov((x - sums / n).T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    assert {(r.vec_id, r.component) for r in rows} == {(len(odd) + i, k) for i in range(n) for k in range(1, 5)}
    got = np.zeros((n, 4))
    for r in rows:
        got[r.vec_id - len(odd), r.component - 1] = r.whitened
        assert r.n == n and int(r.deviation) == int(((n * x[r.vec_id - len(odd)] - sums) ** 2).sum())
        assert abs(r.explained - values[r.component - 1] / values.sum()) < 1e-9 and r.identity_error < 1e-9
    signs = np.sign((got * expected[:, :4]).sum(axis=0))
    assert np.allclose(got * signs, expected[:, :4], atol=1e-8)


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whiten(table(spark, vectors)).count() == 0


def test_components_without_variance_are_left_out(spark):
    rows = whiten(table(spark, [[1.0, 0.5, 0.0], [2.0, 0.5, 0.0], [4.0, 0.5, 0.0]])).collect()
    assert sorted((r.vec_id, r.component) for r in rows) == [(0, 1), (1, 1), (2, 1)]
    assert abs(sum(r.whitened**2 for r in rows) / 3 - 1) < 1e-12
