"""Whitening against numpy's eigenvectors, on invented vectors with odd rows among them."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import whitening


@pytest.mark.parametrize("values", [
    np.arange(40.0), 2.0 ** -np.arange(40), np.ones(40), np.zeros(40), np.repeat([5.0, 1.0, 0.0], [1, 20, 19]), 1 + 1e-9 * np.arange(40), [3.0]])
def test_components_of_any_spectrum(values):
    values = np.asarray(values, float)
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values), len(values))))
    a = turn @ np.diag(values) @ turn.T
    a = (a + a.T) / 2
    found, axes = whitening.spectral_components(a)
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * (1 + values.max()))
    assert np.allclose(axes.T @ axes, np.eye(len(a)), atol=1e-13) and np.allclose(a @ axes, axes * found, rtol=0, atol=1e-12 * (1 + values.max()))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(0.1, 0.3, 20) * np.arange(1, 21) / 9]) for i in range(300)]
    rows += [(7, rows[7][1])] * 60 + [(None, rows[8][1])]  # repeats count once in the mean
    odd = [(900, None), (901, []), (902, [None] + rows[0][1][1:]), (903, [math.nan] * 20), (904, [math.inf] * 20), (905, [1.0])]
    return rows, odd


def test_whitening_matches_numpy(spark, vectors):
    rows, odd = vectors
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, component int")
    got = whitening.whiten(frame.repartition(5), components=8).collect()
    x = np.floor(64 * np.array([v for _, v in rows], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviation = [sum(int(d) ** 2 for d in n * row - sums) for row in x]
    assert len(got) == 8 * len(rows) and {r.n for r in got} == {n}
    per_id = {}
    for r in got:
        per_id.setdefault((r.vec_id, r.component), (r.whitened, int(r.deviation), r.explained))
    signs = {}
    for k in range(len(rows)):
        for c in range(8):
            value, apart, explained = per_id[rows[k][0], c + 1]
            signs.setdefault(c, np.sign(value * want[k, c]))
            assert abs(value - signs[c] * want[k, c]) < 1e-9 and apart == deviation[k]
            assert abs(explained - values[::-1][c] / values.sum()) < 1e-12
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-10


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<double>")
    for rows in (frame, frame.where("false"), frame.withColumn("embedding", F.lit(None).cast("array<double>"))):
        assert whitening.whiten(rows).count() == 0
    one = whitening.whiten(frame.union(spark.createDataFrame([(3, [0.5, 0.75])], frame.schema))).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in one) == [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 1, 1)]


def test_deviation_beyond_a_long(spark):
    rows = spark.createDataFrame([(1, [0.0]), (2, [1e9]), (3, [5e8])], "vec_id long, embedding array<double>")
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(rows).collect()}
    assert got[2] == (3 * 64 * 10**9 - 96 * 10**9) ** 2
