"""Components against numpy's own eigenvectors, and whitened vectors against their definition."""

import math
import os

import numpy as np
import pytest

from cartwise.llm import jobs, whitening
from helpers import data_dir


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 3, 64),
        np.ones(20),
        np.array([5.0, 5, 5, 1, 1, 1, 0, 0, 0]),
        1 / np.arange(1.0, 90) ** 2,
        np.array([100.0, *[1e-3] * 20, *[0.0] * 20]),
        np.array([3.0]),
        np.zeros(4),
    ],
)
def test_greatest_eigenvalues(values):
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    a = (q * values) @ q.T
    a = (a + a.T) / 2
    found, vectors = whitening.greatest(a, 8)
    want = np.sort(values[values > 0])[::-1][:8]
    np.testing.assert_allclose(found, want, rtol=1e-9)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-13)
    np.testing.assert_allclose(a @ vectors, vectors * found, atol=1e-13 * max(values.max(), 1e-300))


def test_vectors_that_cannot_be_used(spark):
    rng = np.random.default_rng(2)
    good = rng.standard_normal((50, 3)) * [3, 2, 1]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(good)]
    rows += [(100, None, ""), (101, [1.0, None, 2.0], ""), (102, [1.0, math.nan, 2.0], ""), (103, [1.0, math.inf, 2.0], ""), (104, [1.0], ""), (105, [], "")]
    df = spark.createDataFrame(rows, "id int, v array<double>, whitened string").repartition(5)
    model = whitening.fit(df, "v", 2)
    assert model.n == 50
    out = {r.id: r.whitened for r in whitening.whiten(df, "v", model).collect()}
    assert all(out[k] is None for k in range(100, 106))
    centred = good - good.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 50)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :2]
    got = np.array([out[k] for k in range(50)])
    np.testing.assert_allclose(got * np.sign((got * want).sum(0)), want, atol=1e-12)
    assert whitening.identity_error(whitening.whiten(df, "v", model), "whitened", model) < 1e-12


def test_tables_without_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 5, [(1, None)]):
        df = spark.createDataFrame(rows, "id int, v array<double>")
        model = whitening.fit(df, "v")
        assert len(model.variances) == 0
        assert [r.whitened for r in whitening.whiten(df, "v", model).collect()] == [None if r[1] is None else [] for r in rows]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_all_embeddings(spark, table):
    path = os.path.join(data_dir(), table)
    rows = [r for r in spark.read.parquet(f"{path}/embeddings.parquet").collect() if r.embedding is not None and None not in r.embedding]
    rows = [r for r in rows if np.isfinite(r.embedding).all()]
    steps = np.array([[math.floor(1024 * c) + 100_000 for c in r.embedding] for r in rows])
    apart = len(rows) * steps - steps.sum(0)
    values, vectors = np.linalg.eigh(apart.T @ (apart / len(rows) ** 3))
    want = (apart / len(rows) @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    got = jobs.embedding_components(spark, path).collect()
    assert len(got) == 8 * len(rows)
    assert sorted((r.vec_id, r.deviation) for r in got if r.component == 3) == sorted((r.vec_id, int(d)) for r, d in zip(rows, (apart**2).sum(1), strict=True))
    assert {r.n for r in got} == {len(rows)}
    assert max(r.identity_error for r in got) < 1e-10
    for k in range(8):
        own = [(r.vec_id, r.whitened) for r in got if r.component == k + 1]
        sign = np.sign(sum(w * dict(own)[r.vec_id] for r, w in zip(rows, want[:, k], strict=True)))
        np.testing.assert_allclose(np.array(sorted(own))[:, 1], np.array(sorted((r.vec_id, sign * w) for r, w in zip(rows, want[:, k], strict=True)))[:, 1], atol=1e-9)
        np.testing.assert_allclose([r.explained for r in got if r.component == k + 1], values[-1 - k] / values.sum(), rtol=1e-9)
