"""Whitening of made-up vectors, compared with numpy."""

import math

import numpy as np

from nimbus.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n int, x string"


def test_factor_and_rotations_give_the_eigenvalues():
    draw = np.random.default_rng(1)
    a = np.cov((draw.normal(size=(200, 31)) * np.geomspace(1, 1e-4, 31)).T)
    a[:, 3], a[3, :] = a[:, 4], a[4, :]
    g = whitening.rotated(whitening.pivoted_cholesky(a))
    assert np.allclose(g @ g.T, a, atol=1e-15) and g.shape[1] <= 31
    assert np.allclose(np.sort((g * g).sum(axis=0))[-30:], np.linalg.eigvalsh(a)[-30:], rtol=1e-9)
    assert whitening.rotated(whitening.pivoted_cholesky(np.zeros((3, 3)))).size == 0


def test_report_equals_numpy(spark):
    draw = np.random.default_rng(2)
    good = (draw.normal(size=(60, 5)) * [3, 1, 0.5, 0.2, 2]).astype(np.float32)
    rows = [(i, [float(c) for c in v], 7, "x") for i, v in enumerate(good)]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1.0, 2.0], [1e9] * 5]
    rows += [rows[0], (99, rows[0][1], 7, "x"), *((100 + i, v, 7, "x") for i, v in enumerate(odd))]
    found = whitening.whitening_report(spark.createDataFrame(rows, SCHEMA), count=3).collect()
    x = np.floor(64 * good.astype(float)) + 1_000_000
    n, cov = len(np.unique(x, axis=0)), np.cov(np.unique(x, axis=0).T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    assert len(found) == 3 * 62 and {r.n for r in found} == {n} and max(r.identity_error for r in found) < 1e-9
    centre = np.unique(x, axis=0).mean(axis=0)
    for r in found:
        at = 0 if r.vec_id == 99 else r.vec_id
        value, vector = values[-r.component], vectors[:, -r.component]
        assert abs(abs(r.whitened) - abs((x[at] - centre) @ vector) / math.sqrt(value)) < 1e-9
        assert abs(r.explained - value / cov.trace()) < 1e-12
        assert r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[at], np.unique(x, axis=0).sum(axis=0), strict=True))


def test_tables_without_variance(spark):
    assert whitening.whitening_report(spark.createDataFrame([], SCHEMA)).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], 7, "x") for i in range(3)], SCHEMA)
    assert whitening.whitening_report(same).count() == 0
