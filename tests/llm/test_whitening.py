"""Whitening against numpy's eigenvectors (all vectors made up for the tests)."""

import numpy as np
import pytest

from tabular_insights.llm import whitening

ROW = "vec_id long, vector array<long>, n long, component string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else int(c) for c in v], 9, "x") for i, v in rows], ROW)


def whiten(table, components=8):
    return whitening.whiten(table, whitening.fit_whitening(table, components)).collect()


@pytest.mark.parametrize("spread", ["flat", "steep"])
def test_components_match_numpy(spark, spread):
    draw = np.random.default_rng(1)
    scale = 1000 + 5 * np.arange(48) if spread == "flat" else 30_000 * 0.7 ** np.arange(48)
    x = np.round(draw.standard_normal((600, 48)) * scale @ np.linalg.qr(draw.standard_normal((48, 48)))[0]).astype(int) + 100_000
    x[400:500] = x[400]  # a hot vector
    odd = [(-1, None), (-2, [None] * 48), (-3, [1, 2]), (-4, [])]
    got = {(r.vec_id, r.component): r for r in whiten(vectors(spark, [*enumerate(x), *odd]))}
    assert got.keys() == {(i, c) for i in range(600) for c in range(1, 9)}
    values, parts = np.linalg.eigh(np.cov(x.T, bias=True))
    values, parts = values[::-1], parts[:, ::-1]
    wanted = (x - x.mean(axis=0)) @ parts[:, :8] / np.sqrt(values[:8])
    sums = x.sum(axis=0).tolist()
    for c in range(8):
        z = np.array([got[i, c + 1].whitened for i in range(600)])
        assert min(abs(z - wanted[:, c]).max(), abs(z + wanted[:, c]).max()) < 1e-8
        assert got[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    assert all(got[i, 1].deviation == sum((600 * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in range(0, 600, 37))
    assert got[0, 1].n == 600 and got[0, 1].identity_error < 1e-9


def test_few_or_equal_vectors(spark):
    assert whiten(vectors(spark, [])) == whiten(vectors(spark, [(1, [5, 5]), (2, [5, 5])])) == []
    on_a_line = whiten(vectors(spark, [(i, [i, 2 * i, 7]) for i in range(5)]))
    assert [(r.vec_id, r.component) for r in on_a_line] == [(i, 1) for i in range(5)] and on_a_line[0].explained == pytest.approx(1)
