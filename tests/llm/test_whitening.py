import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagesift.llm import whitening


def _covariance(values, seed=1):
    axes, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return axes * values @ axes.T


@pytest.mark.parametrize("values", [
    [9.0, 4, 3, 2, 1, 0.5], [5.0, 5, 5, 5, 1], [3.0, 3 - 1e-12, 3 - 2e-12, 1, 1], [1.0], [2.0, 0, 0, 0], [7e-9, 6e-9, 5e9, 1.0],
    list(np.linspace(1, 2, 60))])
def test_components_match_a_dense_solver(values):
    matrix = _covariance(np.array(values))
    found, axes = whitening.leading_components(matrix)
    expected = [v for v in sorted(np.linalg.eigvalsh(matrix), reverse=True)[:4] if v > 1e-13 * max(values)]
    assert len(found) == len(expected)
    np.testing.assert_allclose(found, expected, rtol=1e-12, atol=1e-13 * max(values))
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)
    np.testing.assert_allclose(matrix @ axes, axes * found, atol=1e-12 * max(values))


def test_counts_agree_with_the_spectrum():
    values = np.array([-2.0, -1, 0.5, 0.5, 3, 8])
    diagonal, side = whitening.tridiagonal(_covariance(values))
    for shift in (-3, -1.5, 0, 0.49, 0.51, 5, 9):
        assert whitening.count_above(diagonal, side, shift) == (values > shift).sum()


def _vectors(spark, rows):
    rows = [(i, v and [c if c is None else float(c) for c in v], w) for i, v, w in rows]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").withColumn(
        "embedding", F.col("embedding").cast("array<float>")).repartition(3)


def test_whitening_matches_plain_python(spark):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.normal(size=6) * [3, 1, 1, 0.5, 0.2, 2]], "x") for i in range(80)]
    rows += [(None, rows[3][1], "x"), *[(100 + i, rows[5][1], "x") for i in range(40)]]  # copies weigh once
    rows += [(200, None, "x"), (201, [1.0, None, 1, 1, 1, 1], "x"), (202, [math.nan] * 6, "x"), (203, [-math.inf] * 6, "x")]
    rows += [(204, [1.5, -2.0], "x"), (205, [1.5, -2.0, 0, 0, 0, 0], "x"), (206, [], "x")]  # short ones end in zeros
    result = whitening.whiten(_vectors(spark, rows)).collect()
    steps = {i: [math.floor(256 * float(np.float32(c))) for c in v] + [0] * (6 - len(v))
             for i, v, _ in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)}
    assert sorted(r.vec_id or 0 for r in result) == sorted(i or 0 for i in steps)
    distinct = [list(v) for v in {tuple(v) for v in steps.values()}]
    sums, n = [sum(c) for c in zip(*distinct)], len(distinct)
    covariance = np.cov(np.array(distinct, float).T, bias=True)
    values, axes = np.linalg.eigh(covariance)
    for r in result:
        x = steps[r.vec_id]
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        expected = (np.array(x) - np.array(sums) / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        np.testing.assert_allclose(np.abs(r.whitened), np.abs(expected), atol=1e-9)
        np.testing.assert_allclose(r.explained, values[::-1][:4] / values.sum())
        assert r.identity_error < 1e-10


def test_large_entries_keep_exact_sums(spark):
    rows = [(1, [1e10, 2.0], ""), (2, [-3e10, 5.0], ""), (3, [2e10, 7.0], "")]
    steps = {i: [256 * int(np.float32(c)) for c in v] for i, v, _ in rows}
    sums = [sum(c) for c in zip(*steps.values())]
    for r in whitening.whiten(_vectors(spark, rows)).collect():
        assert r.deviation == sum((3 * a - s) ** 2 for a, s in zip(steps[r.vec_id], sums))


def test_nothing_to_fit(spark):
    assert whitening.whiten(_vectors(spark, [])).collect() == []
    assert whitening.whiten(_vectors(spark, [(1, [], ""), (2, None, "")])).collect() == []
    same = whitening.whiten(_vectors(spark, [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")])).collect()
    assert [(r.whitened, int(r.deviation)) for r in same] == [([], 0)] * 2
