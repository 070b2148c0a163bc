"""Whitening against numpy on the same vectors, with odd rows."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import whitening


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 1, "s") for i, v in rows], "vec_id long, embedding array<float>, n int, steps string")


def test_directions_equal_those_of_the_full_covariance(spark, tmp_path):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) + 40).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(1000 + i, data[5].tolist()) for i in range(200)]  # copies count once in the fit
    rows += [(2000, None), (2001, []), (2002, [None] * 7), (2003, [float("nan")] * 7), (2004, [1.0] * 6 + [float("-inf")])]
    _table(spark, rows).repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = whitening.whitened_embeddings(spark, str(tmp_path)).toPandas()

    fit = np.unique(np.floor(256 * data.astype(np.float64)).astype(np.int64), axis=0)
    n, centred = len(fit), fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 500 * 4 and set(found.vec_id) == {*range(300), *range(1000, 1200)} and set(found.n) == {n}
    assert (found.identity_error < 1e-9).all()
    steps = np.floor(256 * data.astype(np.float64)).astype(np.int64)
    for k in range(4):
        got = found[found.component == k + 1].set_index("vec_id").sort_index()
        want = (steps - fit.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(variances[-1 - k])
        sign = np.sign(want[0] * got.whitened[0])
        assert np.allclose(got.whitened[:300], sign * want, atol=1e-9) and np.allclose(got.whitened[300:], got.whitened[5])
        assert np.allclose(got.explained, variances[-1 - k] / variances.sum(), rtol=1e-9)
        exact = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, fit.sum(axis=0))) for row in steps]
        assert got.deviation[:300].tolist() == exact


def test_square_sums_are_exact_beyond_64_bits():
    rows = np.array([[1 << 40, 3, -(1 << 33)], [-(1 << 41), 5, 7]])
    columns = [[int(x) for x in c] for c in rows.T]
    want = [sum((a if i == j else a + b) ** 2 for a, b in zip(columns[i], columns[j])) for i in range(3) for j in range(i, 3)]
    assert whitening.square_sums(rows) == want and whitening.square_sums(rows % 1000) != want


def test_few_and_equal_vectors(spark, tmp_path):
    for name, rows, count in [("none", [(1, None)], 0), ("same", [(1, [2.0, 3.0]), (2, [2.0, 3.0])], 0), ("line", [(1, [1.0, 1.0]), (2, [2.0, 2.0])], 2)]:
        _table(spark, rows).write.parquet(str(tmp_path / name / "embeddings.parquet"))
        found = whitening.whitened_embeddings(spark, str(tmp_path / name)).collect()
        assert len(found) == count and all(abs(abs(r.whitened) - 1) < 1e-12 and r.component == 1 for r in found)
