import math

import numpy as np
import pytest

from linewise.llm.whitening import whiten


def test_whitened_rows_match_a_local_decomposition(spark):
    rng = np.random.default_rng(3)
    base = (rng.normal(size=(300, 6)) * [3, 2, 1.5, 1, 0.4, 0.1] @ rng.normal(size=(6, 6)) / 8).round(4)
    vectors = [*base.tolist(), *[base[7].tolist()] * 40]  # copies of one vector
    odd = [None, [], [0.1] * 5, [1.0] * 5 + [None], [1.0] * 5 + [math.nan], [-math.inf] + [0.0] * 5]
    rows = [(i, v, i) for i, v in enumerate(vectors + odd)] + [(5, vectors[5], 5), (None, vectors[6], 1)]
    found = whiten(spark.createDataFrame(rows, "id long, v array<float>, n int").repartition(7), "id", "v").collect()

    x = np.floor(np.float32(vectors).astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    total, n = fit.sum(axis=0), len(fit)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    expected = (x - total / n) @ directions[:, :4] / np.sqrt(values[:4])

    assert len(found) == 4 * (len(vectors) + 2)
    assert sum(r["id"] == 5 for r in found) == 8
    signs = {r["component"]: np.sign(r["whitened"] * expected[0][r["component"] - 1]) for r in found if r["id"] == 0}
    for r in found:
        i, c = 6 if r["id"] is None else r["id"], r["component"] - 1
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == int(((n * x[i] - total) ** 2).sum())
        assert r["explained"] == pytest.approx(values[c] / values.sum(), rel=1e-9)
        assert r["whitened"] == pytest.approx(signs[c + 1] * expected[i][c], abs=1e-8)


def test_no_usable_vector_and_no_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None)], schema)).collect() == []
    same = whiten(spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], schema)).collect()
    assert len(same) == 4 and all(r["whitened"] == 0 and r["deviation"] == 0 for r in same)
