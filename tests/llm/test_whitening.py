"""Whitened vectors against an eigendecomposition of their covariance."""

import numpy as np

from reachcast.llm.queries import whitened_vectors
from reachcast.llm.whitening import fit_whitening


def _table(spark, rows):
    return spark.createDataFrame([(i, r, "own") for i, r in enumerate(rows)],
                                 "vec_id long, embedding array<double>, whitened_by string")


def test_query_equals_eigendecomposition(spark, odd_dir):
    rows = whitened_vectors(spark, odd_dir).collect()
    source = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()
              if r["embedding"] is not None and np.isfinite(r["embedding"]).all()]
    x = np.floor(64 * np.array([r["embedding"] for r in source], float)).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(rows) == n * 32 and {r["n"] for r in rows} == {n}
    assert rows[0]["identity_error"] < 1e-9
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    exact = {}
    for r, d in zip(source, deviation):
        exact.setdefault(r["vec_id"], set()).add(int(d))
    assert all(r["deviation"] in exact[r["vec_id"]] for r in rows)
    for k in (0, 15, 31):
        own = sorted(r["whitened"] for r in rows if r["component"] == k + 1)
        expected = centred @ axes[:, k] / np.sqrt(variances[k])
        assert min(np.abs(np.sort(s * expected) - own).max() for s in (1, -1)) < 1e-8
        share = next(r["explained"] for r in rows if r["component"] == k + 1)
        assert abs(share / (variances[k] / variances.sum()) - 1) < 1e-9


def test_badly_scaled_dimensions(spark):
    # Standard deviations from 1 to 1e-6 around large values, mixed by a rotation.
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    rows = rng.normal(size=(400, 6)) * 10.0 ** -np.arange(0, 12, 2)[:6] ** 0.9 @ turn + 50
    fitted = fit_whitening(_table(spark, rows.tolist()))
    exact = np.linalg.svd(rows - 50 - (rows - 50).mean(axis=0), compute_uv=False) ** 2 / 400
    assert fitted.identity_error < 1e-6
    assert np.allclose(fitted.variances[:4], exact[:4], rtol=1e-6)


def test_dependent_equal_and_missing_vectors(spark):
    rng = np.random.default_rng(4)
    two = rng.normal(size=(50, 2))
    rows = np.column_stack([two, two.sum(axis=1), np.full(50, 7.0)]).tolist()
    odd = [None, [], [1.0, None, 2.0, 3.0], [1.0, float("nan"), 2.0, 3.0],
           [float("inf"), 1.0, 1.0, 1.0], [1.0, 2.0]]
    fitted = fit_whitening(_table(spark, rows + odd + rows[:1]))
    assert fitted.count == 51 and len(fitted.variances) == 2 and fitted.identity_error < 1e-9
    out = fitted.transform()
    assert out.count() == 51 and out.columns == ["vec_id", "embedding", "whitened_by", "whitened"]
    for table in (_table(spark, [[1.0, 2.0]] * 5), _table(spark, [[1.0, 2.0]]), _table(spark, odd[:1])):
        assert len(fit_whitening(table).variances) == 0
        assert all(r["whitened"] == [] for r in fit_whitening(table).transform().collect())
