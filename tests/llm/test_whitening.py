"""Whitening against a singular value decomposition of all rows at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from railyard.llm import whitening


def _frame(spark, rows):
    return spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, x array<long>").repartition(5)


def test_components_equal_a_direct_decomposition(spark):
    draw = np.random.default_rng(3)
    rows = np.floor(draw.standard_normal((400, 6)) * [1e6, 3e4, 900, 90, 30, 5]).astype(int) + 10**9
    rows[:, 5] += rows[:, 0]  # nearly dependent: the covariance's condition is about 1e10
    fitted = whitening.fit_whitening(_frame(spark, rows), "x")
    centred = rows - rows.mean(axis=0)
    _, singular, directions = np.linalg.svd(centred, full_matrices=False)
    assert fitted.n == 400 and fitted.sums == rows.sum(axis=0).tolist()
    assert np.allclose(fitted.variances, singular**2 / 400, rtol=1e-9)
    assert np.allclose(np.abs(np.sum(fitted.components * directions, axis=1)), 1, atol=1e-12)
    out = _frame(spark, rows).select("id", whitening.whiten("x", fitted).alias("y"))
    assert whitening.identity_error(out, "y", 6) < 1e-9


def test_dependent_and_constant_dimensions_leave_fewer_components(spark):
    draw = np.random.default_rng(4)
    rows = draw.integers(-50, 50, (200, 3))
    rows = np.column_stack([rows, rows[:, 0] + rows[:, 1], np.full(200, 7)])
    fitted = whitening.fit_whitening(_frame(spark, rows), "x")
    values = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1]
    assert np.allclose(fitted.variances, values[:3], rtol=1e-9)
    same = whitening.fit_whitening(_frame(spark, np.full((9, 3), 5)), "x")
    assert len(same.components) == 0 and same.total_variance == 0
    assert whitening.fit_whitening(_frame(spark, rows[:0]), "x") is None


def test_report_leaves_out_unusable_vectors(spark, tmp_path):
    draw = np.random.default_rng(5)
    good = draw.standard_normal((50, 40)).astype(np.float32)
    odd = [(90, None, 1), (91, [], 1), (92, [float("nan")] * 40, 1), (93, [None] * 40, 1), (94, [float("inf")] * 40, 1)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(good)] + [(0, good[0].tolist(), 0)] + odd
    schema = "vec_id long, embedding array<float>, component int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/some/embeddings.parquet")
    out = whitening.whitened_embeddings(spark, f"{tmp_path}/some").toPandas()
    x = np.floor(64 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 1_000_000
    assert len(out) == 51 * 32 and set(out["n"]) == {51} and out["identity_error"].max() < 1e-9
    deviation = ((51 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert out.groupby("vec_id")["deviation"].first().tolist() == deviation[:50].tolist()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    first = out[(out["component"] == 32)].drop_duplicates("vec_id").sort_values("vec_id")["whitened"].to_numpy()
    expected = ((x - x.mean(axis=0)) @ vectors[:, -32] / np.sqrt(values[-32]))[:50]
    assert np.allclose(np.abs(first), np.abs(expected), atol=1e-8)
    assert np.allclose(out[out["component"] == 1]["explained"], values[-1] / values.sum())
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/none/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, f"{tmp_path}/none").count() == 0
