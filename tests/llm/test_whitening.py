import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.llm import whitening


@pytest.mark.parametrize("case", ["random", "graded", "clustered", "repeated", "deficient", "identity", "single"])
def test_bidiagonal_solver_equals_a_dense_one(case):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 24))
    if case == "graded":
        x *= 10.0 ** -np.arange(24)[None, :] / 3
    if case == "clustered":
        x = np.linalg.qr(x)[0] * np.repeat([3.0, 2.0, 1.0], 8) * (1 + 1e-9 * np.arange(24))
    if case == "repeated":
        x = np.linalg.qr(x)[0] * np.repeat([3.0, 2.0, 1.0], 8)
    if case == "deficient":
        x[:, 5] = x[:, 6]
        x[:, 9] = 0
    if case == "identity":
        x = np.eye(24)
    if case == "single":
        x = x[:, :1]
    r = np.linalg.qr(x, mode="r")
    a, b, v = whitening.bidiagonal(r)
    values = whitening.squared_singular_values(a, b)
    want = np.linalg.svd(x, compute_uv=False)
    assert np.allclose(np.sqrt(values), want, rtol=1e-12, atol=1e-13 * want[0])
    kept = values[values > 1e-20 * values[0]]
    w = v @ whitening.singular_vectors(a, b, kept)
    assert np.allclose(w.T @ w, np.eye(len(kept)), atol=1e-9)
    assert np.allclose(np.linalg.norm(x @ w, axis=0), np.sqrt(kept), rtol=1e-6)
    assert np.allclose(x.T @ (x @ w), w * kept, atol=1e-10 * values[0])


def test_whitening_of_a_table(spark):
    """Made-up vectors with a large offset, repeated rows and bad entries."""
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(3000, 12)) @ rng.normal(size=(12, 12)) * 50).astype(np.int64) + 10**6
    x[:1000] = x[0]
    rows = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id long, vector array<bigint>").repartition(9)
    model = whitening.fit_whitening(rows.select("vector"), 8)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert np.allclose(model.variances, values[:8]) and np.isclose(model.total_variance, values.sum())
    out = whitening.whiten(rows.withColumn("deviation", whitening.squared_deviation(F.col("vector"), model)), model, "vector").orderBy("id").collect()
    got = np.array([r.whitened for r in out])
    assert np.allclose(np.abs(got), np.abs(centred @ vectors[:, :8] / np.sqrt(values[:8])), atol=1e-6)
    exact = [sum((len(x) * int(v) - int(s)) ** 2 for v, s in zip(row, x.sum(axis=0))) for row in x]
    assert [r.deviation for r in out] == exact
    assert whitening.identity_error(spark.createDataFrame([(r.whitened,) for r in out], "w array<double>"), len(x)) < 1e-9


def test_many_triangles_are_reduced_in_steps(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TRIANGLES", 2)
    x = np.random.default_rng(8).integers(0, 1000, (500, 3))
    rows = spark.createDataFrame([(r.tolist(),) for r in x], "vector array<bigint>").repartition(20)
    model = whitening.fit_whitening(rows)
    assert np.allclose(model.variances, np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1])


def test_unusable_and_constant_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None], [nan, 1.0], [1.0, -inf], [1.0, 2.0, 3.0], [1.0, 2.0], [1.0, 5.0]]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "id long, vector array<float>")
    assert {r.id for r in whitening.usable_vectors(rows).collect()} == {6, 7}
    whole = rows.where("id > 5").selectExpr("id", "cast(vector AS array<bigint>) AS vector", "1 AS whitened")
    model = whitening.fit_whitening(whole.select("vector"))
    assert model.directions.shape == (2, 1)  # the first entry never varies
    out = whitening.whiten(whole, model, "vector").orderBy("id").collect()
    assert [r.whitened for r in out] == [1, 1] and np.allclose([r.whitened_[0] for r in out], [-1, 1])
    constant = whitening.fit_whitening(spark.createDataFrame([([4, 4],)] * 3, "vector array<bigint>"))
    assert constant.directions.shape == (2, 0)
    assert whitening.fit_whitening(rows.where("false").selectExpr("cast(vector AS array<bigint>)")) is None
