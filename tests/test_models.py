"""Model fitting: solvers against MLlib and NumPy, metric golden cases and model laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from sondeo.models.linear import batch_coordinate_descent, coordinate_descent, elastic_net_path, fit_ols
from sondeo.models.moments import array_moments, design_moments
from sondeo.operators import metrics


def _toy(spark, n=400, p=4, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = 1.0 + x @ np.array([0.8, -0.5, 0.0, 0.3]) + rng.normal(scale=0.5, size=n)
    yb = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 0.5 * x[:, 1])))).astype(float)
    rows = [tuple(map(float, r)) + (float(t), float(b)) for r, t, b in zip(x, y, yb)]
    cols = [f"x{j}" for j in range(p)]
    return spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", y double, yb double"), cols, x, y, yb


def test_ols_matches_numpy(spark):
    df, cols, x, y, _ = _toy(spark)
    fit = fit_ols(df, cols, "y")
    ref = np.linalg.lstsq(np.hstack([np.ones((len(y), 1)), x]), y, rcond=None)[0]
    assert fit.intercept == pytest.approx(ref[0], abs=1e-8)
    assert np.allclose(fit.coef, ref[1:], atol=1e-8)


def test_wide_moments_equal_column_moments(spark):
    df, cols, _, _, _ = _toy(spark)
    a = design_moments(df, cols, "y")
    b = array_moments(df.select(F.array(*cols).alias("x"), "y"), len(cols))
    assert np.allclose(a.zz, b.zz)


@pytest.mark.parametrize("alpha,lam", [(0.5, 0.01), (1.0, 0.05), (0.0, 0.2), (0.3, 0.3)])
def test_elastic_net_matches_mllib(spark, alpha, lam):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df, cols, _, _, _ = _toy(spark)
    m = design_moments(df, cols, "y")
    b0, b = elastic_net_path(m, alpha, [lam])
    data = VectorAssembler(inputCols=cols, outputCol="f").transform(df)
    lr = LinearRegression(featuresCol="f", labelCol="y", elasticNetParam=alpha, regParam=lam,
                          standardization=False, tol=1e-12, maxIter=1000).fit(data)
    assert np.allclose(b[0], lr.coefficients.toArray(), atol=1e-6)
    assert b0[0] == pytest.approx(lr.intercept, abs=1e-6)


def test_batched_solver_equals_single_solver():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(50, 6))
    cov = a.T @ a / 50
    c = rng.normal(size=6)
    lams = np.array([0.5, 0.1, 0.01])
    batch = batch_coordinate_descent(cov, c, lams, 0.1 * lams, np.zeros((3, 6)), tol=1e-12)
    for k, lam in enumerate(lams):
        single = coordinate_descent(cov, c, lam, 0.1 * lam, np.zeros(6), tol=1e-12)
        assert np.allclose(batch[k], single, atol=1e-8)


def test_confusion_metrics_golden(spark):
    conf = spark.createDataFrame([("m", "test", 3, 2, 4, 1)], "model string, sample string, tp long, fp long, tn long, fn long")
    r = metrics.classification_metrics(conf, ["model", "sample"]).first()
    assert r.sensitivity == pytest.approx(0.75)
    assert r.specificity == pytest.approx(0.666667, abs=1e-6)
    assert r.accuracy == pytest.approx(0.7)
    assert r.kappa == pytest.approx(0.4)
    assert r.score == pytest.approx(0.729167, abs=1e-6)


def test_confusion_counts_nulls_apart(spark):
    rows = spark.createDataFrame([("m", "s", 1, 1), ("m", "s", 0, 1), ("m", "s", None, 0), ("m", "s", 1, None)],
                                 "model string, sample string, pobre int, label int")
    r = metrics.confusion_matrix(rows, ["model", "sample"]).first()
    assert (r.tp, r.fp, r.tn, r.fn, r.n_null) == (1, 1, 0, 0, 2)


def test_exact_binomial_interval(spark):
    lo, hi = metrics.binomial_interval(spark, 7, 10)
    assert lo == pytest.approx(0.3475, abs=1e-4) and hi == pytest.approx(0.9333, abs=1e-4)


def test_weighted_score_evaluator(spark):
    rows = [(1, 1.0)] * 3 + [(1, 0.0)] + [(0, 1.0)] * 2 + [(0, 0.0)] * 4
    df = spark.createDataFrame(rows, "pobre int, prediction double")
    assert metrics.weighted_score_evaluator().evaluate(df) == pytest.approx(0.729167, abs=1e-6)


def test_adaboost_recovers_an_interval_that_one_stump_cannot(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql import types as T

    from sondeo.models.trees import fit_adaboost

    rng = np.random.default_rng(2)
    xs = rng.uniform(-3, 3, size=600)
    ys = ((xs > -1) & (xs < 1)).astype(float)
    schema = T.StructType([T.StructField("features", VectorUDT()), T.StructField("pobre", T.DoubleType())])
    df = spark.createDataFrame([(Vectors.dense([float(v)]), float(y)) for v, y in zip(xs, ys)], schema)
    one = fit_adaboost(df, rounds=1, depth=1)
    many = fit_adaboost(df, rounds=10, depth=1)

    def accuracy(model):
        s = model.score(df).withColumn("lab", (F.col("score") > 0.5).cast("double"))
        return s.agg(F.avg((F.col("lab") == F.col("pobre")).cast("double"))).first()[0]

    assert accuracy(one) < 0.8
    assert accuracy(many) > 0.95
    assert all(a > 0 for a in many.alphas)


def test_first_rounds_of_adaboost_are_the_shorter_boosting(spark):
    from pyspark.ml.functions import array_to_vector

    from sondeo.models.trees import fit_adaboost

    rows = spark.range(0, 300, 1, 2).select(array_to_vector(F.array((F.col("id") % 17).cast("double"), (F.col("id") % 5).cast("double"))).alias("features"),
                                            (F.col("id") % 17 * (F.col("id") % 5) % 3 == 1).cast("double").alias("pobre"))
    long, short = fit_adaboost(rows, rounds=4, depth=1), fit_adaboost(rows, rounds=2, depth=1)
    assert len(long.trees) > 2 and long.first(2).alphas == pytest.approx(short.alphas)
    assert [t.toDebugString.split("\n")[1:] for t in long.first(2).trees] == [t.toDebugString.split("\n")[1:] for t in short.trees]
