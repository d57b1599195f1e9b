"""Tree tables: prediction equals MLlib's, SHAP adds up and matches brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from storecast.operators import models as MD
from storecast.operators import trees as TT


def _toy(spark, n=300):
    rng = np.random.default_rng(7)
    X = rng.integers(0, 6, size=(n, 4)).astype(float)
    y = 3 * X[:, 0] - 2 * (X[:, 1] > 2) + X[:, 2] * X[:, 3] + rng.normal(0, 0.1, n)
    rows = [tuple(map(float, r)) + (float(v),) for r, v in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    return VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(df), X


def _brute_force_shap(X, tables):
    """Shapley values of the cover-weighted conditional expectation, by enumeration."""
    m = tables.n_features

    def expect(x, subset):
        total = 0.0
        for t in range(tables.n_trees):
            for li in range(tables.values.shape[1]):
                term = tables.weights[t] * tables.values[t, li]
                for j in range(tables.feat.shape[2]):
                    f = tables.feat[t, li, j]
                    if f < 0:
                        continue
                    if f in subset:
                        term *= float(tables.lo[t, li, j] < x[f] <= tables.hi[t, li, j])
                    else:
                        term *= tables.z[t, li, j]
                total += term
        return total

    out = np.zeros((len(X), m))
    for r, x in enumerate(X):
        for i in range(m):
            others = [f for f in range(m) if f != i]
            for k in range(m):
                for subset in itertools.combinations(others, k):
                    w = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
                    out[r, i] += w * (expect(x, set(subset) | {i}) - expect(x, set(subset)))
    return out


@pytest.fixture(scope="module")
def toy(spark):
    return _toy(spark)


def test_single_tree_shap_matches_brute_force(spark, toy):
    df, X = toy
    model = RandomForestRegressor(labelCol="y", numTrees=1, maxDepth=3, bootstrap=False,
                                  featureSubsetStrategy="all", seed=1).fit(df)
    tables = TT.model_tables(spark, model, 4)
    sample = X[:12]
    fast = TT.shap_block(sample, tables)
    slow = _brute_force_shap(sample, tables)
    np.testing.assert_allclose(fast, slow, rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("kind", ["forest", "boosted"])
def test_prediction_and_local_accuracy(spark, toy, kind):
    df, X = toy
    if kind == "forest":
        model = RandomForestRegressor(labelCol="y", numTrees=7, maxDepth=5, seed=3).fit(df)
    else:
        model = GBTRegressor(labelCol="y", maxIter=9, maxDepth=3, stepSize=0.3, seed=3).fit(df)
    tables = TT.model_tables(spark, model, 4)
    expected = np.array([r["prediction"] for r in model.transform(df).collect()])
    np.testing.assert_allclose(TT.predict_block(X, tables), expected, rtol=1e-9, atol=1e-9)
    phi = TT.shap_block(X, tables)
    np.testing.assert_allclose(TT.expected_value(tables) + phi.sum(axis=1), expected,
                               rtol=1e-6, atol=1e-9)


def test_unused_feature_gets_zero(spark, toy):
    df, X = toy
    model = RandomForestRegressor(labelCol="y", numTrees=3, maxDepth=4, seed=5).fit(df)
    tables = TT.model_tables(spark, model, 5)
    phi = TT.shap_block(np.hstack([X, np.zeros((len(X), 1))]), tables)
    assert np.all(phi[:, 4] == 0)


def test_shap_frame_long_layout(spark, toy):
    df, X = toy
    model = RandomForestRegressor(labelCol="y", numTrees=3, maxDepth=4, seed=5).fit(df)
    tables = TT.model_tables(spark, model, 4)
    keyed = df.withColumn("row", F.monotonically_increasing_id())
    long = TT.shap_frame(keyed, tables, list("abcd"), ["row"])
    assert long.count() == 4 * len(X)
    sums = long.groupBy("row").agg(F.sum("shap").alias("s"), F.first("base_value").alias("b"))
    pred = TT.predict_frame(keyed, tables, list("abcd")).select("row", "prediction")
    bad = sums.join(pred, "row").where(F.abs(F.col("s") + F.col("b") - F.col("prediction")) > 1e-6)
    assert bad.count() == 0


def test_boosting_prefix_and_patience(spark, toy):
    df, _ = toy
    short = GBTRegressor(labelCol="y", maxIter=6, maxDepth=3, stepSize=0.2, subsamplingRate=0.8,
                         seed=42).fit(df)
    long = GBTRegressor(labelCol="y", maxIter=12, maxDepth=3, stepSize=0.2, subsamplingRate=0.8,
                        seed=42).fit(df)
    a = short.evaluateEachIteration(df, "squared")
    b = long.evaluateEachIteration(df, "squared")
    np.testing.assert_allclose(a, b[:6], rtol=1e-12)
    stop = MD.patience_rule([5, 4, 3, 3.5, 3.2, 2], patience=2)
    assert (stop.best_round, stop.rounds_run, stop.best_loss) == (3, 5, 3)
    assert MD.patience_rule([5, 4, 3], patience=2, max_rounds=10) is None
    assert MD.patience_rule([5, 4, 3], patience=2, max_rounds=3).rounds_run == 3


def test_many_rows_are_looked_up_run_by_run(spark, toy, monkeypatch):
    """Values of many rows come from tables of the splits' outcomes, not path by path."""
    df, X = toy
    model = RandomForestRegressor(labelCol="y", numTrees=5, maxDepth=5, seed=3).fit(df)
    tables = TT.model_tables(spark, model, 4)
    many = np.tile(X, (4, 1))
    each = np.concatenate([TT.shap_block(many[i:i + 50], tables) for i in range(0, len(many), 50)])
    monkeypatch.setattr(TT, "_follow", None)
    np.testing.assert_allclose(TT.shap_block(many, tables), each, atol=1e-9)
