"""Boosted trees: exact splits, early stopping of several models at once, attributions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from storecast.operators import boosting as B
from storecast.operators import models as MD
from storecast.operators import trees as TT

PARAMS = dict(MD.BOOSTED_FINAL, maxDepth=2, minInstancesPerNode=5, stepSize=0.2)


@pytest.fixture(scope="module")
def days(spark):
    """Made-up rows whose label is a step in ``a`` and a slope in ``b``."""
    rng = np.random.default_rng(5)
    rows = [(i % 7, dt.date(2020, 1, 1) + dt.timedelta(i // 7), float(rng.integers(0, 9)),
             float(rng.normal())) for i in range(1400)]
    return spark.createDataFrame([(*r, 5.0 * (r[2] > 3) + r[3]) for r in rows],
                                 "k int, day date, a double, b double, y double").cache()


def grown(days, spans, rounds, stop, params=PARAMS):
    return B.grow(days, ["a", "b"], "y", ["k"], "day", spans, rounds, stop, params, 1)


def test_trees_fit_and_blocks_add_up(spark, days, monkeypatch):
    one = grown(days, {0: None}, 4, lambda losses: None)[0][0]
    assert (one.feature[0, 0], one.threshold[0, 0]) == (0, 3.5)
    monkeypatch.setattr(B, "BLOCK_ROWS", 200)
    many = grown(days, {0: None}, 4, lambda losses: None)[0][0]
    np.testing.assert_array_equal(one.feature, many.feature)
    np.testing.assert_allclose(one.value, many.value, atol=1e-9)
    x = np.array(days.select("a", "b").collect())
    y = np.array(days.select("y").collect())[:, 0]
    assert ((one.predict(x) - y) ** 2).mean() < 0.2 * y.var()
    tables = TT.tables_from_nodes(one.nodes(), one.treeWeights, 2)
    np.testing.assert_allclose(TT.predict_block(x, tables), one.predict(x))
    few, each = TT.shap_block(x, tables), [TT.shap_block(x[i:i + 1], tables)[0] for i in range(50)]
    np.testing.assert_allclose(few[:50], each, atol=1e-9)


def test_models_stop_each_on_its_own_days(spark, days):
    """Growth ends with the patience: no model has more trees than its rule asked for."""
    first = dt.date(2020, 1, 1)
    spans = {f: (first + dt.timedelta(100 + 40 * f), first + dt.timedelta(139 + 40 * f))
             for f in range(2)}
    found = grown(days, spans, 300, lambda losses: MD.patience_rule(losses, 5, 300),
                  dict(PARAMS, stepSize=0.5, subsamplingRate=0.8))
    for f, (model, stop) in found.items():
        assert len(model.treeWeights) == stop.rounds_run == min(300, stop.best_round + 5)
        valid = np.array(days.where(days.day.between(*spans[f])).select("a", "b", "y").collect())
        loss = ((model.head(stop.best_round).predict(valid[:, :2]) - valid[:, 2]) ** 2).mean()
        assert loss == pytest.approx(stop.best_loss) and stop.best_loss == min(stop.losses)


def test_one_block_needs_no_job_per_round(spark, days):
    """Forty rounds take fewer jobs than rounds, as a task grows many trees in a row."""
    spark.sparkContext.setJobGroup("rounds", "boosting")
    grown(days, {0: None, 1: None}, 40, lambda losses: None)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("rounds")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 40


def test_few_rows_need_no_more_jobs_for_more_rounds(spark, days):
    """A task that has few rows goes on for long, but not after the model is to stop."""
    jobs = {}
    for rounds in (20, 150):
        spark.sparkContext.setJobGroup(f"{rounds} rounds", "boosting")
        grown(days, {0: None}, rounds, lambda losses: None)
        jobs[rounds] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{rounds} rounds"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[20] == jobs[150]
    rng = np.random.default_rng(5)
    block = dict(model=0, number=0, label=rng.normal(size=400), predicted=np.zeros(400),
                 bins=rng.integers(0, 9, (2, 400)).astype(np.uint8), valid=np.arange(400) > 300)
    _, trees, losses = B.more_trees(block, range(5, 90), [9, 9], PARAMS, 1, [1.0] * 5,
                                    lambda losses: True if len(losses) == 12 else None)
    assert len(trees) == len(losses) == 7


@pytest.mark.parametrize("block_rows", [B.BLOCK_ROWS, 700])
def test_final_model_grows_beside_the_others(spark, days, monkeypatch, block_rows):
    """It is the model that every row gives after the best round, without a fit of its own."""
    monkeypatch.setattr(B, "BLOCK_ROWS", block_rows)
    first, most = dt.date(2020, 1, 1), 60 if block_rows > 1400 else 6
    found = B.grow(days, ["a", "b"], "y", ["k"], "day",
                   {3: (first + dt.timedelta(150), first + dt.timedelta(199))}, most,
                   lambda losses: MD.patience_rule(losses, 3, most),
                   dict(PARAMS, subsamplingRate=0.8), 1, final=PARAMS)
    rounds = found[3][1].best_round
    alone, beside = grown(days, {3: None}, rounds, lambda losses: None)[3][0], found[B.FINAL][0]
    assert len(beside.treeWeights) == rounds > 1
    np.testing.assert_array_equal(alone.feature, beside.feature)
    np.testing.assert_allclose(alone.value, beside.value, atol=1e-9)
