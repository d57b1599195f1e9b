"""The backtest of all methods sees nothing after its cutoff; a release picks the best method."""

from __future__ import annotations

import threading

import pytest

from storecast.operators import models as MD
from storecast.plans import learned as L


@pytest.fixture
def small_models(spark, monkeypatch):
    for forest in (L.MD.CALENDAR_FOREST, L.MD.LAG_FOREST):
        monkeypatch.setitem(forest, "numTrees", 3)
        monkeypatch.setitem(forest, "maxDepth", 5)
    spark.conf.set("spark.storecast.boost.maxRounds", "6")
    spark.conf.set("spark.storecast.boost.patience", "3")
    yield
    L.release_runs()
    spark.conf.unset("spark.storecast.boost.maxRounds")
    spark.conf.unset("spark.storecast.boost.patience")


def values(df) -> dict:
    return {(r.method, r.store_id, r.date): (r.revenue, r.cogs) for r in df.collect()}


def test_forecasts_are_made_at_the_same_time(spark, monkeypatch):
    """Both makers wait for each other, which only ends if they run together."""
    monkeypatch.setattr(MD, "_task_memory_mb", lambda spark: 1000)
    met = threading.Barrier(2, timeout=20)
    made = MD.side_by_side(spark, a=lambda: met.wait() >= 0, b=lambda: met.wait() >= 0)
    assert made == {"a": True, "b": True}
