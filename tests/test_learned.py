"""Learned forecasts, checked by their laws on a ledger with a planted signal."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storecast.operators import features as FT
from storecast.operators import series as S
from storecast.plans import learned as L

START, END = dt.date(2020, 1, 1), dt.date(2022, 12, 31)
ROUNDS, PATIENCE = 40, 10


def _ledger() -> tuple[pd.DataFrame, pd.DataFrame]:
    """Two stores with a trend and a weekend lift, made up for the test, plus odd rows:
    a NaN revenue, a day loaded twice and a null cost."""
    rng = np.random.default_rng(11)
    days = pd.date_range(START, END, freq="D")
    rows, traffic = [], []
    for store, scale in ((1, 1.0), (2, 3.0)):
        for i, d in enumerate(days):
            base = scale * (1000 + 2 * i + 400 * (d.weekday() >= 5))
            rev = float(base + rng.normal(0, 20))
            loaded = pd.Timestamp(d) + pd.Timedelta(hours=1)
            rows.append((store, d.date(), rev, 0.7 * rev, loaded))
            if i >= 60:
                traffic.append((d.date(), store, "search", int(base / 10), int(base / 10) + 5,
                                int(base / 3), 0.4, 60.0))
    rows.append((1, days[10].date(), 99999.0, 1.0, pd.Timestamp(days[10]) + pd.Timedelta(days=3)))
    rows[20] = (1, rows[20][1], float("nan"), 5.0, rows[20][4])
    rows[30] = (1, rows[30][1], rows[30][2], None, rows[30][4])
    ledger = pd.DataFrame(rows, columns=["store_id", "sale_date", "revenue", "cogs", "loaded_at"])
    ledger["loaded_at"] = pd.to_datetime(ledger["loaded_at"]).dt.tz_localize("UTC")
    site = pd.DataFrame(traffic, columns=["traffic_date", "store_id", "traffic_source", "sessions",
                                          "unique_visitors", "page_views", "bounce_rate",
                                          "avg_session_sec"])
    return ledger, site


@pytest.fixture(scope="module")
def planted(spark):
    from storecast.sources import schema_of

    root = tempfile.mkdtemp(prefix="planted-", dir=spark._test_scratch)
    ledger, site = _ledger()
    spark.createDataFrame(ledger, schema_of("daily_revenue")).coalesce(1) \
        .write.parquet(os.path.join(root, "daily_revenue.parquet"))
    spark.createDataFrame(site, schema_of("site_traffic")).coalesce(1) \
        .write.parquet(os.path.join(root, "site_traffic.parquet"))
    spark.conf.set("spark.storecast.boost.maxRounds", str(ROUNDS))
    spark.conf.set("spark.storecast.boost.patience", str(PATIENCE))
    yield root
    spark.conf.unset("spark.storecast.boost.maxRounds")
    spark.conf.unset("spark.storecast.boost.patience")


def test_calendar_forest_laws(spark, planted):
    fc = L.calendar_forest_forecast(spark, planted).toPandas()
    hist = L.history(spark, planted).toPandas()
    ratio = dict(S.cogs_ratio_overall(L.history(spark, planted), ["store_id"]).collect())
    assert len(fc) == 2 * 548 and not fc.duplicated(["store_id", "date"]).any()
    assert fc["revenue"].between(hist["revenue"].min(), hist["revenue"].max()).all()
    for r in fc.itertuples():
        rho = ratio[r.store_id]
        assert abs(r.cogs - r.revenue * rho) <= 0.01 + abs(rho) * 0.005


def test_lag_forest_cross_validation_laws(spark, planted):
    cv = L.lag_forest_cross_validation(spark, planted).toPandas()
    folds = cv[cv["fold"].notna()].sort_values("fold")
    assert list(folds["fold"]) == [0, 1, 2, 3, 4]
    assert (folds["mae"] >= 0).all()
    assert math.isclose(cv[cv["fold"].isna()]["mae"].iloc[0], folds["mae"].mean(), rel_tol=1e-12)
    run = L.lag_forest_run(spark, planted)
    for row in run.bounds.itertuples():
        train_max = run.table.where(F.col("sale_date") < F.lit(row.valid_start)) \
            .agg(F.max("sale_date")).first()[0]
        assert train_max < row.valid_start
    # the forest beats predicting the training mean on the planted signal
    pred = run.predictions.toPandas()
    mean_mae = []
    for row in run.bounds.itertuples():
        train = run.table.where(F.col("sale_date") < F.lit(row.valid_start)) \
            .agg(F.avg("revenue")).first()[0]
        valid = pred[pred["fold"] == row.fold]
        mean_mae.append((valid["revenue"] - train).abs().mean())
    assert folds["mae"].mean() < np.mean(mean_mae)


def test_forest_importance_and_shap_laws(spark, planted):
    imp = L.forest_feature_importance(spark, planted).toPandas().sort_values("rank")
    assert len(imp) == 8 and math.isclose(imp["importance"].sum(), 1.0, rel_tol=1e-9)
    assert (imp["importance"].diff().dropna() <= 0).all()
    shap = L.forest_shap_values(spark, planted)
    assert shap.count() == 200 * 8
    run = L.lag_forest_run(spark, planted)
    pred = run.model.transform(run.table).select("store_id", "sale_date", "prediction")
    sums = shap.groupBy("store_id", "sale_date").agg(F.sum("shap").alias("s"),
                                                    F.first("base_value").alias("b"))
    joined = sums.join(pred, ["store_id", "sale_date"]).toPandas()
    assert len(joined) == 200
    np.testing.assert_allclose(joined["s"] + joined["b"], joined["prediction"], rtol=1e-6)


def test_forecast_follows_replaced_input(spark, planted, monkeypatch):
    """A ledger that was replaced in its folder is learned from anew; importances fit no folds."""
    root = tempfile.mkdtemp(prefix="replaced-", dir=spark._test_scratch)
    monkeypatch.setitem(L.MD.LAG_FOREST, "numTrees", 3)
    ledger = spark.read.parquet(f"{planted}/daily_revenue.parquet")
    ledger.write.parquet(f"{root}/daily_revenue.parquet")
    before = L.lag_forest_run(spark, root)
    L.forest_feature_importance(spark, root).collect()
    assert L.lag_forest_run(spark, root) is before and "predictions" not in vars(before)
    low = L.lag_forest_forecast(spark, root).agg(F.avg("revenue")).first()[0]
    ledger.withColumn("revenue", F.col("revenue") * 10).write.mode("overwrite") \
        .parquet(f"{root}/daily_revenue.parquet")
    high = L.lag_forest_forecast(spark, root).agg(F.avg("revenue")).first()[0]
    assert high > 5 * low and not before.table.is_cached


def test_boosted_laws(spark, planted):
    rounds = L.boosted_best_round(spark, planted).toPandas()
    assert len(rounds) == 5
    for r in rounds.itertuples():
        assert r.rounds_run == min(ROUNDS, r.best_round + PATIENCE)
    cv = L.boosted_cross_validation(spark, planted).toPandas()
    folds = cv[cv["fold"].notna()]
    assert (folds["rmse"] >= folds["mae"]).all() and (folds["mae"] >= 0).all()
    assert (folds["r2"] <= 1).all()
    gain = L.boosted_gain_importance(spark, planted).toPandas()
    assert 0 < len(gain) <= 15 and (gain["gain"] > 0).all()
    assert set(gain["feature"]) <= set(FT.TRAFFIC_FEATURES)
    fc = L.boosted_forecast(spark, planted)
    L.check_forecast(fc)
    pdf = fc.toPandas()
    assert (pdf.groupby("store_id").size() == 548).all()
    assert (pdf["cogs"] <= 0.9 * pdf["revenue"] + 0.01).all()


def test_boosted_shap_adds_up_in_log_units(spark, planted):
    run = L.boosted_run(spark, planted)
    table = run.table
    shap = L.boosted_shap_values(spark, planted)
    pred = run.model.transform(table).select("store_id", "sale_date", "prediction")
    sums = shap.groupBy("store_id", "sale_date").agg(F.sum("shap").alias("s"),
                                                    F.first("base_value").alias("b"))
    joined = sums.join(pred, ["store_id", "sale_date"]).toPandas()
    assert len(joined) == table.count()
    np.testing.assert_allclose(joined["s"] + joined["b"], joined["prediction"], rtol=1e-6)


def test_forecast_check_fails_without_margin_or_store(spark):
    days = spark.range(3).selectExpr("1L AS store_id", "date_add('2023-01-01', CAST(id AS INT)) AS date",
                                     "10.0 AS revenue", "9.0 AS cogs")
    L.check_forecast(days, days.select("store_id").distinct(), horizon_days=3)
    with pytest.raises(L.ForecastCheckError):
        L.check_forecast(days.withColumn("cogs", F.lit(10.0)), horizon_days=3)
    with pytest.raises(L.ForecastCheckError):
        L.check_forecast(days, spark.range(1, 3).toDF("store_id"), horizon_days=3)


def test_reports_over_both_models(spark, planted):
    errors = L.cv_errors_by_store(spark, planted).toPandas()
    for model, cv in (("lag_forest", L.lag_forest_cross_validation(spark, planted)),
                      ("boosted", L.boosted_cross_validation(spark, planted))):
        cv = cv.toPandas().dropna(subset=["fold"])
        for row in cv.itertuples():
            part = errors[(errors["model"] == model) & (errors["fold"] == row.fold)]
            weighted = (part["mae"] * part["valid_rows"]).sum() / part["valid_rows"].sum()
            assert math.isclose(weighted, row.mae, rel_tol=1e-9)
            assert part["valid_rows"].sum() == row.valid_rows
    summary = L.shap_summary(spark, planted).toPandas()
    assert summary.groupby("model").size().to_dict() == {"lag_forest": 8, "boosted": 21}
    assert (summary["mean_abs_shap"] >= 0).all()


def test_lag_forest_forecast_laws(spark, planted):
    fc = L.lag_forest_forecast(spark, planted).toPandas()
    ratio = dict((r[0], r[1]) for r in S.cogs_ratio_recent(
        L.history(spark, planted), ["store_id"], 30).collect())
    assert len(fc) == 2 * 548
    for r in fc.itertuples():
        assert abs(r.cogs - r.revenue * ratio[r.store_id]) <= 0.01 + abs(ratio[r.store_id]) * 0.005
