"""Learned forecasts of the stores: calendar forest, lag forest and boosted trees.

Each is one pooled model over all stores' rows. Fits are made when first asked for and
kept per session, so that queries on errors, importances, attributions and forecasts share them.
They belong to the input files as they were: when these change, the old fits are released and
made anew.

The boosting budget can be set per session with the Spark conf keys
``spark.storecast.boost.maxRounds`` and ``spark.storecast.boost.patience``; both default to
2000 rounds and a patience of 100.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.expressions import round_money
from storecast.operators import models as MD
from storecast.operators.seasonal import horizon_rows
from storecast.plans.history import KEYS, history
from storecast.plans.runs import BoostedRun, ForestRun, calendar_forecast, fit_calendar_forest
from storecast.plans.seasonal import HORIZON_DAYS, forecast_checks_of
from storecast.session import checkpoint_root, scratch_path
from storecast.sources import Tables, table_path, write_forecast, write_table
from storecast.sources.releases import publish
from storecast.sources.tables import stored_files

log = logging.getLogger(__name__)

_RUNS: dict = {}  # by application, stage and folder: the input's files and what was made of them
_LOCKS: dict = {}
_LOCK = threading.Lock()


def boost_budget(spark: SparkSession) -> tuple[int, int]:
    """(max rounds, patience) of early-stopped boosting for this session."""
    rounds = int(spark.conf.get("spark.storecast.boost.maxRounds", str(MD.MAX_ROUNDS)))
    patience = int(spark.conf.get("spark.storecast.boost.patience", str(MD.PATIENCE)))
    return rounds, patience


def cached_run(spark: SparkSession, name: str, root: str, build, *extra):
    # Long fits write their predictions into the shared folder, which keeps their lineage short.
    checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, name, root.rstrip("/"), *extra)
    files = [stored_files(spark, table_path(root, t)) for t in ("daily_revenue", "site_traffic")]
    with _LOCK:
        lock = _LOCKS.setdefault(key, threading.Lock())
    with lock:
        made_from, run = _RUNS.get(key, (None, None))
        if made_from != files:
            _release(run)
            run = build()
            _RUNS[key] = files, run
        return run


def _release(run) -> None:
    """Free the cached tables that a run holds."""
    for held in (run, *getattr(run, "__dict__", {}).values()):
        if isinstance(held, DataFrame):
            held.unpersist()


def release_runs() -> None:
    """Forget all fits of this process and free their cached tables."""
    while _RUNS:
        _release(_RUNS.popitem()[1][1])


def rounded(forecast: DataFrame) -> DataFrame:
    """Both amounts rounded half to even to two decimals."""
    return forecast.withColumns({c: round_money(c) for c in ("revenue", "cogs")})


# --- calendar forest ------------------------------------------------------------------------

def calendar_forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast each store's horizon revenue with a forest on seven calendar features;
    cost of goods from the whole-history ratio."""
    hist = history(spark, root)
    model = cached_run(spark, "calendar_forest", root, lambda: fit_calendar_forest(hist))
    return rounded(calendar_forecast(model, hist, horizon_rows(hist, KEYS)))


def write_calendar_forest_forecast(spark: SparkSession, root: str, out: str) -> None:
    write_forecast(calendar_forest_forecast(spark, root), out, KEYS)


# --- lag forest -------------------------------------------------------------------------

def lag_forest_run(spark: SparkSession, root: str) -> ForestRun:
    """The lag forest's training table and fits, kept per session and input."""
    return cached_run(spark, "lag_forest", root, lambda: ForestRun(history(spark, root)))


def lag_forest_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """One-day-ahead MAE of the lag forest per fold, and their unweighted mean."""
    return lag_forest_run(spark, root).errors()


def forest_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top features of the refitted lag forest by normalised impurity importance."""
    return lag_forest_run(spark, root).importances()


def forest_shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Shapley attributions of the refitted lag forest for the first 200 training rows."""
    return lag_forest_run(spark, root).attributions


def lag_forest_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Horizon forecast of the lag forest; cost of goods from the last 30 rows' ratio."""
    return rounded(lag_forest_run(spark, root).forecast())


def run_lag_forest_forecast(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the lag forest's forecast, fold errors, importances and attributions together.

    Returns the continuity checks; a gap between history and horizon only warns.
    """
    run, forecast = lag_forest_run(spark, root), lag_forest_forecast(spark, root)
    checks = forecast_checks_of(history(spark, root), forecast)
    for row in checks.where(F.col("continuity") != "ok").collect():
        log.warning("store %s: %s gap of %s days before the horizon", row["store_id"],
                    row["continuity"], row["gap_days"])
    publish(spark, out, {
        "forecast": lambda path: write_forecast(forecast, path, KEYS),
        "errors": partial(write_table, run.errors()),
        "importances": partial(write_table, run.importances()),
        "attributions": partial(write_table, run.attributions)})
    return checks


def lag_forest_release(spark: SparkSession, root: str) -> DataFrame:
    """The lag forest job with its checks and explanations, in a new scratch release."""
    run_lag_forest_forecast(spark, root, scratch_path(spark, "lag-forest"))
    return lag_forest_forecast(spark, root)


# --- boosted model ----------------------------------------------------------------------

def boosted_run(spark: SparkSession, root: str) -> BoostedRun:
    """The boosted model's training table and fits, kept per session, budget and input."""
    budget = boost_budget(spark)
    return cached_run(spark, "boosted", root, lambda: BoostedRun(
        history(spark, root), Tables(spark, root).site_traffic, budget), *budget)


def boosted_best_round(spark: SparkSession, root: str) -> DataFrame:
    """Early stopping per fold: best round, rounds built and the best validation loss."""
    return boosted_run(spark, root).best_rounds()


def boosted_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE and R² of the early-stopped boosted model per fold, and their means."""
    return boosted_run(spark, root).errors()


def boosted_gain_importance(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 features of the final boosted model by average gain per split."""
    return boosted_run(spark, root).importances()


def boosted_shap_values(spark: SparkSession, root: str) -> DataFrame:
    """Shapley attributions of the final boosted model for every training row (log units)."""
    return boosted_run(spark, root).attributions


def boosted_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Horizon forecast of the boosted model with the capped 90-row cost ratio.

    Fails unless every store of the history has all horizon days and every row has a margin.
    """
    forecast = rounded(boosted_run(spark, root).forecast()).cache()
    check_forecast(forecast, history(spark, root).select("store_id").distinct())
    return forecast


class ForecastCheckError(RuntimeError):
    """Raised when a forecast misses horizon rows or has a row without margin."""


def check_forecast(forecast: DataFrame, series: DataFrame | None = None,
                   horizon_days: int = HORIZON_DAYS, keys: Sequence[str] = KEYS) -> None:
    """Fail unless each series has ``horizon_days`` rows and every revenue > cogs.

    ``series`` lists the series that must be there; one without any forecast row fails too.
    """
    found = forecast.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(~has_margin()).alias("fail"))
    if series is not None:
        found = series.join(found, list(keys), "left").fillna(0, ["rows", "fail"])
    bad = found.where((F.col("rows") != horizon_days) | (F.col("fail") > 0))
    examples = bad.limit(20).collect()
    if examples:
        raise ForecastCheckError(f"forecast checks failed: {[r.asDict() for r in examples]}")


def has_margin() -> Column:
    """Whether a row's revenue is above its cost of goods; a null counts as failure."""
    return F.coalesce(F.col("revenue") > F.col("cogs"), F.lit(False))


def written_if_possible(attributions) -> dict:
    """The attributions as a part of a release; a failure to make them is reported, not fatal."""
    def write(path: str) -> None:
        try:
            write_table(attributions(), path)
        except Exception as exc:
            log.warning("attributions failed: %s", exc)

    return {"attributions": write}


def run_boosted_forecast(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the boosted forecast, fold errors, importances and attributions together.

    A forecast that fails its checks publishes nothing, and the last release stays.
    """
    run = boosted_run(spark, root)
    run.folds(final=True)  # all at once: the forecast alone would only need the last one
    forecast = boosted_forecast(spark, root)
    publish(spark, out, {
        "forecast": lambda path: write_forecast(forecast, path, KEYS),
        "errors": partial(write_table, run.errors()),
        "importances": partial(write_table, run.importances()),
        **written_if_possible(lambda: run.attributions)})
    return forecast


def boosted_release(spark: SparkSession, root: str) -> DataFrame:
    """The boosted job with its checks and explanations, in a new scratch release."""
    return run_boosted_forecast(spark, root, scratch_path(spark, "boosted"))


# --- reports over both models -------------------------------------------------------------

def cv_errors_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validation errors of both learned forecasts per model, fold and store."""
    made = MD.side_by_side(spark, lag_forest=lambda: lag_forest_run(spark, root).predictions,
                           boosted=lambda: boosted_run(spark, root).predictions)
    parts = [predictions.select(F.lit(name).alias("model"), "fold", "store_id", "revenue",
                                "prediction") for name, predictions in made.items()]
    pred = parts[0].unionByName(parts[1])
    err = F.abs(F.col("revenue") - F.col("prediction"))
    return pred.groupBy("model", "fold", "store_id").agg(
        F.count(F.lit(1)).alias("valid_rows"), F.avg(err).alias("mae"),
        MD.mape("revenue", "prediction").alias("mape"))


def shap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Features of each model ranked by mean absolute attribution."""
    made = MD.side_by_side(spark, lag_forest=lambda: forest_shap_values(spark, root),
                           boosted=lambda: boosted_shap_values(spark, root))
    parts = [values.select(F.lit(name).alias("model"), "feature", "shap")
             for name, values in made.items()]
    both = parts[0].unionByName(parts[1])
    agg = both.groupBy("model", "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    w = Window.partitionBy("model") \
        .orderBy(F.desc("mean_abs_shap"), "feature")
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))

