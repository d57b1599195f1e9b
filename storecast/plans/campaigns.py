"""Revenue on the days of planned campaigns, per product category.

The plan is last time's: every promotion runs again in PLAN_YEAR, moved by whole years. One pooled
model forecasts all categories day by day, whatever is planned, so that adding or removing a
campaign changes no other one's figures.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.expressions import normalize_category
from storecast.operators import seasonal as SZ
from storecast.plans.learned import ForecastCheckError, boost_budget, rounded
from storecast.plans.runs import DATE, BoostedRun
from storecast.plans.seasonal import category_history
from storecast.session import checkpoint_root, scratch_path
from storecast.sources import Tables, write_table
from storecast.sources.releases import publish

PLAN_YEAR = 2023
SERIES = ("category",)


def planned_days(promotions: DataFrame, categories: DataFrame, year: int = PLAN_YEAR) -> DataFrame:
    """``promo_id, category, date`` of every promotion moved to start in ``year``.

    29 February becomes 28 in years without it. A promotion without a category runs for all
    ``categories``; one that ends before it starts has no days.
    """
    months = (F.lit(year) - F.year("start_date")) * 12
    plan = promotions.select(
        "promo_id", normalize_category("applicable_category").alias("only"),
        F.add_months("start_date", months).alias("first"),
        F.add_months("end_date", months).alias("last")).where(F.col("first") <= F.col("last"))
    every = plan.where(F.col("only").isNull()).join(
        F.broadcast(categories.agg(F.collect_set("category").alias("all"))))
    named = plan.where(F.col("only").isNotNull()).withColumn("all", F.array("only"))
    return every.unionByName(named).select("promo_id", F.explode("all").alias("category"), "first",
                                           "last").select(
        "promo_id", "category", F.explode(F.sequence("first", "last")).alias("date")).distinct()


def run_campaign_forecast(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish revenue and cost of goods per campaign, category and day with the fold errors.

    Categories without history have null amounts. Fails, and publishes nothing, unless every
    planned day has exactly one row per campaign and category.
    """
    checkpoint_root(spark)  # boosting cuts its lineage there
    hist = category_history(spark, root).withColumnRenamed("order_date", DATE).cache()
    plan = planned_days(Tables(spark, root).promotions, hist.select("category").distinct()).cache()
    end = plan.agg(F.max("date")).first()[0] or dt.date(PLAN_YEAR, 1, 1)
    run = BoostedRun(hist, None, boost_budget(spark), SERIES)
    run.folds(final=True)  # all at once
    expected = SZ.seasonal_forecast(hist, SERIES, DATE, dt.date(PLAN_YEAR, 1, 1), end)
    forecast = rounded(run.forecast(expected))
    path = publish(spark, out, {
        "errors": partial(write_table, run.errors()),
        "days": lambda path: write_checked(plan.join(forecast, ["category", "date"], "left").select(
            "promo_id", "category", "date", "revenue", "cogs"), plan, path)})
    for held in (hist, plan, run.table, run.predictions):
        held.unpersist()
    return spark.read.parquet(f"{path}/days")


def write_checked(days: DataFrame, plan: DataFrame, path: str) -> None:
    """Write ``days`` and fail unless they are the planned ones, each once."""
    write_table(days, path)
    key = F.count_distinct("promo_id", "category", "date")
    written, different = days.sparkSession.read.parquet(path).agg(F.count(F.lit(1)), key).first()
    if not written == different == plan.count():
        raise ForecastCheckError(f"{written} rows for {different} planned days")


def campaign_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of every product category on the days of next year's planned campaigns."""
    return run_campaign_forecast(spark, root, scratch_path(spark, "campaigns"))
