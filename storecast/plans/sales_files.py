"""Forecast a single series from a sales file for the days of a horizon file.

For users who have no store tables: two CSV files are enough. The model is the boosted one
without web traffic. The horizon file's revenue stands in for what isn't known yet when lags and
rolling statistics reach into the horizon, and its order is the order of the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.plans.learned import (ForecastCheckError, boost_budget, has_margin, rounded,
                                     written_if_possible)
from storecast.plans.runs import DATE, BoostedRun
from storecast.session import checkpoint_root
from storecast.sources import write_table
from storecast.sources.csv_files import read_sales_csv, write_sales_csv
from storecast.sources.releases import publish

SERIES = ("series",)


def sales_series(sales: DataFrame) -> DataFrame:
    """The file's rows as one series: amounts added up per day, days without revenue left out."""
    return (sales.groupBy(F.lit(0).alias("series"), F.col("date").alias(DATE))
            .agg(F.sum("revenue").alias("revenue"), F.sum("cogs").alias("cogs"))
            .where(F.col("revenue").isNotNull()))


def check_rows(forecast: DataFrame, horizon: DataFrame) -> None:
    """Fail unless every horizon row has one forecast row, with revenue above cost of goods."""
    wanted, days = horizon.agg(F.count(F.lit(1)), F.count_distinct("date")).first()
    found, bad = forecast.agg(F.count(F.lit(1)), F.count_if(~has_margin())).first()
    if wanted != days or found != wanted or bad:
        raise ForecastCheckError(f"{found} forecast rows for {wanted} horizon rows with {days} "
                                 f"different days; {bad} rows without margin")


def run_sales_file_forecast(spark: SparkSession, sales_path: str, horizon_path: str,
                            out: str) -> DataFrame:
    """Forecast the horizon file's days and publish forecast, errors and explanations together.

    Returns ``row_id, date, revenue, cogs`` with a row per row of the horizon file. Bad input or a
    forecast that fails its checks publishes nothing.
    """
    checkpoint_root(spark)  # boosting cuts its lineage there
    sales, horizon = read_sales_csv(spark, sales_path), read_sales_csv(spark, horizon_path)
    run = BoostedRun(sales_series(sales), None, boost_budget(spark), SERIES)
    run.folds(final=True)  # all at once
    days = horizon.select(F.lit(0).alias("series"), "date", "revenue")
    forecast = rounded(run.forecast(days)).join(horizon.select("row_id", "date"), "date").select(
        F.col("row_id").cast("int").alias("row_id"), "date", "revenue", "cogs").cache()
    check_rows(forecast, horizon)
    path = publish(spark, out, {
        "rows": partial(write_table, forecast),
        "forecast": partial(write_sales_csv, forecast),
        "errors": partial(write_table, run.errors()),
        "importances": partial(write_table, run.importances()),
        **written_if_possible(lambda: run.attributions)})
    for held in (forecast, run.table, run.predictions, run.attributions):
        held.unpersist()
    return spark.read.parquet(f"{path}/rows")
