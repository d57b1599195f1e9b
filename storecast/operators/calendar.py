"""The date dimension of the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.expressions import date_label_columns


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` (both included): date, year, month
    number and the labels 'January', 'Q1', 'Jan 2023' and the sort key '202301'."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("date"))
    labels = date_label_columns("date")
    return days.select("date", F.year("date").alias("year"), F.month("date").alias("month_no"),
                       *[c.alias(n) for n, c in labels.items()])
