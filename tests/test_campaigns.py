"""Planned campaigns: days moved by whole years, and equal figures for equal category and date."""

from __future__ import annotations

import datetime as dt

from conftest import data_root

from storecast.plans import campaigns


def test_planned_days(spark):
    """Made-up promotions: a leap day, a year end, and one whose end comes first."""
    rows = [("A", dt.date(2020, 2, 28), dt.date(2020, 2, 29), " Outdoor "),
            ("B", dt.date(2021, 12, 31), dt.date(2022, 1, 1), None),
            ("C", dt.date(2021, 5, 2), dt.date(2021, 5, 1), None)]
    plan = campaigns.planned_days(
        spark.createDataFrame(rows, "promo_id string, start_date date, end_date date, "
                                    "applicable_category string"),
        spark.createDataFrame([("outdoor",), ("casual",)], "category string"))
    assert sorted(map(tuple, plan.collect())) == [
        ("A", "outdoor", dt.date(2023, 2, 28)),
        *[("B", c, d) for c in ("casual", "outdoor")
          for d in (dt.date(2023, 12, 31), dt.date(2024, 1, 1))]]


def test_campaigns_share_figures(spark, scratch):
    spark.conf.set("spark.storecast.boost.maxRounds", "4")
    spark.conf.set("spark.storecast.boost.patience", "2")
    try:
        got = campaigns.run_campaign_forecast(spark, data_root("sf0.001"), scratch).toPandas()
    finally:
        spark.conf.unset("spark.storecast.boost.maxRounds")
        spark.conf.unset("spark.storecast.boost.patience")
    assert len(got) and not got.duplicated(["promo_id", "category", "date"]).any()
    assert (got.groupby(["category", "date"])["revenue"].nunique(dropna=False) == 1).all()
    known = got.dropna(subset=["revenue"])
    assert len(known) and (known["cogs"] <= 0.9 * known["revenue"] + 0.01).all()
    assert spark.read.parquet(f"{scratch}/v=1/errors").count() == 6
