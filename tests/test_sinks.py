"""Write steps: forecast CSVs per series, month-partitioned report reruns, history table."""

from __future__ import annotations

import glob
import os

import pandas as pd

from storecast.plans import history, reports


def test_monthly_report_rerun_rewrites_nothing(spark, root, scratch):
    out = f"{scratch}/kpi"
    first = reports.write_kpi_report_monthly(spark, root, out)
    assert first == reports.kpi_report_monthly(spark, root).count()
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/month=*/*.parquet")}
    assert reports.write_kpi_report_monthly(spark, root, out) == 0
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{out}/month=*/*.parquet")}
    assert before == after
    stored = spark.read.parquet(out).drop("month")
    fresh = reports.kpi_report_monthly(spark, root)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0


def test_clean_history_table(spark, root, scratch):
    out = f"{scratch}/history"
    history.write_clean_daily_revenue(spark, root, out)
    stored = spark.read.parquet(out)
    fresh = history.clean_daily_revenue(spark, root)
    assert stored.exceptAll(fresh).count() == 0 and fresh.exceptAll(stored).count() == 0
