"""Load job: counts add up, bad rows and copies go, and reports agree on raw and clean tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from storecast.plans import load, reports
from storecast.sources import IDENTITY_COLUMNS, REQUIRED_COLUMNS, TABLES


def test_summary_adds_up(spark, root):
    rows = {r["table_name"]: r for r in load.load_star_schema(spark, root).collect()}
    assert set(rows) == set(TABLES)
    for table, r in rows.items():
        raw = spark.read.parquet(f"{root}/{table}.parquet").count()
        assert r["input_rows"] == raw
        assert r["input_rows"] == r["quarantined_rows"] + r["duplicate_rows"] + r["clean_rows"]
        assert r["duplicate_rows"] >= 0


def test_written_tables(spark, root, scratch):
    summary = {r["table_name"]: r for r in load.run_load_star_schema(spark, root, scratch).collect()}
    for table in TABLES:
        clean = spark.read.parquet(f"{scratch}/clean/{table}.parquet")
        bad = spark.read.parquet(f"{scratch}/quarantine/{table}.parquet")
        assert clean.count() == summary[table]["clean_rows"]
        assert bad.count() == summary[table]["quarantined_rows"]
        for c in REQUIRED_COLUMNS[table]:
            assert clean.where(F.col(c).isNull()).count() == 0
        ident = IDENTITY_COLUMNS.get(table)
        if ident:
            once = clean.where("NOT repeated") if table in load.REPEATS_COUNT else clean
            assert clean.select(*ident).distinct().count() == once.count()
        assert bad.where(F.col("quarantine_reason").isNull()).count() == 0
    for report in (reports.gross_margin_by_month, reports.return_rate_by_category):
        assert sorted(report(spark, f"{scratch}/clean").collect(), key=str) == sorted(
            report(spark, root).collect(), key=str)
