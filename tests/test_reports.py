"""Report jobs against their DuckDB statements, plus bounds for approximate ones."""

from __future__ import annotations

import math

import pytest
from oracle import assert_matches, duck
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storecast.plans import reports as R

CASES = [
    (R.shipment_wait_days, R.SHIPMENT_WAIT_DAYS_SQL, ["order_id"]),
    (R.late_delivery_rate_by_month, R.LATE_DELIVERY_RATE_BY_MONTH_SQL, ["year_month"]),
    (R.lead_time_group_counts, R.LEAD_TIME_GROUP_COUNTS_SQL, ["region", "lead_time_group"]),
    (R.delivery_days_by_region, R.DELIVERY_DAYS_BY_REGION_SQL, ["region"]),
    (R.daily_order_revenue, R.DAILY_ORDER_REVENUE_SQL, ["order_date"]),
    (R.category_daily_revenue, R.CATEGORY_DAILY_REVENUE_SQL, ["category", "order_date"]),
    (R.gross_margin_by_month, R.GROSS_MARGIN_BY_MONTH_SQL, ["year_month"]),
    (R.revenue_by_promotion, R.REVENUE_BY_PROMOTION_SQL, ["promo_id"]),
    (R.revenue_by_region_category_month, R.REVENUE_BY_REGION_CATEGORY_MONTH_SQL,
     ["region", "category", "year_month"]),
    (R.return_rate_by_category, R.RETURN_RATE_BY_CATEGORY_SQL, ["category"]),
    (R.return_quantity_by_month, R.RETURN_QUANTITY_BY_MONTH_SQL, ["year_month"]),
    (R.avg_rating_by_category, R.AVG_RATING_BY_CATEGORY_SQL, ["category"]),
    (R.conversion_rate_by_region, R.CONVERSION_RATE_BY_REGION_SQL, ["region"]),
    (R.kpi_report_monthly, R.KPI_REPORT_MONTHLY_SQL, ["year_month"]),
    (R.kpi_report_by_region, R.KPI_REPORT_BY_REGION_SQL, ["region"]),
    (R.kpi_report_by_category, R.KPI_REPORT_BY_CATEGORY_SQL, ["category"]),
    (R.stock_value_by_category_month, R.STOCK_VALUE_BY_CATEGORY_MONTH_SQL,
     ["category", "year_month"]),
    (R.payment_mix_by_month, R.PAYMENT_MIX_BY_MONTH_SQL, ["year_month", "payment_method"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), sql, root, key=key, rel=1e-9)


def test_region_revenue_adds_up_to_monthly_total(spark, root):
    fine = R.revenue_by_region_category_month(spark, root).agg({"revenue": "sum"}).first()[0]
    monthly = R.gross_margin_by_month(spark, root).agg({"revenue": "sum"}).first()[0]
    assert fine == monthly


def test_approx_daily_conversion_within_five_percent(spark, root):
    got = {r["date"]: r for r in R.approx_daily_conversion(spark, root).collect()}
    exact = duck(root).execute(R.APPROX_DAILY_CONVERSION_EXACT_SQL).fetchall()
    assert len(got) == len(exact)
    for date, orders, sessions in exact:
        row = got[date]
        assert row["sessions"] == sessions
        if orders == 0:
            assert row["orders_approx"] == 0
        else:
            assert abs(row["orders_approx"] - orders) <= 0.05 * orders
        expected_rate = 0.0 if sessions == 0 else row["orders_approx"] / sessions
        assert math.isclose(row["conversion_rate"], expected_rate, rel_tol=1e-12)


def test_approx_wait_quantiles_rank_error(spark, root):
    ships = R.shipment_wait_days(spark, root)
    exact = duck(root).execute(R._with(
        "SELECT region, list(wait_days ORDER BY wait_days) FROM ships "
        "WHERE wait_days IS NOT NULL GROUP BY region")).fetchall()
    waits = {region: values for region, values in exact}
    got = R.approx_wait_day_quantiles(spark, root).collect()
    assert len(got) == len(waits)
    assert ships.count() >= sum(len(v) for v in waits.values())
    for row in got:
        values = waits[row["region"]]
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            lo = max(1, math.floor(target - 0.01 * n))
            hi = min(n, math.ceil(target + 0.01 * n))
            assert row[name] in set(values[lo - 1:hi]), (row["region"], name)


def test_stock_takes_the_latest_snapshot_once(spark, root_sf001, scratch):
    """Snapshots made up for the test: a copy and a mid-month correction of one product."""
    for table in ("products", "stock_snapshots"):
        spark.read.parquet(f"{root_sf001}/{table}.parquet").createOrReplaceTempView(table)
    product = spark.sql("SELECT product_id, category, price FROM products "
                        "WHERE price IS NOT NULL ORDER BY product_id LIMIT 1").first()
    spark.table("products").where(f"product_id = {product.product_id}").limit(1) \
        .write.parquet(f"{scratch}/products.parquet")
    spark.sql("SELECT * FROM stock_snapshots LIMIT 1").selectExpr(
        "explode(array(struct(date'2023-05-15' AS day, 90 AS stock, 4 AS sold),"
        "              struct(date'2023-05-31' AS day, 70 AS stock, 6 AS sold),"
        "              struct(date'2023-05-31' AS day, 70 AS stock, 6 AS sold))) AS made", "*") \
        .withColumns({"snapshot_date": F.col("made.day"), "stock_on_hand": F.col("made.stock"),
                      "units_sold": F.col("made.sold"), "stockout_flag": F.lit(0),
                      "product_id": F.lit(product.product_id)}).drop("made") \
        .write.parquet(f"{scratch}/stock_snapshots.parquet")
    row = R.stock_value_by_category_month(spark, scratch).first()
    assert (row.snapshots, row.stock_on_hand, row.units_sold) == (2, 70, 10)
    assert row.stock_value == 70 * product.price


def test_region_report_is_written_once(spark, root_sf001, scratch):
    R.write_kpi_report_by_region(spark, root_sf001, f"{scratch}/regions")
    with pytest.raises(AnalysisException):
        R.write_kpi_report_by_region(spark, root_sf001, f"{scratch}/regions")
    stored = spark.read.parquet(f"{scratch}/regions")
    assert sorted(stored.collect(), key=str) == sorted(
        R.kpi_report_by_region(spark, root_sf001).collect(), key=str)
