"""Sales questions and free slices against their DuckDB statements and totals."""

from __future__ import annotations

import pytest
from oracle import assert_matches

from storecast.plans import reports, sales, slices

CASES = [
    (sales.promotion_uplift_by_category, sales.PROMOTION_UPLIFT_BY_CATEGORY_SQL,
     ["category", "year_month"]),
    (sales.customer_retention_by_cohort, sales.CUSTOMER_RETENTION_BY_COHORT_SQL,
     ["cohort_month", "month_number"]),
    (sales.sales_reconciliation_by_day, sales.SALES_RECONCILIATION_BY_DAY_SQL, ["date"]),
    (sales.stock_cover_by_product, sales.STOCK_COVER_BY_PRODUCT_SQL, ["product_id"]),
    (slices.measure_report, slices.APP_MEASURES_BY_SEGMENT_MONTH_SQL, ["segment", "year_month"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_result_matches_sql(spark, root, job, sql, key):
    assert_matches(job(spark, root), sql, root, key=key)


def test_no_money_is_lost(spark, root):
    def total(df, column):
        return df.agg({column: "sum"}).first()[0]

    lines = total(reports.gross_margin_by_month(spark, root), "revenue")
    uplift = sales.promotion_uplift_by_category(spark, root)
    assert lines == sum(total(uplift, f"{k}_revenue") for k in ("promo", "out_of_range", "plain"))
    assert lines == total(sales.sales_reconciliation_by_day(spark, root), "order_revenue")


def test_slice_without_filter_agrees_with_the_monthly_report(spark, root):
    columns = ["year_month", "revenue", "orders", "sessions", "conversion_rate", "return_rate",
               "avg_rating", "late_delivery_rate"]
    monthly = reports.kpi_report_monthly(spark, root).where("line_rows > 0").select(*columns)
    free = {r.year_month: r for r in slices.measure_report(spark, root, ["year_month"], {})
            .select(*columns).collect()}
    for row in monthly.collect():
        assert free[row.year_month] == pytest.approx(row)


def test_unreached_groupings_keep_the_total(spark, root):
    rows = slices.measure_report(spark, root, ["size"], {"category": ["outdoor"]}).collect()
    assert len({(r.orders, r.sessions) for r in rows}) <= 1
    with pytest.raises(ValueError):
        slices.measure_report(spark, root, ["shoe_size"])
