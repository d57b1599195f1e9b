"""Hand-computed cases for the operators, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from storecast.functions import expressions as E
from storecast.operators import features as FT
from storecast.operators import measures as M
from storecast.operators import series as S
from storecast.operators import seasonal as SZ
from storecast.operators import star
from storecast.operators import windows as W
from storecast.plans.features import folds_of

D0 = dt.date(2021, 1, 1)


def _series(spark, values, store=1, start=D0, cogs=None):
    rows = [(store, start + dt.timedelta(days=i), None if v is None else float(v),
             None if cogs is None else float(cogs[i])) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "store_id BIGINT, sale_date DATE, revenue DOUBLE, cogs DOUBLE")


def _col(df, name, order="sale_date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_lags_rolling_and_lag_table(spark):
    df = _series(spark, range(1, 41), cogs=[1] * 40)
    feats = FT.lag_feature_frame(df, ["store_id"], "sale_date").select(
        "*", W.lag_column("revenue", 30, ["store_id"]).alias("rev_lag_30"),
        W.rolling("revenue", 7, ["store_id"], stat="std").alias("std7"))
    row = feats.orderBy("sale_date").collect()[30]
    assert (row["rev_lag_1"], row["rev_lag_7"], row["rev_lag_14"], row["rev_lag_30"]) == \
        (30, 24, 17, 1)
    assert row["rev_roll_mean_7"] == 27 and row["rev_roll_mean_30"] == 15.5
    assert math.isclose(row["std7"], 2.160247, rel_tol=1e-6)
    kept = FT.drop_incomplete(FT.lag_feature_frame(df, ["store_id"], "sale_date"),
                              [*FT.LAG_FEATURES, "revenue", "cogs"])
    assert kept.count() == 10


def test_rolling_needs_a_full_frame(spark):
    df = _series(spark, [1, 2, 4, None, 8, 9, 3, 5])
    means = _col(df.select("sale_date", W.rolling("revenue", 3, ["store_id"]).alias("m")), "m")
    assert [i for i, v in enumerate(means) if v is not None] == [3, 7]
    assert math.isclose(means[3], 2.333333, rel_tol=1e-6)
    assert math.isclose(means[7], 6.666667, rel_tol=1e-6)


def test_impute_forward_then_median(spark):
    df = _series(spark, [0] * 7).withColumn("sessions", F.lit(None).cast("double"))
    values = [None, 1, None, None, None, 5, 9]
    rows = [(1, D0 + dt.timedelta(days=i), 0.0, None if v is None else float(v))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "store_id BIGINT, sale_date DATE, revenue DOUBLE, "
                                     "sessions DOUBLE")
    medians = df.groupBy("store_id").agg(F.median("sessions").alias("sessions_median"))
    out = W.impute_forward(df, ["sessions"], medians, ["store_id"])
    assert _col(out, "sessions") == [5, 1, 1, 1, 1, 5, 9]


def test_first_load_then_null_drop(spark):
    rows = [(1, D0, None, 1.0, dt.datetime(2021, 1, 1, 1)),
            (1, D0, 50.0, 1.0, dt.datetime(2021, 1, 3, 1)),
            (1, D0 + dt.timedelta(days=1), float("nan"), 1.0, dt.datetime(2021, 1, 2)),
            (1, D0 + dt.timedelta(days=2), 7.0, None, dt.datetime(2021, 1, 3)),
            (1, D0 + dt.timedelta(days=2), 7.0, None, dt.datetime(2021, 1, 3))]
    ledger = spark.createDataFrame(rows, "store_id BIGINT, sale_date DATE, revenue DOUBLE, "
                                         "cogs DOUBLE, loaded_at TIMESTAMP")
    hist = S.clean_history(ledger).collect()
    assert [(r["sale_date"], r["revenue"], r["cogs"], r["row_id"]) for r in hist] == \
        [(D0 + dt.timedelta(days=2), 7.0, None, 0)]


def test_geometric_growth_from_annual_totals(spark):
    annual = spark.createDataFrame([(1, 2013, 100.0, 10.0), (1, 2014, 110.0, 0.0),
                                    (1, 2015, 99.0, 5.0), (2, 2016, 50.0, 5.0)],
                                   "store_id BIGINT, year INT, revenue DOUBLE, cogs DOUBLE")
    growth = S.geometric_growth(S.yoy_change(annual, ["store_id"]), annual, ["store_id"])
    rows = {r["store_id"]: r for r in growth.collect()}
    assert math.isclose(rows[1]["growth_revenue"], 0.994987, rel_tol=1e-6)
    assert rows[1]["n_changes"] == 2 and rows[1]["growth_cogs"] is None
    assert rows[2]["n_changes"] == 0 and rows[2]["growth_revenue"] is None


def test_missing_leap_day_factor_is_one(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(730)]
    rows = [(1, d, 100.0, 50.0) for d in days]
    hist = spark.createDataFrame(rows, "store_id BIGINT, sale_date DATE, revenue DOUBLE, cogs DOUBLE")
    fc = SZ.seasonal_forecast(hist, ["store_id"], growth_years=(2021, 2022))
    leap = fc.where(F.col("date") == dt.date(2024, 2, 29)).first()
    assert leap["revenue"] == round(100.0 * 365 / 365, 2)


def test_cost_ratios(spark):
    recent = _series(spark, [100] + [0] * 30, cogs=[80] + [0] * 30)
    r = S.cogs_ratio_recent(recent, ["store_id"], 30).first()
    assert r["ratio"] == 0.8 and r["used_fallback"] is True
    capped = S.cogs_ratio_capped(_series(spark, [100], cogs=[102]), ["store_id"]).first()
    assert (capped["raw_ratio"], capped["ratio"], capped["capped"]) == (1.02, 0.9, True)
    zero = S.cogs_ratio_capped(_series(spark, [0], cogs=[5]), ["store_id"]).first()
    assert zero["raw_ratio"] is None and zero["ratio"] is None and zero["capped"] is False


def test_folds_of_twenty_dates(spark):
    dates = spark.createDataFrame([(D0 + dt.timedelta(days=i),) for i in range(20)],
                                  "sale_date DATE")
    folds = folds_of(dates, 5).where("role = 'valid'").groupBy("fold") \
        .agg(F.min("date").alias("start"), F.count(F.lit(1)).alias("n")).orderBy("fold").collect()
    assert [((r["start"] - D0).days, r["n"]) for r in folds] == \
        [(5, 3), (8, 3), (11, 3), (14, 3), (17, 3)]


def test_round_money_half_even(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (8.345,)], "x DOUBLE")
    assert [r[0] for r in df.select(E.round_money("x")).collect()] == [0.12, 1.0, 8.35]


@pytest.mark.parametrize("day,flags", [
    (dt.date(2023, 1, 1), dict(day_of_week=6, is_weekend=1, is_double_day=1, is_holiday=1,
                               is_women_day=0, is_big_sale=0, is_payday=0)),
    (dt.date(2023, 11, 11), dict(is_weekend=1, is_double_day=1, is_big_sale=1, is_holiday=0,
                                 is_women_day=0, is_payday=0)),
    (dt.date(2023, 3, 8), dict(is_weekend=0, is_women_day=1, is_double_day=0, is_holiday=0,
                               is_big_sale=0, is_payday=0)),
    (dt.date(2024, 2, 28), dict(is_weekend=0, is_double_day=0, is_holiday=0, is_women_day=0,
                                is_big_sale=0, is_payday=0)),
    (dt.date(2024, 2, 29), dict(is_weekend=0, is_double_day=0, is_holiday=0, is_women_day=0,
                                is_big_sale=0, is_payday=1)),
])
def test_calendar_and_shopping_days(spark, day, flags):
    df = spark.createDataFrame([(day,)], "d DATE")
    cols = {**E.calendar_columns("d"), **E.shopping_day_columns("d")}
    row = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert {k: row[k] for k in flags} == flags


def test_date_labels(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 15),)], "d DATE")
    row = df.select(*[c.alias(n) for n, c in E.date_label_columns("d").items()]).first()
    assert tuple(row) == ("January", "Q1", "Jan 2023", "202301")


def test_lead_time_groups_and_late_rate(spark):
    waits = [0, 2, 3, 6, 7, 8, None]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(waits)], "i INT, wait_days INT")
    groups = [r[0] for r in df.orderBy("i").select(E.lead_time_group("wait_days")).collect()]
    labels = [g for _, g in E.LEAD_TIME_GROUPS] + [E.LATE_GROUP]
    assert groups == [labels[0], labels[0], labels[1], labels[2], labels[2], labels[3], None]
    agg = M.delivery_measures(df, []).select(M.late_delivery_rate().alias("r")).first()
    assert math.isclose(agg["r"], 2 / 7)


def test_measures_never_multiply(spark):
    lines = spark.createDataFrame([(1, 10, 2, 5.0, 1.0), (1, 11, 1, 3.0, 1.0),
                                   (1, 12, 1, 2.0, None)],
                                  "order_id BIGINT, product_id BIGINT, quantity INT, "
                                  "unit_price DOUBLE, cogs DOUBLE").withColumn("k", F.lit("a"))
    returns = spark.createDataFrame([(1, 10, 1), (1, 11, 1)],
                                    "order_id BIGINT, product_id BIGINT, return_quantity INT") \
        .withColumn("k", F.lit("a"))
    reviews = spark.createDataFrame([(1, 10, 5), (1, 11, 3)],
                                    "order_id BIGINT, product_id BIGINT, rating INT") \
        .withColumn("k", F.lit("a"))
    both = M.combine([M.line_measures(lines, ["k"]), M.return_measures(returns, ["k"]),
                      M.review_measures(reviews, ["k"])], ["k"]).first()
    assert float(both["revenue"]) == 15.0 and float(both["cogs"]) == 3.0
    assert math.isclose(both["return_rows"] / both["line_rows"], 2 / 3)


def test_conversion_rate_per_region(spark):
    orders = spark.createDataFrame([(1, "N"), (2, "S"), (3, "S"), (4, "S")],
                                   "order_id BIGINT, region STRING")
    counts = M.order_measures(orders, ["region"]).withColumn("sessions", F.lit(100))
    rates = dict(counts.select("region", M.conversion_rate()).collect())
    assert rates == {"N": 0.01, "S": 0.03}


def test_missing_product_counts_in_revenue_only(spark):
    lines = spark.createDataFrame([(1, 10, 2, 5.0), (1, 99, 1, 4.0)],
                                  "order_id BIGINT, product_id BIGINT, quantity INT, "
                                  "unit_price DOUBLE")
    products = spark.createDataFrame([(10, "x", 1.5, 2.0)],
                                     "product_id BIGINT, category STRING, cogs DOUBLE, price DOUBLE")
    priced = star.lookup(lines, star.product_attributes(products), "product_id", ["cogs"])
    row = M.line_measures(priced, []).first()
    assert float(row["revenue"]) == 14.0 and float(row["cogs"]) == 3.0


def test_zip_and_category_normalisation(spark):
    df = spark.createDataFrame([(" 01234",), ("1234",), ("12345",), ("AB12",), (None,)], "z STRING")
    assert [r[0] for r in df.select(E.normalize_zip("z")).collect()] == \
        ["01234", "01234", "12345", "AB12", None]
    cats = spark.createDataFrame([(" Outdoor",), ("outdoor",), ("Outdoor ",)], "c STRING")
    assert {r[0] for r in cats.select(E.normalize_category("c")).collect()} == {"outdoor"}


def test_date_dimension_and_year_filter(spark):
    from storecast.operators.calendar import date_dimension

    dim = date_dimension(spark, dt.date(2012, 7, 4), dt.date(2022, 12, 31))
    assert dim.count() == 3833
    first = dim.orderBy("date").first()
    assert (first["year"], first["month_no"], first["month_name"], first["quarter_label"],
            first["month_year"], first["year_month_sort"]) == (2012, 7, "July", "Q3", "Jul 2012",
                                                               "201207")
    df = _series(spark, [1] * 800, start=dt.date(2020, 12, 1))
    assert S.filter_years(df, (2021, 2021)).count() == 365
    assert S.filter_years(df, [2020, 2022]).count() == 31 + 365
