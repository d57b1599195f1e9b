"""Sales questions across facts: promotions, returning customers, ledger gaps, stock cover.

Lines are summed per order before they meet the current orders wherever no product or
promotion attribute is asked for, so that one partial row per order crosses the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.expressions import null_divide, year_month
from storecast.operators import measures as M
from storecast.operators import star
from storecast.operators.calendar import date_dimension
from storecast.plans.history import HISTORY_CTE, history
from storecast.plans.star import CURRENT_ORDERS_CTE, PRODUCTS_CTE
from storecast.sources import Tables

# Days that the ledger and the orders are compared on.
FIRST_DAY, LAST_DAY = dt.date(2012, 7, 4), dt.date(2022, 12, 31)
# Year whose demand the stock has to cover, and its days.
DEMAND_YEAR, DEMAND_DAYS = 2022, 365


def _dated_orders(t: Tables, *cols: str) -> DataFrame:
    return star.current_orders(t.shop_orders, with_count=False, cols=["order_date", *cols]) \
        .select("order_id", "order_date", *cols)


def _revenue_per_order(t: Tables) -> DataFrame:
    """Lines and their revenue per order; null where no line has a price."""
    return t.order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def promotion_uplift_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and lines with and without a valid promotion per category and order month.

    A known promotion only counts on orders within its own dates; other orders that name it
    are kept apart as out of range. ``uplift`` compares the mean revenue of a promoted line
    with that of a plain one.
    """
    t = Tables(spark, root)
    promotions = t.promotions.select("promo_id", "start_date", "end_date",
                                     F.lit(True).alias("known"))
    lines = t.order_lines.select("order_id", "product_id", "promo_id",
                                 (F.col("quantity") * F.col("unit_price")).alias("amount"))
    lines = star.lookup(lines, star.product_attributes(t.products), "product_id", ["category"])
    lines = star.lookup(lines, promotions, "promo_id", ["start_date", "end_date", "known"])
    lines = star.lookup(lines, _dated_orders(t), "order_id", ["order_date"])
    kind = F.when(F.col("known") & F.col("order_date").between(F.col("start_date"),
                                                               F.col("end_date")), "promo") \
        .when(F.col("known"), "out_of_range").otherwise("plain")
    totals = []
    for name in ("promo", "out_of_range", "plain"):
        totals += [F.count_if(F.col("kind") == name).alias(f"{name}_lines"),
                   F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("amount"))), F.lit(0))
                   .cast(M.MONEY).alias(f"{name}_revenue")]
    report = lines.select("category", year_month("order_date").alias("year_month"),
                          kind.alias("kind"), "amount").groupBy("category", "year_month").agg(*totals)
    return report.withColumn("uplift", null_divide(
        null_divide("promo_revenue", "promo_lines"),
        null_divide("plain_revenue", "plain_lines")) - 1)


PROMOTION_UPLIFT_BY_CATEGORY_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {PRODUCTS_CTE},
kinds AS (
  SELECT p.category, strftime(o.order_date, '%Y%m') AS year_month,
         l.quantity * l.unit_price AS amount,
         CASE WHEN m.promo_id IS NULL THEN 'plain'
              WHEN o.order_date BETWEEN m.start_date AND m.end_date THEN 'promo'
              ELSE 'out_of_range' END AS kind
  FROM order_lines l LEFT JOIN prod p USING (product_id) LEFT JOIN cur o USING (order_id)
  LEFT JOIN promotions m ON m.promo_id = l.promo_id),
sums AS (
  SELECT category, year_month,
         count(*) FILTER (kind = 'promo') AS promo_lines,
         coalesce(sum(amount) FILTER (kind = 'promo'), 0)::DECIMAL(38,2) AS promo_revenue,
         count(*) FILTER (kind = 'out_of_range') AS out_of_range_lines,
         coalesce(sum(amount) FILTER (kind = 'out_of_range'), 0)::DECIMAL(38,2)
           AS out_of_range_revenue,
         count(*) FILTER (kind = 'plain') AS plain_lines,
         coalesce(sum(amount) FILTER (kind = 'plain'), 0)::DECIMAL(38,2) AS plain_revenue
  FROM kinds GROUP BY ALL)
SELECT *, CASE WHEN promo_lines > 0 AND plain_lines > 0 AND plain_revenue <> 0
               THEN (promo_revenue::DOUBLE / promo_lines)
                    / (plain_revenue::DOUBLE / plain_lines) - 1 END AS uplift
FROM sums"""


def customer_retention_by_cohort(spark: SparkSession, root: str) -> DataFrame:
    """How many customers order again, and what they spend, by months since their first order.

    Orders are summed per customer and month first, so a customer's window holds at most one
    row a month, however many orders they place.
    """
    t = Tables(spark, root)
    orders = _dated_orders(t, "customer_id").where(F.col("order_date").isNotNull())
    monthly = star.lookup(orders, _revenue_per_order(t), "order_id", ["revenue"]).groupBy(
        "customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cohorts = monthly.withColumn("cohort", first).groupBy(
        year_month("cohort").alias("cohort_month"),
        F.months_between("month", "cohort").cast("int").alias("month_number")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(M.MONEY).alias("revenue"))
    size = F.max(F.when(F.col("month_number") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month_number", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "revenue")


CUSTOMER_RETENTION_BY_COHORT_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
dated AS (SELECT order_id, customer_id, order_date,
                 min(order_date) OVER (PARTITION BY customer_id) AS first_date
          FROM cur WHERE order_date IS NOT NULL),
paid AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_lines GROUP BY 1),
sizes AS (SELECT strftime(first_date, '%Y%m') AS cohort_month,
                 count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1)
SELECT cohort_month,
       ((year(order_date) - year(first_date)) * 12 + month(order_date) - month(first_date))::INTEGER
         AS month_number,
       any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id)::DOUBLE / any_value(cohort_size) AS retention,
       count(*) AS orders, coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
FROM dated LEFT JOIN paid USING (order_id)
JOIN sizes ON cohort_month = strftime(first_date, '%Y%m')
GROUP BY 1, 2"""


def sales_reconciliation_by_day(spark: SparkSession, root: str, first: dt.date = FIRST_DAY,
                                last: dt.date = LAST_DAY) -> DataFrame:
    """The revenue ledger beside the order lines for every calendar day.

    Days on which nothing was sold are listed too. Whatever is undated or outside the days
    from ``first`` to ``last`` is summed in the row without a date, so no money is lost.
    """
    t = Tables(spark, root)

    def day(column: str):
        return F.when(F.col(column).between(F.lit(first), F.lit(last)), F.col(column)).alias("date")

    ledger = history(spark, root).groupBy(day("sale_date")).agg(
        F.count_distinct("store_id").alias("stores"), F.sum("revenue").alias("ledger_revenue"))
    orders = star.lookup(_revenue_per_order(t), _dated_orders(t), "order_id", ["order_date"]) \
        .groupBy(day("order_date")).agg(F.sum("line_count").alias("line_count"),
                                        F.sum("revenue").cast(M.MONEY).alias("order_revenue"))
    both = M.combine([date_dimension(spark, first, last).select("date"), ledger, orders], ["date"])
    in_ledger, in_orders = F.col("stores") > 0, F.col("line_count") > 0
    return both.fillna(0, ["stores", "line_count"]).select(
        "date", year_month("date").alias("year_month"), "stores", "ledger_revenue", "line_count",
        "order_revenue",
        (F.col("ledger_revenue") - F.col("order_revenue").cast("double")).alias("difference"),
        F.when(in_ledger & in_orders, "both").when(in_ledger, "ledger only")
        .when(in_orders, "orders only").otherwise("neither").alias("status"))


SALES_RECONCILIATION_BY_DAY_SQL = f"""
WITH {HISTORY_CTE}, {CURRENT_ORDERS_CTE},
days AS (SELECT unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
           AS date),
ledger AS (SELECT d.date, count(DISTINCT store_id) AS stores, sum(revenue) AS ledger_revenue
           FROM hist LEFT JOIN days d ON d.date = sale_date GROUP BY 1),
sold AS (SELECT d.date, count(*) AS line_count, sum(quantity * unit_price) AS order_revenue
         FROM order_lines LEFT JOIN cur USING (order_id) LEFT JOIN days d ON d.date = order_date
         GROUP BY 1),
keys AS (SELECT date FROM days UNION SELECT date FROM ledger UNION SELECT date FROM sold)
SELECT k.date, strftime(k.date, '%Y%m') AS year_month, coalesce(stores, 0) AS stores,
       ledger_revenue, coalesce(line_count, 0) AS line_count,
       order_revenue::DECIMAL(38,2) AS order_revenue,
       ledger_revenue - order_revenue::DOUBLE AS difference,
       CASE WHEN stores > 0 AND line_count > 0 THEN 'both' WHEN stores > 0 THEN 'ledger only'
            WHEN line_count > 0 THEN 'orders only' ELSE 'neither' END AS status
FROM keys k LEFT JOIN ledger l ON l.date IS NOT DISTINCT FROM k.date
LEFT JOIN sold s ON s.date IS NOT DISTINCT FROM k.date"""


def stock_cover_by_product(spark: SparkSession, root: str, year: int = DEMAND_YEAR,
                           days: int = DEMAND_DAYS) -> DataFrame:
    """Days that each product's latest stock lasts at the demand of ``year``.

    The latest snapshot of every warehouse counts once. Without demand there is no cover.
    """
    t = Tables(spark, root)
    stock = t.stock_snapshots.groupBy("product_id", "warehouse_id").agg(
        F.max_by("stock_on_hand", "snapshot_date").alias("stock_on_hand"),
        F.max("snapshot_date").alias("snapshot_date")).groupBy("product_id").agg(
        F.max("snapshot_date").alias("snapshot_date"),
        F.sum("stock_on_hand").alias("stock_on_hand"))
    ordered = _dated_orders(t).where(F.year("order_date") == year).select("order_id")
    demand = t.order_lines.select("order_id", "product_id", "quantity").join(ordered, "order_id") \
        .groupBy("product_id").agg(F.sum("quantity").alias("units"))
    stock = star.lookup(star.lookup(stock, demand, "product_id", ["units"]),
                        star.product_attributes(t.products), "product_id", ["category"])
    daily = F.coalesce("units", F.lit(0)) / days
    return stock.withColumn("daily_units", daily).select(
        "product_id", "category", "snapshot_date", "stock_on_hand", "daily_units",
        F.when(F.col("daily_units") > 0, F.col("stock_on_hand") / F.col("daily_units"))
        .alias("days_of_cover"))


STOCK_COVER_BY_PRODUCT_SQL = f"""
WITH {CURRENT_ORDERS_CTE}, {PRODUCTS_CTE},
latest AS (SELECT DISTINCT product_id, warehouse_id, snapshot_date, stock_on_hand
           FROM stock_snapshots s
           WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots m
                                  WHERE m.product_id = s.product_id
                                    AND m.warehouse_id = s.warehouse_id)),
stock AS (SELECT product_id, max(snapshot_date) AS snapshot_date,
                 sum(stock_on_hand)::BIGINT AS stock_on_hand FROM latest GROUP BY 1),
demand AS (SELECT product_id, sum(quantity) / {DEMAND_DAYS}.0 AS daily_units
           FROM order_lines JOIN cur USING (order_id)
           WHERE year(order_date) = {DEMAND_YEAR} GROUP BY 1)
SELECT s.product_id, p.category, s.snapshot_date, s.stock_on_hand,
       coalesce(d.daily_units, 0)::DOUBLE AS daily_units,
       CASE WHEN d.daily_units > 0 THEN s.stock_on_hand / d.daily_units::DOUBLE END AS days_of_cover
FROM stock s LEFT JOIN demand d USING (product_id) LEFT JOIN prod p USING (product_id)"""
