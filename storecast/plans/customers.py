"""Questions about customers and their baskets: value scores and products bought together."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.operators import measures as M
from storecast.operators import star
from storecast.plans.star import CURRENT_ORDERS_CTE
from storecast.sources import Tables

LAST_DAY = dt.date(2022, 12, 31)
SCORES = 5
# Values that are ranked together; a bucket of so many whole units has 100 times as many at most.
BUCKET = 1000


def _score_cuts(values: dict[str, Column], customers: DataFrame) -> Column:
    """By name of each value, the SCORES - 1 values that a customer must exceed for a higher score.

    Customers are counted per value first. Buckets of values are put in order, then the values
    within each bucket, so that no task sorts all customers.
    """
    each = F.array(*[F.struct(F.lit(name).alias("name"), value.cast(M.MONEY).alias("value"))
                     for name, value in values.items()])
    counts = customers.select(F.inline(each)).groupBy(
        "name", F.floor(F.col("value") / BUCKET).alias("bucket"), "value").agg(
        F.count(F.lit(1)).alias("n"))
    by_name = Window.partitionBy("name")
    before = (Window.unboundedPreceding, -1)
    buckets = counts.groupBy("name", "bucket").agg(F.sum("n").alias("size")).select(
        "name", "bucket", F.sum("size").over(by_name).alias("total"),
        F.coalesce(F.sum("size").over(by_name.orderBy("bucket").rowsBetween(*before)), F.lit(0))
        .alias("lower"))
    within = Window.partitionBy("name", "bucket").orderBy("value").rowsBetween(*before)
    smaller = F.col("lower") + F.coalesce(F.sum("n").over(within), F.lit(0))
    ranked = counts.join(buckets, ["name", "bucket"]).withColumn("smaller", smaller)
    return ranked.agg(F.struct(*[F.array(*[
        F.max(F.when((F.col("name") == name) & (F.col("smaller") * SCORES < F.col("total") * k),
                     F.col("value"))) for k in range(1, SCORES)]).alias(name)
        for name in values])).scalar()


def customer_value_scores(spark: SparkSession, root: str, today: dt.date = LAST_DAY) -> DataFrame:
    """How recently, how often and for how much every customer orders, each scored from 1 to 5.

    A score tells in which fifth of all customers one lies, 5 being the best. Equal values score
    equally. Undated orders don't count; orders without priced lines add no revenue.
    """
    t = Tables(spark, root)
    orders = star.current_orders(t.shop_orders, with_count=False, cols=["order_date", "customer_id"]) \
        .where(F.col("order_date").isNotNull())
    paid = t.order_lines.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    customers = star.lookup(orders, paid, "order_id", ["revenue"]).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(M.MONEY).alias("revenue"))
    values = {"recency_score": F.unix_date("last_order_date"), "frequency_score": F.col("orders"),
              "revenue_score": F.col("revenue")}
    scored = customers.withColumn("cuts", _score_cuts(values, customers))
    return scored.select(
        "customer_id", "last_order_date",
        F.date_diff(F.lit(today), "last_order_date").alias("days_since"), "orders", "revenue",
        *[sum(((value > F.col("cuts")[name][k]).cast("int") for k in range(SCORES - 1)), F.lit(1))
          .alias(name) for name, value in values.items()])


CUSTOMER_VALUE_SCORES_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
paid AS (SELECT order_id, sum(quantity * unit_price) AS revenue FROM order_lines GROUP BY 1),
customers AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS orders,
         coalesce(sum(revenue), 0)::DECIMAL(38,2) AS revenue
  FROM cur LEFT JOIN paid USING (order_id) WHERE order_date IS NOT NULL GROUP BY 1)
SELECT customer_id, last_order_date,
       (DATE '{LAST_DAY}' - last_order_date)::INTEGER AS days_since, orders, revenue,
       (1 + {SCORES} * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INTEGER
         AS recency_score,
       (1 + {SCORES} * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER
         AS frequency_score,
       (1 + {SCORES} * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER
         AS revenue_score
FROM customers"""


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    Several lines of a product in one order count once. ``lift`` is 1 where two products meet as
    often as their own frequencies suggest.
    """
    baskets = Tables(spark, root).order_lines.select("order_id", "product_id").distinct()
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(
        baskets.withColumnRenamed("product_id", "product_b"), "order_id") \
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = star.lookup(pairs, sold.toDF(f"product_{side}", f"orders_{side}"),
                            f"product_{side}", [f"orders_{side}"])
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    together = F.col("orders_together").cast("double")
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / F.col("orders_a")).alias("share_a"),
        (together / F.col("orders_b")).alias("share_b"),
        (together * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines),
sold AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
          GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together / a.orders::DOUBLE AS share_a, orders_together / b.orders::DOUBLE AS share_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM baskets)
         / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b"""
