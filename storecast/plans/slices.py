"""All business measures for a slice and filter of the user's choice.

A fact is grouped and filtered only by attributes that reach it: lines, returns and reviews have
those of their order and product, orders and deliveries those of the order, traffic its date.
Each fact is aggregated alone to the groupings it has, then the aggregates are put side by
side, so no fact multiplies another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.expressions import is_late, normalize_category, wait_days, year_month
from storecast.operators import measures as M
from storecast.operators import star
from storecast.plans.star import CURRENT_ORDERS_CTE
from storecast.sources import Tables

ORDER_ATTRIBUTES = ("year_month", "order_date", "order_status", "order_source", "device_type",
                    "region")
PRODUCT_ATTRIBUTES = ("category", "segment", "size", "color")
TRAFFIC_ATTRIBUTES = ("year_month", "order_date")


def _order_attributes(t: Tables, names: Sequence[str]) -> DataFrame:
    """Current orders with order_date and the attributes in ``names``."""
    stored = [n for n in names if n not in ("year_month", "order_date", "region")]
    orders = star.current_orders(t.shop_orders, with_count=False, cols=[
        "order_date", *stored, *(["zip"] if "region" in names else [])])
    if "region" in names:
        orders = star.with_geography(orders, t.zip_areas, ["region"])
    orders = orders.withColumn("year_month", year_month("order_date"))
    return orders.select("order_id", *dict.fromkeys(["order_date", *names]))


def measure_report(spark: SparkSession, root: str, by: Sequence[str] = ("segment", "year_month"),
                   where: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Every measure per slice of ``by``, for rows whose attributes have one of the given values.

    ``where`` maps attributes to the values to keep; by default, orders placed in the app. There
    is a row for every slice with a line, return or review that passes. Measures of orders,
    deliveries and traffic repeat on slices that differ only in attributes these don't have.
    Unknown products and undated orders have null attributes; a filter drops null attributes.
    """
    where = {"device_type": ["app"]} if where is None else where
    used = [*by, *where]
    unknown = set(used) - {*ORDER_ATTRIBUTES, *PRODUCT_ATTRIBUTES}
    if unknown:
        raise ValueError(f"unknown attributes: {sorted(unknown)}")
    t = Tables(spark, root)
    of_order = [a for a in dict.fromkeys(used) if a in ORDER_ATTRIBUTES]
    of_product = [a for a in dict.fromkeys(used) if a in PRODUCT_ATTRIBUTES]
    orders = _order_attributes(t, of_order)
    products = t.products.withColumn("category", normalize_category("category"))

    def passing(fact: DataFrame, attributes: Sequence[str]) -> DataFrame:
        for name, values in where.items():
            if name in attributes:
                fact = fact.where(F.col(name).isin(*values))
        return fact

    def sliced(fact: DataFrame, *product_cols: str) -> DataFrame:
        if of_product or product_cols:
            fact = star.lookup(fact, products, "product_id", [*of_product, *product_cols])
        if of_order:
            fact = star.lookup(fact, orders, "order_id", of_order)
        return passing(fact, used)

    lines = sliced(t.order_lines.select("order_id", "product_id", "quantity", "unit_price"), "cogs")
    returns = sliced(t.order_returns.select("order_id", "product_id", "return_quantity"))
    reviews = sliced(t.product_reviews.select("order_id", "product_id", "rating"))
    report = M.combine([
        lines.groupBy(*by).agg(
            F.count(F.lit(1)).alias("line_rows"),
            F.sum(F.col("quantity") * F.col("unit_price")).cast(M.MONEY).alias("revenue"),
            F.sum(F.col("quantity") * F.col("cogs")).cast(M.MONEY).alias("cogs")),
        returns.groupBy(*by).agg(F.count(F.lit(1)).alias("return_rows"),
                                 F.sum("return_quantity").alias("return_qty")),
        reviews.groupBy(*by).agg(F.avg("rating").alias("avg_rating"))], by)

    shipped = star.lookup(star.distinct_deliveries(t.deliveries.select("order_id", "delivery_date")),
                          orders, "order_id", dict.fromkeys(["order_date", *of_order]))
    shipped = passing(shipped, of_order).withColumn("wait", wait_days("order_date", "delivery_date"))
    visits = t.site_traffic.select("sessions", F.col("traffic_date").alias("order_date"),
                                   year_month("traffic_date").alias("year_month"))
    for fact, attributes, aggregates in (
            (passing(orders, of_order), ORDER_ATTRIBUTES, [F.count(F.lit(1)).alias("orders")]),
            (shipped, ORDER_ATTRIBUTES, [
                F.count(F.lit(1)).alias("shipments"), F.avg("wait").alias("avg_delivery_days"),
                F.stddev_samp("wait").alias("delivery_stddev"), F.count_if(is_late("wait")).alias("late")]),
            (passing(visits, TRAFFIC_ATTRIBUTES), TRAFFIC_ATTRIBUTES,
             [F.sum("sessions").alias("sessions")])):
        report = _beside(report, fact, [a for a in by if a in attributes], aggregates)
    return report.fillna(0, ["orders"]).select(
        *by, "revenue", "cogs", M.gross_margin().alias("gross_margin"),
        M.return_rate().alias("return_rate"), "return_qty", "avg_rating", "orders", "sessions",
        M.conversion_rate().alias("conversion_rate"), "avg_delivery_days", "delivery_stddev",
        M.late_delivery_rate().alias("late_delivery_rate"))


def _beside(report: DataFrame, fact: DataFrame, keys: Sequence[str], aggregates) -> DataFrame:
    """``report`` with the aggregates of ``fact`` for its slice; null keys match each other."""
    found = fact.groupBy(F.lit(0).alias("__all"), *[F.col(k).alias(f"__{k}") for k in keys]) \
        .agg(*aggregates)
    match = F.lit(0) == found["__all"]
    for k in keys:
        match &= report[k].eqNullSafe(found[f"__{k}"])
    return report.join(found, match, "left").drop("__all", *[f"__{k}" for k in keys])


APP_MEASURES_BY_SEGMENT_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE},
app AS (SELECT order_id, order_date, strftime(order_date, '%Y%m') AS m FROM cur
        WHERE device_type = 'app'),
l AS (SELECT p.segment AS s, a.m, count(*) AS n, sum(quantity * unit_price) AS revenue,
             sum(quantity * p.cogs) AS cogs
      FROM order_lines JOIN app a USING (order_id) LEFT JOIN products p USING (product_id)
      GROUP BY ALL),
r AS (SELECT p.segment AS s, a.m, count(*) AS n, sum(return_quantity) AS qty
      FROM order_returns JOIN app a USING (order_id) LEFT JOIN products p USING (product_id)
      GROUP BY ALL),
v AS (SELECT p.segment AS s, a.m, avg(rating) AS rating
      FROM product_reviews JOIN app a USING (order_id) LEFT JOIN products p USING (product_id)
      GROUP BY ALL),
o AS (SELECT m, count(*) AS n FROM app GROUP BY ALL),
d AS (SELECT m, count(*) AS n, avg(w) AS days, stddev_samp(w) AS spread,
             count(*) FILTER (w > 6) AS late
      FROM (SELECT a.m, any_value(x.delivery_date - a.order_date)::INTEGER AS w
            FROM deliveries x JOIN app a USING (order_id) GROUP BY x.order_id, a.m) GROUP BY ALL),
t AS (SELECT strftime(traffic_date, '%Y%m') AS m, sum(sessions)::BIGINT AS n FROM site_traffic
      GROUP BY ALL),
k AS (SELECT s, m FROM l UNION SELECT s, m FROM r UNION SELECT s, m FROM v)
SELECT k.s AS segment, k.m AS year_month, l.revenue::DECIMAL(38,2) AS revenue,
       l.cogs::DECIMAL(38,2) AS cogs,
       CASE WHEN coalesce(l.revenue, 0) = 0 THEN 0
            ELSE (l.revenue - coalesce(l.cogs, 0))::DOUBLE / l.revenue::DOUBLE END AS gross_margin,
       coalesce(r.n / nullif(l.n, 0), 0) AS return_rate, r.qty::BIGINT AS return_qty,
       v.rating AS avg_rating, coalesce(o.n, 0) AS orders, t.n AS sessions,
       coalesce(coalesce(o.n, 0) / nullif(t.n, 0), 0) AS conversion_rate,
       d.days AS avg_delivery_days, d.spread AS delivery_stddev,
       coalesce(d.late / nullif(d.n, 0), 0) AS late_delivery_rate
FROM k
LEFT JOIN l ON l.s IS NOT DISTINCT FROM k.s AND l.m IS NOT DISTINCT FROM k.m
LEFT JOIN r ON r.s IS NOT DISTINCT FROM k.s AND r.m IS NOT DISTINCT FROM k.m
LEFT JOIN v ON v.s IS NOT DISTINCT FROM k.s AND v.m IS NOT DISTINCT FROM k.m
LEFT JOIN o ON o.m IS NOT DISTINCT FROM k.m
LEFT JOIN d ON d.m IS NOT DISTINCT FROM k.m
LEFT JOIN t ON t.m IS NOT DISTINCT FROM k.m"""
