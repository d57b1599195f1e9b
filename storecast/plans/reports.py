"""Report jobs: the dashboard's measures sliced by month, region and category.

Plan shape shared by the line-based reports: order lines are joined with the
(broadcast) product dimension and pre-aggregated per order, so only one partial
row per order and product attribute crosses the shuffle to the current-orders
join; category-only reports pre-aggregate per product and never touch orders.
Every other fact is aggregated alone and the results are combined per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from storecast.functions.expressions import lead_time_group, wait_days, year_month
from storecast.operators import measures as M
from storecast.operators import star
from storecast.plans.star import CURRENT_ORDERS_CTE, CURRENT_ORDERS_GEO_CTE, PRODUCTS_CTE
from storecast.sources import Tables, write_table

# Relative error of the approximate distinct count (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01
# Accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


# --- shared fact preparation ---------------------------------------------------------

def _orders(t: Tables, geo: bool = False) -> DataFrame:
    """Current orders: order_id, order_date, year_month and, with ``geo``, region."""
    cur = star.current_orders(t.shop_orders, with_count=False,
                              cols=["order_date", *(["zip"] if geo else [])])
    if geo:
        cur = star.with_geography(cur.select("order_id", "order_date", "zip"), t.zip_areas,
                                  ["region"])
        return cur.select("order_id", "order_date", year_month("order_date").alias("year_month"),
                          "region")
    return cur.select("order_id", "order_date", year_month("order_date").alias("year_month"))


def _priced_lines(t: Tables) -> DataFrame:
    """Order lines with the product's normalised category and unit cost."""
    return star.lookup(t.order_lines, star.product_attributes(t.products), "product_id",
                       ["category", "cogs"])


def _line_totals(t: Tables, by: Sequence[str]) -> DataFrame:
    """Partial line measures per ``by`` (for example order_id, category)."""
    return _priced_lines(t).groupBy(*by).agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum(F.col("quantity") * F.col("cogs")).alias("cogs"))


def _sum_line_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.groupBy(*by).agg(
        F.sum("line_rows").cast("bigint").alias("line_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(M.MONEY).alias("revenue"),
        F.coalesce(F.sum("cogs"), F.lit(0)).cast(M.MONEY).alias("cogs"))


def _lines_by_order_slice(t: Tables, by: Sequence[str], product_cols: Sequence[str] = (),
                          geo: bool = False, orders: DataFrame | None = None) -> DataFrame:
    """Line measures per slice of order attributes (and product attributes).

    Without product attributes the lines are pre-aggregated per order: that
    aggregate is hash-partitioned by order_id, which the order join reuses, so the
    lines cross one shuffle as per-order partial sums. With product attributes a
    per-(order, attribute) aggregate would need a second shuffle for the join, so
    the priced lines join the orders directly and are summed after.
    """
    order_cols = ["order_date", "year_month", *(["region"] if geo else [])]
    orders = orders if orders is not None else _orders(t, geo)
    if product_cols:
        lines = _priced_lines(t).select(
            "order_id", *product_cols, F.lit(1).alias("line_rows"),
            (F.col("quantity") * F.col("unit_price")).alias("revenue"),
            (F.col("quantity") * F.col("cogs")).alias("cogs"))
        return _sum_line_totals(star.lookup(lines, orders, "order_id", order_cols), by)
    totals = _line_totals(t, ["order_id"])
    return _sum_line_totals(star.lookup(totals, orders, "order_id", order_cols), by)


def _shipments(t: Tables, geo: bool = False, orders: DataFrame | None = None) -> DataFrame:
    """Deliveries (one per order) with order date, wait days and, with ``geo``, region."""
    cols = ["order_date", "year_month", *(["region"] if geo else [])]
    orders = orders if orders is not None else _orders(t, geo)
    ships = star.lookup(star.distinct_deliveries(t.deliveries.select("order_id", "delivery_date")),
                        orders, "order_id", cols)
    return ships.withColumn("wait_days", wait_days("order_date", "delivery_date"))


def _by_order(fact: DataFrame, t: Tables, geo: bool = False,
              orders: DataFrame | None = None) -> DataFrame:
    """A fact keyed by order_id with its order's year_month (and region)."""
    orders = orders if orders is not None else _orders(t, geo)
    return star.lookup(fact, orders, "order_id", ["year_month", *(["region"] if geo else [])])


def _by_product(fact: DataFrame, t: Tables) -> DataFrame:
    return star.lookup(fact, star.product_attributes(t.products), "product_id", ["category"])


def _total_sessions(t: Tables):
    """Σ sessions over all traffic, as a scalar subquery evaluated once."""
    return t.site_traffic.agg(F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint")).scalar()


SHARED_SQL = f"""{CURRENT_ORDERS_GEO_CTE}, {PRODUCTS_CTE},
lines AS (
  SELECT l.*, p.category, p.cogs, o.order_date, strftime(o.order_date, '%Y%m') AS year_month,
         o.region
  FROM order_lines l LEFT JOIN prod p ON p.product_id = l.product_id
  LEFT JOIN curgeo o ON o.order_id = l.order_id),
ships AS (
  SELECT d.order_id, o.order_date, d.delivery_date, strftime(o.order_date, '%Y%m') AS year_month,
         o.region, CAST(d.delivery_date - o.order_date AS INTEGER) AS wait_days
  FROM (SELECT DISTINCT * FROM deliveries) d LEFT JOIN curgeo o ON o.order_id = d.order_id)"""


def _with(sql: str) -> str:
    return f"WITH {SHARED_SQL}\n{sql}"


# --- delivery -------------------------------------------------------------------------

def shipment_wait_days(spark: SparkSession, root: str) -> DataFrame:
    """Wait days and lead-time group of every shipment (one per order)."""
    ships = _shipments(Tables(spark, root))
    return ships.select("order_id", "order_date", "delivery_date", "wait_days",
                        lead_time_group("wait_days").alias("lead_time_group"))


LEAD_GROUP_SQL = """CASE WHEN wait_days IS NULL THEN NULL WHEN wait_days <= 2 THEN '1-2 Ngày'
  WHEN wait_days <= 4 THEN '3-4 Ngày' WHEN wait_days <= 7 THEN '5-7 Ngày (Quá tải)'
  ELSE '> 7 Ngày' END"""

SHIPMENT_WAIT_DAYS_SQL = _with(f"""
SELECT order_id, order_date, delivery_date, wait_days, {LEAD_GROUP_SQL} AS lead_time_group
FROM ships""")


def late_delivery_rate_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of shipments that waited more than six days, per order month."""
    agg = M.delivery_measures(_shipments(Tables(spark, root)), ["year_month"])
    return agg.select("year_month", "shipments", "late",
                      M.late_delivery_rate().alias("late_delivery_rate"))


LATE_DELIVERY_RATE_BY_MONTH_SQL = _with("""
SELECT year_month, count(*)::BIGINT AS shipments,
       count(*) FILTER (WHERE wait_days > 6)::BIGINT AS late,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE wait_days > 6))::DOUBLE / count(*) END
         AS late_delivery_rate
FROM ships GROUP BY year_month""")


def lead_time_group_counts(spark: SparkSession, root: str) -> DataFrame:
    """Shipments per region and lead-time group, with the group's share of the region."""
    ships = _shipments(Tables(spark, root), geo=True) \
        .withColumn("lead_time_group", lead_time_group("wait_days"))
    counts = ships.groupBy("region", "lead_time_group").agg(F.count(F.lit(1)).alias("shipments"))
    region_total = F.sum("shipments").over(Window.partitionBy("region"))
    return counts.select("region", "lead_time_group", "shipments",
                         (F.col("shipments") / region_total).alias("share"))


LEAD_TIME_GROUP_COUNTS_SQL = _with(f"""
SELECT region, lead_time_group, shipments,
       shipments::DOUBLE / sum(shipments) OVER (PARTITION BY region) AS share
FROM (SELECT region, {LEAD_GROUP_SQL} AS lead_time_group, count(*)::BIGINT AS shipments
      FROM ships GROUP BY ALL)""")


def delivery_days_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Mean and sample deviation of wait days per customer region."""
    agg = M.delivery_measures(_shipments(Tables(spark, root), geo=True), ["region"])
    return agg.select("region", "shipments", "avg_delivery_days", "delivery_stddev")


DELIVERY_DAYS_BY_REGION_SQL = _with("""
SELECT region, count(*)::BIGINT AS shipments, avg(wait_days) AS avg_delivery_days,
       stddev_samp(wait_days) AS delivery_stddev
FROM ships GROUP BY region""")


def approx_wait_day_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of wait days per region.

    ``percentile_approx`` keeps a mergeable quantile sketch per region, so very
    large regions need no sort of their waits.
    """
    ships = _shipments(Tables(spark, root), geo=True).where(F.col("wait_days").isNotNull())
    q = F.percentile_approx("wait_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = ships.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("region", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"),
                      F.col("q")[2].cast("int").alias("p99"))


APPROX_WAIT_DAY_QUANTILES_SQL = _with("""
SELECT region, count(*)::BIGINT AS n,
       quantile_disc(wait_days, 0.5)::INTEGER AS p50,
       quantile_disc(wait_days, 0.9)::INTEGER AS p90,
       quantile_disc(wait_days, 0.99)::INTEGER AS p99
FROM ships WHERE wait_days IS NOT NULL GROUP BY region""")


# --- revenue ------------------------------------------------------------------------

def daily_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and cost of goods from the order lines, by order date."""
    daily = _lines_by_order_slice(Tables(spark, root), ["order_date"])
    return daily.select(
        "order_date", F.col("line_rows").alias("line_count"), "revenue", "cogs",
        F.col("revenue").cast("double").alias("revenue_double"),
        F.col("cogs").cast("double").alias("cogs_double"))


DAILY_ORDER_REVENUE_SQL = _with("""
SELECT order_date, count(*)::BIGINT AS line_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue,
       coalesce(sum(quantity * cogs), 0)::DECIMAL(38,2) AS cogs,
       coalesce(sum(quantity * unit_price), 0)::DOUBLE AS revenue_double,
       coalesce(sum(quantity * cogs), 0)::DOUBLE AS cogs_double
FROM lines GROUP BY order_date""")


def category_daily_sales(t: Tables) -> DataFrame:
    """Revenue and cost per (category, order_date) with their line counts, as decimals.

    Lines without a known, dated order or a known category are left out.
    """
    lines = _priced_lines(t).where(F.col("category").isNotNull()).select(
        "order_id", "category", F.lit(1).alias("line_rows"),
        (F.col("quantity") * F.col("unit_price")).alias("revenue"),
        (F.col("quantity") * F.col("cogs")).alias("cogs"))
    dated = _orders(t).where(F.col("order_date").isNotNull()).select("order_id", "order_date")
    return _sum_line_totals(lines.join(dated, "order_id", "inner"), ["category", "order_date"])


def category_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue and cost per product category: many series for forecasting."""
    daily = category_daily_sales(Tables(spark, root))
    return daily.select("category", "order_date", F.col("line_rows").alias("line_count"),
                        F.col("revenue").cast("double").alias("revenue"),
                        F.col("cogs").cast("double").alias("cogs"))


CATEGORY_DAILY_REVENUE_SQL = _with("""
SELECT category, order_date, count(*)::BIGINT AS line_count,
       coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2)::DOUBLE AS revenue,
       coalesce(sum(quantity * cogs), 0)::DECIMAL(38,2)::DOUBLE AS cogs
FROM lines WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL""")


def gross_margin_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost of goods and gross margin of order lines per order month."""
    monthly = _lines_by_order_slice(Tables(spark, root), ["year_month"])
    return monthly.select("year_month", "revenue", "cogs",
                          M.gross_margin().alias("gross_margin"))


MARGIN_SQL = """CASE WHEN coalesce(revenue, 0) = 0 THEN 0.0
  ELSE (revenue::DOUBLE - coalesce(cogs, 0)::DOUBLE) / revenue::DOUBLE END"""

GROSS_MARGIN_BY_MONTH_SQL = _with(f"""
SELECT year_month, revenue, cogs, {MARGIN_SQL} AS gross_margin
FROM (SELECT year_month, coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue,
             coalesce(sum(quantity * cogs), 0)::DECIMAL(38,2) AS cogs
      FROM lines GROUP BY year_month)""")


def revenue_by_promotion(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, discount and line count per promotion; unmatched lines together.

    Lines are first summed per promo_id, so the promotion join sees one row per
    distinct id; unmatched ids then fold into the null row.
    """
    t = Tables(spark, root)
    per_id = t.order_lines.groupBy("promo_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum("discount_amount").alias("discount_amount"))
    promos = t.promotions.select("promo_id", "promo_name", "promo_type",
                                 F.lit(True).alias("known"))
    joined = star.lookup(per_id, promos, "promo_id", ["promo_name", "promo_type", "known"])
    joined = joined.withColumn("promo_id", F.when(F.col("known"), F.col("promo_id")))
    return joined.groupBy("promo_id", "promo_name", "promo_type").agg(
        F.sum("line_rows").cast("bigint").alias("line_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(M.MONEY).alias("revenue"),
        F.coalesce(F.sum("discount_amount"), F.lit(0)).cast(M.MONEY).alias("discount_amount"))


REVENUE_BY_PROMOTION_SQL = """
SELECT p.promo_id, p.promo_name, p.promo_type, count(*)::BIGINT AS line_rows,
       coalesce(sum(l.quantity * l.unit_price), 0)::DECIMAL(38,2) AS revenue,
       coalesce(sum(l.discount_amount), 0)::DECIMAL(38,2) AS discount_amount
FROM order_lines l LEFT JOIN promotions p ON p.promo_id = l.promo_id
GROUP BY ALL"""


def revenue_by_region_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost and margin per (region, category, order month): the finest slice."""
    by = ["region", "category", "year_month"]
    sliced = _lines_by_order_slice(Tables(spark, root), by, product_cols=["category"], geo=True)
    return sliced.select(*by, "line_rows", "revenue", "cogs",
                         M.gross_margin().alias("gross_margin"))


REVENUE_BY_REGION_CATEGORY_MONTH_SQL = _with(f"""
SELECT region, category, year_month, line_rows, revenue, cogs, {MARGIN_SQL} AS gross_margin
FROM (SELECT region, category, year_month, count(*)::BIGINT AS line_rows,
             coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue,
             coalesce(sum(quantity * cogs), 0)::DECIMAL(38,2) AS cogs
      FROM lines GROUP BY ALL)""")


# --- returns, reviews, conversion -----------------------------------------------------

def _lines_by_category(t: Tables) -> DataFrame:
    """Line measures per category, pre-aggregated per product before the lookup."""
    per_product = t.order_lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        F.sum("quantity").alias("quantity"))
    priced = star.lookup(per_product, star.product_attributes(t.products), "product_id",
                         ["category", "cogs"])
    return priced.groupBy("category").agg(
        F.sum("line_rows").cast("bigint").alias("line_rows"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(M.MONEY).alias("revenue"),
        F.coalesce(F.sum(F.col("quantity") * F.col("cogs")), F.lit(0)).cast(M.MONEY)
        .alias("cogs"))


def return_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Return rows over order-line rows per product category."""
    t = Tables(spark, root)
    lines = _lines_by_category(t).select("category", "line_rows")
    returns = M.return_measures(_by_product(t.order_returns, t), ["category"])
    both = M.combine([lines, returns.select("category", "return_rows")], ["category"])
    return both.select("category", "return_rows", "line_rows",
                       M.return_rate().alias("return_rate"))


RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH {PRODUCTS_CTE},
l AS (SELECT p.category, count(*) AS line_rows FROM order_lines x
      LEFT JOIN prod p ON p.product_id = x.product_id GROUP BY ALL),
r AS (SELECT p.category, count(*) AS return_rows FROM order_returns x
      LEFT JOIN prod p ON p.product_id = x.product_id GROUP BY ALL)
SELECT coalesce(l.category, r.category) AS category,
       coalesce(r.return_rows, 0)::BIGINT AS return_rows,
       coalesce(l.line_rows, 0)::BIGINT AS line_rows,
       CASE WHEN coalesce(l.line_rows, 0) = 0 THEN 0.0
            ELSE coalesce(r.return_rows, 0)::DOUBLE / l.line_rows END AS return_rate
FROM l FULL OUTER JOIN r ON l.category IS NOT DISTINCT FROM r.category"""


def return_quantity_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Returned quantity and return rows per order month."""
    t = Tables(spark, root)
    agg = M.return_measures(_by_order(t.order_returns, t), ["year_month"])
    return agg.select("year_month", "return_rows", "return_qty")


RETURN_QUANTITY_BY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT strftime(c.order_date, '%Y%m') AS year_month, count(*)::BIGINT AS return_rows,
       sum(r.return_quantity)::BIGINT AS return_qty
FROM order_returns r LEFT JOIN cur c ON c.order_id = r.order_id GROUP BY ALL"""


def avg_rating_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean review rating per product category; null ratings skipped."""
    t = Tables(spark, root)
    agg = M.review_measures(_by_product(t.product_reviews, t), ["category"])
    return agg.where(F.col("rated_reviews") > 0).select("category", "rated_reviews", "avg_rating")


AVG_RATING_BY_CATEGORY_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT p.category, count(r.rating)::BIGINT AS rated_reviews, avg(r.rating) AS avg_rating
FROM product_reviews r LEFT JOIN prod p ON p.product_id = r.product_id
GROUP BY ALL HAVING count(r.rating) > 0"""


def conversion_rate_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Orders per session for each customer region; sessions are the global total,
    since traffic has no geography."""
    t = Tables(spark, root)
    orders = M.order_measures(_orders(t, geo=True), ["region"])
    return orders.select("region", "orders", _total_sessions(t).alias("sessions")) \
        .withColumn("conversion_rate", M.conversion_rate())


CONVERSION_RATE_BY_REGION_SQL = f"""
WITH {CURRENT_ORDERS_GEO_CTE},
s AS (SELECT coalesce(sum(sessions), 0)::BIGINT AS sessions FROM site_traffic)
SELECT region, count(*)::BIGINT AS orders, s.sessions,
       CASE WHEN s.sessions = 0 THEN 0.0 ELSE count(*)::DOUBLE / s.sessions END AS conversion_rate
FROM curgeo, s GROUP BY region, s.sessions"""


def approx_daily_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders per session with an approximate distinct order count.

    ``approx_count_distinct`` keeps a HyperLogLog++ sketch per day, merged across
    tasks, so no day's order ids are ever gathered in one place.
    """
    t = Tables(spark, root)
    orders = t.shop_orders.where(F.col("order_date").isNotNull()).groupBy(
        F.col("order_date").alias("date")).agg(
        F.approx_count_distinct("order_id", APPROX_DISTINCT_RSD).alias("orders_approx"))
    traffic = M.traffic_measures(t.site_traffic.withColumnRenamed("traffic_date", "date"),
                                 ["date"])
    both = M.combine([orders, traffic], ["date"])
    return both.select(
        "date", F.coalesce("orders_approx", F.lit(0)).cast("bigint").alias("orders_approx"),
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions")) \
        .withColumn("conversion_rate", M.conversion_rate("orders_approx"))


APPROX_DAILY_CONVERSION_EXACT_SQL = """
WITH o AS (SELECT order_date AS date, count(DISTINCT order_id) AS orders FROM shop_orders
           WHERE order_date IS NOT NULL GROUP BY 1),
     s AS (SELECT traffic_date AS date, coalesce(sum(sessions), 0) AS sessions
           FROM site_traffic GROUP BY 1)
SELECT coalesce(o.date, s.date) AS date, coalesce(o.orders, 0)::BIGINT AS orders_exact,
       coalesce(s.sessions, 0)::BIGINT AS sessions
FROM o FULL OUTER JOIN s ON o.date = s.date"""


# --- KPI reports ------------------------------------------------------------------------

def kpi_report_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's measures per order month, each fact aggregated alone."""
    t = Tables(spark, root)
    by = ["year_month"]
    cur = _orders(t)
    lines = _lines_by_order_slice(t, by, orders=cur)
    orders = M.order_measures(cur, by)
    traffic = M.traffic_measures(
        t.site_traffic.select("sessions", year_month("traffic_date").alias("year_month")), by)
    returns = M.return_measures(
        _by_order(t.order_returns.select("order_id", "return_quantity"), t, orders=cur), by)
    reviews = M.review_measures(
        _by_order(t.product_reviews.select("order_id", "rating"), t, orders=cur), by)
    ships = M.delivery_measures(_shipments(t, orders=cur), by)
    report = M.combine([lines, orders, traffic, returns, reviews, ships], by)
    return report.select(
        "year_month", "revenue", "cogs", M.gross_margin().alias("gross_margin"), "orders",
        "sessions", M.conversion_rate().alias("conversion_rate"), "line_rows", "return_rows",
        M.return_rate().alias("return_rate"), "return_qty", "avg_rating", "avg_delivery_days",
        M.late_delivery_rate().alias("late_delivery_rate"))


def _kpi_sql(slice_col: str, traffic_slice: str | None) -> str:
    """DuckDB statement of a KPI report sliced by ``slice_col`` of the order."""
    if traffic_slice:
        traffic = f"""t AS (SELECT {traffic_slice} AS k, coalesce(sum(sessions), 0)::BIGINT AS sessions
      FROM site_traffic GROUP BY 1)"""
    else:
        traffic = """t AS (SELECT NULL AS k, coalesce(sum(sessions), 0)::BIGINT AS sessions
      FROM site_traffic WHERE false GROUP BY 1)"""
    return _with(f""",
l AS (SELECT {slice_col} AS k, count(*) AS line_rows,
             coalesce(sum(quantity * unit_price), 0)::DECIMAL(38,2) AS revenue,
             coalesce(sum(quantity * cogs), 0)::DECIMAL(38,2) AS cogs FROM lines GROUP BY 1),
o AS (SELECT {slice_col} AS k, count(*) AS orders
      FROM (SELECT *, strftime(order_date, '%Y%m') AS year_month FROM curgeo) GROUP BY 1),
{traffic},
r AS (SELECT {slice_col} AS k, count(*) AS return_rows, sum(return_quantity) AS return_qty
      FROM (SELECT x.*, strftime(c.order_date, '%Y%m') AS year_month, c.region
            FROM order_returns x LEFT JOIN curgeo c ON c.order_id = x.order_id) GROUP BY 1),
v AS (SELECT {slice_col} AS k, avg(rating) AS avg_rating
      FROM (SELECT x.*, strftime(c.order_date, '%Y%m') AS year_month, c.region
            FROM product_reviews x LEFT JOIN curgeo c ON c.order_id = x.order_id) GROUP BY 1),
d AS (SELECT {slice_col} AS k, count(*) AS shipments, avg(wait_days) AS avg_delivery_days,
             count(*) FILTER (WHERE wait_days > 6) AS late FROM ships GROUP BY 1),
keys AS (SELECT k FROM l UNION SELECT k FROM o UNION SELECT k FROM t UNION SELECT k FROM r
         UNION SELECT k FROM v UNION SELECT k FROM d)
SELECT keys.k AS {slice_col}, l.revenue, l.cogs,
       CASE WHEN coalesce(l.revenue, 0) = 0 THEN 0.0
            ELSE (l.revenue::DOUBLE - coalesce(l.cogs, 0)::DOUBLE) / l.revenue::DOUBLE END
         AS gross_margin,
       coalesce(o.orders, 0)::BIGINT AS orders, SESSIONS AS sessions,
       CASE WHEN coalesce(SESSIONS, 0) = 0 THEN 0.0
            ELSE coalesce(o.orders, 0)::DOUBLE / SESSIONS END AS conversion_rate,
       coalesce(l.line_rows, 0)::BIGINT AS line_rows,
       coalesce(r.return_rows, 0)::BIGINT AS return_rows,
       CASE WHEN coalesce(l.line_rows, 0) = 0 THEN 0.0
            ELSE coalesce(r.return_rows, 0)::DOUBLE / l.line_rows END AS return_rate,
       r.return_qty::BIGINT AS return_qty, v.avg_rating, d.avg_delivery_days,
       CASE WHEN coalesce(d.shipments, 0) = 0 THEN 0.0
            ELSE d.late::DOUBLE / d.shipments END AS late_delivery_rate
FROM keys
LEFT JOIN l ON l.k IS NOT DISTINCT FROM keys.k
LEFT JOIN o ON o.k IS NOT DISTINCT FROM keys.k
LEFT JOIN t ON t.k IS NOT DISTINCT FROM keys.k
LEFT JOIN r ON r.k IS NOT DISTINCT FROM keys.k
LEFT JOIN v ON v.k IS NOT DISTINCT FROM keys.k
LEFT JOIN d ON d.k IS NOT DISTINCT FROM keys.k""")


KPI_REPORT_MONTHLY_SQL = _kpi_sql("year_month", "strftime(traffic_date, '%Y%m')") \
    .replace("SESSIONS", "t.sessions")


def write_kpi_report_monthly(spark: SparkSession, root: str, out: str) -> int:
    """Write the monthly report partitioned by month, replacing only changed months.

    The new report is compared with the stored one (a null-safe row difference);
    only months whose row differs are rewritten. The changed rows are checkpointed into the
    shared checkpoint folder first, so the write never reads the folder it replaces. Returns the number of months written.
    """
    from storecast.session import checkpoint_root

    checkpoint_root(spark)
    report = kpi_report_monthly(spark, root).withColumn(
        "month", F.coalesce(F.col("year_month"), F.lit("none")))
    try:  # with the report's own types: a month read back from folder names would be a number
        existing = spark.read.schema(report.schema).parquet(out)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None
    if existing is not None:
        changed = report.exceptAll(existing.select(*report.columns))
    else:
        changed = report
    changed = changed.checkpoint()
    n = changed.count()
    if n:
        write_table(changed, out, partition_by=["month"])
    return n


def kpi_report_by_region(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's measures per customer region; traffic keeps its total."""
    t = Tables(spark, root)
    by = ["region"]
    cur = _orders(t, geo=True)
    lines = _lines_by_order_slice(t, by, geo=True, orders=cur)
    orders = M.order_measures(cur, by)
    returns = M.return_measures(
        _by_order(t.order_returns.select("order_id", "return_quantity"), t, True, cur), by)
    reviews = M.review_measures(
        _by_order(t.product_reviews.select("order_id", "rating"), t, True, cur), by)
    ships = M.delivery_measures(_shipments(t, geo=True, orders=cur), by)
    report = M.combine([lines, orders, returns, reviews, ships], by) \
        .withColumn("sessions", _total_sessions(t))
    return report.select(
        "region", "revenue", "cogs", M.gross_margin().alias("gross_margin"), "orders",
        "sessions", M.conversion_rate().alias("conversion_rate"),
        M.return_rate().alias("return_rate"), "avg_rating", "avg_delivery_days",
        M.late_delivery_rate().alias("late_delivery_rate"))


def write_kpi_report_by_region(spark: SparkSession, root: str, out: str) -> None:
    """Write the region report to a new folder; an existing one fails the job and is kept."""
    write_table(kpi_report_by_region(spark, root), out, mode="errorifexists")


KPI_REPORT_BY_REGION_SQL = _kpi_sql("region", None).replace(
    "SESSIONS", "(SELECT coalesce(sum(sessions), 0)::BIGINT FROM site_traffic)")


def kpi_report_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Product-side measures per category: revenue, cost, margin, returns, ratings."""
    t = Tables(spark, root)
    by = ["category"]
    lines = _lines_by_category(t)
    returns = M.return_measures(_by_product(t.order_returns, t), by)
    reviews = M.review_measures(_by_product(t.product_reviews, t), by)
    report = M.combine([lines, returns, reviews], by)
    return report.select(
        "category", "revenue", "cogs", M.gross_margin().alias("gross_margin"), "line_rows",
        "return_rows", M.return_rate().alias("return_rate"), "return_qty", "avg_rating")


KPI_REPORT_BY_CATEGORY_SQL = f"""
WITH {PRODUCTS_CTE},
l AS (SELECT p.category AS k, count(*) AS line_rows,
             coalesce(sum(x.quantity * x.unit_price), 0)::DECIMAL(38,2) AS revenue,
             coalesce(sum(x.quantity * p.cogs), 0)::DECIMAL(38,2) AS cogs
      FROM order_lines x LEFT JOIN prod p ON p.product_id = x.product_id GROUP BY 1),
r AS (SELECT p.category AS k, count(*) AS return_rows, sum(x.return_quantity) AS return_qty
      FROM order_returns x LEFT JOIN prod p ON p.product_id = x.product_id GROUP BY 1),
v AS (SELECT p.category AS k, avg(x.rating) AS avg_rating
      FROM product_reviews x LEFT JOIN prod p ON p.product_id = x.product_id GROUP BY 1),
keys AS (SELECT k FROM l UNION SELECT k FROM r UNION SELECT k FROM v)
SELECT keys.k AS category, l.revenue, l.cogs,
       CASE WHEN coalesce(l.revenue, 0) = 0 THEN 0.0
            ELSE (l.revenue::DOUBLE - coalesce(l.cogs, 0)::DOUBLE) / l.revenue::DOUBLE END
         AS gross_margin,
       coalesce(l.line_rows, 0)::BIGINT AS line_rows,
       coalesce(r.return_rows, 0)::BIGINT AS return_rows,
       CASE WHEN coalesce(l.line_rows, 0) = 0 THEN 0.0
            ELSE coalesce(r.return_rows, 0)::DOUBLE / l.line_rows END AS return_rate,
       r.return_qty::BIGINT AS return_qty, v.avg_rating
FROM keys
LEFT JOIN l ON l.k IS NOT DISTINCT FROM keys.k
LEFT JOIN r ON r.k IS NOT DISTINCT FROM keys.k
LEFT JOIN v ON v.k IS NOT DISTINCT FROM keys.k"""


# --- inventory and payments ----------------------------------------------------------

def stock_value_by_category_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-end stock, its value at list price, units sold and stockout share per
    product category and month.

    The stock of a product in a warehouse is what the month's latest snapshot says, so a
    mid-month correction is not added to it. Units sold and stockouts count every snapshot
    once, however often it was delivered. A product, warehouse and month holds at most one
    snapshot a day, which bounds the sets; the result then meets the product dimension.
    """
    t = Tables(spark, root)
    month = t.stock_snapshots.groupBy(
        "product_id", "warehouse_id", year_month("snapshot_date").alias("year_month")).agg(
        F.collect_set(F.struct("snapshot_date", "stock_on_hand", "units_sold", "stockout_flag"))
        .alias("days"))
    total = lambda name: F.aggregate("days", F.lit(0).cast("bigint"),
                                     lambda held, day: held + day[name])
    stock = month.select("product_id", "year_month", F.size("days").alias("snapshots"),
                         F.array_max("days").stock_on_hand.alias("stock_on_hand"),
                         total("units_sold").alias("units_sold"),
                         total("stockout_flag").alias("stockouts"))
    priced = star.lookup(stock, star.product_attributes(t.products), "product_id",
                         ["category", "price"])
    agg = priced.groupBy("category", "year_month").agg(
        F.sum("snapshots").cast("bigint").alias("snapshots"),
        F.sum("stock_on_hand").cast("bigint").alias("stock_on_hand"),
        F.coalesce(F.sum(F.col("stock_on_hand") * F.col("price")), F.lit(0)).cast(M.MONEY)
        .alias("stock_value"),
        F.sum("units_sold").cast("bigint").alias("units_sold"),
        F.sum("stockouts").cast("bigint").alias("stockouts"))
    return agg.select("category", "year_month", "snapshots", "stock_on_hand", "stock_value",
                      "units_sold", (F.col("stockouts") / F.col("snapshots")).alias("stockout_share"))


STOCK_VALUE_BY_CATEGORY_MONTH_SQL = f"""
WITH {PRODUCTS_CTE},
snaps AS (SELECT DISTINCT product_id, warehouse_id, snapshot_date, stock_on_hand, units_sold,
                 stockout_flag, strftime(snapshot_date, '%Y%m') AS year_month
          FROM stock_snapshots),
dated AS (SELECT *, max(snapshot_date) OVER (PARTITION BY product_id, warehouse_id, year_month)
                 = snapshot_date AS latest
          FROM snaps)
SELECT p.category, s.year_month, count(*)::BIGINT AS snapshots,
       sum(s.stock_on_hand) FILTER (latest)::BIGINT AS stock_on_hand,
       coalesce(sum(s.stock_on_hand * p.price) FILTER (latest), 0)::DECIMAL(38,2) AS stock_value,
       sum(s.units_sold)::BIGINT AS units_sold,
       sum(s.stockout_flag)::DOUBLE / count(*) AS stockout_share
FROM dated s LEFT JOIN prod p ON p.product_id = s.product_id GROUP BY ALL"""


def payment_mix_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Orders, payment value and mean installments per order month and payment
    method, with the method's share of the month's paid orders."""
    t = Tables(spark, root)
    pays = star.lookup(star.distinct_payments(t.order_payments.select(
        "order_id", "payment_method", "payment_value", "installments")), _orders(t), "order_id",
        ["year_month"])
    agg = pays.groupBy("year_month", "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).cast(M.MONEY).alias("payment_value"),
        F.avg("installments").alias("avg_installments"))
    month_total = F.sum("orders").over(Window.partitionBy("year_month"))
    return agg.select("year_month", "payment_method", "orders", "payment_value",
                      "avg_installments", (F.col("orders") / month_total).alias("share"))


PAYMENT_MIX_BY_MONTH_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT year_month, payment_method, orders, payment_value, avg_installments,
       orders::DOUBLE / sum(orders) OVER (PARTITION BY year_month) AS share
FROM (SELECT strftime(c.order_date, '%Y%m') AS year_month, p.payment_method,
             count(*)::BIGINT AS orders,
             coalesce(sum(p.payment_value), 0)::DECIMAL(38,2) AS payment_value,
             avg(p.installments) AS avg_installments
      FROM (SELECT DISTINCT * FROM order_payments) p LEFT JOIN cur c ON c.order_id = p.order_id
      GROUP BY ALL)"""
