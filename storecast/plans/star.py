"""Star-schema jobs: current orders, enriched facts and relationship checks.

Each job is a function of ``(spark, root)`` returning a lazy DataFrame; the
``write_*`` companions persist it. The ``*_SQL`` constants state the same result
in DuckDB SQL over views named after the raw tables; the test suite compares
both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.functions.expressions import wait_days, year_month
from storecast.operators import star
from storecast.operators.versions import latest_version
from storecast.sources import Tables, write_table
from storecast.sources.snapshots import read_latest, write_snapshot

# DuckDB fragments shared by the reference SQL of many jobs.
CURRENT_ORDERS_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1)"""
ZIP_KEY_SQL = ("CASE WHEN regexp_full_match(trim(zip), '[0-9]{1,4}') "
               "THEN lpad(trim(zip), 5, '0') ELSE trim(zip) END")
CURRENT_ORDERS_GEO_CTE = CURRENT_ORDERS_CTE + f""",
curgeo AS (
  SELECT c.*, z.city, z.region FROM cur c
  LEFT JOIN zip_areas z ON z.zip = ({ZIP_KEY_SQL.replace('zip', 'c.zip')}))"""
PRODUCTS_CTE = """prod AS (
  SELECT product_id, lower(trim(category)) AS category, cogs, price FROM products)"""


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The latest captured version of every order, with its version count."""
    return star.current_orders(Tables(spark, root).shop_orders)


CURRENT_ORDERS_SQL = f"""
WITH {CURRENT_ORDERS_CTE}
SELECT c.order_id, c.customer_id, c.order_date, c.zip, c.order_status, c.order_source,
       c.device_type, c.updated_at, c.ingested_at, CAST(v.n AS INTEGER) AS version_count
FROM cur c JOIN (SELECT order_id, count(DISTINCT updated_at) AS n FROM shop_orders
                 GROUP BY order_id) v USING (order_id)
"""


def merge_current_orders(existing: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Upsert ``fresh`` current orders into ``existing``: an order is replaced only
    by a later version; new orders are inserted. Merging the same input twice
    changes nothing."""
    if existing is None:
        return fresh
    both = existing.unionByName(fresh)
    merged = latest_version(both.drop("version_count"), ["order_id"], "updated_at")
    counts = both.groupBy("order_id").agg(F.max("version_count").alias("version_count"))
    return merged.join(counts, "order_id")


def write_current_orders(spark: SparkSession, root: str, out: str) -> str:
    """Upsert the current orders of the feed under ``root`` into the table at ``out``.

    The table is a folder of numbered snapshots; each run writes the next one, so a
    failed run never damages the last good snapshot. Returns the snapshot path.
    """
    fresh = current_orders(spark, root)
    existing = read_latest(spark, out)
    return write_snapshot(merge_current_orders(existing, fresh), out)


def order_lines_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every order line with its order, geography, product and promotion attributes."""
    t = Tables(spark, root)
    orders = star.with_geography(
        star.current_orders(t.shop_orders, with_count=False,
                            cols=["order_date", "customer_id", "order_status", "zip"])
        .select("order_id", "order_date", "customer_id", "order_status", "zip"),
        t.zip_areas).drop("zip")
    lines = t.order_lines.select("order_id", "product_id", "promo_id", "quantity", "unit_price")
    out = star.lookup(lines, orders, "order_id",
                      ["order_date", "customer_id", "order_status", "city", "region"])
    out = star.lookup(out, star.product_attributes(t.products), "product_id", ["category", "cogs"])
    out = star.lookup(out, t.promotions, "promo_id", ["promo_type"])
    return out.select(
        "order_id", "product_id", "promo_id", "quantity", "unit_price", "order_date",
        "customer_id", "order_status", "city", "region", "category", "cogs", "promo_type",
        (F.col("quantity") * F.col("unit_price")).alias("line_revenue"),
        (F.col("quantity") * F.col("cogs")).alias("line_cogs"))


ORDER_LINES_ENRICHED_SQL = f"""
WITH {CURRENT_ORDERS_GEO_CTE}, {PRODUCTS_CTE}
SELECT l.order_id, l.product_id, l.promo_id, l.quantity, l.unit_price, o.order_date,
       o.customer_id, o.order_status, o.city, o.region, p.category, p.cogs, m.promo_type,
       l.quantity * l.unit_price AS line_revenue, l.quantity * p.cogs AS line_cogs
FROM order_lines l
LEFT JOIN curgeo o ON o.order_id = l.order_id
LEFT JOIN prod p ON p.product_id = l.product_id
LEFT JOIN promotions m ON m.promo_id = l.promo_id
"""


def orders_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with its payment, delivery and region (one-to-one links)."""
    t = Tables(spark, root)
    orders = star.with_geography(
        star.current_orders(t.shop_orders, with_count=False,
                            cols=["order_date", "order_status", "zip"])
        .select("order_id", "order_date", "order_status", "zip"), t.zip_areas, ["region"])
    out = star.lookup(orders, star.distinct_payments(t.order_payments), "order_id",
                      ["payment_method", "payment_value"])
    out = star.lookup(out, star.distinct_deliveries(t.deliveries), "order_id",
                      ["carrier", "ship_date", "delivery_date"])
    return out.select("order_id", "order_date", "order_status", "region", "payment_method",
                      "payment_value", "carrier", "ship_date", "delivery_date",
                      wait_days("order_date", "delivery_date").alias("wait_days"))


ORDERS_ENRICHED_SQL = f"""
WITH {CURRENT_ORDERS_GEO_CTE}
SELECT o.order_id, o.order_date, o.order_status, o.region, p.payment_method, p.payment_value,
       d.carrier, d.ship_date, d.delivery_date,
       CAST(d.delivery_date - o.order_date AS INTEGER) AS wait_days
FROM curgeo o
LEFT JOIN (SELECT DISTINCT * FROM order_payments) p ON p.order_id = o.order_id
LEFT JOIN (SELECT DISTINCT * FROM deliveries) d ON d.order_id = o.order_id
"""


def inventory_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every stock snapshot with its product's category, price and stock value."""
    t = Tables(spark, root)
    out = star.lookup(t.stock_snapshots, star.product_attributes(t.products), "product_id",
                      ["category", "price"])
    return out.select(
        "snapshot_date", "warehouse_id", "product_id", "stock_on_hand", "units_received",
        "units_sold", "stockout_flag", "category", "price",
        year_month("snapshot_date").alias("year_month_sort"),
        (F.col("stock_on_hand") * F.col("price")).alias("stock_value"))


INVENTORY_ENRICHED_SQL = f"""
WITH {PRODUCTS_CTE}
SELECT s.snapshot_date, s.warehouse_id, s.product_id, s.stock_on_hand, s.units_received,
       s.units_sold, s.stockout_flag, p.category, p.price,
       strftime(s.snapshot_date, '%Y%m') AS year_month_sort,
       s.stock_on_hand * p.price AS stock_value
FROM stock_snapshots s LEFT JOIN prod p ON p.product_id = s.product_id
"""


def validate_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Row, null and orphan counts of every declared foreign key.

    Each child column is first counted per key value (a map-side combined
    aggregate, so a hot key costs one row), then matched to the distinct parent
    keys; only the per-key counts cross the join.
    """
    t = Tables(spark, root)
    parts = []
    for child, ccol, parent, pcol in star.RELATIONSHIPS:
        keyed = getattr(t, child).groupBy(F.col(ccol).alias("k")).agg(F.count("*").alias("n"))
        parents = getattr(t, parent).select(F.col(pcol).alias("k")).distinct() \
            .withColumn("found", F.lit(True))
        joined = keyed.join(parents, "k", "left")
        parts.append(joined.agg(
            F.sum("n").alias("child_rows"),
            F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
            F.sum(F.when(F.col("k").isNotNull() & F.col("found").isNull(), F.col("n"))
                  .otherwise(0)).alias("orphan_rows"),
        ).select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                 F.lit(parent).alias("parent_table"),
                 *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("child_rows", "null_rows", "orphan_rows")]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


VALIDATE_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table,
       count(*)::BIGINT AS child_rows, count(*) FILTER (WHERE x.{cc} IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE x.{cc} IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc}))::BIGINT AS orphan_rows
FROM {c} x""" for c, cc, p, pc in star.RELATIONSHIPS)


def write_enriched(spark: SparkSession, root: str, out: str) -> None:
    """Write the enriched line, order and inventory tables under ``out``."""
    write_table(order_lines_enriched(spark, root), f"{out}/order_lines_enriched")
    write_table(orders_enriched(spark, root), f"{out}/orders_enriched")
    write_table(inventory_enriched(spark, root), f"{out}/inventory_enriched")

