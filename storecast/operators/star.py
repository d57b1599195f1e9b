"""The retail star schema: current orders, dimension lookups and relationships.

Facts reach dimensions through left joins on their declared keys, so a fact row
is never dropped or repeated: every dimension is unique on its key (products,
zip areas and promotions by their keys; orders after ``current_orders``).
Dimension tables are small and bounded; Spark broadcasts them when the scan's
size estimate is below ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a sort-merge join otherwise. Fact-to-order joins are sort-merge joins on
``order_id``, which the current-orders aggregate already hash-partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.expressions import normalize_category, normalize_zip
from storecast.operators.versions import latest_version

# Declared foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("deliveries", "order_id", "shop_orders", "order_id"),
    ("order_returns", "order_id", "shop_orders", "order_id"),
    ("product_reviews", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_returns", "product_id", "products", "product_id"),
    ("product_reviews", "product_id", "products", "product_id"),
    ("stock_snapshots", "product_id", "products", "product_id"),
    ("order_lines", "promo_id", "promotions", "promo_id"),
    ("shop_orders", "zip", "zip_areas", "zip"),
)


def current_orders(shop_orders: DataFrame, with_count: bool = True,
                   cols: Sequence[str] | None = None) -> DataFrame:
    """Latest captured version of each order (greatest ``updated_at``).

    Exact repeats collapse; arrival time plays no part. ``version_count`` is the
    number of distinct versions seen. With ``cols`` only those columns are carried,
    so the scan reads no other column.
    """
    if cols is not None:
        keep = ["order_id", "updated_at", *[c for c in cols if c not in ("order_id", "updated_at")]]
        shop_orders = shop_orders.select(*keep)
    return latest_version(shop_orders, ["order_id"], "updated_at",
                          "version_count" if with_count else None)


def lookup(fact: DataFrame, dim: DataFrame, on: str | Sequence[str],
           cols: Sequence[str]) -> DataFrame:
    """Fetch parent columns for each fact row (a left join); orphans get nulls.

    ``dim`` must be unique on ``on``, so the fact keeps its row count.
    """
    on = [on] if isinstance(on, str) else list(on)
    return fact.join(dim.select(*on, *cols), on, "left")


def zip_lookup(zip_areas: DataFrame, cols: Sequence[str] = ("city", "region")) -> DataFrame:
    """Zip areas keyed by ``zip_key`` for matching normalised order zips."""
    return zip_areas.select(F.col("zip").alias("zip_key"), *cols)


def with_geography(orders: DataFrame, zip_areas: DataFrame,
                   cols: Sequence[str] = ("city", "region")) -> DataFrame:
    """Add zip-area columns matched on the order zip after trimming and zero padding."""
    keyed = orders.withColumn("zip_key", normalize_zip("zip"))
    return lookup(keyed, zip_lookup(zip_areas, cols), "zip_key", cols).drop("zip_key")


def product_attributes(products: DataFrame) -> DataFrame:
    """product_id with its normalised category, unit cost and list price."""
    return products.select(
        "product_id", normalize_category("category").alias("category"), "cogs", "price")


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries are one per order; rows equal in order_id are copies."""
    return deliveries.dropDuplicates(["order_id"])


def distinct_payments(order_payments: DataFrame) -> DataFrame:
    """Payments are one per order; rows equal in order_id are copies."""
    return order_payments.dropDuplicates(["order_id"])
