"""Declared schemas of the raw retail tables.

Reading with a declared schema instead of inference makes a changed upstream
type fail at the scan rather than silently flow into the measures.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Column layout of every raw table, as a Spark DDL string.
TABLE_DDL: dict[str, str] = {
    "products": (
        "product_id BIGINT, product_name STRING, category STRING, segment STRING, "
        "size STRING, color STRING, price DECIMAL(12,2), cogs DECIMAL(12,2)"),
    "zip_areas": "zip STRING, city STRING, district STRING, region STRING",
    "promotions": (
        "promo_id STRING, promo_name STRING, promo_type STRING, discount_value DOUBLE, "
        "start_date DATE, end_date DATE, applicable_category STRING, promo_channel STRING, "
        "stackable_flag INT, min_order_value BIGINT"),
    "shop_orders": (
        "order_id BIGINT, customer_id BIGINT, order_date DATE, zip STRING, "
        "order_status STRING, order_source STRING, device_type STRING, "
        "updated_at TIMESTAMP, ingested_at TIMESTAMP"),
    "order_lines": (
        "order_id BIGINT, product_id BIGINT, promo_id STRING, quantity INT, "
        "unit_price DECIMAL(12,2), discount_amount DECIMAL(12,2)"),
    "order_payments": (
        "order_id BIGINT, payment_method STRING, payment_value DECIMAL(14,2), installments INT"),
    "deliveries": (
        "order_id BIGINT, carrier STRING, ship_date DATE, delivery_date DATE, "
        "shipping_fee DECIMAL(10,2)"),
    "order_returns": (
        "return_id STRING, order_id BIGINT, product_id BIGINT, return_date DATE, "
        "return_reason STRING, return_quantity INT, refund_amount DECIMAL(12,2)"),
    "product_reviews": (
        "review_id BIGINT, order_id BIGINT, product_id BIGINT, customer_id BIGINT, "
        "review_date DATE, rating INT, review_title STRING, review_text STRING"),
    "stock_snapshots": (
        "snapshot_date DATE, warehouse_id BIGINT, product_id BIGINT, stock_on_hand INT, "
        "units_received INT, units_sold INT, stockout_flag INT"),
    "site_traffic": (
        "traffic_date DATE, store_id BIGINT, traffic_source STRING, sessions BIGINT, "
        "unique_visitors BIGINT, page_views BIGINT, bounce_rate DOUBLE, avg_session_sec DOUBLE"),
    "daily_revenue": (
        "store_id BIGINT, sale_date DATE, revenue DOUBLE, cogs DOUBLE, loaded_at TIMESTAMP"),
}

# Columns each table must always fill; a null there is a bad row.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("product_id", "product_name", "segment", "size", "color", "price"),
    "zip_areas": ("zip", "city", "district", "region"),
    "promotions": ("promo_id", "promo_name", "promo_type", "discount_value", "start_date",
                   "end_date", "promo_channel", "stackable_flag", "min_order_value"),
    "shop_orders": ("order_id", "customer_id", "order_status", "order_source", "device_type",
                    "updated_at", "ingested_at"),
    "order_lines": ("order_id", "product_id", "quantity", "discount_amount"),
    "order_payments": ("order_id", "payment_method", "installments"),
    "deliveries": ("order_id", "carrier", "ship_date"),
    "order_returns": ("return_id", "order_id", "product_id", "return_date", "return_quantity",
                      "refund_amount"),
    "product_reviews": ("review_id", "order_id", "product_id", "customer_id", "review_date",
                        "review_text"),
    "stock_snapshots": ("snapshot_date", "warehouse_id", "product_id", "units_received",
                        "units_sold", "stockout_flag"),
    "site_traffic": ("traffic_date", "store_id", "traffic_source", "unique_visitors",
                     "avg_session_sec"),
    "daily_revenue": ("store_id", "sale_date", "loaded_at"),
}

# Columns that identify one row; rows equal on them are copies of one another.
IDENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "products": ("product_id",),
    "zip_areas": ("zip",),
    "promotions": ("promo_id",),
    "shop_orders": ("order_id", "updated_at"),
    "order_payments": ("order_id",),
    "deliveries": ("order_id",),
    "order_returns": ("return_id",),
    "product_reviews": ("review_id",),
    "stock_snapshots": ("product_id", "snapshot_date", "warehouse_id"),
    "site_traffic": ("store_id", "traffic_date", "traffic_source"),
    "daily_revenue": ("store_id", "sale_date", "loaded_at"),
}

TABLES = tuple(TABLE_DDL)


def schema_of(name: str) -> StructType:
    """The declared StructType of raw table ``name``."""
    return StructType.fromDDL(TABLE_DDL[name])
