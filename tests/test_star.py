"""Star-schema jobs against their DuckDB statements, on clean and odd tables."""

from __future__ import annotations

from oracle import assert_matches

from storecast.plans import star


def test_current_orders(spark, root):
    df = star.current_orders(spark, root)
    assert_matches(df, star.CURRENT_ORDERS_SQL, root, key=["order_id"])


def test_order_lines_enriched(spark, root):
    df = star.order_lines_enriched(spark, root)
    assert df.count() == spark.read.parquet(f"{root}/order_lines.parquet").count()
    assert_matches(df, star.ORDER_LINES_ENRICHED_SQL, root)


def test_orders_enriched(spark, root):
    assert_matches(star.orders_enriched(spark, root), star.ORDERS_ENRICHED_SQL, root,
                   key=["order_id"])


def test_inventory_enriched(spark, root):
    assert_matches(star.inventory_enriched(spark, root), star.INVENTORY_ENRICHED_SQL, root)


def test_validate_relationships(spark, root):
    df = star.validate_relationships(spark, root)
    assert df.count() == 11
    assert_matches(df, star.VALIDATE_RELATIONSHIPS_SQL, root, key=["child_table", "child_column"])


def test_current_orders_upsert_is_idempotent(spark, root, scratch):
    out = f"{scratch}/current_orders"
    first = star.write_current_orders(spark, root, out)
    second = star.write_current_orders(spark, root, out)
    a = spark.read.parquet(first)
    b = spark.read.parquet(second)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
