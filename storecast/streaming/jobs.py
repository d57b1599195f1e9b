"""Streaming jobs: current orders, daily order revenue and the board of order stages.

They read their feeds as file streams with declared schemas and upsert each micro-batch (see
:mod:`storecast.streaming.upsert`). Run them with ``available_now`` to drain what has arrived and
stop, or continuously. Orders and lines may arrive in any order: lines wait in the row of their
order, and an order that changes takes its lines with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storecast.operators import star
from storecast.operators.measures import MONEY
from storecast.operators.versions import latest_version
from storecast.plans import star as star_plans
from storecast.session import scratch_path
from storecast.sources import Tables, table_path
from storecast.streaming.upsert import (Board, read_board, read_current, read_stream,
                                        start_upsert_stream)

CURRENT_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "zip", "order_status",
                         "updated_at")


def merge_orders(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep, per order, the version with the greatest updated_at over both sides.

    A late older version never replaces a newer one; a late newer one always does.
    """
    rows = batch.select(*CURRENT_ORDER_COLUMNS)
    if previous is not None:
        rows = previous.select(*CURRENT_ORDER_COLUMNS).unionByName(rows)
    return latest_version(rows, ["order_id"], "updated_at")


def start_current_orders(spark: SparkSession, feed: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` current from the order change feed at ``feed``."""
    stream = read_stream(spark, feed, "shop_orders", max_files_per_trigger)
    return start_upsert_stream(stream, table, checkpoint, merge_orders, "order_id",
                               available_now=available_now)


def stream_current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Drain the order feed under ``root`` through the stream; return the table."""
    base = scratch_path(spark, "stream-current-orders")
    q = start_current_orders(spark, table_path(root, "shop_orders"), f"{base}/table",
                             f"{base}/checkpoint")
    q.awaitTermination()
    table = read_current(spark, f"{base}/table")
    if table is None:
        return spark.createDataFrame([], Tables(spark, root).shop_orders.schema) \
            .select(*CURRENT_ORDER_COLUMNS)
    return table.select(*CURRENT_ORDER_COLUMNS)


def read_orders_and_lines(spark: SparkSession, orders_feed: str, lines_feed: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Both feeds as one stream: orders have a ``version``, lines don't."""
    orders = read_stream(spark, orders_feed, "shop_orders", max_files_per_trigger)
    lines = read_stream(spark, lines_feed, "order_lines", max_files_per_trigger)
    return orders.select("order_id", F.struct("updated_at", "order_date", "zip", "order_status")
                         .alias("version")).unionByName(
        lines.select("order_id", "product_id", "quantity", "unit_price"), allowMissingColumns=True)


def merge_order_sums(previous: DataFrame | None, batch: DataFrame,
                     amounts: dict[str, Column]) -> DataFrame:
    """Per order its latest ``version``, ``line_count`` and the sums of ``amounts`` of its lines.

    Orders that haven't arrived have no version. Null amounts add nothing.
    """
    rows = batch.groupBy("order_id").agg(
        F.max("version").alias("version"),
        F.count_if(F.col("version").isNull()).alias("line_count"),
        *[_money(amount).alias(name) for name, amount in amounts.items()])
    if previous is None:
        return rows
    return previous.unionByName(rows).groupBy("order_id").agg(
        F.max("version").alias("version"), F.sum("line_count").alias("line_count"),
        *[_money(F.col(name)).alias(name) for name in amounts])


def _money(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY)


def _per_line(**prices: str) -> dict[str, Column]:
    return {name: F.col("quantity") * F.col(price) for name, price in prices.items()}


def _added(*names: str) -> dict[str, Column]:
    return {name: F.sum(name).cast("bigint" if name in ("line_count", "orders") else MONEY)
            for name in names}


def start_daily_order_revenue(spark: SparkSession, root: str, table: str, checkpoint: str,
                              lines_feed: str | None = None, orders_feed: str | None = None,
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Maintain daily revenue and cost by order date from the order and order-line streams.

    The board has a row per date, and one without a date for lines whose order is unknown or
    undated. A line's cost is its product's when the line arrives.
    """
    stream = read_orders_and_lines(spark, orders_feed or table_path(root, "shop_orders"),
                                   lines_feed or table_path(root, "order_lines"),
                                   max_files_per_trigger)

    def merge(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
        products = Tables(spark, root).products  # lists the files anew
        priced = star.lookup(batch, star.product_attributes(products), "product_id", ["cogs"])
        return merge_order_sums(previous, priced, _per_line(revenue="unit_price", cogs="cogs"))

    sums = _added("line_count", "revenue", "cogs")
    board = Board(("order_date",), lambda rows: rows.where("line_count > 0").withColumn(
        "order_date", F.col("version.order_date")), sums, sums)
    return start_upsert_stream(stream, table, checkpoint, merge, "order_id", board, available_now)


def stream_daily_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Drain the order and order-line streams under ``root``; return the daily revenue table."""
    base = scratch_path(spark, "stream-daily-order-revenue")
    q = start_daily_order_revenue(spark, root, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    board = read_board(spark, f"{base}/table")
    if board is None:
        return spark.createDataFrame([], "order_date DATE, line_count BIGINT, "
                                         "revenue DECIMAL(38,2), cogs DECIMAL(38,2)")
    return board


def start_order_stages(spark: SparkSession, root: str, table: str, checkpoint: str,
                       lines_feed: str | None = None, orders_feed: str | None = None,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep a board of the orders, their revenue and the oldest order date per region and status.

    Each order counts once, in its current version. Lines whose order hasn't arrived wait.
    """
    stream = read_orders_and_lines(spark, orders_feed or table_path(root, "shop_orders"),
                                   lines_feed or table_path(root, "order_lines"),
                                   max_files_per_trigger)

    def known(rows: DataFrame) -> DataFrame:
        orders = rows.where("version IS NOT NULL").select("bucket", "version.*", "revenue")
        return star.with_geography(orders, Tables(spark, root).zip_areas, ["region"])

    board = Board(
        ("region", "order_status"), known,
        {"orders": F.count(F.lit(1)), **_added("revenue"), "oldest_order_date": F.min("order_date")},
        _added("orders", "revenue") | {"oldest_order_date": F.min("oldest_order_date")})
    return start_upsert_stream(
        stream, table, checkpoint,
        lambda previous, batch: merge_order_sums(previous, batch, _per_line(revenue="unit_price")),
        "order_id", board, available_now)


def stream_order_stages(spark: SparkSession, root: str) -> DataFrame:
    """Drain the order and order-line streams under ``root``; return the board of order stages."""
    base = scratch_path(spark, "stream-order-stages")
    q = start_order_stages(spark, root, f"{base}/table", f"{base}/checkpoint")
    q.awaitTermination()
    board = read_board(spark, f"{base}/table")
    if board is None:
        return spark.createDataFrame([], "region STRING, order_status STRING, orders BIGINT, "
                                         "revenue DECIMAL(38,2), oldest_order_date DATE")
    return board


ORDER_STAGES_SQL = f"""
WITH {star_plans.CURRENT_ORDERS_GEO_CTE},
sums AS (SELECT order_id, SUM(quantity * unit_price) AS revenue FROM order_lines GROUP BY order_id)
SELECT o.region, o.order_status, COUNT(*) AS orders, COALESCE(SUM(s.revenue), 0) AS revenue,
       MIN(o.order_date) AS oldest_order_date
FROM curgeo o LEFT JOIN sums s ON s.order_id = o.order_id
GROUP BY o.region, o.order_status
"""
