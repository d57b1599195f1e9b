"""Streaming jobs: the drained stream equals the batch result, across restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from oracle import assert_matches
from pyspark.sql import functions as F

from storecast.plans import reports, star
from storecast.streaming import jobs
from storecast.streaming.upsert import (Board, bucket_list, read_board, read_current,
                                        upsert_batch)


def _split_feed(src: str, out_dir: str, parts: int) -> None:
    """Write the rows of ``src`` as ``parts`` files in shuffled order."""
    table = pq.read_table(src)
    n = table.num_rows
    order = list(range(n))
    order = order[1::2][::-1] + order[0::2]
    table = table.take(order)
    os.makedirs(out_dir, exist_ok=True)
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_stream_current_orders_equals_batch(spark, root):
    df = jobs.stream_current_orders(spark, root)
    sql = star.CURRENT_ORDERS_SQL.replace(
        "SELECT c.order_id, c.customer_id, c.order_date, c.zip, c.order_status, c.order_source,\n"
        "       c.device_type, c.updated_at, c.ingested_at, CAST(v.n AS INTEGER) AS version_count",
        "SELECT c.order_id, c.customer_id, c.order_date, c.zip, c.order_status, c.updated_at")
    assert_matches(df, sql, root, key=["order_id"])


def test_current_orders_survive_restart(spark, root, scratch):
    feed = f"{scratch}/feed"
    _split_feed(os.path.join(root, "shop_orders.parquet"), feed, 6)
    files = sorted(os.listdir(feed))
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    for name in files[3:]:
        os.rename(os.path.join(feed, name), os.path.join(hidden, name))
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    q = jobs.start_current_orders(spark, feed, table, ck, max_files_per_trigger=1)
    q.awaitTermination()
    for name in files[3:]:
        os.rename(os.path.join(hidden, name), os.path.join(feed, name))
    q = jobs.start_current_orders(spark, feed, table, ck, max_files_per_trigger=2)
    q.awaitTermination()
    got = read_current(spark, table)
    expected = star.current_orders(spark, root).select(*jobs.CURRENT_ORDER_COLUMNS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def _same(got, expected):
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_batch_rewrites_only_its_buckets_and_once(spark, scratch):
    table, ddl = f"{scratch}/numbers", "id long, n long"

    def merge(previous, batch):
        rows = batch if previous is None else previous.unionByName(batch)
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    everything = Board(("odd",), lambda rows: rows.withColumn("odd", F.col("id") % 2),
                       {"n": F.sum("n")}, {"n": F.sum("n")})
    batches = [spark.createDataFrame([(i, 1) for i in range(100)], ddl),
               spark.createDataFrame([(7, 5)], ddl), spark.createDataFrame([], ddl)]
    for number, batch in enumerate(batches):
        for _ in range(2):  # every batch is delivered again
            upsert_batch(spark, table, batch, number, merge, "id", everything, buckets=8)
    held = list(bucket_list(spark, f"{table}/v=3").values())
    assert sorted(held) == [1] * 7 + [2]
    rows = {r.id: r.n for r in read_current(spark, table).collect()}
    assert rows == {i: 6 if i == 7 else 1 for i in range(100)}
    assert {r.odd: r.n for r in read_board(spark, table).collect()} == {0: 50, 1: 55}


@pytest.fixture
def late_feeds(root, scratch):
    """Lines arrive in three files before the orders' four, whose versions are shuffled."""
    _split_feed(os.path.join(root, "order_lines.parquet"), f"{scratch}/lines", 3)
    _split_feed(os.path.join(root, "shop_orders.parquet"), f"{scratch}/orders", 4)
    return dict(lines_feed=f"{scratch}/lines", orders_feed=f"{scratch}/orders")


def _run_late(start, spark, root, scratch, feeds):
    """Lines and one order file first; the other order files after a restart."""
    orders, table = feeds["orders_feed"], f"{scratch}/table"
    names = sorted(os.listdir(orders))[1:]
    os.makedirs(f"{scratch}/later")
    for name in names:
        os.rename(f"{orders}/{name}", f"{scratch}/later/{name}")
    start(spark, root, table, f"{scratch}/ck", **feeds).awaitTermination()
    for name in names:
        os.rename(f"{scratch}/later/{name}", f"{orders}/{name}")
    start(spark, root, table, f"{scratch}/ck", max_files_per_trigger=2, **feeds).awaitTermination()
    return read_board(spark, table)


def test_late_orders_move_their_revenue(spark, root, scratch, late_feeds):
    got = _run_late(jobs.start_daily_order_revenue, spark, root, scratch, late_feeds)
    _same(got, reports.daily_order_revenue(spark, root).select(*got.columns))


def test_order_stages_follow_late_orders(spark, root, scratch, late_feeds):
    got = _run_late(jobs.start_order_stages, spark, root, scratch, late_feeds)
    assert_matches(got, jobs.ORDER_STAGES_SQL, root, key=["region", "order_status"])


def test_stream_daily_order_revenue_equals_batch(spark, root):
    df = jobs.stream_daily_order_revenue(spark, root)
    assert_matches(df.select("order_date", "line_count", "revenue", "cogs"),
                   reports.DAILY_ORDER_REVENUE_SQL, root, key=["order_date"],
                   columns=["order_date", "line_count", "revenue", "cogs"])
