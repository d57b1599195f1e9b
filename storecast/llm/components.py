"""Connected components of an edge table that never leaves Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import scratch_path


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of an edge.

    ``edges`` has the columns ``a`` and ``b``. Every round points all neighbours of a node at
    the smallest of them (first the larger ones, then the smaller ones), so that each component
    becomes a star around its smallest node after a few rounds. Each round is written out, which
    cuts the lineage. Minima are aggregated before they are joined back, and a node with very
    many neighbours can be split over tasks. No side of a join is broadcast: the sides grow with the
    graph, and the tables of all rounds together would fill the driver.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "edges")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def lowest(pairs: DataFrame) -> DataFrame:
        return (pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                .select("node", F.least("node", "low").alias("low")).hint("rebalance"))

    def point(pairs: DataFrame) -> DataFrame:
        """(neighbour, smallest neighbour) for every pair."""
        return pairs.join(lowest(pairs).hint("merge"), F.col("a") == F.col("node")).select(
            "node", F.col("b").alias("a"), F.col("low").alias("b"))

    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .filter("a > b").distinct())
    state = None
    while True:
        both = current.union(current.select("b", "a"))
        large = point(both).filter("a > node").select("a", "b").distinct()
        small = point(large).select("a", "b").union(lowest(large)).filter("a > b")
        current = stored(small.distinct())
        totals = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if totals == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        state = totals
