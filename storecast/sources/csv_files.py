"""Sales and horizon files: CSV with the header ``Date,Revenue,COGS``.

Reading is strict: a missing file, another header, a date that isn't ``yyyy-MM-dd`` or text in
place of a number fails the job. Rows keep their position in the file. Spark reads the parts of a
large file in parallel and in any order, so every part's rows are counted first; a row's position
is the number of rows in earlier parts plus its place in its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.expressions import nan_to_null
from storecast.session import scratch_path

SALES_DDL = "Date DATE, Revenue DOUBLE, COGS DOUBLE"


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """``row_id, date, revenue, cogs`` of a sales file; ``row_id`` is the zero-based position."""
    rows = (spark.read.schema(SALES_DDL).option("header", True).option("enforceSchema", False)
            .option("mode", "FAILFAST").option("dateFormat", "yyyy-MM-dd").csv(path))
    day = F.coalesce("Date", F.raise_error(F.lit(f"row without a date in {path}")).cast("date"))
    part = ("file", "start")
    placed = scratch_path(spark, "csv-rows")
    rows.select(F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("start"),
                F.monotonically_increasing_id().alias("place"), day.alias("date"),
                nan_to_null("Revenue").alias("revenue"),
                nan_to_null("COGS").alias("cogs")).write.parquet(placed)
    placed = spark.read.parquet(placed)
    # One row per part of the file, which is 128 MB by default, so a single ordered window is small.
    before = F.sum("rows").over(Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1))
    parts = placed.groupBy(*part).agg(F.count(F.lit(1)).alias("rows"), F.min("place").alias("first"))
    parts = parts.select(*part, "first", F.coalesce(before, F.lit(0)).alias("before"))
    return placed.join(F.broadcast(parts), list(part)).select(
        (F.col("before") + F.col("place") - F.col("first")).alias("row_id"), "date", "revenue",
        "cogs")


def write_sales_csv(df: DataFrame, path: str, order: str = "row_id") -> None:
    """Write ``date, revenue, cogs`` as CSV; the files' rows follow ``order`` from file to file."""
    money = "decimal(18,2)"
    (df.repartitionByRange(order).sortWithinPartitions(order)
     .select(F.date_format("date", "yyyy-MM-dd").alias("Date"),
             F.col("revenue").cast(money).alias("Revenue"), F.col("cogs").cast(money).alias("COGS"))
     .write.option("header", True).csv(path))
