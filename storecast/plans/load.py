"""Load job: validate the raw retail tables and write a clean star schema.

Every table is read with its declared schema (a type change fails the scan).
Rows in which a column that must be filled is null are quarantined with their
reasons. Rows with a value out of its domain stay, since the reports count them,
and say so in ``issue``. Copies of a row collapse to one, but for returns,
reviews, stock and traffic, whose repeats the reports count: these are marked in ``repeated``.

The clean tables keep the raw tables' names and columns, so every report and
forecast also runs on the clean folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from storecast.functions.expressions import nan_to_null
from storecast.session import scratch_path
from storecast.sources import (IDENTITY_COLUMNS, REQUIRED_COLUMNS, TABLES, read_table, table_path,
                               write_table)

# Tables whose repeated rows count in the reports.
REPEATS_COUNT = ("order_returns", "product_reviews", "stock_snapshots", "site_traffic")


def _domain_rules() -> dict[str, list[tuple[str, Column]]]:
    """Value checks per table: (reason, condition that must hold); nulls pass."""
    ok = F.lit(True)
    return {
        "products": [("negative price", F.coalesce(F.col("price") >= 0, ok)),
                     ("negative cogs", F.coalesce(F.col("cogs") >= 0, ok))],
        "promotions": [("end before start", F.col("end_date") >= F.col("start_date")),
                       ("stackable flag not 0/1", F.col("stackable_flag").isin(0, 1))],
        "order_lines": [("non-positive quantity", F.col("quantity") > 0),
                        ("negative unit price", F.coalesce(F.col("unit_price") >= 0, ok))],
        "order_payments": [("negative payment", F.coalesce(F.col("payment_value") >= 0, ok))],
        "order_returns": [("non-positive return quantity", F.col("return_quantity") > 0)],
        "product_reviews": [("rating outside 1-5", F.coalesce(F.col("rating").between(1, 5), ok))],
        "stock_snapshots": [("stockout flag not 0/1", F.col("stockout_flag").isin(0, 1))],
        "site_traffic": [("negative sessions", F.coalesce(F.col("sessions") >= 0, ok)),
                         ("bounce rate outside 0-1",
                          F.coalesce(F.col("bounce_rate").between(0, 1), ok))],
    }


def _prepared(spark: SparkSession, root: str, table: str) -> DataFrame:
    df = read_table(spark, root, table)
    if table == "daily_revenue":
        df = df.withColumn("revenue", nan_to_null("revenue")).withColumn("cogs", nan_to_null("cogs"))
    missing = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in REQUIRED_COLUMNS[table]]
    odd = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(name))
           for name, rule in _domain_rules().get(table, [])]
    return df.withColumns({"quarantine_reason": _joined(missing), "issue": _joined(odd)})


def _joined(reasons: list[Column]) -> Column:
    """The reasons that hold, or null if none does."""
    return F.nullif(F.concat_ws("; ", *reasons), F.lit("")) if reasons else \
        F.lit(None).cast("string")


def clean_rows(flagged: DataFrame, table: str) -> DataFrame:
    """Rows that aren't quarantined, with copies collapsed or, where they count, marked."""
    good = flagged.where(F.col("quarantine_reason").isNull()).drop("quarantine_reason")
    ident = IDENTITY_COLUMNS.get(table)
    if table in REPEATS_COUNT:
        nth = F.row_number().over(Window.partitionBy(*ident).orderBy(*ident))
        return good.withColumn("repeated", nth > 1)
    return good.dropDuplicates(list(ident)) if ident else good


def run_load_star_schema(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``out/clean`` and ``out/quarantine``, one table each per raw table, and return per
    table how many rows were read, quarantined, collapsed as copies and written.

    The rows read are counted while the clean ones are written; a second scan writes the
    quarantined ones. Tables that exist already fail the job and are kept.
    """
    summary = []
    for table in TABLES:
        flagged = _prepared(spark, root, table)
        seen = Observation(table)
        counted = flagged.observe(seen, F.count(F.lit(1)).alias("read"),
                                  F.count("quarantine_reason").alias("bad"))
        path = table_path(f"{out}/clean", table)
        write_table(clean_rows(counted, table), path, mode="errorifexists")
        write_table(flagged.where(F.col("quarantine_reason").isNotNull()),
                    table_path(f"{out}/quarantine", table), mode="errorifexists")
        read, bad = seen.get["read"], seen.get["bad"]
        clean = read_table(spark, f"{out}/clean", table).count()
        summary.append((table, read, bad, read - bad - clean, clean))
    return spark.createDataFrame(summary, "table_name STRING, input_rows BIGINT, quarantined_rows "
                                          "BIGINT, duplicate_rows BIGINT, clean_rows BIGINT")


def load_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Load into a new folder under the shared checkpoint folder; returns the row counts."""
    return run_load_star_schema(spark, root, scratch_path(spark, "star-schema"))
