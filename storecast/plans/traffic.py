"""Web-traffic jobs: daily sums, the per-store median and the imputed series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.operators.windows import impute_forward, lag_column
from storecast.plans.history import HISTORY_CTE, KEYS, history
from storecast.sources import Tables

TRAFFIC_COLS = ("sessions", "page_views")


def daily_sums(traffic: DataFrame) -> DataFrame:
    """Sessions and page views per store and day over all sources; nulls add nothing."""
    return traffic.groupBy("store_id", "traffic_date").agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce(F.sum("page_views"), F.lit(0)).cast("bigint").alias("page_views"))


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and page views per store and day, summed over traffic sources."""
    return daily_sums(Tables(spark, root).site_traffic)


DAILY_TRAFFIC_CTE = """daily AS (
  SELECT store_id, traffic_date, count(*)::BIGINT AS source_rows,
         coalesce(sum(sessions), 0)::BIGINT AS sessions,
         coalesce(sum(page_views), 0)::BIGINT AS page_views
  FROM site_traffic GROUP BY ALL)"""

DAILY_TRAFFIC_SQL = f"WITH {DAILY_TRAFFIC_CTE}\nSELECT * FROM daily"


def traffic_on_sales_days(hist: DataFrame, daily: DataFrame) -> DataFrame:
    """History rows with the raw daily traffic of the same store and date (null if none)."""
    d = daily.select("store_id", F.col("traffic_date").alias("sale_date"), *TRAFFIC_COLS)
    return hist.join(d, ["store_id", "sale_date"], "left")


def medians_of(hist: DataFrame, daily: DataFrame) -> DataFrame:
    """Exact median daily sessions and page views on each store's sales days.

    ``median`` is exact and interpolates between the two middle values; its state
    per store is bounded by the store's number of days.
    """
    joined = traffic_on_sales_days(hist, daily)
    return joined.groupBy("store_id").agg(
        F.count("sessions").alias("days"),
        F.median("sessions").alias("sessions_median"),
        F.median("page_views").alias("page_views_median"))


def traffic_median(spark: SparkSession, root: str) -> DataFrame:
    """Each store's exact median daily traffic on its sales days."""
    t = Tables(spark, root)
    return medians_of(history(spark, root), daily_sums(t.site_traffic))


TRAFFIC_MEDIAN_SQL = f"""WITH {HISTORY_CTE}, {DAILY_TRAFFIC_CTE}
SELECT h.store_id, count(d.sessions)::BIGINT AS days,
       median(d.sessions)::DOUBLE AS sessions_median,
       median(d.page_views)::DOUBLE AS page_views_median
FROM hist h LEFT JOIN daily d ON d.store_id = h.store_id AND d.traffic_date = h.sale_date
GROUP BY h.store_id"""


def imputed_of(hist: DataFrame, daily: DataFrame) -> DataFrame:
    """History rows with imputed sessions and page views: gaps carried forward,
    leading gaps filled with the store's median (computed before filling)."""
    raw = traffic_on_sales_days(hist, daily)
    return impute_forward(raw, TRAFFIC_COLS, medians_of(hist, daily), KEYS, "sale_date")


def imputed_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic on each store's sales days, imputed."""
    t = Tables(spark, root)
    out = imputed_of(history(spark, root), daily_sums(t.site_traffic))
    return out.select("store_id", "sale_date", "sessions", "page_views")


IMPUTED_CTE = f"""{DAILY_TRAFFIC_CTE},
raw AS (
  SELECT h.*, d.sessions::DOUBLE AS s, d.page_views::DOUBLE AS p
  FROM hist h LEFT JOIN daily d ON d.store_id = h.store_id AND d.traffic_date = h.sale_date),
med AS (SELECT store_id, median(s) AS ms, median(p) AS mp FROM raw GROUP BY store_id),
imputed AS (
  SELECT raw.*, coalesce(last_value(s IGNORE NULLS) OVER w, med.ms) AS sessions,
         coalesce(last_value(p IGNORE NULLS) OVER w, med.mp) AS page_views
  FROM raw JOIN med USING (store_id)
  WINDOW w AS (PARTITION BY store_id ORDER BY sale_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

IMPUTED_TRAFFIC_SQL = f"""WITH {HISTORY_CTE}, {IMPUTED_CTE}
SELECT store_id, sale_date, sessions, page_views FROM imputed"""


def traffic_lags(spark: SparkSession, root: str) -> DataFrame:
    """Imputed sessions 1, 7, 14 and 30 history rows back, per store and day."""
    t = Tables(spark, root)
    imputed = imputed_of(history(spark, root), daily_sums(t.site_traffic))
    return imputed.select("store_id", "sale_date",
                          *[lag_column("sessions", k, KEYS, "sale_date").alias(f"traffic_lag_{k}")
                            for k in (1, 7, 14, 30)])


TRAFFIC_LAGS_SQL = f"""WITH {HISTORY_CTE}, {IMPUTED_CTE}
SELECT store_id, sale_date,
       lag(sessions, 1) OVER w AS traffic_lag_1, lag(sessions, 7) OVER w AS traffic_lag_7,
       lag(sessions, 14) OVER w AS traffic_lag_14, lag(sessions, 30) OVER w AS traffic_lag_30
FROM imputed WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)"""
