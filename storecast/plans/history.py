"""History jobs over the store revenue ledger.

The ledger may load a store-day several times; the cleaned history keeps the
first load and drops days without revenue. Every statistic of the seasonal
method (annual totals, year-over-year change, geometric growth, normalised
values, seasonal profile, base level) and the cost-of-goods ratios read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storecast.operators import series as S
from storecast.sources import Tables, write_table

KEYS = ("store_id",)


def history(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned store history (see :func:`clean_daily_revenue`)."""
    return S.clean_history(Tables(spark, root).daily_revenue, KEYS, "sale_date")


def clean_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """One row per store and day: NaN as null, first load kept, days without
    revenue dropped, with the day's zero-based position ``row_id``."""
    return history(spark, root).select("store_id", "sale_date", "revenue", "cogs", "row_id")


def write_clean_daily_revenue(spark: SparkSession, root: str, out: str) -> None:
    """Write the cleaned history, partitioned by store, for the forecasting jobs."""
    write_table(clean_daily_revenue(spark, root).repartition("store_id"), out)


HISTORY_CTE = """first_load AS (
  SELECT * FROM (
    SELECT store_id, sale_date,
           CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue,
           CASE WHEN isnan(cogs) THEN NULL ELSE cogs END AS cogs,
           row_number() OVER (PARTITION BY store_id, sale_date ORDER BY loaded_at) AS rn
    FROM daily_revenue) WHERE rn = 1),
hist AS (
  SELECT store_id, sale_date, revenue, cogs,
         (row_number() OVER (PARTITION BY store_id ORDER BY sale_date) - 1)::INTEGER AS row_id
  FROM first_load WHERE revenue IS NOT NULL)"""

ANNUAL_CTE = HISTORY_CTE + """,
annual AS (
  SELECT store_id, year(sale_date)::INTEGER AS year, count(*)::BIGINT AS days,
         sum(revenue) AS revenue, coalesce(sum(cogs), 0.0) AS cogs
  FROM hist GROUP BY ALL)"""

YOY_CTE = ANNUAL_CTE + """,
yoy AS (
  SELECT store_id, year,
         CASE WHEN prev_rev = 0 THEN NULL ELSE revenue / prev_rev - 1 END AS revenue_yoy,
         CASE WHEN prev_cogs = 0 THEN NULL ELSE cogs / prev_cogs - 1 END AS cogs_yoy
  FROM (SELECT *, lag(revenue) OVER w AS prev_rev, lag(cogs) OVER w AS prev_cogs,
               lag(year) OVER w AS prev_year
        FROM annual WHERE year BETWEEN 2013 AND 2022
        WINDOW w AS (PARTITION BY store_id ORDER BY year))
  WHERE prev_year IS NOT NULL)"""

CLEAN_DAILY_REVENUE_SQL = f"WITH {HISTORY_CTE}\nSELECT * FROM hist"


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days, first and last date, and missing days of each store's history."""
    return S.series_profile(history(spark, root), KEYS)


SERIES_PROFILE_SQL = f"""WITH {HISTORY_CTE}
SELECT store_id, count(*)::BIGINT AS days, min(sale_date) AS first_date,
       max(sale_date) AS last_date,
       ((max(sale_date) - min(sale_date)) + 1 - count(*))::BIGINT AS missing_days
FROM hist GROUP BY store_id"""


def annual_totals(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and cost of goods per store and calendar year."""
    return S.annual_totals(history(spark, root), KEYS) \
        .select("store_id", "year", "days", "revenue", "cogs")


ANNUAL_TOTALS_SQL = f"WITH {ANNUAL_CTE}\nSELECT store_id, year, days, revenue, cogs FROM annual"


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of annual revenue and cost over the growth years."""
    return S.yoy_change(S.annual_totals(history(spark, root), KEYS), KEYS)


YOY_CHANGE_SQL = f"WITH {YOY_CTE}\nSELECT * FROM yoy"


def growth_of(hist: DataFrame, keys=KEYS, years=S.GROWTH_YEARS) -> DataFrame:
    return S.geometric_growth(S.yoy_change(S.annual_totals(hist, keys), keys, years), hist, keys)


def geometric_growth(spark: SparkSession, root: str) -> DataFrame:
    """Geometric mean annual growth factor of revenue and cost per store."""
    return growth_of(history(spark, root))


GROWTH_SQL = """
  SELECT s.store_id, coalesce(g.n, 0)::INTEGER AS n_changes, g.growth_revenue, g.growth_cogs
  FROM (SELECT DISTINCT store_id FROM hist) s LEFT JOIN (
    SELECT store_id, count(*) AS n,
           CASE WHEN count(revenue_yoy) = count(*)
                THEN pow(product(1 + revenue_yoy), 1.0 / count(*)) END AS growth_revenue,
           CASE WHEN count(cogs_yoy) = count(*)
                THEN pow(product(1 + cogs_yoy), 1.0 / count(*)) END AS growth_cogs
    FROM yoy GROUP BY store_id) g USING (store_id)"""

GEOMETRIC_GROWTH_SQL = f"WITH {YOY_CTE}\n{GROWTH_SQL}"


def normalized_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each day's revenue and cost divided by its store-year mean."""
    return S.normalize_by_year(history(spark, root), KEYS)


NORM_SQL = """
  SELECT store_id, sale_date,
         CASE WHEN avg(revenue) OVER w = 0 THEN NULL ELSE revenue / avg(revenue) OVER w END
           AS revenue_norm,
         CASE WHEN avg(cogs) OVER w = 0 THEN NULL ELSE cogs / avg(cogs) OVER w END AS cogs_norm
  FROM hist WINDOW w AS (PARTITION BY store_id, year(sale_date))"""

NORMALIZED_BY_YEAR_SQL = f"WITH {HISTORY_CTE}\n{NORM_SQL}"


def profile_of(hist: DataFrame, keys=KEYS, date: str = "sale_date") -> DataFrame:
    return S.seasonal_profile(S.normalize_by_year(hist, keys, date), keys, date)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal factor of each store per calendar month and day, over all years."""
    return profile_of(history(spark, root))


PROFILE_SQL = f"""
  SELECT store_id, month(sale_date)::INTEGER AS month, day(sale_date)::INTEGER AS day,
         count(revenue_norm)::BIGINT AS years, avg(revenue_norm) AS revenue_factor,
         avg(cogs_norm) AS cogs_factor
  FROM ({NORM_SQL}) GROUP BY ALL"""

SEASONAL_PROFILE_SQL = f"WITH {HISTORY_CTE}\n{PROFILE_SQL}"


def base_level(spark: SparkSession, root: str, base_year: int = S.BASE_YEAR) -> DataFrame:
    """Each store's base-year totals divided by 365."""
    return S.base_level(S.annual_totals(history(spark, root), KEYS), KEYS, base_year)


BASE_LEVEL_SQL = f"""WITH {ANNUAL_CTE}
SELECT store_id, revenue / 365 AS base_revenue, cogs / 365 AS base_cogs
FROM annual WHERE year = 2022"""


def cogs_ratio_overall(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history Σ cogs / Σ revenue per store."""
    return S.cogs_ratio_overall(history(spark, root), KEYS)


COGS_RATIO_OVERALL_SQL = f"""WITH {HISTORY_CTE}
SELECT store_id, CASE WHEN sum(revenue) = 0 THEN NULL
                      ELSE coalesce(sum(cogs), 0.0) / sum(revenue) END AS ratio
FROM hist GROUP BY store_id"""


def cogs_ratio_recent(spark: SparkSession, root: str, n: int = 30) -> DataFrame:
    """Ratio over the last 30 rows, falling back to the whole-history ratio."""
    return S.cogs_ratio_recent(history(spark, root), KEYS, n)


COGS_RATIO_RECENT_SQL = f"""WITH {HISTORY_CTE},
recent AS (
  SELECT store_id, sum(revenue) AS r, coalesce(sum(cogs), 0.0) AS c FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) AS rn FROM hist)
  WHERE rn <= 30 GROUP BY store_id),
overall AS (
  SELECT store_id, CASE WHEN sum(revenue) = 0 THEN NULL
                        ELSE coalesce(sum(cogs), 0.0) / sum(revenue) END AS ratio
  FROM hist GROUP BY store_id)
SELECT store_id, CASE WHEN r > 0 THEN c / r ELSE overall.ratio END AS ratio,
       NOT coalesce(r > 0, false) AS used_fallback
FROM recent JOIN overall USING (store_id)"""


def cogs_ratio_capped(spark: SparkSession, root: str, n: int = 90, cap: float = 0.9) -> DataFrame:
    """Ratio over the last 90 rows, capped at 0.9, with no fallback."""
    return S.cogs_ratio_capped(history(spark, root), KEYS, n, cap)


COGS_RATIO_CAPPED_SQL = f"""WITH {HISTORY_CTE},
recent AS (
  SELECT store_id, CASE WHEN sum(revenue) = 0 THEN NULL
                        ELSE coalesce(sum(cogs), 0.0) / sum(revenue) END AS raw_ratio
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) AS rn
        FROM hist) WHERE rn <= 90 GROUP BY store_id)
SELECT store_id, raw_ratio, CASE WHEN raw_ratio > 0.9 THEN 0.9 ELSE raw_ratio END AS ratio,
       coalesce(raw_ratio > 0.9, false) AS capped
FROM recent"""
