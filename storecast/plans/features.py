"""Feature jobs of the learned forecasts, and the shared cross-validation folds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.operators import features as FT
from storecast.operators import seasonal as SZ
from storecast.plans.history import HISTORY_CTE, KEYS, history
from storecast.plans.traffic import IMPUTED_CTE, daily_sums, imputed_of
from storecast.sources import Tables

DATE = "sale_date"


def revenue_lags(spark: SparkSession, root: str) -> DataFrame:
    """Revenue 1, 7, 14 and 30 history rows back for every day of every store."""
    hist = history(spark, root)
    return hist.select("store_id", DATE, "revenue", *FT.revenue_lag_columns(KEYS, DATE))


LAGS_SQL = """lag(revenue, 1) OVER w AS rev_lag_1, lag(revenue, 7) OVER w AS rev_lag_7,
       lag(revenue, 14) OVER w AS rev_lag_14, lag(revenue, 30) OVER w AS rev_lag_30"""


def _roll_sql(n: int, fn: str = "avg") -> str:
    frame = f"(PARTITION BY store_id ORDER BY sale_date ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(revenue) OVER {frame} = {n} THEN {fn}(revenue) OVER {frame} END"


ROLL_SQL = f"""{_roll_sql(7)} AS rev_roll_mean_7, {_roll_sql(30)} AS rev_roll_mean_30,
       {_roll_sql(7, 'stddev_samp')} AS rev_roll_std_7"""

REVENUE_LAGS_SQL = f"""WITH {HISTORY_CTE}
SELECT store_id, sale_date, revenue, {LAGS_SQL}
FROM hist WINDOW w AS (PARTITION BY store_id ORDER BY sale_date)"""


def rolling_revenue_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the previous 7 and 30 rows and deviation of the previous 7, per store."""
    hist = history(spark, root)
    return hist.select("store_id", DATE, *FT.rolling_columns(KEYS, DATE))


ROLLING_REVENUE_STATS_SQL = f"""WITH {HISTORY_CTE}
SELECT store_id, sale_date, {ROLL_SQL} FROM hist"""


def lag_features_of(hist: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Training rows of the lag forest from a cleaned history."""
    feats = FT.lag_feature_frame(hist.select(*keys, DATE, "revenue", "cogs"), keys, DATE)
    return FT.drop_incomplete(feats, [*FT.LAG_FEATURES, "revenue", "cogs"])


def lag_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Eight calendar and lag features per store and day, warm-up rows dropped."""
    return lag_features_of(history(spark, root))


CAL_SQL = """month(sale_date)::INTEGER AS month, (isodow(sale_date) - 1)::INTEGER AS day_of_week,
       (isodow(sale_date) >= 6)::INTEGER AS is_weekend"""

LAG_FEATURE_TABLE_SQL = f"""WITH {HISTORY_CTE}
SELECT * FROM (
  SELECT store_id, sale_date, revenue, cogs, {CAL_SQL},
         lag(revenue, 1) OVER w AS rev_lag_1, lag(revenue, 7) OVER w AS rev_lag_7,
         lag(revenue, 14) OVER w AS rev_lag_14,
         {_roll_sql(7)} AS rev_roll_mean_7, {_roll_sql(30)} AS rev_roll_mean_30
  FROM hist WINDOW w AS (PARTITION BY store_id ORDER BY sale_date))
WHERE COLUMNS(*) IS NOT NULL"""


def boosted_features(traffic: DataFrame | None) -> tuple[str, ...]:
    """Features of the boosted model: 21 with the stores' traffic, 15 without."""
    return FT.NO_TRAFFIC_FEATURES if traffic is None else FT.TRAFFIC_FEATURES


def _boosted_frame(series: DataFrame, traffic: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    if traffic is not None:
        series = imputed_of(series, daily_sums(traffic))
    return FT.traffic_feature_frame(series, keys, DATE, with_traffic=traffic is not None)


def traffic_features_of(hist: DataFrame, traffic: DataFrame | None,
                        keys: Sequence[str] = KEYS) -> DataFrame:
    """Training rows of the boosted model from a cleaned history and raw traffic, if any."""
    feats = _boosted_frame(hist.select(*keys, DATE, "revenue", "cogs"), traffic, keys)
    return FT.drop_incomplete(feats, [*boosted_features(traffic), "revenue", "cogs"])


def traffic_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """21 traffic, calendar, shopping-day, lag and rolling features per store and day."""
    return traffic_features_of(history(spark, root), Tables(spark, root).site_traffic)


SHOP_SQL = """(day(sale_date) = month(sale_date))::INTEGER AS is_double_day,
       (month(sale_date) * 100 + day(sale_date) IN (101, 430, 501, 902, 1224, 1225, 1231))::INTEGER
         AS is_holiday,
       (month(sale_date) * 100 + day(sale_date) IN (214, 308, 1020))::INTEGER AS is_women_day,
       (month(sale_date) * 100 + day(sale_date) IN (1111, 1212))::INTEGER AS is_big_sale,
       (sale_date = last_day(sale_date) OR day(sale_date) = 5)::INTEGER AS is_payday"""

TRAFFIC_FEATURE_COLUMNS_SQL = f"""store_id, sale_date, revenue, cogs, sessions, page_views, {CAL_SQL},
       {SHOP_SQL},
       lag(revenue, 1) OVER w AS rev_lag_1, lag(sessions, 1) OVER w AS traffic_lag_1,
       lag(revenue, 7) OVER w AS rev_lag_7, lag(sessions, 7) OVER w AS traffic_lag_7,
       lag(revenue, 14) OVER w AS rev_lag_14, lag(sessions, 14) OVER w AS traffic_lag_14,
       lag(revenue, 30) OVER w AS rev_lag_30, lag(sessions, 30) OVER w AS traffic_lag_30,
       {ROLL_SQL}"""

TRAFFIC_FEATURE_TABLE_SQL = f"""WITH {HISTORY_CTE}, {IMPUTED_CTE}
SELECT * FROM (
  SELECT {TRAFFIC_FEATURE_COLUMNS_SQL}
  FROM imputed WINDOW w AS (PARTITION BY store_id ORDER BY sale_date))
WHERE COLUMNS(*) IS NOT NULL"""


def scoring_series(hist: DataFrame, horizon: DataFrame | None = None,
                   keys: Sequence[str] = KEYS) -> DataFrame:
    """History followed by the horizon days, marked ``is_horizon``.

    ``horizon`` holds keys, date and a placeholder for the unknown revenue, never an actual; by
    default it is the seasonal forecast of the standard horizon.
    """
    fc = SZ.seasonal_forecast(hist, keys) if horizon is None else horizon
    past = hist.select(*keys, DATE, "revenue", "cogs", F.lit(False).alias("is_horizon"))
    future = fc.select(*keys, F.col("date").alias(DATE), "revenue",
                       F.lit(None).cast("double").alias("cogs"), F.lit(True).alias("is_horizon"))
    return past.unionByName(future)


def _horizon_part(feats: DataFrame, names: Sequence[str], keys: Sequence[str]) -> DataFrame:
    filled = FT.fill_scoring_features(feats, names, keys, DATE)
    return filled.where("is_horizon").select(*keys, F.col(DATE).alias("date"), *names)


def horizon_traffic_features(hist: DataFrame, traffic: DataFrame | None,
                             horizon: DataFrame | None = None,
                             keys: Sequence[str] = KEYS) -> DataFrame:
    """Scoring rows of the boosted model for every series and horizon date."""
    feats = _boosted_frame(scoring_series(hist, horizon, keys), traffic, keys)
    return _horizon_part(feats, boosted_features(traffic), keys)


def horizon_lag_features(hist: DataFrame, horizon: DataFrame | None = None,
                         keys: Sequence[str] = KEYS) -> DataFrame:
    """Scoring rows of the lag forest for every series and horizon date."""
    feats = FT.lag_feature_frame(scoring_series(hist, horizon, keys), keys, DATE)
    return _horizon_part(feats, FT.LAG_FEATURES, keys)


def horizon_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Horizon scoring rows with the 21 boosted-model features, computed over history
    plus horizon with seasonal forecasts standing in for unknown revenue."""
    return horizon_traffic_features(history(spark, root), Tables(spark, root).site_traffic)


def _horizon_sql() -> str:
    from storecast.plans.seasonal import HORIZON_SQL, _predict_sql, seasonal_sql

    fill = ",\n       ".join(
        f"coalesce(last_value({c} IGNORE NULLS) OVER f, 0) AS {c}" for c in FT.TRAFFIC_FEATURES)
    imputed = IMPUTED_CTE.replace("FROM hist h", "FROM series h")
    return f"""WITH {HISTORY_CTE}, {seasonal_sql('hist', 'store_id', 'sale_date', 2022, 2013, 2022)},
hz AS ({HORIZON_SQL.format(keys='store_id', hist='hist')}),
fc AS ({_predict_sql('hz', 'store_id', 'date', 2022, True)}),
series AS (
  SELECT store_id, sale_date, revenue, cogs, false AS is_horizon FROM hist
  UNION ALL
  SELECT store_id, date AS sale_date, pred_revenue AS revenue, NULL::DOUBLE AS cogs,
         true AS is_horizon FROM fc),
{imputed},
feats AS (
  SELECT is_horizon, {TRAFFIC_FEATURE_COLUMNS_SQL}
  FROM imputed WINDOW w AS (PARTITION BY store_id ORDER BY sale_date))
SELECT store_id, date, {', '.join(FT.TRAFFIC_FEATURES)} FROM (
  SELECT store_id, sale_date AS date, is_horizon,
       {fill}
  FROM feats WINDOW f AS (PARTITION BY store_id ORDER BY sale_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
WHERE is_horizon"""


HORIZON_FEATURE_ROWS_SQL = _horizon_sql()


def folds_of(dates: DataFrame, k: int = 5, date: str = DATE) -> DataFrame:
    """Expanding time-ordered folds over the distinct dates of ``dates``.

    With n distinct dates and s = n div (k + 1), fold i validates on the s dates
    numbered from n − (k − i)·s and trains on every earlier date. Numbering runs
    over distinct dates only, which the calendar bounds (a few thousand), so the
    single ordered window it needs stays small at any data volume.
    """
    distinct = dates.select(F.col(date).alias("date")).distinct()
    numbered = distinct.select("date", (F.row_number().over(Window.orderBy("date")) - 1)
                               .alias("idx"), F.count(F.lit(1)).over(Window.partitionBy())
                               .alias("n"))
    s = F.floor(F.col("n") / (k + 1))
    fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    per_fold = numbered.select("date", "idx", s.alias("s"), "n", fold)
    start = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("s")
    role = (F.when(F.col("idx") < start, "train")
            .when(F.col("idx") < start + F.col("s"), "valid"))
    return per_fold.select(F.col("fold").cast("int").alias("fold"), "date", role.alias("role")) \
        .where(F.col("role").isNotNull())


def time_series_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Five expanding cross-validation folds shared by all stores, by date."""
    return folds_of(lag_feature_table(spark, root), k)


TIME_SERIES_FOLDS_SQL = f"""WITH {HISTORY_CTE},
feat AS ({LAG_FEATURE_TABLE_SQL.split(HISTORY_CTE, 1)[1].strip()}),
d AS (SELECT sale_date AS date, (row_number() OVER (ORDER BY sale_date) - 1) AS idx,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT sale_date FROM feat)),
f AS (SELECT d.*, fold, n // 6 AS s FROM d, range(5) t(fold))
SELECT fold::INTEGER AS fold, date,
       CASE WHEN idx < n - (5 - fold) * s THEN 'train' ELSE 'valid' END AS role
FROM f WHERE idx < n - (5 - fold) * s + s"""
