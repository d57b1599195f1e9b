"""Feature tables of the learned forecasts, for many series at once.

All features of a series are computed in one select over one window spec, so a
feature table costs one shuffle by the series keys and one sort per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.expressions import calendar_columns, shopping_day_columns
from storecast.operators.windows import forward_fill, lag_column, rolling

# Feature order of the calendar forest.
CALENDAR_FEATURES = ("year", "month", "day", "day_of_week", "quarter", "day_of_year", "is_weekend")
# Feature order of the lag forest.
LAG_FEATURES = ("month", "day_of_week", "is_weekend", "rev_lag_1", "rev_lag_7", "rev_lag_14",
                "rev_roll_mean_7", "rev_roll_mean_30")
# Feature order of the boosted model: traffic, calendar, shopping days, then revenue and
# traffic lags alternating, then rolling statistics.
TRAFFIC_FEATURES = (
    "sessions", "page_views", "month", "day_of_week", "is_weekend", "is_double_day",
    "is_holiday", "is_women_day", "is_big_sale", "is_payday",
    "rev_lag_1", "traffic_lag_1", "rev_lag_7", "traffic_lag_7", "rev_lag_14", "traffic_lag_14",
    "rev_lag_30", "traffic_lag_30", "rev_roll_mean_7", "rev_roll_mean_30", "rev_roll_std_7")
# The same model when no traffic is given.
NO_TRAFFIC_FEATURES = tuple(f for f in TRAFFIC_FEATURES
                            if f not in ("sessions", "page_views") and not f.startswith("traffic"))
REVENUE_LAGS = (1, 7, 14, 30)
TRAFFIC_LAGS = (1, 7, 14, 30)


def calendar_feature_columns(date: str, names: Sequence[str] = CALENDAR_FEATURES):
    cal = calendar_columns(date)
    return [cal[n].alias(n) for n in names]


def revenue_lag_columns(keys: Sequence[str], date: str, lags=REVENUE_LAGS):
    return [lag_column("revenue", k, keys, date).alias(f"rev_lag_{k}") for k in lags]


def rolling_columns(keys: Sequence[str], date: str):
    return [rolling("revenue", 7, keys, date).alias("rev_roll_mean_7"),
            rolling("revenue", 30, keys, date).alias("rev_roll_mean_30"),
            rolling("revenue", 7, keys, date, stat="std").alias("rev_roll_std_7")]


def lag_feature_frame(series: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Series rows with the eight lag-forest features appended."""
    cal = calendar_columns(date)
    rolls = rolling_columns(keys, date)
    return series.select(
        "*", cal["month"].alias("month"), cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        *revenue_lag_columns(keys, date, (1, 7, 14)), rolls[0], rolls[1])


def traffic_feature_frame(series: DataFrame, keys: Sequence[str], date: str,
                          with_traffic: bool = True) -> DataFrame:
    """Series rows (carrying imputed ``sessions`` and ``page_views`` when
    ``with_traffic``) with the boosted model's features appended."""
    cal = calendar_columns(date)
    shop = shopping_day_columns(date)
    cols = {
        "month": cal["month"], "day_of_week": cal["day_of_week"], "is_weekend": cal["is_weekend"],
        **shop,
    }
    for k in REVENUE_LAGS:
        cols[f"rev_lag_{k}"] = lag_column("revenue", k, keys, date)
        if with_traffic:
            cols[f"traffic_lag_{k}"] = lag_column("sessions", k, keys, date)
    rolls = rolling_columns(keys, date)
    cols["rev_roll_mean_7"], cols["rev_roll_mean_30"], cols["rev_roll_std_7"] = rolls
    names = TRAFFIC_FEATURES if with_traffic else NO_TRAFFIC_FEATURES
    return series.select(*series.columns, *[cols[n].alias(n) for n in names
                                            if n not in ("sessions", "page_views")])


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``cols`` (removes the lag warm-up rows)."""
    return df.dropna(subset=list(cols))


def fill_scoring_features(df: DataFrame, features: Sequence[str], keys: Sequence[str],
                          date: str) -> DataFrame:
    """Scoring rows: each feature's nulls take the series' last earlier value, then 0."""
    exprs = []
    for c in df.columns:
        if c in features:
            exprs.append(F.coalesce(forward_fill(c, keys, date),
                                    F.lit(0).cast(df.schema[c].dataType)).alias(c))
        else:
            exprs.append(F.col(c))
    return df.select(*exprs)
