"""The seasonal method: base level × growth^(years ahead) × seasonal factor.

Revenue and cost of goods are forecast independently. The fitted components
are small per-series tables (one row per series, and at most 366 profile rows
per series), so predicting is three left joins on the series keys that Spark can
broadcast whatever the number of horizon rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.functions.expressions import round_money, trend_factor
from storecast.operators import series as S

# The default forecast horizon: 548 days, 2023-01-01 to 2024-07-01, with a leap day.
HORIZON_START = dt.date(2023, 1, 1)
HORIZON_END = dt.date(2024, 7, 1)
TARGETS = ("revenue", "cogs")


@dataclass
class SeasonalModel:
    keys: tuple[str, ...]
    base_year: int
    base: DataFrame
    growth: DataFrame
    profile: DataFrame


def fit_seasonal(history: DataFrame, keys: Sequence[str], date: str = "sale_date",
                 base_year: int = S.BASE_YEAR,
                 growth_years: tuple[int, int] = S.GROWTH_YEARS) -> SeasonalModel:
    """Fit base level, geometric growth and seasonal profile of every series."""
    keys = tuple(keys)
    annual = S.annual_totals(history, keys, date)
    base = S.base_level(annual, keys, base_year)
    growth = S.geometric_growth(S.yoy_change(annual, keys, growth_years), history, keys)
    profile = S.seasonal_profile(S.normalize_by_year(history, keys, date), keys, date)
    return SeasonalModel(keys, base_year, base, growth, profile)


def horizon_rows(series: DataFrame, keys: Sequence[str], start: dt.date = HORIZON_START,
                 end: dt.date = HORIZON_END, date: str = "date") -> DataFrame:
    """Every day from ``start`` to ``end`` (both included) for every series.

    Days are generated per series row with ``sequence``, so no join multiplies rows.
    """
    days = F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
    return series.select(*keys).distinct().select(*keys, days.alias(date))


def predict_seasonal(model: SeasonalModel, rows: DataFrame, date: str = "date",
                     rounded: bool = True) -> DataFrame:
    """Add ``pred_revenue`` and ``pred_cogs`` to ``rows`` (which carry keys and date).

    A missing or null seasonal factor counts as 1.0; a missing base or growth
    gives null.
    """
    keys = list(model.keys)
    prof = model.profile.select(*keys, F.col("month").alias("_m"), F.col("day").alias("_d"),
                                "revenue_factor", "cogs_factor")
    joined = (rows.withColumn("_m", F.month(date)).withColumn("_d", F.dayofmonth(date))
              .join(model.base, keys, "left")
              .join(model.growth.select(*keys, "growth_revenue", "growth_cogs"), keys, "left")
              .join(prof, [*keys, "_m", "_d"], "left"))
    out = joined
    for target in TARGETS:
        value = (F.col(f"base_{target}")
                 * trend_factor(f"growth_{target}", F.year(date), model.base_year)
                 * F.coalesce(F.col(f"{target}_factor"), F.lit(1.0)))
        out = out.withColumn(f"pred_{target}", round_money(value) if rounded else value)
    return out.select(*rows.columns, "pred_revenue", "pred_cogs")


def seasonal_forecast(history: DataFrame, keys: Sequence[str], date: str = "sale_date",
                      start: dt.date = HORIZON_START, end: dt.date = HORIZON_END,
                      base_year: int = S.BASE_YEAR,
                      growth_years: tuple[int, int] = S.GROWTH_YEARS) -> DataFrame:
    """Rounded daily forecast of every series over the horizon: keys…, date, revenue, cogs."""
    model = fit_seasonal(history, keys, date, base_year, growth_years)
    pred = predict_seasonal(model, horizon_rows(history, keys, start, end), "date")
    return pred.select(*keys, "date", F.col("pred_revenue").alias("revenue"),
                       F.col("pred_cogs").alias("cogs"))


def mape(actual: str, predicted: str):
    """100 × mean(|actual − predicted| / actual) over rows with a non-zero actual.

    The divisor keeps its sign; rows with a null or zero actual are skipped.
    """
    a, p = F.col(actual), F.col(predicted)
    return F.avg(F.when(a != 0, F.abs(a - p) / a)) * 100
