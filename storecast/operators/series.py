"""Keyed daily-series statistics: history cleaning, annual totals, growth,
seasonality, base levels and cost-of-goods ratios.

Every operator takes ``keys`` (store, category, …) and works on all series at
once. Windows are partitioned by the keys (and the year where it applies), so a
window never holds more than one series' days: its size is bounded by the
calendar, not by the data volume. Aggregates are per series and combine
map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.functions.expressions import nan_to_null, null_divide
from storecast.operators.versions import first_version

# Default growth years and base year of the seasonal method.
GROWTH_YEARS = (2013, 2022)
BASE_YEAR = 2022
# Annual totals are spread over this many days to get a daily base level.
DAYS_PER_YEAR = 365


def clean_history(ledger: DataFrame, keys: Sequence[str] = ("store_id",), date: str = "sale_date",
                  loaded: str = "loaded_at") -> DataFrame:
    """One row per series and day from a ledger that may load a day several times.

    NaN counts as null; the first load of each (keys, date) wins; days whose first
    load lacks revenue are dropped. ``row_id`` is the zero-based position of the
    day within its series.
    """
    keys = list(keys)
    # Hash-partitioning by the series keys satisfies both the first-load aggregate on
    # (keys, date) and every later window or aggregate by series, so the history is
    # shuffled once; a series holds at most one row per day and load.
    rows = ledger.select(*keys, date, nan_to_null("revenue").alias("revenue"),
                         nan_to_null("cogs").alias("cogs"), loaded).repartition(*keys)
    first = first_version(rows, [*keys, date], loaded).drop(loaded)
    kept = first.where(F.col("revenue").isNotNull())
    w = Window.partitionBy(*keys).orderBy(date)
    return kept.withColumn("row_id", (F.row_number().over(w) - 1).cast("int"))


def series_profile(history: DataFrame, keys: Sequence[str], date: str = "sale_date") -> DataFrame:
    """Row count, first and last date, and days in that span without a row."""
    agg = history.groupBy(*keys).agg(F.count(F.lit(1)).alias("days"),
                                     F.min(date).alias("first_date"),
                                     F.max(date).alias("last_date"))
    span = F.datediff("last_date", "first_date") + 1
    return agg.withColumn("missing_days", (span - F.col("days")).cast("bigint"))


def annual_totals(history: DataFrame, keys: Sequence[str], date: str = "sale_date") -> DataFrame:
    """Revenue and cost of goods per series and calendar year, with the day count."""
    return history.groupBy(*keys, F.year(date).alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("revenue").alias("revenue"),
        F.coalesce(F.sum("cogs"), F.lit(0.0)).alias("cogs"))


def yoy_change(annual: DataFrame, keys: Sequence[str],
               years: tuple[int, int] = GROWTH_YEARS) -> DataFrame:
    """Change of each kept year against the previous kept year with a row.

    The first kept year of each series is dropped; a zero previous total gives null.
    """
    kept = annual.where(F.col("year").between(*years))
    w = Window.partitionBy(*keys).orderBy("year")
    out = kept.select(*keys, "year",
                      F.lag("year").over(w).alias("prev_year"),
                      (null_divide("revenue", F.lag("revenue").over(w)) - 1).alias("revenue_yoy"),
                      (null_divide("cogs", F.lag("cogs").over(w)) - 1).alias("cogs_yoy"))
    return out.where(F.col("prev_year").isNotNull()).drop("prev_year")


def _geometric(c: str):
    product = F.product(F.lit(1.0) + F.col(c))
    n = F.count(F.lit(1))
    return F.when((n > 0) & (F.count(c) == n), F.pow(product, F.lit(1.0) / n))


def geometric_growth(yoy: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(Π (1 + yoy))^(1/n) per target, for every series in ``series``.

    Null when a series has no change or any change is null; a −100% year makes
    the product 0.
    """
    agg = yoy.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_changes"),
                                 _geometric("revenue_yoy").alias("growth_revenue"),
                                 _geometric("cogs_yoy").alias("growth_cogs"))
    out = series.select(*keys).distinct().join(agg, list(keys), "left")
    return out.select(*keys, F.coalesce("n_changes", F.lit(0)).alias("n_changes"),
                      "growth_revenue", "growth_cogs")


def normalize_by_year(history: DataFrame, keys: Sequence[str], date: str = "sale_date") -> DataFrame:
    """Each value divided by its series' mean for the same calendar year."""
    w = Window.partitionBy(*keys, F.year(date))
    return history.select(
        *keys, date,
        null_divide("revenue", F.avg("revenue").over(w)).alias("revenue_norm"),
        null_divide("cogs", F.avg("cogs").over(w)).alias("cogs_norm"))


def seasonal_profile(normalized: DataFrame, keys: Sequence[str], date: str = "sale_date") -> DataFrame:
    """Mean normalised value per (month, day) over all years: ≤ 366 rows a series."""
    return normalized.groupBy(*keys, F.month(date).alias("month"),
                              F.dayofmonth(date).alias("day")).agg(
        F.count("revenue_norm").alias("years"),
        F.avg("revenue_norm").alias("revenue_factor"),
        F.avg("cogs_norm").alias("cogs_factor"))


def base_level(annual: DataFrame, keys: Sequence[str], base_year: int = BASE_YEAR,
               days: int = DAYS_PER_YEAR) -> DataFrame:
    """The base year's totals divided by ``days`` (365 even for leap or partial years)."""
    return annual.where(F.col("year") == base_year).select(
        *keys, (F.col("revenue") / days).alias("base_revenue"),
        (F.col("cogs") / days).alias("base_cogs"))


def cogs_ratio_overall(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Σ cogs / Σ revenue over the whole history; null when Σ revenue is 0."""
    return history.groupBy(*keys).agg(
        null_divide(F.coalesce(F.sum("cogs"), F.lit(0.0)), F.sum("revenue")).alias("ratio"))


def last_rows(history: DataFrame, n: int, keys: Sequence[str], date: str = "sale_date") -> DataFrame:
    """The last ``n`` rows of each series in date order (all if fewer).

    A ``row_number() <= n`` filter lets Spark insert a per-task group limit
    before the shuffle, so only n rows per series and task move.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(date).desc())
    return history.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def _recent_sums(history: DataFrame, n: int, keys: Sequence[str], date: str) -> DataFrame:
    return last_rows(history, n, keys, date).groupBy(*keys).agg(
        F.sum("revenue").alias("recent_revenue"),
        F.coalesce(F.sum("cogs"), F.lit(0.0)).alias("recent_cogs"))


def cogs_ratio_recent(history: DataFrame, keys: Sequence[str], n: int = 30,
                      date: str = "sale_date") -> DataFrame:
    """Ratio over the last ``n`` rows, or the whole-history ratio unless their
    revenue is above 0. Uncapped."""
    recent = _recent_sums(history, n, keys, date)
    overall = cogs_ratio_overall(history, keys).withColumnRenamed("ratio", "overall")
    both = recent.join(overall, list(keys), "inner")
    ok = F.col("recent_revenue") > 0
    return both.select(*keys,
                       F.when(ok, F.col("recent_cogs") / F.col("recent_revenue"))
                       .otherwise(F.col("overall")).alias("ratio"),
                       (~F.coalesce(ok, F.lit(False))).alias("used_fallback"))


def cogs_ratio_capped(history: DataFrame, keys: Sequence[str], n: int = 90, cap: float = 0.9,
                      date: str = "sale_date") -> DataFrame:
    """Ratio over the last ``n`` rows, capped at ``cap``; null stays null (no fallback)."""
    recent = _recent_sums(history, n, keys, date)
    raw = null_divide("recent_cogs", "recent_revenue")
    out = recent.select(*keys, raw.alias("raw_ratio"))
    return out.select(*keys, "raw_ratio",
                      F.when(F.col("raw_ratio") > cap, F.lit(float(cap)))
                      .otherwise(F.col("raw_ratio")).alias("ratio"),
                      F.coalesce(F.col("raw_ratio") > cap, F.lit(False)).alias("capped"))


def filter_years(df: DataFrame, years, date: str = "sale_date") -> DataFrame:
    """Keep an inclusive (first, last) year range, or a list of years.

    A range is written as a date range, so Parquet scans can skip row groups.
    """
    if isinstance(years, tuple) and len(years) == 2:
        lo, hi = years
        return df.where(F.col(date).between(dt.date(lo, 1, 1), dt.date(hi, 12, 31)))
    return df.where(F.year(date).isin(list(years)))
