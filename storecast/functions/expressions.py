"""Column expressions shared by the reports and the forecasts.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Fixed-date public holidays, as (month, day): New Year, Reunification Day,
# Labour Day, National Day, Christmas Eve, Christmas, New Year's Eve.
HOLIDAYS = ((1, 1), (4, 30), (5, 1), (9, 2), (12, 24), (12, 25), (12, 31))
# Days on which gifts for women drive sales, as (month, day): Valentine's Day,
# International Women's Day, Vietnamese Women's Day.
WOMEN_DAYS = ((2, 14), (3, 8), (10, 20))
# The two largest online sale days, as (month, day): 11.11 and 12.12.
BIG_SALE_DAYS = ((11, 11), (12, 12))
# Lead-time groups of a delivery wait: upper bound in days (inclusive) and the label that the
# dashboards show ("Ngày" means days, "Quá tải" overloaded);
# waits above the last bound get LATE_GROUP.
LEAD_TIME_GROUPS = ((2, "1-2 Ngày"), (4, "3-4 Ngày"), (7, "5-7 Ngày (Quá tải)"))
LATE_GROUP = "> 7 Ngày"
# A delivery is late when its wait exceeds this many days.
LATE_AFTER_DAYS = 6


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- cleaning -------------------------------------------------------------------------

def nan_to_null(c: ColumnLike) -> Column:
    """NaN becomes null, so it neither sorts above every number nor poisons sums."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def normalize_zip(c: ColumnLike) -> Column:
    """Trim white space; left-pad an all-digit zip shorter than five with zeros."""
    z = F.trim(col(c))
    return F.when(z.rlike("^[0-9]{1,4}$"), F.lpad(z, 5, "0")).otherwise(z)


def normalize_category(c: ColumnLike) -> Column:
    """Trim and lower-case a product category, so ' Outdoor' and 'outdoor' agree."""
    return F.lower(F.trim(col(c)))


# --- arithmetic -----------------------------------------------------------------------

def safe_divide(n: ColumnLike, d: ColumnLike) -> Column:
    """n / d as a double, or 0 when d is zero or null (a report ratio)."""
    n, d = col(n).cast("double"), col(d).cast("double")
    return F.when(F.coalesce(d, F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def null_divide(n: ColumnLike, d: ColumnLike) -> Column:
    """n / d as a double, or null when d is zero or null (a statistic)."""
    n, d = col(n).cast("double"), col(d).cast("double")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(F.try_divide(n, d))


def round_money(c: ColumnLike) -> Column:
    """Round to two decimals, half to even, the way NumPy rounds a float."""
    return F.rint(col(c) * 100) / 100


def log_target(c: ColumnLike) -> Column:
    return F.log1p(col(c))


def unlog_target(c: ColumnLike) -> Column:
    return F.expm1(col(c))


def trend_factor(growth: ColumnLike, year: ColumnLike, base_year: int) -> Column:
    """growth ** (year - base_year); the exponent may be negative."""
    return F.pow(col(growth), (col(year) - F.lit(base_year)).cast("double"))


# --- calendar -------------------------------------------------------------------------

def day_of_week(d: ColumnLike) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(col(d))


def is_weekend(d: ColumnLike) -> Column:
    return (F.weekday(col(d)) >= 5).cast("int")


def _month_day(d: Column) -> Column:
    return F.month(d) * 100 + F.dayofmonth(d)


def _on_days(d: ColumnLike, days: Sequence[tuple[int, int]]) -> Column:
    return _month_day(col(d)).isin([m * 100 + day for m, day in days]).cast("int")


def is_double_day(d: ColumnLike) -> Column:
    """Day number equals month number: 1 Jan, 2 Feb, … 12 Dec."""
    d = col(d)
    return (F.dayofmonth(d) == F.month(d)).cast("int")


def is_holiday(d: ColumnLike, days: Sequence[tuple[int, int]] = HOLIDAYS) -> Column:
    return _on_days(d, days)


def is_women_day(d: ColumnLike, days: Sequence[tuple[int, int]] = WOMEN_DAYS) -> Column:
    return _on_days(d, days)


def is_big_sale(d: ColumnLike, days: Sequence[tuple[int, int]] = BIG_SALE_DAYS) -> Column:
    return _on_days(d, days)


def is_payday(d: ColumnLike) -> Column:
    """Last day of the month, or the 5th."""
    d = col(d)
    return ((d == F.last_day(d)) | (F.dayofmonth(d) == 5)).cast("int")


def calendar_columns(d: ColumnLike) -> dict[str, Column]:
    """Year, month, day, day of week (Monday = 0), quarter, day of year, weekend."""
    d = col(d)
    return {
        "year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d),
        "day_of_week": day_of_week(d), "quarter": F.quarter(d),
        "day_of_year": F.dayofyear(d), "is_weekend": is_weekend(d),
    }


def shopping_day_columns(d: ColumnLike) -> dict[str, Column]:
    """The five shopping-day flags of the boosted model, in feature order."""
    return {
        "is_double_day": is_double_day(d), "is_holiday": is_holiday(d),
        "is_women_day": is_women_day(d), "is_big_sale": is_big_sale(d),
        "is_payday": is_payday(d),
    }


def year_month(d: ColumnLike) -> Column:
    """The 'yyyyMM' sort key of a date; null stays null."""
    return F.date_format(col(d), "yyyyMM")


def date_label_columns(d: ColumnLike) -> dict[str, Column]:
    """Labels of the date dimension: 'January', 'Q1', 'Jan 2023', '202301'."""
    d = col(d)
    return {
        "month_name": F.date_format(d, "MMMM"),
        "quarter_label": F.concat(F.lit("Q"), F.quarter(d).cast("string")),
        "month_year": F.date_format(d, "MMM yyyy"),
        "year_month_sort": F.date_format(d, "yyyyMM"),
    }


# --- delivery -------------------------------------------------------------------------

def wait_days(order_date: ColumnLike, delivery_date: ColumnLike) -> Column:
    """Days from order to delivery; null if either is null; may be negative."""
    return F.datediff(col(delivery_date), col(order_date))


def lead_time_group(wait: ColumnLike, groups=LEAD_TIME_GROUPS, late=LATE_GROUP) -> Column:
    """First matching bucket of a wait; zero and negative waits fall in the first;
    a null wait has a null group."""
    wait = col(wait)
    (bound, label), *rest = groups
    expr = F.when(wait <= bound, label)
    for bound, label in rest:
        expr = expr.when(wait <= bound, label)
    return expr.when(wait.isNotNull(), late)


def is_late(wait: ColumnLike, after: int = LATE_AFTER_DAYS) -> Column:
    return col(wait) > after
