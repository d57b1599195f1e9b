"""Row-offset window features over keyed daily series.

Offsets and frames count rows, not calendar days, as the forecasting models
expect; a missing day therefore shifts the lags. All windows of one series share
the spec ``partitionBy(keys).orderBy(order)``, so Catalyst sorts each series once
for every lag, rolling statistic and fill computed in the same select.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str | Sequence[str] = "sale_date"):
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def lag_column(col: str, k: int, keys: Sequence[str], order="sale_date") -> Column:
    """Value ``k`` rows earlier in the series; null when fewer rows precede."""
    return F.lag(col, k).over(series_window(keys, order))


def rolling(col: str, n: int, keys: Sequence[str], order="sale_date", stat: str = "mean") -> Column:
    """Mean or sample deviation of the ``n`` rows before the current one.

    Null unless all ``n`` rows exist and are non-null (a partial frame gives null).
    """
    frame = series_window(keys, order).rowsBetween(-n, -1)
    full = F.count(col).over(frame) == n
    value = F.avg(col) if stat == "mean" else F.stddev_samp(col)
    return F.when(full, value.over(frame))


def forward_fill(col: str, keys: Sequence[str], order="sale_date") -> Column:
    """Last non-null value at or before the current row of the series."""
    frame = series_window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return F.last(col, ignorenulls=True).over(frame)


def impute_forward(df: DataFrame, cols: Sequence[str], medians: DataFrame, keys: Sequence[str],
                   order="sale_date") -> DataFrame:
    """Carry each column's last value forward; leading gaps take the series median.

    ``medians`` holds one row per series with ``<col>_median`` columns, computed
    before any filling.
    """
    joined = df.join(medians.select(*keys, *[f"{c}_median" for c in cols]), list(keys), "left")
    filled = {c: F.coalesce(forward_fill(c, keys, order), F.col(f"{c}_median")).cast("double")
              for c in cols}
    out = joined.select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])
    return out
