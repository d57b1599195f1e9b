"""Choosing one version of a key among many captured versions.

Both operators are one hash-partitioned aggregate on the key: the winning row is
the max (or min) of a struct whose first field is the ordering column, so Spark
combines partial winners map-side and shuffles each key once. The result depends
only on the set of rows, never on file or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, pick, count_col: str | None):
    others = [c for c in df.columns if c not in keys]
    if order_col not in others:
        raise ValueError(f"{order_col} must be a non-key column")
    rest = [c for c in others if c != order_col]
    packed = F.struct(F.col(order_col).alias("_order"), *[F.col(c) for c in rest])
    aggs = [pick(packed).alias("_win")]
    if count_col:
        aggs.append(F.count_distinct(order_col).cast("int").alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys]
    for c in others:
        cols.append(F.col("_win._order" if c == order_col else f"_win.{c}").alias(c))
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols).select(*df.columns, *([count_col] if count_col else []))


def latest_version(df: DataFrame, keys: Sequence[str], order_col: str,
                   count_col: str | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows tied on (keys, order_col) must be copies. With ``count_col`` the number of
    distinct ``order_col`` values of the key is added (the version count).
    """
    return _pick(df, keys, order_col, F.max, count_col)


def first_version(df: DataFrame, keys: Sequence[str], order_col: str,
                  count_col: str | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (the first load)."""
    return _pick(df, keys, order_col, F.min, count_col)
