"""Business measures over the star schema.

Each fact is aggregated alone, to the slice attributes that reach it, and only
then are the per-fact results put side by side (``combine``). Raw facts are never
joined with one another, so a measure is never multiplied by the rows of another
fact. All aggregates are algebraic (sums, counts, means, variances), which Spark
combines map-side before the shuffle; a hot slice key costs one partial row per
task, not a hot reducer.

Conventions: a sum over a fact with rows in the slice treats null terms as 0; a
slice where the fact has no rows keeps a null sum; counts of nothing are 0;
report ratios are 0 when the divisor is 0 or null; means of nothing are null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.functions.expressions import is_late, safe_divide

MONEY = "decimal(38,2)"


def _money_sum(expr: Column) -> Column:
    return F.coalesce(F.sum(expr), F.lit(0)).cast(MONEY)


def line_measures(lines: DataFrame, by: Sequence[str]) -> DataFrame:
    """line_rows, revenue = Σ quantity × unit_price and cogs = Σ quantity × cogs.

    ``lines`` carries ``quantity``, ``unit_price`` and the product's ``cogs``.
    No discount or return is subtracted.
    """
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("line_rows"),
        _money_sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
        _money_sum(F.col("quantity") * F.col("cogs")).alias("cogs"),
    )


def order_measures(orders: DataFrame, by: Sequence[str]) -> DataFrame:
    """orders = distinct orders; ``orders`` must already be one row per order."""
    return orders.groupBy(*by).agg(F.count(F.lit(1)).alias("orders"))


def return_measures(returns: DataFrame, by: Sequence[str]) -> DataFrame:
    """return_rows (rows, not quantities) and return_qty = Σ return_quantity."""
    return returns.groupBy(*by).agg(
        F.count(F.lit(1)).alias("return_rows"),
        F.coalesce(F.sum("return_quantity"), F.lit(0)).cast("bigint").alias("return_qty"),
    )


def review_measures(reviews: DataFrame, by: Sequence[str]) -> DataFrame:
    """rated_reviews = non-null ratings, avg_rating their mean."""
    return reviews.groupBy(*by).agg(
        F.count("rating").alias("rated_reviews"),
        F.avg("rating").alias("avg_rating"),
    )


def delivery_measures(shipments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Over deliveries carrying ``wait_days``: count, mean, sample deviation, late share."""
    return shipments.groupBy(*by).agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count("wait_days").alias("waits"),
        F.avg("wait_days").alias("avg_delivery_days"),
        F.stddev_samp("wait_days").alias("delivery_stddev"),
        F.count_if(F.coalesce(is_late("wait_days"), F.lit(False))).alias("late"),
    )


def traffic_measures(traffic: DataFrame, by: Sequence[str]) -> DataFrame:
    """sessions = Σ sessions, nulls adding nothing."""
    return traffic.groupBy(*by).agg(
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("sessions"))


COUNTS = ("line_rows", "orders", "return_rows", "rated_reviews", "shipments", "waits", "late")


def combine(parts: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Put per-fact aggregates side by side on their slice keys.

    Each part holds at most one row per slice, so a union followed by a group on
    the keys is a full outer join that treats null keys as equal, without a join.
    Counts missing for a slice become 0; sums and means stay null.
    """
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    measure_cols = []
    for c in merged.columns:
        if c not in by and c not in measure_cols:
            measure_cols.append(c)
    aggs = []
    for c in measure_cols:
        value = F.max(c)
        if c in COUNTS:
            value = F.coalesce(value, F.lit(0)).cast("bigint")
        aggs.append(value.alias(c))
    return merged.groupBy(*by).agg(*aggs)


def gross_margin(revenue: str = "revenue", cogs: str = "cogs") -> Column:
    """(revenue − cogs) / revenue as a fraction; 0 when revenue is 0 or null."""
    return safe_divide(F.col(revenue).cast("double") - F.coalesce(F.col(cogs), F.lit(0)).cast("double"),
                       F.col(revenue))


def late_delivery_rate() -> Column:
    return safe_divide(F.col("late"), F.col("shipments"))


def return_rate() -> Column:
    return safe_divide(F.col("return_rows"), F.col("line_rows"))


def conversion_rate(orders: str = "orders", sessions: str = "sessions") -> Column:
    return safe_divide(F.col(orders), F.col(sessions))
