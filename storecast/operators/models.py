"""Settings of the learned forecasts' tree models, early stopping, and error measures.

With ``keys`` one pooled model is trained on the rows of all series.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The stopping rule travels to tasks by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42

# Calendar forest: 100 bootstrapped trees grown out, every feature tried at each split; 366 bins
# keep every day of the year apart.
CALENDAR_FOREST = dict(numTrees=100, maxDepth=30, minInstancesPerNode=1, maxBins=366)
# Lag forest: 200 bootstrapped trees, depth at most 10, at least 5 rows per leaf, all features.
LAG_FOREST = dict(numTrees=200, maxDepth=10, minInstancesPerNode=5, maxBins=366)
# Boosted trees on log revenue: rate 0.015, depth 6, 80% of rows and features,
# 256 histogram bins. The first tree has full weight, so a leaf must hold 20 rows: a
# single day without revenue would otherwise pull down all days that resemble it.
BOOSTED = dict(stepSize=0.015, maxDepth=6, subsamplingRate=0.8, featureSubsetStrategy="0.8",
               maxBins=256, minInstancesPerNode=20)
# The final boosted fit uses all rows and features.
BOOSTED_FINAL = dict(stepSize=0.015, maxDepth=6, subsamplingRate=1.0, featureSubsetStrategy="all",
                     maxBins=256, minInstancesPerNode=20)
MAX_ROUNDS = 2000
PATIENCE = 100


def _task_memory_mb(spark: SparkSession) -> float:
    """Heap a single task can count on: the driver heap over its cores in local mode,
    the executor memory over its cores on a cluster."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() / 2 ** 20
        return heap / max(1, sc.defaultParallelism)
    mem = sc._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsMb(
        spark.conf.get("spark.executor.memory", "1g"))
    return mem / max(1, int(spark.conf.get("spark.executor.cores", "1")))


def fold_parallelism(spark: SparkSession, folds: int) -> int:
    """Folds fitted at once: one per 200 MB a task can count on, at most ``folds``."""
    return int(max(1, min(folds, _task_memory_mb(spark) // 200)))


@dataclass
class EarlyStop:
    best_round: int
    rounds_run: int
    best_loss: float
    losses: list[float]


def patience_rule(losses: Sequence[float], patience: int = PATIENCE,
                  max_rounds: int | None = None) -> EarlyStop | None:
    """Apply early stopping to the loss after each round (round r is ``losses[r-1]``).

    Training stops once ``patience`` rounds in a row bring no loss below the best so
    far; the best round is the earliest with the lowest loss. Returns None when the
    losses end before the rule stops and before ``max_rounds`` is reached.
    """
    max_rounds = max_rounds or len(losses)
    best_i, best = 0, float("inf")
    for i, loss in enumerate(losses[:max_rounds], start=1):
        if loss < best:
            best_i, best = i, loss
        if i - best_i >= patience:
            return EarlyStop(best_i, i, best, list(losses[:i]))
    if len(losses) >= max_rounds:
        return EarlyStop(best_i, max_rounds, best, list(losses[:max_rounds]))
    return None


def fit_folds(fit_one: Callable[[int], object], folds: Sequence[int], parallel: int = 5) -> dict:
    """Run one fit per fold, submitting the folds' Spark jobs concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(folds)))) as pool:
        results = dict(zip(folds, pool.map(fit_one, folds)))
    return results


def side_by_side(spark: SparkSession, **makers: Callable[[], object]) -> dict:
    """What each of the ``makers`` returns; their Spark jobs run at the same time as far as memory
    allows, since a single fit seldom keeps all cores busy."""
    return fit_folds(lambda name: makers[name](), list(makers), fold_parallelism(spark, len(makers)))


def metrics(pred: DataFrame, by: Sequence[str], actual: str = "actual",
            predicted: str = "predicted") -> DataFrame:
    """MAE, RMSE, R² (1 − SSE/SST, may be negative) and row count per ``by``."""
    err = F.col(actual) - F.col(predicted)
    sst = F.var_pop(actual) * F.count(F.lit(1))
    return pred.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), sst)).alias("r2"))


def mape(actual: str = "actual", predicted: str = "predicted"):
    """100 × mean |actual − predicted| / actual over rows with a non-zero actual."""
    a, p = F.col(actual), F.col(predicted)
    return F.avg(F.when(a != 0, F.abs(a - p) / a)) * 100
