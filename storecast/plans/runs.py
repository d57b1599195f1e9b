"""Learned forecasts of any set of series: what is fitted once and shared by several results.

A run holds one pooled model's training table. Folds, errors, the final model, importances and
attributions are made when first asked for. Runs know nothing of stores or files: the keys, the
history and the horizon are inputs, so the same code forecasts stores, product categories, a
single series from a file, or the past as seen on an earlier day.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.operators import boosting as B
from storecast.operators import features as FT
from storecast.operators import forests as FR
from storecast.operators import models as MD
from storecast.operators import series as S
from storecast.operators import trees as TT
from storecast.plans.features import (boosted_features, folds_of, horizon_lag_features,
                                      horizon_traffic_features, lag_features_of,
                                      traffic_features_of)
from storecast.plans.history import KEYS

DATE = "sale_date"
FOLDS = 5
# Forest attributions explain this many of the first training rows.
SHAP_ROWS = 200
TOP_IMPORTANCE = 10
TOP_GAIN = 15
BOOSTED_COGS_CAP = 0.9


def fold_bounds(dates: DataFrame, k: int = FOLDS) -> pd.DataFrame:
    """Per fold: first and last valid date (a handful of rows on the driver)."""
    folds = folds_of(dates, k, DATE)
    bounds = folds.where(F.col("role") == "valid").groupBy("fold").agg(
        F.min("date").alias("valid_start"), F.max("date").alias("valid_end"))
    return bounds.orderBy("fold").toPandas()


def split(table: DataFrame, row) -> tuple[DataFrame, DataFrame]:
    """Training and valid rows of one fold."""
    train = table.where(F.col(DATE) < F.lit(row.valid_start))
    valid = table.where(F.col(DATE).between(F.lit(row.valid_start), F.lit(row.valid_end)))
    return train, valid


def cv_summary(pred: DataFrame, bounds: pd.DataFrame, table: DataFrame) -> DataFrame:
    """Rows and errors per fold."""
    spark = pred.sparkSession
    per_fold = MD.metrics(pred, ["fold"], "revenue", "prediction")
    meta = spark.createDataFrame(
        [(int(r.fold), r.valid_start, r.valid_end) for r in bounds.itertuples()],
        "fold INT, valid_start DATE, valid_end DATE")
    before = table.select(DATE).join(F.broadcast(meta), F.col(DATE) < F.col("valid_start"))
    train_rows = before.groupBy("fold").agg(F.count(F.lit(1)).alias("train_rows"))
    return meta.join(train_rows, "fold").join(per_fold, "fold").select(
        "fold", "train_rows", F.col("rows").alias("valid_rows"), "valid_start", "valid_end",
        "mae", "rmse", "r2")


def with_mean(df: DataFrame, values: Sequence[str]) -> DataFrame:
    """Append the row with the unweighted means of ``values`` and nulls elsewhere."""
    mean = df.agg(*[F.avg(c).alias(c) for c in values])
    return df.unionByName(mean, allowMissingColumns=True)


def ranked(rows: DataFrame, value: str, most: int) -> DataFrame:
    """Features by descending ``value`` with their rank; there are a few dozen at most."""
    order = F.row_number().over(Window.orderBy(F.desc(value), "feature"))
    return rows.withColumn("rank", order.cast("int")).where(F.col("rank") <= most)


def priced(scored: DataFrame, ratio: DataFrame, revenue: str, keys: Sequence[str]) -> DataFrame:
    """Unrounded revenue and cost of goods per series and date."""
    out = scored.select(*keys, F.col(DATE).alias("date"), F.col(revenue).alias("revenue")).join(
        ratio.select(*keys, "ratio"), list(keys), "left")
    return out.select(*keys, "date", "revenue", (F.col("revenue") * F.col("ratio")).alias("cogs"))


class ForestRun:
    """The lag forest on one history."""

    def __init__(self, hist: DataFrame, keys: Sequence[str] = KEYS):
        self.hist, self.keys = hist, tuple(keys)
        self.table = lag_features_of(hist, keys).cache()

    @cached_property
    def bounds(self) -> pd.DataFrame:
        return fold_bounds(self.table)

    def _fit(self, spans: dict) -> dict[int, FR.Forest]:
        return FR.fit_forests(self.table, FT.LAG_FEATURES, "revenue", self.keys, DATE, spans,
                              MD.LAG_FOREST, MD.SEED)

    @cached_property
    def predictions(self) -> DataFrame:
        """Every fold's predictions of its valid rows: one forest per fold, all grown together."""
        models = self._fit({int(r.fold): (r.valid_start, r.valid_end)
                            for r in self.bounds.itertuples()})
        out = None
        for row in self.bounds.itertuples():
            part = models[int(row.fold)].transform(split(self.table, row)[1]).select(
                F.lit(int(row.fold)).alias("fold"), *self.keys, DATE, "revenue", "prediction")
            out = part if out is None else out.unionByName(part)
        return out.cache()

    @cached_property
    def model(self) -> FR.Forest:
        """The forest of all rows."""
        return self._fit({0: None})[0]

    def errors(self) -> DataFrame:
        """Mean absolute error per fold, and their mean."""
        cv = cv_summary(self.predictions, self.bounds, self.table)
        return with_mean(cv.drop("rmse", "r2"), ["mae"])

    def importances(self) -> DataFrame:
        """Features by normalised impurity importance."""
        values = self.model.importances()
        rows = self.table.sparkSession.createDataFrame(
            [(name, float(values[i])) for i, name in enumerate(FT.LAG_FEATURES)],
            "feature STRING, importance DOUBLE")
        return ranked(rows, "importance", TOP_IMPORTANCE)

    @cached_property
    def attributions(self) -> DataFrame:
        """Shapley values of the first SHAP_ROWS rows."""
        spark = self.table.sparkSession
        trees = MD.LAG_FOREST["numTrees"]
        tables = TT.tables_from_nodes(self.model.nodes(), [1 / trees] * trees, len(FT.LAG_FEATURES))
        first = self.table.orderBy(DATE, *self.keys).limit(SHAP_ROWS).repartition(
            spark.sparkContext.defaultParallelism)  # the limit leaves one partition
        return TT.shap_frame(first, tables, FT.LAG_FEATURES, [*self.keys, DATE]).cache()

    def forecast(self, horizon: DataFrame | None = None) -> DataFrame:
        """Unrounded forecast; cost of goods from the last 30 rows' ratio."""
        rows = horizon_lag_features(self.hist, horizon, self.keys).withColumnRenamed("date", DATE)
        scored = self.model.transform(rows)
        return priced(scored, S.cogs_ratio_recent(self.hist, self.keys, 30), "prediction",
                      self.keys)


class BoostedRun:
    """Early-stopped boosted trees on log revenue, with or without the stores' traffic.

    ``budget`` is the highest number of rounds and the patience. The final model is grown for
    the last fold's best number of rounds. Days with negative revenue aren't trained on.
    """

    def __init__(self, hist: DataFrame, traffic: DataFrame | None, budget: tuple[int, int],
                 keys: Sequence[str] = KEYS):
        self.hist, self.traffic, self.budget, self.keys = hist, traffic, budget, tuple(keys)
        self.features = boosted_features(traffic)
        rows = traffic_features_of(hist, traffic, keys).where("revenue >= 0").withColumn(
            "y", F.log1p("revenue"))
        self.table = rows.cache()
        self._fits: dict[int, tuple] = {}
        self._model: B.Trees | None = None

    @cached_property
    def bounds(self) -> pd.DataFrame:
        return fold_bounds(self.table)

    def _valid(self, fold: int) -> tuple[DataFrame, DataFrame]:
        return split(self.table, self.bounds[self.bounds["fold"] == fold].iloc[0])

    def _grow(self, spans: dict, rounds: int, stop, params: dict, **more) -> dict[int, tuple]:
        return B.grow(self.table, self.features, "y", self.keys, DATE, spans, rounds, stop, params,
                      MD.SEED, **more)

    def folds(self, wanted: Sequence[int] | None = None, final: bool = False) -> dict[int, tuple]:
        """Model and stopping record of the given folds (default: all); fits what is missing.

        With ``final``, the model of all rows grows beside the last fold's if both are missing.
        """
        wanted = [int(f) for f in self.bounds["fold"]] if wanted is None else list(wanted)
        missing = [f for f in wanted if f not in self._fits]
        if missing:
            days = self.bounds.set_index("fold")
            most, patience = self.budget
            beside = final and max(missing) == days.index.max()
            found = self._grow(
                {f: (days.valid_start[f], days.valid_end[f]) for f in sorted(missing)}, most,
                partial(MD.patience_rule, patience=patience, max_rounds=most), MD.BOOSTED,
                final=MD.BOOSTED_FINAL if beside else None)
            if beside:
                self._model = found.pop(B.FINAL)[0]
            self._fits |= found
        return {f: self._fits[f] for f in sorted(wanted)}

    @cached_property
    def predictions(self) -> DataFrame:
        """Every fold's predictions of its valid rows by the trees up to the best round."""
        out = None
        for fold, (model, stop) in self.folds().items():
            rows = self._valid(fold)[1].select(*self.keys, DATE, "revenue", *self.features)
            part = model.head(stop.best_round).transform(rows).select(
                F.lit(fold).alias("fold"), *self.keys, DATE, "revenue",
                F.expm1("prediction").alias("prediction"))
            out = part if out is None else out.unionByName(part)
        return out.cache()

    @cached_property
    def model(self):
        """The model of all rows."""
        last = int(self.bounds["fold"].max())
        rounds = self.folds([last], final=True)[last][1].best_round
        if self._model is not None:
            return self._model
        return self._grow({last: None}, rounds, lambda losses: None, MD.BOOSTED_FINAL)[last][0]

    def best_rounds(self) -> DataFrame:
        """Best round, rounds built and lowest validation loss per fold."""
        return self.table.sparkSession.createDataFrame(
            [(f, s.best_round, s.rounds_run, float(s.best_loss))
             for f, (_, s) in self.folds().items()],
            "fold INT, best_round INT, rounds_run INT, best_loss DOUBLE")

    def errors(self) -> DataFrame:
        """MAE, RMSE and R² per fold, and their means."""
        cv = cv_summary(self.predictions, self.bounds, self.table).join(self.best_rounds(), "fold")
        cv = cv.select("fold", "train_rows", "valid_rows", "best_round", "mae", "rmse", "r2")
        return with_mean(cv, ["mae", "rmse", "r2"])

    @cached_property
    def nodes(self) -> pd.DataFrame:
        return self.model.nodes()

    @cached_property
    def trees(self) -> TT.TreeTables:
        return TT.tables_from_nodes(self.nodes, list(self.model.treeWeights), len(self.features))

    def importances(self) -> DataFrame:
        """Features by average gain per split."""
        gains = TT.gain_table(self.nodes, list(self.model.treeWeights))
        per = gains.groupby("feature_index")["gain"].mean()
        rows = self.table.sparkSession.createDataFrame(
            [(self.features[int(i)], float(g)) for i, g in per.items() if g > 0],
            "feature STRING, gain DOUBLE")
        return ranked(rows, "gain", TOP_GAIN)

    @cached_property
    def attributions(self) -> DataFrame:
        """Shapley values of every training row, in log units."""
        rows = self.table.repartition(self.table.sparkSession.sparkContext.defaultParallelism)
        return TT.shap_frame(rows, self.trees, self.features, [*self.keys, DATE]).cache()

    def forecast(self, horizon: DataFrame | None = None) -> DataFrame:
        """Unrounded forecast; cost of goods from the last 90 rows' ratio, capped."""
        rows = horizon_traffic_features(self.hist, self.traffic, horizon, self.keys)
        scored = self.model.transform(rows.withColumnRenamed("date", DATE))
        ratio = S.cogs_ratio_capped(self.hist, self.keys, 90, BOOSTED_COGS_CAP)
        return priced(scored.withColumn("expected", F.expm1("prediction")), ratio, "expected",
                      self.keys)


def fit_calendar_forest(hist: DataFrame, keys: Sequence[str] = KEYS):
    """The calendar forest of all history rows."""
    rows = hist.select(*keys, DATE, "revenue",
                       *FT.calendar_feature_columns(DATE, FT.CALENDAR_FEATURES))
    return FR.fit_forests(rows, FT.CALENDAR_FEATURES, "revenue", keys, DATE, {0: None},
                          MD.CALENDAR_FOREST, MD.SEED)[0]


def calendar_forecast(model, hist: DataFrame, days: DataFrame,
                      keys: Sequence[str] = KEYS) -> DataFrame:
    """Unrounded forecast of ``days`` (keys and date); cost of goods from the overall ratio."""
    rows = days.select(*keys, F.col("date").alias(DATE),
                       *FT.calendar_feature_columns("date", FT.CALENDAR_FEATURES))
    scored = model.transform(rows)
    return priced(scored, S.cogs_ratio_overall(hist, keys), "prediction", keys)
