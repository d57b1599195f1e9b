"""Text quality from a sparse ensemble of rules over text statistics.

A random forest of shallow trees is fitted on statistics of the labelled texts. Every path
from a root to a node becomes a rule, a conjunction such as ``upper_share > 0.4 and
distinct_share <= 0.3``. A logistic model with lasso weights over the rules keeps the few that
matter, and the kept rules are compiled into one Spark column expression, so that a model is
readable and scoring runs inside the query plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.texts import documents, fold, map_batches, utf8_values
from storecast.operators.trees import node_table
from storecast.session import scratch_path

STATISTICS = ("log_bytes", "word_bytes", "upper_share", "digit_share", "sign_share", "top_sign_share",
              "signs_per_word", "high_share", "distinct_share", "top_word_share", "line_words",
              "distinct_line_share")


def statistics(text: bytes) -> tuple[float, ...]:
    """The STATISTICS of one text; all but log_bytes are 0 where there is nothing to count."""
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    n = max(len(text), 1)
    upper, digits = counts[65:91].sum(), counts[48:58].sum()
    lower, high = counts[97:123].sum(), counts[128:].sum()
    blank = counts[32] + counts[9:14].sum()
    letters = max(upper + lower, 1)
    signs = counts[33:127].copy()
    signs[[*range(48 - 33, 58 - 33), *range(65 - 33, 91 - 33), *range(97 - 33, 123 - 33)]] = 0
    signs[[ord(",") - 33, ord(".") - 33]] = 0  # ordinary in any prose
    words = text.split()
    distinct = set(words)
    lines = text.split(b"\n")
    w = max(len(words), 1)
    sample = words[len(words) // 2] if words else b""
    return (math.log1p(len(text)), (n - blank) / w if words else 0.0, upper / letters, digits / n,
            signs.sum() / n, signs.max() / n, signs.sum() / w, high / n, len(distinct) / w,
            words.count(sample) / w, len(words) / len(lines), len(set(lines)) / len(lines))


def with_statistics(docs: DataFrame, others: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """Columns ``others`` and the statistics of every row's whole text (null counts as empty)."""
    kinds = {c: docs.schema[c].dataType.simpleString() for c in others}

    def make():
        def step(batch: pa.RecordBatch):
            rows = [statistics(t) for t in utf8_values(batch.column(text_col))]
            columns = np.array(rows, dtype=np.float64).reshape(-1, len(STATISTICS)).T
            return {c: batch.column(c) for c in others} | {
                s: pa.array(v) for s, v in zip(STATISTICS, columns)}
        return step

    schema = ", ".join([f"`{c}` {k}" for c, k in kinds.items()]
                       + [f"{s} double" for s in STATISTICS])
    return map_batches(docs.select(*others, text_col), schema, make)


@dataclass(frozen=True)
class Rule:
    """A conjunction of intervals ``low < statistic <= high``."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        test = F.lit(True)
        for name, low, high in self.bounds:
            if low > -math.inf:
                test &= F.col(name) > low
            if high < math.inf:
                test &= F.col(name) <= high
        return test


@dataclass(frozen=True)
class RuleEnsemble:
    """Bias and weighted rules; the score is the logistic function of their sum."""

    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            total += F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def path_rules(nodes: pd.DataFrame) -> list[Rule]:
    """The distinct rules on the way to every node below the roots of a tree ensemble."""
    rules: dict[Rule, None] = {}
    for _, tree in nodes.groupby("treeID", sort=True):
        by_id = {row.id: row for row in tree.itertuples()}
        open_nodes = [(0, {})]
        while open_nodes:
            node, bounds = open_nodes.pop()
            if bounds:
                rules[Rule(tuple((s, *b) for s, b in sorted(bounds.items())))] = None
            row = by_id[node]
            if row.leftChild < 0:
                continue
            name, cut = STATISTICS[row.featureIndex], float(row.threshold[0])
            low, high = bounds.get(name, (-math.inf, math.inf))
            open_nodes += [(row.rightChild, bounds | {name: (max(low, cut), high)}),
                           (row.leftChild, bounds | {name: (low, min(high, cut))})]
    return list(rules)


def train(labelled: DataFrame, label_col: str, trees: int = 20, depth: int = 3,
          lasso: float = 0.002, seed: int = 42) -> RuleEnsemble:
    """Fit the ensemble on a table of statistics with a 0/1 label; null labels are left out.

    With fewer than two labels there is nothing to tell apart: the score is then the smoothed
    share of 1.
    """
    rows = labelled.filter(F.col(label_col).isNotNull()).withColumn(
        "label", F.col(label_col).cast("double"))
    ones, count = rows.agg(F.sum("label"), F.count("*")).first()
    share = ((ones or 0) + 0.5) / (count + 1)
    constant = RuleEnsemble(math.log(share / (1 - share)), ())
    if not count or ones in (0, count):
        return constant
    rows = rows.persist()
    vector = array_to_vector(F.array(*STATISTICS)).alias("features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed,
                                    minInstancesPerNode=5, maxBins=64,
                                    featureSubsetStrategy="onethird")
    rules = path_rules(node_table(rows.sparkSession, forest.fit(rows.select("label", vector))))
    if not rules:
        rows.unpersist()
        return constant
    tests = array_to_vector(F.array(*[r.column().cast("double") for r in rules]))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60,
                                standardization=False).fit(
        rows.select("label", tests.alias("features")))
    rows.unpersist()
    weights = fitted.coefficients.toArray()
    return RuleEnsemble(float(fitted.intercept), tuple(
        (rule, float(w)) for rule, w in zip(rules, weights) if w))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every document, learned from ``labels`` outside the held-out fold."""
    path = scratch_path(docs.sparkSession, "quality-statistics")
    with_statistics(docs, ("doc_id",)).write.parquet(path)  # narrow, and read many times
    table = docs.sparkSession.read.parquet(path)
    learned = labels.filter(~held_out()).select("doc_id", "quality")
    model = train(table.join(learned, "doc_id"), "quality")
    return table.select("doc_id", model.score().alias("score"))


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that are never learned from: every fifth by the hash of the id."""
    return fold(id_col, 5) == 0


def document_quality(spark: SparkSession, root: str, keep_from: float = 0.3) -> DataFrame:
    """Quality of every document; those scored ``keep_from`` or more are predicted good."""
    scores = score_documents(documents(spark, root),
                             spark.read.parquet(f"{root}/labels.parquet"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= keep_from).cast("int").alias("predicted"))
