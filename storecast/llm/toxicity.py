"""Toxicity scores from a factorisation machine over hashed terms.

Terms are a text's distinct words and the words' first letters, which inflected forms share;
each is hashed into one of 2^24 buckets. Buckets whose presence differs between toxic and
other labelled texts by more than chance become features, each with a linear weight and a
short factor vector; the product of two factor vectors is the weight of the pair. An insult
next to a group mention thus scores higher than the sum of the two, which additive weights
cannot express. Scoring needs only the sums of the present terms' factors, so it is linear in
the text's length, and the whole text counts.

The model is fitted with NumPy on at most ``max_labelled`` labelled texts, chosen by a hash
of the id; the bound keeps the fit equally large whatever the corpus.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.texts import documents, fold, map_batches, utf8_values
from storecast.session import scratch_path

BUCKETS = 1 << 24
CACHED_WORDS = 200_000
#: Lengths in bytes of the word beginnings that count as terms.
STEMS = (4, 5, 6, 8)
#: ASCII signs and digits separate terms.
SEPARATORS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words(text: bytes) -> set[bytes]:
    """Distinct words of a text, A-Z in lower case."""
    return set(text.lower().translate(SEPARATORS).split())


def buckets_of(word: bytes) -> list[int]:
    """Hashed terms of a word: the word and its beginnings of STEMS bytes."""
    return [zlib.crc32(word) % BUCKETS] + [
        zlib.crc32(word[:n], 1) % BUCKETS for n in STEMS if len(word) >= n]


@dataclass
class FactorisationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of factor products)."""

    buckets: np.ndarray   # (features,) hashed terms in use, ascending
    bias: float
    weights: np.ndarray   # (features,)
    factors: np.ndarray   # (features, width)

    def score(self, present: list[int]) -> float:
        """Probability of the positive label for the features present in a text."""
        factors = self.factors[present]
        pairs = (factors.sum(axis=0) ** 2 - (factors ** 2).sum(axis=0)).sum() / 2
        return float(_sigmoid(self.bias + self.weights[present].sum() + pairs))


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def informative_buckets(terms: DataFrame, positives: int, count: int,
                        least_score: float = 6.0, most: int = 1024) -> np.ndarray:
    """Buckets whose share of positive texts differs from the rest by ``least_score`` deviations.

    ``terms`` has the columns ``y`` and ``bucket``, one row for every distinct bucket of a text.
    At most ``most`` buckets, those with the largest deviations, are returned in ascending order.
    """
    rate = positives / max(count, 1)
    spread = F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
    strong = (terms.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("y").alias("positive"))
              .withColumn("deviation", F.abs(F.col("positive") - F.col("n") * rate) / spread)
              .filter((F.col("deviation") >= least_score) & (F.col("n") >= 3))
              .orderBy(F.desc("deviation"), "bucket").limit(most))
    return np.array(sorted(r.bucket for r in strong.select("bucket").collect()), dtype=np.int64)


def fit(x: np.ndarray, labels: np.ndarray, buckets: np.ndarray, width: int = 8,
        steps: int = 300, rate: float = 0.05, shrink: float = 1e-4,
        seed: int = 42) -> FactorisationMachine:
    """Fit by full-batch Adam on the logistic loss with squared shrinkage.

    ``x`` says which bucket (column) is present in which text (row). Without features or
    labelled texts the score is the positive label's smoothed rate.
    """
    x, labels = x.astype(np.float32), np.asarray(labels, dtype=np.float32)
    rng = np.random.default_rng(seed)
    base = (labels.sum() + 0.5) / (len(labels) + 1)
    state = [np.array([np.log(base / (1 - base))], dtype=np.float32),
             np.zeros(len(buckets), dtype=np.float32),
             rng.normal(0, 0.05, (len(buckets), width)).astype(np.float32)]
    mean, square = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    for step in range(1, steps + 1 if x.size else 1):
        bias, weights, factors = state
        sums = x @ factors
        pairs = ((sums ** 2).sum(axis=1) - x @ (factors ** 2).sum(axis=1)) / 2
        error = (_sigmoid(bias + x @ weights + pairs) - labels) / len(labels)
        seen = x.T @ error
        gradients = [error.sum(keepdims=True), seen + shrink * weights,
                     x.T @ (error[:, None] * sums) - factors * seen[:, None] + shrink * factors]
        for p, g, m, s in zip(state, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return FactorisationMachine(buckets, float(state[0][0]), state[1], state[2])


def train(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
          text_col: str = "text", max_labelled: int = 20_000) -> FactorisationMachine:
    """Fit on at most ``max_labelled`` rows of ``labels``, the first by a hash of the id.

    ``labels`` gives the 0/1 label by id; null labels and ids without a text are left out.
    Equal texts are used once, so that groups of copies don't outweigh the rest.
    """
    spark = docs.sparkSession
    chosen = (labels.filter(F.col(label_col).isNotNull())
              .select(id_col, F.col(label_col).cast("int").alias("y"))
              .orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(max_labelled))
    # The bound on the labels is also the bound on what is broadcast.
    sample = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
              .select("y", F.coalesce(F.col(text_col), F.lit("")).alias("t")))

    def make():
        def step(batch: pa.RecordBatch):
            return {"y": batch.column("y"), "copy": pa.array(
                        [zlib.crc32(t) for t in utf8_values(batch.column("t"))]),
                    "buckets": [sorted({b for w in words(t) for b in buckets_of(w)})
                                for t in utf8_values(batch.column("t"))]}
        return step

    path = scratch_path(spark, "toxicity-terms")
    map_batches(sample, "y int, copy long, buckets array<int>", make).dropDuplicates(
        ["copy"]).write.parquet(path)
    rows = spark.read.parquet(path)
    count, positives = rows.agg(F.count("*"), F.coalesce(F.sum("y"), F.lit(0))).first()
    used = informative_buckets(rows.select("y", F.explode("buckets").alias("bucket")),
                               positives, count)
    shared = spark.sparkContext.broadcast(used)

    def keep():
        def step(batch: pa.RecordBatch):
            return {"y": batch.column("y"), "features": [
                np.flatnonzero(np.isin(shared.value, b)) for b in batch.column("buckets").to_pylist()]}
        return step

    table = map_batches(rows, "y int, features array<int>", keep).toPandas()
    x = np.zeros((len(table), len(used)), dtype=np.float32)
    for row, features in enumerate(table["features"]):
        x[row, np.asarray(features, dtype=np.int64)] = 1
    return fit(x, table["y"].to_numpy(), used)


def score_texts(docs: DataFrame, model: FactorisationMachine, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) of every row; null and empty texts get the base score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        held = shared.value
        place = {int(b): i for i, b in enumerate(held.buckets)}
        known: dict[bytes, tuple[int, ...]] = {}

        def features(word: bytes) -> tuple[int, ...]:
            at = known.get(word)
            if at is None:
                if len(known) >= CACHED_WORDS:
                    known.clear()
                at = known[word] = tuple(place[b] for b in buckets_of(word) if b in place)
            return at

        def score(text: bytes) -> float:
            return held.score(sorted({f for w in words(text) for f in features(w)}))

        def step(batch: pa.RecordBatch):
            return {id_col: batch.column(id_col),
                    "score": [score(t) for t in utf8_values(batch.column(text_col))]}
        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), f"`{id_col}` {kind}, score double", make)


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that are never learned from: every fifth by the hash of the id."""
    return fold(id_col, 5) == 0


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fold."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    scores = score_texts(docs, train(docs, labels.filter(~held_out()), "toxic"))
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
