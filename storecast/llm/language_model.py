"""Log-bilinear language model trained with noise-contrastive estimation.

The model predicts each token from the few before it: the context words' vectors, scaled per
position, are added up, and their product with a token's vector plus its bias is the token's
score. Training never normalises; it tells real tokens from noise drawn from the unigram law.
Scoring multiplies whole blocks of contexts with the token vectors and normalises exactly.

Frequent words have vectors of their own; the other words share one per class, which their last
letters decide, and are told apart within it by their smoothed corpus counts. Both numbers grow
with the vocabulary. To keep a token's cost far below them, a token is predicted in two choices:
first one of the most frequent words or a group of similar endings, then the word or class within
that group. Each class keeps the weight of one more word for those never seen, so the
probabilities of all known words and the unseen word of each class add up to 1.

Every training text is counted and learned from. Tasks train copies of the model on their own
rows, and the copies are averaged by the number of tokens seen: once after an eighth of the
texts, which gives a common start, and once after the rest. Counts of rare words are never
gathered in one place; they meet the texts in a shuffle join.

Tokens are the words between ASCII white space, A-Z in lower case, then one end per text.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.texts import (documents, fold, give_back, in_parts, lower_words, map_batches,
                                 utf8_values)
from storecast.session import scratch_path

END = b""           # no word is empty, so this stands for the end of a text
BLOCK = 8192         # tokens scored at once, enough for a matrix product per group
SMALL_SCORE = 60.0   # powers of scores up to this size can be added up as they are
STEP = 4096         # tokens per training step
AT_ONCE = 1 << 22   # bytes of texts whose words are held at once
FREQUENT = 100_000  # words whose counts every task holds
FINEST = 1 << 30    # classes while words are counted; any smaller power of two merges them


@dataclass
class Vocabulary:
    """Counts of the frequent words and totals of the classes that hold all other words."""

    tokens: int              # N, all training tokens
    words: int               # V, distinct ones
    counts: dict[bytes, int]   # the FREQUENT most frequent words
    units: dict[bytes, int]    # words with a vector of their own, by index; END is 0
    classes: int
    class_size: np.ndarray   # (classes,) tokens + distinct words + 1 of every class
    unit_share: np.ndarray   # (units + classes,) unigram probability
    branch: np.ndarray       # (units + classes,) first choice that leads to each unit

    def unit(self, word: bytes) -> int:
        own = self.units.get(word)
        return len(self.units) + word_class(word, self.classes) if own is None else own


@dataclass
class LogBilinear:
    branch: np.ndarray       # (units,) first choice that leads to each unit
    context: np.ndarray      # (units, width) vectors of context tokens
    position: np.ndarray     # (span, width) scale of each context position, nearest first
    first: np.ndarray        # (choices, width) vectors of frequent words, then of groups
    first_bias: np.ndarray   # (choices,)
    target: np.ndarray       # (units, width) vectors of units within their group
    bias: np.ndarray         # (units,)

    def arrays(self) -> list[np.ndarray]:
        """What is learned; each choice's vectors are followed by their bias."""
        return [self.context, self.position, self.first, self.first_bias, self.target, self.bias]

    @staticmethod
    def start(share: np.ndarray, branch: np.ndarray, width: int, span: int,
              seed: int) -> "LogBilinear":
        """Random small vectors over biases that reproduce the unigram law."""
        rng = np.random.default_rng(seed)
        draw = lambda n: rng.normal(0, 0.1, (n, width)).astype(np.float32)
        log = lambda law: np.log(law).astype(np.float32)
        first = np.bincount(branch, share)
        return LogBilinear(branch, draw(len(share)), np.full((span, width), 1 / span, np.float32),
                           draw(len(first)), log(first), draw(len(share)), log(share))

    @cached_property
    def members(self) -> list[np.ndarray]:
        """Units that each first choice leads to."""
        order = np.argsort(self.branch, kind="stable")
        return np.split(order, np.cumsum(np.bincount(self.branch))[:-1])

    @cached_property
    def place(self) -> np.ndarray:
        """Position of each unit among those of its first choice."""
        out = np.empty(len(self.branch), dtype=np.int64)
        for units in self.members:
            out[units] = np.arange(len(units))
        return out

    def predicted(self, before: np.ndarray) -> np.ndarray:
        """Context vectors (rows, width) for the units at each position before the target."""
        return sum(self.context[before[:, i]] * self.position[i] for i in range(before.shape[1]))

    def log_probabilities(self, before: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Normalised natural-log probability of each target unit."""
        out = np.empty(len(target), dtype=np.float64)
        for at in range(0, len(target), BLOCK):
            context, units = self.predicted(before[at:at + BLOCK]), target[at:at + BLOCK]
            branch = self.branch[units]
            log = _log_shares(context, self.first, self.first_bias, branch)
            order = np.argsort(branch, kind="stable")
            ends = np.cumsum(np.bincount(branch, minlength=len(self.first)))
            for choice in np.unique(branch):
                among = self.members[choice]
                if len(among) > 1:
                    rows = order[ends[choice - 1] if choice else 0:ends[choice]]
                    log[rows] += _log_shares(context[rows], self.target[among], self.bias[among],
                                             self.place[units[rows]])
            out[at:at + BLOCK] = log
        return out


def _log_shares(context: np.ndarray, vectors: np.ndarray, bias: np.ndarray,
                chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen vector's weight among those of all ``vectors``, for every context."""
    scores = context @ vectors.T
    scores += bias
    # Powers of small scores neither overflow nor vanish, so only larger ones are moved.
    if max(scores.max(), -scores.min()) > SMALL_SCORE:
        scores -= scores.max(axis=1, keepdims=True)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


def word_class(word: bytes, classes: int) -> int:
    """Class of a word without a vector of its own, by its last letters."""
    return zlib.crc32(word[-3:]) % classes


def _streams(units: np.ndarray, lengths: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Units before each token (tokens, span) and the tokens of all texts, ends included. The texts'
    ``units`` lie one after another."""
    sizes = lengths + 1
    ends = np.cumsum(sizes)
    at = np.repeat(span * np.arange(1, len(sizes) + 1), sizes) + np.arange(sizes.sum())
    padded = np.zeros(len(at) + span * len(sizes), dtype=np.int32)
    padded[np.delete(at, ends - 1)] = units
    return padded[at[:, None] - np.arange(1, span + 1)], padded[at]


def _add_rows(out: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """out[at] += rows, with repeated indices added up."""
    order = np.argsort(at, kind="stable")
    of, first = np.unique(at[order], return_index=True)
    out[of] += np.add.reduceat(rows[order], first, axis=0)


class Noise:
    """Noise for one of the two choices, drawn from its unigram law."""

    def __init__(self, share: np.ndarray):
        self.cumulative = np.cumsum(share)
        self.log_share = np.log(np.maximum(share / self.cumulative[-1], 1e-30)).astype(np.float32)

    def draw(self, rng: np.random.Generator, count: int) -> np.ndarray:
        at = np.searchsorted(self.cumulative, rng.random(count) * self.cumulative[-1], "right")
        return np.minimum(at, len(self.cumulative) - 1)


def nce_step(model: LogBilinear, squares: list[np.ndarray], before: np.ndarray,
             choices: list[tuple], rate: float) -> None:
    """One AdaGrad step: raise the real choices' scores against shared noise.

    ``choices`` has an entry for the first choice and one for the second: which tokens make it,
    what each of them chooses, the noise drawn for all of them and the log of its law.
    """
    arrays = model.arrays()
    gradients = [np.zeros_like(a) for a in arrays]
    contexts = model.predicted(before)
    back = np.zeros_like(contexts)
    for at, (made, target, noise, log_share) in zip((2, 4), choices):
        if not len(target):
            continue
        vectors, bias, context = arrays[at], arrays[at + 1], contexts[made]
        own, against = vectors[target], vectors[noise]
        expected = log_share + np.float32(math.log(len(noise)))
        real = 1 / (1 + np.exp((context * own).sum(axis=1) + bias[target] - expected[target]))
        fake = -1 / (1 + np.exp(expected[noise] - bias[noise] - context @ against.T))
        _add_rows(gradients[at], target, real[:, None] * context)
        _add_rows(gradients[at], noise, fake.T @ context)
        gradients[at + 1] += np.bincount(target, real, len(bias))
        gradients[at + 1] += np.bincount(noise, fake.sum(axis=0), len(bias))
        back[made] += real[:, None] * own + fake @ against
    for i in range(before.shape[1]):
        gradients[1][i] = (back * model.context[before[:, i]]).sum(axis=0)
        _add_rows(gradients[0], before[:, i], back * model.position[i])
    for a, g, s in zip(arrays, gradients, squares):
        g /= len(before)
        s += g * g
        a += rate * g / np.sqrt(s + 1e-10)


def count_words(docs: DataFrame, text_col: str, classes: int) -> DataFrame:
    """``word`` (binary), its ``class`` and ``n``, counted over all texts and their ends."""
    def make():
        def step(batch: pa.RecordBatch):
            counts = Counter({END: batch.num_rows})
            for text in utf8_values(batch.column(text_col)):
                counts.update(lower_words(text))
            return {"word": list(counts), "class": [word_class(w, classes) for w in counts],
                    "n": list(counts.values())}
        return step

    return (map_batches(docs.select(text_col), "word binary, class int, n long", make, AT_ONCE)
            .groupBy("word", "class").agg(F.sum("n").alias("n")))


def gather_vocabulary(counts: DataFrame, own: int, classes: int) -> Vocabulary:
    """Totals and the bounded part of the counts that every task needs."""
    # Without the last step every partition would send its own FREQUENT words to the driver.
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).repartition(1).collect()
    known = {bytes(r.word): r.n for r in frequent}
    words = [END] + sorted(known.keys() - {END}, key=lambda w: (-known[w], w))[:own - 1]
    size, distinct = np.zeros(classes), np.zeros(classes)
    for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
        size[r["class"]], distinct[r["class"]] = r.n, r.v
    tokens, types = int(size.sum()), int(distinct.sum())
    for word in words:
        if word in known:
            size[word_class(word, classes)] -= known[word]
            distinct[word_class(word, classes)] -= 1
    share = np.concatenate([[known.get(w, 0) for w in words], size]) + 0.5
    return Vocabulary(tokens, types, known, {w: i for i, w in enumerate(words)}, classes,
                      size + distinct + 1, share / share.sum(), first_choices(words, classes))


def first_choices(words: list[bytes], classes: int) -> np.ndarray:
    """First choice of every unit: the most frequent words by themselves, the rest by groups.

    There are about as many groups as units in one. Their number is a power of two, like that of
    the classes, so a class lies within one group, with the words that end alike.
    """
    groups = min(classes, 1 << (math.isqrt(len(words) + classes).bit_length()))
    head = min(len(words), groups)
    ends = [word_class(w, groups) for w in words[head:]] + [c % groups for c in range(classes)]
    return np.concatenate([np.arange(head), head + np.array(ends, dtype=np.int64)])


def _train_round(docs: DataFrame, text_col: str, vocabulary, model: LogBilinear, noise: int,
                 rate: float, seed: int) -> LogBilinear:
    """Train a copy of the model in every task and average the copies by tokens seen."""
    span = len(model.position)
    shapes = [a.shape for a in model.arrays()]
    start = docs.sparkSession.sparkContext.broadcast(model)

    def train(batches):
        held: Vocabulary = vocabulary.value
        own = LogBilinear(held.branch, *[a.copy() for a in start.value.arrays()])
        squares = [np.full_like(a, 1e-6) for a in own.arrays()]
        rng, seen = np.random.default_rng(seed), 0
        grouped = np.bincount(held.branch)[held.branch] > 1  # units that need a second choice
        first = Noise(np.bincount(held.branch, held.unit_share))
        second = Noise(np.where(grouped, held.unit_share, 0))
        cache = _Units(held)
        for texts in (part for batch in batches for part in in_parts(batch, AT_ONCE)):
            split = [lower_words(t) for t in utf8_values(texts.column(0))]
            before, target = _streams(cache.of(list(chain.from_iterable(split))),
                                      np.array([len(t) for t in split], dtype=np.int64), span)
            for at in range(0, len(target), STEP):
                units = target[at:at + STEP]
                again = np.flatnonzero(grouped[units])
                nce_step(own, squares, before[at:at + STEP], [
                    (slice(None), held.branch[units], first.draw(rng, noise), first.log_share),
                    (again, units[again], second.draw(rng, noise), second.log_share)], rate)
            seen += len(target)
        if seen:
            flat = np.concatenate([a.ravel() for a in own.arrays()]).astype(np.float64) * seen
            yield pa.RecordBatch.from_pydict({"seen": [float(seen)], "sums": [flat.tobytes()]})
        cache = before = target = texts = split = None
        give_back()

    def add(batches):
        seen, total = 0.0, 0.0
        for batch in batches:
            for n, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen, total = seen + n, total + np.frombuffer(sums)
        if seen:
            yield pa.RecordBatch.from_pydict({"seen": [seen], "sums": [total.tobytes()]})

    schema = "seen double, sums binary"
    parts = docs.select(text_col).mapInArrow(train, schema)
    for tasks in (max(1, math.isqrt(docs.rdd.getNumPartitions())), 1):
        parts = parts.repartition(tasks).mapInArrow(add, schema)
    parts = parts.collect()  # one row, or none without texts
    if not parts:
        return model
    mean = sum(np.frombuffer(p.sums) for p in parts) / sum(p.seen for p in parts)
    ends = np.cumsum([math.prod(s) for s in shapes])[:-1]
    return LogBilinear(model.branch, *[a.reshape(s).astype(np.float32)
                                       for a, s in zip(np.split(mean, ends), shapes)])


class _Units:
    """Unit index of words, remembered within bounds."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def of(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        if len(known) > 200_000:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = self.vocabulary.unit(word)
        return np.fromiter(map(known.__getitem__, words), np.int32, len(words))


def train(docs: DataFrame, text_col: str, vocabulary, id_col: str = "doc_id", width: int = 16,
          span: int = 3, noise: int = 32, rate: float = 0.05, seed: int = 42) -> LogBilinear:
    """Learn from every text of ``docs`` once; no texts leave the unigram model."""
    words = vocabulary.value
    model = LogBilinear.start(words.unit_share, words.branch, width, span, seed)
    first = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col).cast("string")), F.lit(8)) == 0
    for part in (first, ~first):
        model = _train_round(docs.filter(part), text_col, vocabulary, model, noise, rate, seed)
    return model


def score_texts(docs: DataFrame, counts: DataFrame, vocabulary, model: LogBilinear,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: ``n_tokens``, ``n_known``, ``base_score`` and ``score`` (log10 probabilities).

    ``base_score`` is the add-one unigram model's. Null and empty texts consist of their end.
    Rows that share an id are scored as one text each only if ids are unique; otherwise their
    rare words are added up together.
    """
    spark = docs.sparkSession
    span, shared = len(model.position), spark.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()

    def make():
        held: Vocabulary = vocabulary.value
        cache, own = _Units(held), len(held.units)
        room = held.tokens + held.words + 1
        class_log = np.log10(held.class_size)
        count_log = {word: math.log10(n + 1) for word, n in held.counts.items()}
        end = held.counts.get(END, 0)

        def step(batch: pa.RecordBatch):
            texts = [lower_words(t) for t in utf8_values(batch.column(text_col))]
            words = list(chain.from_iterable(texts))
            lengths = np.array([len(t) for t in texts], dtype=np.int64)
            units, sizes = cache.of(words), lengths + 1
            before, target = _streams(units, lengths, span)
            model_log = shared.value.log_probabilities(before, target) / math.log(10)
            within = target >= own
            model_log[within] -= class_log[target[within] - own]
            starts = np.cumsum(sizes) - sizes
            score = np.add.reduceat(model_log, starts) if len(starts) else np.zeros(0)
            # Per word: its text and the log of its count, which is 0 where this isn't held.
            text, log = np.repeat(np.arange(len(texts)), lengths), np.fromiter(
                map(count_log.get, words, repeat(0.0)), float, len(words))
            known = np.bincount(text, log > 0, len(texts)).astype(np.int64) + int(end > 0)
            base = (np.bincount(text, log, len(texts)) + math.log10(end + 1)
                    - sizes * math.log10(room))
            score += np.bincount(text, np.where(units >= own, log, 0.0), len(texts))
            rare = [Counter() for _ in texts]
            for at in np.flatnonzero(log == 0).tolist():
                rare[text[at]][words[at]] += 1
            return {id_col: batch.column(id_col), "n_tokens": pa.array(sizes),
                    "n_known": pa.array(known), "base": pa.array(base), "own": pa.array(score),
                    "rare": [list(r) for r in rare], "times": [list(r.values()) for r in rare]}
        return step

    path = scratch_path(spark, "text-scores")
    map_batches(docs.select(id_col, text_col), f"`{id_col}` {kind}, n_tokens long, n_known long, "
                "base double, own double, rare array<binary>, times array<int>",
                make, AT_ONCE).write.parquet(path)
    scored = spark.read.parquet(path)
    # Words outside the bounded dictionary find their counts by a shuffle on the word.
    rare = (scored.select(F.col(id_col).alias("__id"), F.explode(F.arrays_zip("rare", "times")))
            .select("__id", F.col("col.rare").alias("word"), F.col("col.times").alias("times")))
    found = (rare.join(counts.select("word", "n"), "word")
             .groupBy("__id").agg(F.sum("times").alias("__known"),
                                  F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("__log")))
    more = F.coalesce("__log", F.lit(0.0))
    return (scored.join(found, F.col(id_col) == F.col("__id"), "left").select(
        id_col, "n_tokens", (F.col("n_known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base_score"), (F.col("own") + more).alias("score")))


def held_out(id_col: str = "doc_id") -> Column:
    """Rows that are never learned from: every seventh by the hash of the id."""
    return fold(id_col, 7) == 2


def model_size(words: int) -> tuple[int, int]:
    """Words with vectors of their own and classes (a power of two) for so many distinct words.

    Both grow with the root of the vocabulary, and so does the work for each token.
    """
    root = math.isqrt(words)
    return max(192, root), max(64, 1 << max(root.bit_length() - 2, 0))


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under the model and under the unigram base."""
    docs = documents(spark, root).select("doc_id", "text")
    learned = docs.filter(~held_out())
    path = scratch_path(spark, "word-counts")
    count_words(learned, "text", FINEST).write.parquet(path)
    counts = spark.read.parquet(path)
    own, classes = model_size(counts.count())
    counts = counts.withColumn("class", F.col("class") % classes)
    vocabulary = gather_vocabulary(counts, own, classes)
    shared = spark.sparkContext.broadcast(vocabulary)
    scores = score_texts(docs, counts, shared, train(learned, "text", shared))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
