"""Removal of long repeated byte strings by distributed prefix doubling.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the
same text or another. A suffix array would sort every position of the corpus; only positions
whose prefix is still repeated matter, so they are ranked by prefixes of growing length and
dropped as soon as they are unique:

1. At ``SEED`` bytes, one position per stretch stands for all strings that cover it: the one
   with the smallest hash. Equal strings choose the same position, so where its prefix is
   unique, all strings that chose it are.
2. A stretch that is left is ranked as a whole. Where that rank is shared, everything in the
   stretch is repeated, and one of the equal stretches is enough for comparing others with.
3. In the stretches that are still open, every position is ranked by the pair of ranks of its
   first half and of the half that follows. Positions past ``LENGTH`` bytes that still share
   their rank are repeated.

Ranks are 64-bit hashes of the prefix, so that Spark sorts and counts them without numbering
them first. Copies of a whole text are found by their hash and searched once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.llm.texts import documents, map_batches, utf8_values
from storecast.session import scratch_path

LENGTH = 200
SEED = 50
AT_ONCE = 1 << 20     # bytes of texts whose positions are held at once
CHUNK = 1 << 20       # positions handled at once, which bounds the memory of long texts
INDEX_BITS = 21       # enough for the positions of a chunk and its overlap
SPANS = "array<struct<first: bigint, end: bigint>>"
BASE = np.uint64(0x9E3779B97F4A7C15)
VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + \
    np.uint64(1)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


POWERS = _powers(int(BASE), CHUNK + LENGTH)
INVERSES = _powers(pow(int(BASE), -1, 1 << 64), CHUNK + LENGTH)


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A rank for the ``length`` bytes at every position that has as many; equal for equal ones."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(VALUES[data] * POWERS[:len(data)], out=sums[1:])
    ranks = (sums[length:] - sums[:-length]) * INVERSES[:len(data) - length + 1]
    return _mixed(ranks)


def _mixed(ranks: np.ndarray) -> np.ndarray:
    ranks ^= ranks >> np.uint64(32)
    ranks *= np.uint64(0xD6E8FEB86659FD93)
    ranks ^= ranks >> np.uint64(32)
    return ranks


def doubled_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks at LENGTH bytes from the pairs of ranks at half of it."""
    half = prefix_ranks(data, LENGTH // 2)
    if len(data) < LENGTH:
        return np.zeros(0, dtype=np.uint64)
    return _mixed(half[:-(LENGTH // 2)] * np.uint64(0xA0761D6478BD642F) + half[LENGTH // 2:])


def chunks(text: bytes):
    """(first position, bytes) such that every string of LENGTH bytes starts in one chunk."""
    data = np.frombuffer(text, dtype=np.uint8)
    for start in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        yield start, data[start:start + CHUNK + LENGTH - 1]


def stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per chosen position: its rank at SEED bytes, the first and last string it stands for,
    and the rank of all the bytes of these strings."""
    ranks = prefix_ranks(data, SEED)
    width = LENGTH - SEED + 1
    keys = (ranks & ~np.uint64((1 << INDEX_BITS) - 1)) | np.arange(len(ranks), dtype=np.uint64)
    least, reach = keys, 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(keys) - width + 1], least[width - reach:])
    chosen = (least & np.uint64((1 << INDEX_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    last = np.r_[first[1:], len(chosen)] - 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(VALUES[data] * POWERS[:len(data)], out=sums[1:])
    whole = (sums[last + LENGTH] - sums[first]) * INVERSES[first]
    return ranks[chosen[first]], first, last, _mixed(whole + (last - first).astype(np.uint64))


def covered(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes covered by strings of LENGTH bytes at the given positions."""
    starts = np.unique(starts)
    gap = np.flatnonzero(np.diff(starts) > LENGTH)
    return starts[np.r_[0, gap + 1]], starts[np.r_[gap, len(starts) - 1]] + LENGTH


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _seeds(texts: DataFrame) -> DataFrame:
    """``rank``, ``text_key``, ``first`` and ``last`` of every chosen position of every text."""
    def make():
        def step(batch: pa.RecordBatch):
            found = []
            for text in {t for t in utf8_values(batch.column("text")) if len(t) >= LENGTH}:
                key = xxhash.xxh3_64_intdigest(text)
                for start, data in chunks(text):
                    ranks, first, last, whole = stretches(data)
                    found.append((ranks, np.full(len(ranks), key, np.uint64), first + start,
                                  last + start, whole))
            if not found:
                return None
            ranks, keys, first, last, whole = (np.concatenate(c) for c in zip(*found))
            return {"rank": pa.array(ranks.view(np.int64)), "text_key": pa.array(keys.view(np.int64)),
                    "first": pa.array(first), "last": pa.array(last),
                    "whole": pa.array(whole.view(np.int64))}
        return step

    return map_batches(texts, "rank long, text_key long, first long, last long, whole long", make,
                       AT_ONCE)


def _repeated_stretches(texts: DataFrame) -> DataFrame:
    """``text_key`` and the ``stretches`` whose chosen position is not unique.

    Each is ``solved`` if all its strings are known to be repeated, and ``open`` if its positions
    have to be ranked one by one, for its own sake or for others to be compared with.
    """
    seeds = _seeds(texts)
    place = F.xxhash64("text_key", "first")
    repeated = (seeds.groupBy(F.col("rank").alias("shared"))
                .agg(F.min(place).alias("low"), F.max(place).alias("high"))
                .filter("low != high").select("shared").hint("rebalance"))
    left = _stored(seeds.join(repeated, F.col("rank") == F.col("shared"), "left_semi")
                   .withColumn("place", place), "stretches")
    wholes = (left.groupBy(F.col("whole").alias("same"))
              .agg(F.min("place").alias("low"), F.max("place").alias("high")).hint("rebalance"))
    ranked = left.join(wholes, F.col("whole") == F.col("same")).withColumn(
        "solved", F.col("low") != F.col("high"))
    unsolved = (ranked.filter("not solved").groupBy(F.col("rank").alias("asked")).count()
                .select("asked").hint("rebalance"))
    part = F.struct("first", "last", "solved",
                    (~F.col("solved") | (F.col("asked").isNotNull() & (F.col("place") == F.col("low"))))
                    .alias("open"))
    return (ranked.join(unsolved, F.col("rank") == F.col("asked"), "left")
            .groupBy("text_key").agg(F.collect_set(part).alias("stretches")))


def _repeated_starts(texts: DataFrame) -> DataFrame:
    """``text_key`` and ``starts`` of the repeated strings, from texts with their stretches."""
    def make():
        def step(batch: pa.RecordBatch):
            found = []
            for text, key, parts in zip(utf8_values(batch.column("text")),
                                        batch.column("text_key").to_pylist(),
                                        batch.column("stretches").to_pylist()):
                wanted = np.zeros(len(text) - LENGTH + 1, dtype=bool)
                for part in parts:
                    if part["open"]:
                        wanted[part["first"]:part["last"] + 1] = True
                if not wanted.any():
                    continue
                for start, data in chunks(text):
                    ranks = doubled_ranks(data)
                    at = np.flatnonzero(wanted[start:start + len(ranks)])
                    found.append((ranks[at], np.full(len(at), key, np.int64), at + start))
            if not found:
                return None
            ranks, keys, starts = (np.concatenate(c) for c in zip(*found))
            return {"rank": pa.array(ranks.view(np.int64)), "text_key": pa.array(keys),
                    "start": pa.array(starts.astype(np.int32))}
        return step

    ranked = map_batches(texts, "rank long, text_key long, start int", make, AT_ONCE)
    repeated = (ranked.groupBy(F.col("rank").alias("shared")).count().filter("count > 1")
                .select("shared").hint("rebalance"))
    return (ranked.join(repeated, F.col("rank") == F.col("shared"), "left_semi")
            .groupBy("text_key").agg(F.collect_list("start").alias("starts")))


@F.arrow_udf(T.LongType())
def text_key(text: pa.Array) -> pa.Array:
    """64-bit hash of every text."""
    keys = [xxhash.xxh3_64_intdigest(t) for t in utf8_values(text)]
    return pa.array(np.array(keys, dtype=np.uint64).view(np.int64))


def _cut(texts: DataFrame) -> DataFrame:
    """``text_key``, the removed ``spans`` and the hash of what is left.

    Repeated are the strings of solved stretches and those at ``starts``.
    """
    def make():
        def step(batch: pa.RecordBatch):
            spans, hashes = [], []
            for text, starts, parts in zip(utf8_values(batch.column("text")),
                                           batch.column("starts").to_pylist(),
                                           batch.column("stretches").to_pylist()):
                solved = [np.arange(p["first"], p["last"] + 1) for p in parts if p["solved"]]
                found = np.concatenate([np.array(starts or [], dtype=np.int64), *solved])
                first, end = covered(found) if len(found) else (found, found)
                spans.append([{"first": a, "end": b} for a, b in zip(first.tolist(), end.tolist())])
                kept, at = hashlib.sha256(), 0
                for a, b in zip(first.tolist() + [len(text)], end.tolist() + [len(text)]):
                    kept.update(text[at:a])
                    at = b
                hashes.append(kept.hexdigest())
            return {"text_key": batch.column("text_key"), "cut": spans, "cut_sha256": hashes}
        return step

    return map_batches(texts.select("text_key", "text", "starts", "stretches"),
                       f"text_key long, cut {SPANS}, cut_sha256 string", make, AT_ONCE)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes``, the ``spans`` to remove and ``kept_sha256`` of every row.

    Spans are the maximal runs of covered bytes, as first position and the one past the last;
    a run may end within a letter. Texts under LENGTH bytes, null and empty ones included, keep
    everything. Strings that overlap count, and strings are judged on the texts as given, not on
    what is left of them. Longer texts that occur twice go entirely. ``kept_sha256`` is the hash
    of the remaining bytes joined together. Rows are returned as often as they occur.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), text_key(text).alias("text_key"))
    texts = rows.groupBy("text_key").agg(F.any_value("text").alias("text"),
                                         F.count("*").alias("copies"))
    wanted = F.col("stretches").isNotNull()
    searched = _stored(texts.join(_repeated_stretches(rows.select("text")), "text_key", "left").select(
        "text_key", "copies", "stretches", F.octet_length("text").cast("long").alias("n_bytes"),
        F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"),
        F.when(wanted, F.col("text")).alias("text")), "searched-texts")
    hit = searched.filter(wanted)
    starts = _repeated_starts(hit.select("text_key", "text", "stretches"))
    cut = _cut(hit.filter("copies = 1").select("text_key", "text", "stretches")
               .join(starts, "text_key", "left"))

    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= LENGTH)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), F.col("n_bytes").alias("end")))
    results = searched.drop("text", "stretches").join(cut, "text_key", "left").select(
        F.col("text_key").alias("of"), "n_bytes",
        F.when(copied, whole).otherwise(F.coalesce("cut", F.array().cast(SPANS))).alias("spans"),
        F.when(copied, hashlib.sha256().hexdigest())
        .otherwise(F.coalesce("cut_sha256", "whole_sha256")).alias("kept_sha256"))
    return (rows.select("id", "text_key").join(results.hint("rebalance"), F.col("text_key") == F.col("of"))
            .select("id", "n_bytes", "spans", "kept_sha256"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and runs to remove from every document because they repeat elsewhere."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s.end - s.first)
    return repeated_spans(documents(spark, root)).select(
        F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), "kept_sha256", "spans")
