"""SimHash near duplicates with pigeonring filtering.

A text's fingerprint has 64 bits, each the majority of that bit over the hashes of its four-word
shingles. Fingerprints link when at most DISTANCE bits differ.

The bits are cut into SEGMENTS on a ring. If two fingerprints link, then from one of the segments
on, every chain of consecutive segments keeps to its share of the allowed differences: the first
k segments differ in at most k * DISTANCE / SEGMENTS bits. Fingerprints are therefore joined on
the values of a chain's first two segments (one side also offers the values that differ within
the share), the longer chains prune the candidates, and only then are all bits compared.

Where more than HELD fingerprints share the values of a chain, as in a large group of near copies,
the chain is made longer for these before they are joined. The work per fingerprint is bounded
that way, whatever the group's size, and no possible link is lost.

Tables that grow with the corpus are joined by sorting, never broadcast through the driver.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.components import components
from storecast.llm.texts import documents, lower_words, map_batches, stored, utf8_values

WIDTH = 4
SEED = 42
DISTANCE = 4
WIDTHS = (13, 13, 13, 13, 12)   # bits of the segments
SEGMENTS = len(WIDTHS)
HELD = 1000
SHINGLES = 1 << 16              # shingles of a text that are hashed at a time


def fingerprint(text: bytes) -> int:
    """Majority of every bit over the hashes of the text's shingles; 0 without words."""
    words = lower_words(text)
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(WIDTH, len(words)) - 1:]
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for low in range(0, len(ends), SHINGLES):
        hashes = b"".join([digest(line[a:b], SEED) for a, b in
                           zip(starts[low:low + SHINGLES], ends[low:low + SHINGLES])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(ends)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``bits``, the fingerprint as a signed 64-bit number, of every row."""
    def make():
        def step(batch: pa.RecordBatch):
            found = np.array([fingerprint(t) for t in utf8_values(batch.column(text_col))],
                             np.uint64)
            return {"id": batch.column(id_col), "bits": found.view(np.int64)}
        return step

    return map_batches(docs.select(id_col, text_col), "id long, bits long", make)


def segment(start: int, k: int) -> list[int]:
    """Bit numbers of the ``k``-th segment after ``start`` on the ring."""
    at = (start + k) % SEGMENTS
    return list(range(sum(WIDTHS[:at]), sum(WIDTHS[:at + 1])))


def _signed(bits: list[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def chain_mask(start: int, length: int) -> int:
    """The bits of a chain of ``length`` segments."""
    return _signed([b for k in range(length) for b in segment(start, k)])


def budget(length: int) -> int:
    """Differences that a chain of ``length`` segments may have."""
    return length * DISTANCE // SEGMENTS


def differences(start: int, k: int, most: int) -> list[int]:
    """All patterns of up to ``most`` bits in the ``k``-th segment of a chain."""
    return [_signed(list(bits)) for n in range(most + 1)
            for bits in combinations(segment(start, k), n)]


def _masked(value: Column, length: int) -> Column:
    """``value`` reduced to the chain of ``length`` segments that starts at column ``start``."""
    masks = F.array(*[F.lit(chain_mask(s, length)).cast("long") for s in range(SEGMENTS)])
    return value.bitwiseAND(F.get(masks, F.col("start")))


def _extended(probes: DataFrame, length: int) -> DataFrame:
    """Every probe with each pattern of differences that chains of ``length`` may add."""
    spare = F.lit(budget(length)) - F.col("used")
    added = F.array(*[F.array(*[F.array(*[F.lit(d).cast("long") for d in
                                          differences(s, length - 1, most)])
                                for most in range(budget(length) + 1)]) for s in range(SEGMENTS)])
    return (probes.withColumn("by", F.explode(F.get(F.get(added, F.col("start")), spare)))
            .withColumn("used", F.col("used") + F.bit_count("by"))
            .withColumn("flips", F.col("flips").bitwiseXOR(F.col("by"))).drop("by"))


def _keyed(side: DataFrame, length: int, flips: Column | None = None) -> DataFrame:
    value = F.col("bits") if flips is None else F.col("bits").bitwiseXOR(flips)
    return side.withColumn("key", _masked(value, length))


def _links(near: Column, other: Column, length: int) -> Column:
    """Whether the longer chains keep to their shares, and then all bits to the distance."""
    apart = near.bitwiseXOR(other)
    passes = F.lit(True)
    for longer in range(length + 1, SEGMENTS):
        passes = passes & (F.bit_count(_masked(apart, longer)) <= budget(longer))
    return passes & (F.bit_count(apart) <= DISTANCE)


def spanning_links(links: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect what ``links`` connects, without most of the others."""
    def make():
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while (up := parent.get(x, x)) != x:
                parent[x] = parent.get(up, up)
                x = up
            return x

        def step(batch: pa.RecordBatch):
            if len(parent) > 1_000_000:
                parent.clear()  # links may be repeated then, but none is missed
            kept = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                one, other = top(a), top(b)
                if one != other:
                    parent[max(one, other)] = min(one, other)
                    kept.append((a, b))
            return {"a": [a for a, _ in kept], "b": [b for _, b in kept]}
        return step

    return map_batches(links.select("a", "b"), "a long, b long", make)


def near_fingerprints(marks: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within DISTANCE of each other.

    ``marks`` holds distinct fingerprints in ``bits``.
    """
    every = marks.withColumn("start", F.explode(F.array(*[F.lit(s) for s in range(SEGMENTS)])))
    probes = every.withColumn("used", F.lit(0)).withColumn("flips", F.lit(0).cast("long"))
    found = None
    for length in range(2, SEGMENTS + 1):
        index = _keyed(every, length)
        probes = _keyed(_extended(probes, length), length, F.col("flips"))
        at = ["start", "key"]
        hot = stored(index.groupBy(*at).count().filter(F.col("count") > HELD).drop("count"),
                     "hot-chains") if length < SEGMENTS else None
        there = index.select(*at, F.col("bits").alias("b"))
        here = probes.select(*at, F.col("bits").alias("a"))
        more = not (hot is None or hot.isEmpty())
        if more:
            there = there.join(hot, at, "left_anti")
        links = here.join(there.hint("merge"), at).filter(
            (F.col("a") < F.col("b")) & _links(F.col("a"), F.col("b"), length)).select("a", "b")
        links = stored(spanning_links(links), "near-fingerprints")
        found = links if found is None else found.union(links)
        if not more:
            return found
        every = stored(index.join(hot, at, "left_semi").drop("key"), "hot-index")
        probes = stored(probes.join(hot, at, "left_semi").drop("key"), "hot-probes")
    return found


def fingerprint_components(docs: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable by links, the row's own included. Null and
    empty texts have fingerprint 0, which links like any other. Ids must be whole numbers; rows
    without one are left out, and rows that repeat one are returned as often. Words are split at
    ASCII white space and compared with A-Z in lower case.
    """
    rows = stored(fingerprints(docs.filter(F.col(id_col).isNotNull()), id_col, text_col),
                  "fingerprints")
    marks = stored(rows.groupBy("bits").agg(F.min("id").alias("first")), "fingerprint-classes")
    linked = components(near_fingerprints(marks.select("bits")))
    groups = (marks.join(linked.hint("merge"), F.col("bits") == F.col("node"), "left")
              .withColumn("group", F.coalesce("component", "bits")))
    lowest = groups.groupBy("group").agg(F.min("first").alias("component_id"))
    named = groups.join(lowest.hint("merge"), "group").select("bits", "component_id").hint("rebalance")
    return rows.join(named.hint("merge"), "bits").select(
        "id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and component of near duplicates of every document."""
    return fingerprint_components(documents(spark, root)).withColumnRenamed("id", "doc_id")
