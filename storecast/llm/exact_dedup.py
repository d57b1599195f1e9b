"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Copies share their length, so only lengths seen twice go on to the prefix hash, and only
(length, prefix hash) pairs seen twice go on to the hash of the full text. What survives a
level is handed to the next scan as a bit filter of fixed size (1 MiB): a bit set by chance
costs one more hash and never changes the result, because rows are grouped by the full hash
in the end. Texts never enter a shuffle.

Texts are equal when identical after lower-casing A-Z; null counts as empty.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.llm.texts import documents

FILTER_BITS = 1 << 23
BITMAP_BITS = 1 << 15  # bits of one bitmap of Spark's bitmap functions


@F.arrow_udf(T.StringType())
def normalised_sha256(text: pa.Array) -> pa.Array:
    """Hex SHA-256 of every text's UTF-8 bytes with A-Z in lower case; null stays null."""
    return pa.array([None if x is None else hashlib.sha256(x.lower()).hexdigest()
                     for x in text.cast(pa.binary()).to_pylist()], type=pa.string())


def _prefix_hash(text: Column, prefix_chars: int) -> Column:
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.xxhash64(F.translate(F.substring(text, 1, prefix_chars), upper, lower))


def _repeated(keys: DataFrame, *by: str) -> bytes:
    """Bit filter of the key hashes that at least two rows share, always FILTER_BITS long."""
    bit = F.pmod(F.xxhash64(*by), F.lit(FILTER_BITS))
    maps = (keys.groupBy(*by).count().filter("count > 1").select(bit.alias("bit"))
            .groupBy(F.floor(F.col("bit") / BITMAP_BITS).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bits")))
    out = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    width = BITMAP_BITS // 8
    for row in maps.collect():  # at most FILTER_BITS / BITMAP_BITS rows
        out[row.part * width:(row.part + 1) * width] = np.frombuffer(row.bits, dtype=np.uint8)
    return out.tobytes()


def _passes(bits: bytes):
    """Column function: whether the filter may hold the hash of the given key columns."""
    @F.arrow_udf(T.BooleanType())
    def test(bit: pa.Array) -> pa.Array:
        at = bit.to_numpy(zero_copy_only=False).astype(np.int64)
        table = np.frombuffer(bits, dtype=np.uint8)
        return pa.array((table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda *by: test(F.pmod(F.xxhash64(*by), F.lit(FILTER_BITS)))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                prefix_chars: int = 256) -> DataFrame:
    """Every row of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Of equal texts the row with the largest id stays. Rows of one group that share the
    largest id are all marked kept; ``drop_copies`` leaves one of them. Rows without an id
    form groups like any other and only stay if their whole group has none. Empty and null
    texts are equal to each other. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = docs.select(F.octet_length(text).alias("n"), _prefix_hash(text, prefix_chars).alias("p"))
    by_length = _passes(_repeated(keys.select("n"), "n"))
    by_prefix = _passes(_repeated(keys.filter(by_length("n")), "n", "p"))

    survives = by_prefix(F.octet_length(text), _prefix_hash(text, prefix_chars))
    hashed = docs.withColumn("__hash", normalised_sha256(F.when(survives, text)))
    groups = (hashed.filter("__hash is not null").groupBy(F.col("__hash").alias("__group"))
              .agg(F.max(id_col).alias("__keep"), F.count("*").alias("__size"))
              .filter("__size > 1").hint("rebalance"))
    keep = F.when(F.col("__group").isNull(), F.col(id_col)).otherwise(F.col("__keep"))
    added = {"keep_id": keep, "group_size": F.coalesce("__size", F.lit(1).cast("long")),
             "kept": F.col(id_col).eqNullSafe(keep)}
    # Rows without a copy look for their own id, which spreads them over all tasks.
    wanted = F.coalesce(F.col("__hash"), F.col(id_col).cast("string"), F.lit(""))
    return hashed.join(groups, wanted == F.col("__group"), "left").select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in added],
        *[column.alias(name) for name, column in added.items()])


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the copies: one row of every group of equal texts, columns unchanged."""
    marked = mark_copies(docs.select(id_col, text_col), id_col, text_col)
    dropped = marked.filter("not kept").select(F.col(id_col).alias("__dropped"))
    left = docs.join(dropped, docs[id_col].eqNullSafe(F.col("__dropped")), "left_anti")
    repeated = marked.filter("kept and group_size > 1").groupBy(id_col).count().filter("count > 1")
    if repeated.isEmpty():
        return left
    again = F.col(id_col).eqNullSafe(F.col("__again"))
    repeated = repeated.select(F.col(id_col).alias("__again"))
    return (left.join(repeated, again, "left_anti")
            .unionByName(left.join(repeated, again, "left_semi").dropDuplicates([id_col])))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document of every group of equal texts stays, with the hash of every text."""
    docs = documents(spark, root)
    hashed = docs.withColumn("text_sha256",
                             normalised_sha256(F.coalesce(F.col("text"), F.lit(""))))
    return mark_copies(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
