"""Uniform shuffle of a table into shards of exact sizes.

The rows are written once in blocks. The number of rows every block sends to every shard is
drawn from the multivariate hypergeometric law, which is how a uniformly random permutation
would split the block; each block then deals its own rows out in random order, the rows move
to their shards, and every shard is permuted again. The result is a uniform random order of
the whole table, cut into shards whose row counts differ by at most one, without a global
sort and without any count depending on the rows' content.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.texts import documents
from storecast.session import scratch_path


def communication_matrix(block_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each block sends to each shard: exact row and column sums, uniform law."""
    total = sum(block_rows)
    rng = np.random.default_rng(seed)
    room = np.array([total // shards + (s < total % shards) for s in range(shards)])
    matrix = np.zeros((len(block_rows), shards), dtype=np.int64)
    for b, rows in enumerate(block_rows):
        matrix[b] = rng.multivariate_hypergeometric(room, rows, method="marginals")
        room -= matrix[b]
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 42,
                        cell_rows: int = 100_000) -> DataFrame:
    """All rows of ``df`` in uniformly random order, with ``shard`` and ``slot``.

    ``slot`` counts from 0 without gaps within a shard. Rows are placed by position alone, so
    nulls, repeated rows and hot keys change nothing; with fewer rows than shards the last
    shards stay empty. ``cell_rows`` bounds the rows that one task sorts in the end. Columns
    of ``df`` named shard or slot are replaced.
    """
    spark = df.sparkSession
    staged = scratch_path(spark, "shards")
    kept = [F.col(f"`{c}`") for c in df.columns if c not in ("shard", "slot")]
    # Written once, so that a block keeps its rows and their order when a task runs again.
    df.select(*kept, F.spark_partition_id().alias("__block"),
              F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("__row"),
              ).write.parquet(staged)
    rows = spark.read.parquet(staged)
    counts = {r["__block"]: r["count"] for r in rows.groupBy("__block").count().collect()}
    blocks = {b: i for i, b in enumerate(sorted(counts))}
    sent = spark.sparkContext.broadcast(
        communication_matrix([counts[b] for b in blocks], shards, seed))

    dealt: dict[int, np.ndarray] = {}

    def deal(block, row):
        out = np.empty(len(block), dtype=np.int32)
        of, at = block.to_numpy(), row.to_numpy()
        for b in np.unique(of):
            if b not in dealt:
                dealt.clear()
                labels = np.repeat(np.arange(shards, dtype=np.int32), sent.value[blocks[b]])
                dealt[b] = np.random.default_rng([seed, int(b)]).permutation(labels)
            mine = of == b
            out[mine] = dealt[b][at[mine]]
        return pa.array(out)

    cells = max(1, -(-sum(counts.values()) // (shards * cell_rows)))
    order = F.xxhash64(F.lit(seed), "__block", "__row")
    placed = (rows.withColumn("shard", F.arrow_udf(deal, "int")("__block", "__row"))
              .withColumn("__order", order)
              .withColumn("__cell", F.pmod(F.xxhash64(F.lit(seed + 1), "__order"), F.lit(cells))))
    before = Window.partitionBy("shard").orderBy("__cell").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "__cell").count()
              .select("shard", "__cell",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    within = Window.partitionBy("shard", "__cell").orderBy("__order", "__block", "__row")
    return (placed.withColumn("__at", F.row_number().over(within) - 1)
            .join(starts, ["shard", "__cell"])
            .select(*kept, "shard", (F.col("__start") + F.col("__at")).alias("slot")))


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Every document, whole, with its ``shard`` and its ``slot`` there."""
    return shuffle_into_shards(documents(spark, root), shards)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Size and checksum of every document as it lies in one of 16 shards, in random order; the
    shards' row counts differ by at most one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharded_documents(spark, root).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard",
        "slot", F.lit(None).cast("int").alias("grown_shard"))
