"""Exactly-once upserts of micro-batches into a table kept in buckets.

Rows lie in buckets by the hash of their key. Micro-batch ``b`` writes snapshot ``v=b+1``: the new
rows of the buckets it touches, and a list of the snapshot that holds each bucket's rows. What a
batch costs therefore follows from the buckets it touches, not from the size of the table.

A table may have a board, a small summary for readers. It is added up from summaries of single
buckets, which are made anew with their bucket. So rows that move from one line of the board to
another, or change a minimum, need no correction of earlier sums.

Structured Streaming records the files of every batch in its checkpoint before running it, and a
snapshot counts as finished only when all its parts are written. A batch run again after a stop
finds its snapshot finished and changes nothing, or writes the same one from the same
predecessor. No watermark is set, so late rows are never dropped. Bucket folders that the latest
list doesn't name are not read any more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storecast.sources.schemas import schema_of
from storecast.sources.snapshots import latest_snapshot_path, mark_finished, snapshot_numbers

# Buckets of a new table; one should hold what a few tasks can rewrite. A table keeps its number.
BUCKETS = 64

# (earlier rows of the touched buckets or None, batch) -> the new rows of these buckets
Merge = Callable[[DataFrame | None, DataFrame], DataFrame]


@dataclass
class Board:
    """How to summarise rows by ``keys``, and how to add such summaries up."""

    keys: tuple[str, ...]
    rows: Callable[[DataFrame], DataFrame]  # what is summarised, from the table's rows
    sums: dict[str, Column]                 # values of one bucket
    totals: dict[str, Column]               # the same values over all buckets


def stream_path(path: str) -> str:
    """A pattern a file stream can list whether ``path`` is one file or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``table`` at ``path`` as a stream with its declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def snapshot(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/v={n}"


def _named(columns: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in columns.items()]


def bucket_list(spark: SparkSession, path: str) -> dict[int, int]:
    """Number of the snapshot that holds each bucket's rows; 0 for buckets without rows."""
    return {r.bucket: r.held for r in spark.read.parquet(f"{path}/buckets").collect()}


def read_rows(spark: SparkSession, table: str, held: dict[int, int]) -> DataFrame | None:
    """Rows of the given buckets, or None if there are none."""
    paths = [f"{snapshot(table, n)}/rows/bucket={b}" for b, n in sorted(held.items()) if n]
    return spark.read.parquet(*paths) if paths else None


def upsert_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, merge: Merge,
                 key: str, board: Board | None = None, buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into snapshot ``batch_id`` and write snapshot ``batch_id + 1``."""
    done = snapshot_numbers(spark, table)
    if batch_id + 1 in done:
        return
    if batch_id > 0 and batch_id not in done:
        raise RuntimeError(f"snapshot v={batch_id} of {table} is missing; cannot apply batch")
    before, target = snapshot(table, batch_id), snapshot(table, batch_id + 1)
    held = bucket_list(spark, before) if batch_id else dict.fromkeys(range(buckets), 0)
    bucket = F.pmod(F.hash(key), F.lit(len(held))).alias("bucket")
    touched = [r.bucket for r in batch.select(bucket).distinct().collect()]

    new = merge(read_rows(spark, table, {b: held[b] for b in touched}), batch)
    (new.select("*", bucket).hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{target}/rows"))
    held |= dict.fromkeys(touched, batch_id + 1)
    if board:
        written = read_rows(spark, table, {b: held[b] for b in touched})
        rows = new if written is None else written
        parts = board.rows(rows.select("*", bucket)).groupBy("bucket", *board.keys).agg(
            *_named(board.sums))
        if batch_id:
            parts = parts.unionByName(
                spark.read.parquet(f"{before}/parts").where(~F.col("bucket").isin(touched)))
        parts.write.mode("overwrite").parquet(f"{target}/parts")
        totals = spark.read.parquet(f"{target}/parts").groupBy(*board.keys).agg(
            *_named(board.totals))
        totals.write.mode("overwrite").parquet(f"{target}/board")
    spark.createDataFrame(list(held.items()), "bucket int, held int").coalesce(1).write.mode(
        "overwrite").parquet(f"{target}/buckets")
    mark_finished(spark, target)


def start_upsert_stream(stream: DataFrame, table: str, checkpoint: str, merge: Merge, key: str,
                        board: Board | None = None, available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of ``stream`` into ``table``, checkpointed at ``checkpoint``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        held = batch.persist()  # read for its buckets, then for its rows
        upsert_batch(batch.sparkSession, table, held, batch_id, merge, key, board)
        held.unpersist()

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of an upserted table as of its newest finished snapshot."""
    path = latest_snapshot_path(spark, table)
    return read_rows(spark, table, bucket_list(spark, path)) if path else None


def read_board(spark: SparkSession, table: str) -> DataFrame | None:
    """The board of an upserted table as of its newest finished snapshot."""
    path = latest_snapshot_path(spark, table)
    return spark.read.parquet(f"{path}/board") if path else None
