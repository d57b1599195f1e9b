"""Shared text helpers: the documents table, ASCII-only lower case, row folds, Arrow tasks."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storecast.session import scratch_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table under ``root``; a missing path fails the job."""
    return spark.read.parquet(f"{root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(id_col: str, folds: int) -> Column:
    """crc32 of the id written as text, modulo ``folds``: a split that any reader can repeat."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def utf8_values(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text of an Arrow column; null counts as empty."""
    if not pa.types.is_binary(column.type) and not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_binary() if pa.types.is_large_string(column.type)
                             else pa.binary())
    return [x or b"" for x in column.to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case; other letters keep their case."""
    return text.lower().split()


def map_batches(df: DataFrame, schema: str,
                make: Callable[[], Callable[[pa.RecordBatch], dict[str, list | pa.Array] | None]],
                at_once: int | None = None) -> DataFrame:
    """Run ``make()`` once per task and its result on every Arrow batch of ``df``.

    The function returns the output columns by name (or None for no rows). With ``at_once`` it
    gets the rows of a batch in parts of about so many bytes, for work whose result is much
    larger than its input.
    """
    spark_schema = T.StructType.fromDDL(schema)
    names, arrow = spark_schema.names, to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make()
        for batch in batches:
            for part in in_parts(batch, at_once):
                out = step(part)
                if out is not None:
                    yield pa.RecordBatch.from_arrays(
                        [_as_array(out[name], arrow.field(name).type) for name in names],
                        schema=arrow)
                out = part = None
            batch = None
        step = None
        give_back()

    return df.mapInArrow(run, spark_schema)


def in_parts(batch: pa.RecordBatch, at_once: int | None) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of about ``at_once`` bytes, at least a row each."""
    if at_once is None or batch.nbytes <= at_once:
        yield batch
        return
    rows = max(1, len(batch) * at_once // batch.nbytes)
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)


def give_back() -> None:
    """Return unused memory to the system: workers wait for other tasks while one runs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def _as_array(values, kind: pa.DataType) -> pa.Array:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if isinstance(values, pa.Array):
        return values if values.type == kind else values.cast(kind)
    return pa.array(values, type=kind)
