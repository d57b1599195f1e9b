"""WARC archives: writing, reading and assembling capture transactions.

A crawler stores one capture as several records: the request it sent, the response (or a
revisit record when the payload was stored before) and metadata about the fetch. They name
each other in WARC-Concurrent-To headers, in either direction and not necessarily side by
side. ``assemble_transactions`` joins them back into one nested row per capture.

Archives are written and read by Spark's own file sources, so they may lie in any store that
Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

CRLF = "\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to array<string>, "
                 "target_uri string, refers_to string, payload_digest string, "
                 "payload_bytes long, payload binary")
FLUSH_BYTES = 16 << 20


@F.arrow_udf(T.StringType())
def payload_digest(payload: pa.Array) -> pa.Array:
    """Upper-case base32 SHA-1 of every payload; null counts as empty."""
    return pa.array([base64.b32encode(hashlib.sha1(p or b"").digest()).decode()
                     for p in payload.cast(pa.binary()).to_pylist()], type=pa.string())


def mark_revisits(captures: DataFrame, id_col: str, digest_col: str) -> DataFrame:
    """Add ``first_id``: the smallest id among the captures of the same payload digest.

    A capture whose id is ``first_id`` is stored as a response, the others revisit it.
    """
    first = (captures.groupBy(F.col(digest_col).alias("__digest"))
             .agg(F.min(id_col).alias("first_id")).hint("rebalance"))
    return captures.join(first, F.col(digest_col) == F.col("__digest"), "left").drop("__digest")


def record(record_type: str | Column, record_id: Column, block: Column,
           headers: dict[str, Column]) -> Column:
    """Text of one WARC record; headers whose value is null are left out."""
    kind = F.lit(record_type) if isinstance(record_type, str) else record_type
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
             F.concat(F.lit("WARC-Record-ID: <"), record_id, F.lit(">"))]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    lines += [F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF), block)


def write_archives(records: DataFrame, path: str, records_per_file: int = 5_000) -> None:
    """Write a one-column DataFrame of record texts as gzip-compressed archives.

    ``records_per_file`` bounds an archive, which is the unit that one task reads back.
    """
    (records.write.option("lineSep", CRLF + CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def _parse(archive: bytes) -> Iterator[dict]:
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive))
                             if archive[:2] == b"\x1f\x8b" else io.BytesIO(archive))
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            if line.strip():
                raise ValueError(f"not a WARC record: {line[:80]!r}")
            continue
        headers: dict[str, list[str]] = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        length = int(headers["content-length"][0])
        block = file.read(length)
        if len(block) < length:
            raise ValueError("an archive ends within a record")
        one = lambda name: headers.get(name, [None])[0]
        kind, payload, size = one("warc-type"), block, len(block)
        if kind in ("request", "response", "revisit") and b"\r\n\r\n" in block:
            http, _, payload = block.partition(b"\r\n\r\n")
            size = len(payload)
            if kind == "revisit":  # keeps the headers of the payload that is not stored again
                for field in http.split(b"\r\n"):
                    if field.lower().startswith(b"content-length:"):
                        size = int(field.split(b":")[1])
        yield {"record_id": (one("warc-record-id") or "").strip("<>"), "record_type": kind,
               "concurrent_to": [v.strip("<>") for v in headers.get("warc-concurrent-to", [])],
               "target_uri": one("warc-target-uri"),
               "refers_to": (one("warc-refers-to") or "").strip("<>") or None,
               "payload_digest": (one("warc-payload-digest") or "").removeprefix("sha1:") or None,
               "payload_bytes": size, "payload": payload}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder, compressed or not.

    A damaged archive fails the job rather than losing records.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(RECORD_SCHEMA))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for row in _parse(archive.as_py()):
                    rows.append(row)
                    held += len(row["payload"])
                    if held >= FLUSH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(run, RECORD_SCHEMA)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: its response or revisit record with ``request`` and ``metadata``.

    Records belong together when one names the other as concurrent; metadata that names only
    the request is found through it. ``request`` is the one with the smallest id if there are
    several, ``metadata`` a list in order of id. A request or metadata record that leads to no
    response becomes a capture of its own with a null ``record_type``. Records without an id or
    repeated ones are kept like any other.
    """
    main = F.col("record_type").isin("response", "revisit")
    responses = records.filter(main)
    others = records.filter(~F.coalesce(main, F.lit(False)))
    named = others.select(F.col("record_id").alias("member"),
                          F.explode("concurrent_to").alias("anchor"))
    naming = responses.select(F.explode("concurrent_to").alias("member"),
                              F.col("record_id").alias("anchor"))
    anchors = responses.select(F.col("record_id").alias("anchor")).distinct()
    direct = named.join(anchors, "anchor", "left_semi").select("member", "anchor").union(naming)
    through = (named.withColumnRenamed("anchor", "via")
               .join(direct.select(F.col("member").alias("via"), "anchor"), "via")
               .select("member", "anchor"))
    capture_of = direct.union(through).groupBy("member").agg(F.min("anchor").alias("anchor"))
    part = F.struct("record_id", "record_type", "target_uri", "payload")
    is_request = F.col("record_type") == "request"
    grouped = (others.join(capture_of, others.record_id == capture_of.member, "left")
               .groupBy(F.coalesce("anchor", "record_id").alias("__capture"))
               .agg(F.min(F.when(is_request, part)).alias("request"),
                    F.array_sort(F.collect_list(F.when(~is_request, part))).alias("metadata")))
    return (responses.join(grouped, F.col("record_id") == F.col("__capture"), "full_outer")
            .withColumn("record_id", F.coalesce("record_id", "__capture"))
            .drop("__capture", "concurrent_to"))
