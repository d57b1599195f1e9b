"""Training-data pipeline over the documents table.

Poor texts go, then exact copies, near duplicates and documents that hold benchmark items; what
stays is turned into token ids. Every stage reads what its predecessor wrote. With a folder of
its own, a run that was interrupted goes on after the last stage that finished.

Null texts count as empty; the quality stage drops them like other texts without content. Rows
without a doc_id stay unless they are copies. Of equal scores, texts or ids, the stages' own
modules say which row stays. Further columns are passed on, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm import bpe, decontamination, exact_dedup, ngram_join, quality
from storecast.llm.texts import documents
from storecast.session import scratch_path
from storecast.sources.snapshots import (latest_snapshot_path, read_latest, remove_snapshot,
                                         write_snapshot)

KEEP_FROM = 0.3  # least quality score


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one column of ``dropped``."""
    dropped = dropped.toDF("__dropped")
    return docs.join(dropped, docs["doc_id"] == dropped["__dropped"], "left_anti")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scores = quality.score_documents(docs, labels)
    return _without(docs, scores.filter(F.col("score") < KEEP_FROM).select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each component stays, the one with the smallest id."""
    found = ngram_join.similarity_components(docs)
    return _without(docs, found.filter("id != component_id").select("id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return _without(docs, decontamination.find_leaks(docs, benchmark).select("id").distinct())


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids instead of the text, with the hash of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.encode_texts(docs, bpe.tokenizer_definition(spark, path),
                            hash_col="decoded_sha256")


STAGES = [
    ("quality", drop_poor_texts),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents under ``root``; returns the last stage's table.

    ``folder`` holds the stages' tables, by default a new one among the scratch folders. A table
    written by this run goes once its successor is complete.
    """
    folder = folder or scratch_path(spark, "corpus-pipeline")
    tables = [f"{folder}/{name.replace(' ', '-')}" for name, _ in STAGES]
    finished = [i for i, table in enumerate(tables) if latest_snapshot_path(spark, table)]
    first = finished[-1] + 1 if finished else 0
    docs, written = read_latest(spark, tables[first - 1]) if first else documents(spark, root), None
    for table, (_, stage) in zip(tables[first:], STAGES[first:]):
        path = write_snapshot(stage(spark, docs, root), table)
        docs = spark.read.parquet(path)
        if written:
            remove_snapshot(spark, written)
        written = path
    return docs
