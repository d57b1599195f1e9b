"""The corpus pipeline over a small corpus, with an interruption and clashing column names."""

from __future__ import annotations

import os

import pytest
from conftest import data_root
from pyspark.sql import functions as F

import corpus_pipeline
from storecast.llm import toxicity
from storecast.sources.snapshots import snapshot_numbers

CLASHES = ("id", "y", "n", "score", "word", "label", "tokens", "kept")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """The smallest documents table, with a null text and columns named like the stages' own."""
    source, root = data_root("sf0.001"), str(tmp_path_factory.mktemp("corpus"))
    docs = spark.read.parquet(f"{source}/documents.parquet")
    docs = docs.union(docs.limit(1).withColumn("doc_id", F.lit(-1).cast("long"))
                      .withColumn("text", F.lit(None).cast("string")))
    docs.selectExpr("*", *[f"doc_id AS {c}" for c in CLASHES]).write.parquet(
        f"{root}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    return root


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer folder")
def test_pipeline_goes_on_after_an_interruption(spark, corpus, scratch, monkeypatch):
    stages, calls = corpus_pipeline.STAGES, []

    def counted(name, stage):
        def run(*args):
            calls.append(name)
            return stage(*args)
        return name, run

    def fail(*args):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(corpus_pipeline, "STAGES",
                        [counted(*s) for s in stages[:3]] + [(stages[3][0], fail), stages[4]])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, corpus, scratch)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    result = corpus_pipeline.run(spark, corpus, scratch)
    assert calls == [name for name, _ in stages]
    assert snapshot_numbers(spark, f"{scratch}/token-ids") == [1]
    assert snapshot_numbers(spark, f"{scratch}/benchmark-leaks") == []  # no longer needed

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    assert set(docs.columns) - set(result.columns) == {"text"}
    kept = result.join(docs.select("doc_id", "text"), "doc_id")
    assert 0 < kept.count() == result.count() < docs.count()
    assert kept.filter(F.sha2(F.col("text").cast("binary"), 256) != F.col("decoded_sha256")).isEmpty()


def test_toxicity_ignores_further_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    labels = spark.read.parquet(f"{corpus}/labels.parquet")
    scores = toxicity.score_texts(docs, toxicity.train(docs, labels, "toxic"))
    assert scores.count() == docs.count()
