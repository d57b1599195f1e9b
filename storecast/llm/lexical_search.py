"""Ranked lexical search with BM25-like integer scores by pipelined term partitioning.

Terms are dealt to owners by how common they are, the rarest first. Every item travels through
the owners in that order as a bundle, which carries its terms and an accumulator for each
document met so far. At each owner, the bundles of a block of documents are cogrouped with the
owner's postings in that block; the contributions of the item's terms are added, and the bundle
goes on to the next owner. The last one keeps the best documents of the block, and the best of
all blocks are the result.

A bundle drops a document once even the highest contributions of the terms still to come can't
lift it among the best of its block. Such a document can't be in the result, so nothing is lost.

Blocks hold about BLOCK_DOCS documents and slices about SLICE_ITEMS items, so that a task's
memory is bounded whatever the number of documents, items or occurrences of a term.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storecast.llm.texts import documents, map_batches, stored, utf8_values

BLOCK_DOCS = 8192
SLICE_ITEMS = 500
TEXTS_AT_ONCE = 500
# An owner has the terms of up to this share of all documents; the last one has the rest.
OWNER_SHARES = (0.001, 0.01, 0.1)
# ASCII letters in lower case, digits and all bytes of other characters; the rest separates terms.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
BUNDLE = ("block int, slice int, item_id {item}, owners array<int>, terms array<long>, "
          "caps array<long>, docs array<long>, scores array<long>")


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text with repeats: runs of digits, letters and non-ASCII characters."""
    return text.translate(TERM_BYTES).split()


def term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, number of terms ``n``, distinct ``terms`` and their counts ``tfs``.

    The empty term stands for the document itself. Texts without a term are left out.
    """
    def make():
        def step(batch: pa.RecordBatch):
            made = {"id": [], "n": [], "terms": [], "tfs": []}
            # A few texts at a time are Python objects; the rest of the batch stays packed.
            for start in range(0, max(1, len(batch)), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                found = [Counter(terms_of(t)) for t in utf8_values(part.column(text_col))]
                held = pa.array([i for i, c in enumerate(found) if c], pa.int64())
                counts = [c for c in found if c]
                ends = pa.array(np.cumsum([0] + [len(c) + 1 for c in counts]), pa.int32())
                names = pa.array([t for c in counts for t in (b"", *c)], pa.binary())
                tfs = pa.array([k for c in counts for k in (0, *c.values())], pa.int64())
                made["id"].append(part.column(id_col).take(held))
                made["n"].append(pa.array([sum(c.values()) for c in counts], pa.int64()))
                made["terms"].append(pa.ListArray.from_arrays(ends, names.cast(pa.string())))
                made["tfs"].append(pa.ListArray.from_arrays(ends, tfs))
            return {name: pa.chunked_array(parts) for name, parts in made.items()}
        return step

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col),
                       f"id {kind}, n long, terms array<string>, tfs array<long>", make)


def advance(bundles: pa.Table, postings: pa.Table, owner: int, top: int) -> pa.Table:
    """Add an owner's contributions to the bundles of one block and drop hopeless documents."""
    if not bundles.num_rows:
        return bundles
    term, doc, gain = (postings.column(c).to_numpy() for c in ("term", "doc", "gain"))
    carried = bundles.column("docs").combine_chunks().flatten().to_numpy()
    docs = np.unique(np.concatenate([doc, carried]))
    order = np.lexsort((gain, doc, term))
    term, doc, gain = term[order], doc[order], gain[order]
    highest = np.append((term[1:] != term[:-1]) | (doc[1:] != doc[:-1]), True)[:len(term)]
    term, at, gain = term[highest], np.searchsorted(docs, doc[highest]), gain[highest]

    def rows(name: str) -> list[np.ndarray]:
        return [row.values.to_numpy() for row in bundles.column(name).combine_chunks()]

    kept_docs, kept_scores, ends = [], [], [0]
    for owners, terms, caps, held, scores in zip(
            *map(rows, ("owners", "terms", "caps", "docs", "scores"))):
        total = np.zeros(len(docs), np.int64)
        total[np.searchsorted(docs, held)] = scores
        mine = terms[owners == owner]
        for low, high in zip(np.searchsorted(term, mine), np.searchsorted(term, mine, "right")):
            total[at[low:high]] += gain[low:high]
        found = np.flatnonzero(total)
        if len(found) > top:
            best = np.partition(total[found], -top)[-top]
            found = found[total[found] + caps[owners > owner].sum() >= best]
        kept_docs.append(docs[found])
        kept_scores.append(total[found])
        ends.append(ends[-1] + len(found))
    lists = {name: pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            pa.array(np.concatenate(parts), pa.int64()))
             for name, parts in (("docs", kept_docs), ("scores", kept_scores))}
    return pa.table({c: lists.get(c, bundles.column(c)) for c in bundles.column_names})


def _visit(owner: int, top: int):
    return lambda bundles, postings: advance(bundles, postings, owner, top)


def best_documents(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text: str = "text",
                   top: int = 10) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's ``top`` best documents.

    Only documents that score above 0 are returned, equal scores by ascending id. Null and empty
    texts have no terms and are never found. Rows without an id count in the statistics, but
    aren't returned. Items that repeat an id are one item with all their terms. Rows that repeat
    a document id count each in the statistics and are returned as one document, which has the
    higher contribution of each term. Document ids must be whole numbers.
    """
    items = items.filter(F.col(item_col).isNotNull())
    asked = stored(term_counts(items, item_col, item_text)
                   .select(F.col("id").alias("item_id"), F.explode("terms").alias("name"))
                   .filter("name != ''").distinct(), "item-terms")
    slices = -(-asked.select("item_id").distinct().count() // SLICE_ITEMS)
    asked = asked.withColumn("slice", F.pmod(F.xxhash64("item_id"), F.lit(max(1, slices)))
                             .cast("int"))
    names = stored(asked.groupBy("name").agg(F.collect_set("slice").alias("slices"))
                   .withColumn("term", F.monotonically_increasing_id()), "term-names")

    itself = names.sparkSession.range(1).select(F.lit("").alias("name"), F.lit(-1).alias("term"))
    found = (term_counts(docs, id_col, text_col)
             .select("id", "n", F.explode(F.arrays_zip("terms", "tfs")).alias("t"))
             .select("id", "n", F.col("t.terms").alias("name"), F.col("t.tfs").alias("tf")))
    postings = stored(found.join(names.select("name", "term").union(itself),
                                 "name").select("id", "n", "term", "tf"), "postings")
    n_docs, length = postings.filter("term = -1").agg(F.count("*"), F.sum("n")).first()
    if not n_docs:
        n_docs = length = 1

    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    share = F.expr(f"(1000000000 * tf) div (1000 * tf + 8 * (10 + (90 * n * {n_docs}L) div "
                   f"{length}L))")
    owner = sum((F.col("df") > F.lit(n_docs * s)).cast("int") for s in OWNER_SHARES)
    weights = stored(postings.filter("term >= 0").groupBy("term")
                     .agg(F.count("*").alias("df"), F.max(share).alias("most"))
                     .select("term", weight.alias("weight"), owner.alias("owner"),
                             (weight * F.col("most")).alias("cap")), "term-weights")

    blocks = -(-n_docs // BLOCK_DOCS)
    gains = (postings.filter("term >= 0 and id is not null").join(weights, "term")
             .join(names.select("term", F.explode("slices").alias("slice")), "term")
             .select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "slice",
                     "owner", "term", F.col("id").cast("long").alias("doc"),
                     (F.col("weight") * share).alias("gain")))
    known = asked.join(names.select("name", "term"), "name").join(weights, "term")
    none = F.array().cast("array<long>")
    bundles = (known.groupBy("slice", "item_id").agg(F.collect_list(
        F.struct("owner", "term", "cap")).alias("t"))
        .select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "slice",
                "item_id", F.col("t.owner").alias("owners"), F.col("t.term").alias("terms"),
                F.col("t.cap").alias("caps"), none.alias("docs"), none.alias("scores")))
    schema = BUNDLE.format(item=asked.schema["item_id"].dataType.simpleString())
    for stage in range(len(OWNER_SHARES) + 1):
        owned = gains.filter(F.col("owner") == stage).drop("owner")
        bundles = (bundles.groupBy("block", "slice").cogroup(owned.groupBy("block", "slice"))
                   .applyInArrow(_visit(stage, top), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (bundles.select("item_id", F.explode(F.arrays_zip("docs", "scores")).alias("d"))
            .select("item_id", F.col("d.docs").alias("doc_id"), F.col("d.scores").alias("score"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return best_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
