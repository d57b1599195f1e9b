"""Similarity join of documents on their sets of five-word shingles.

Two documents link when their shingle sets' Jaccard similarity reaches the threshold; the
result is each document's connected component. The search is a T-occurrence search: documents
that reach the threshold share at least T shingles, so they meet in the inverted lists.

1. Equal sets are one class; one document represents it.
2. Each set's first shingles in hash order are looked up among all documents. A set with a
   partner shares a fixed number of them, so most documents drop out here, passages they have
   in common with others included.
3. For the rest, whole sets are counted against each other. A set of which too many shingles
   occur nowhere else drops out, and the rarest shingles of each remaining set put it into a
   cluster with every set it could match.
4. Within a cluster, in blocks of bounded size, DivideSkip finds the matches: short inverted
   lists are merged, the long ones are only probed for the candidates by binary search, and
   documents that reach the required overlap are linked unless they are connected already.

No step drops a possible link, caps a list or lists all pairs of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.components import components
from storecast.llm.texts import documents, lower_words, map_batches, utf8_values
from storecast.session import scratch_path

WIDTH = 5
PERCENT = 80        # least similarity in percent
BLOCK_DOCS = 500    # documents of one side of a search
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                    0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


class Shingler:
    """Distinct 64-bit shingle hashes of texts, ascending; word hashes are remembered."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def of(self, text: bytes) -> np.ndarray:
        words, known = lower_words(text), self.known
        if len(known) > 200_000:
            known.clear()
        for word in set(words):
            if word not in known:
                known[word] = xxhash.xxh3_64_intdigest(word)
        hashes = np.array([known[w] for w in words], dtype=np.uint64)
        if len(hashes) < WIDTH:  # the whole sequence is the only shingle
            mixed = np.array([xxhash.xxh3_64_intdigest(b" ".join(words))][:len(words)], np.uint64)
        else:
            last = len(hashes) - WIDTH + 1
            mixed = sum(hashes[i:last + i] * FACTORS[i] for i in range(WIDTH))
            mixed ^= mixed >> np.uint64(31)
            mixed *= FACTORS[0]
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed.view(np.int64))


def least_shared(n: int) -> int:
    """Shingles that a set of ``n`` shares with any set that reaches the threshold."""
    return -(-n * PERCENT // 100)


def first_shared(n: int) -> int:
    """How many common shingles the looked-up part of a set of ``n`` is meant to hold."""
    return max(1, n // 10)


def signature(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums that equal sets share and other sets practically never do."""
    mixed = (shingles.view(np.uint64) ^ FACTORS[1]) * (shingles.view(np.uint64) | np.uint64(1))
    return int(shingles.sum()), int(mixed.view(np.int64).sum())


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, whole: bool) -> DataFrame:
    """``id``, ``n``, the set's signature and its shingles, or only those to look up first."""
    def make():
        shingler = Shingler()

        def step(batch: pa.RecordBatch):
            sets = [shingler.of(t) for t in utf8_values(batch.column(text_col))]
            signatures = [signature(s) for s in sets]
            return {"id": batch.column(id_col), "n": [len(s) for s in sets],
                    "s1": [s[0] for s in signatures], "s2": [s[1] for s in signatures],
                    "shingles": [s if whole else
                                 s[:len(s) - least_shared(len(s)) + first_shared(len(s))]
                                 for s in sets]}
        return step

    return map_batches(docs.select(id_col, text_col),
                       "id long, n long, s1 long, s2 long, shingles array<long>", make)


def _repeated(postings: DataFrame) -> DataFrame:
    """Shingles that at least two sets hold, with their number of sets."""
    return (postings.groupBy("shingle").agg(F.count("*").alias("sets")).filter("sets > 1")
            .withColumnRenamed("shingle", "common").hint("rebalance"))


def with_partners(classes: DataFrame) -> DataFrame:
    """Ids of the sets that share enough of their first shingles with others to match one."""
    postings = classes.select("id", "n", F.explode("shingles").alias("shingle"))
    common = _repeated(postings.select("shingle"))
    shared = (postings.join(common, F.col("shingle") == F.col("common"))
              .groupBy("id", "n").agg(F.count("*").alias("shared")))
    # The smallest set that can match one of n has n * PERCENT / 100 shingles.
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10))
    return shared.filter(F.col("shared") >= least).select("id")


def cluster_keys(sets: DataFrame) -> DataFrame:
    """``id``, ``n`` and the shingles shared with others, rarest first, of sets still in play."""
    postings = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    common = _repeated(postings.select("shingle"))
    held = F.array_sort(F.collect_list(F.struct("sets", "common")))
    return (postings.join(common, F.col("shingle") == F.col("common"))
            .groupBy("id", "n").agg(held.alias("held"))
            .filter(F.size("held") * 100 >= F.col("n") * PERCENT)
            .select("id", "n", F.col("held.common").alias("shared")))


class _Forest:
    """Union-find over the documents of one search."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        self.parent[self.root(i)] = self.root(j)


def divide_skip(sets: list[np.ndarray], sizes: np.ndarray) -> list[tuple[int, int]]:
    """Links between the sets that connect whatever reaches the threshold.

    ``sets`` may leave out shingles that no other set holds; ``sizes`` counts them. Every set
    queries the sets before it. Of its inverted lists the longest ones are left out of the
    merge, as many as still leave one occurrence to be found, and are probed afterwards.
    """
    order = np.argsort(sizes, kind="stable")
    flat = np.concatenate([sets[i] for i in order] + [np.zeros(0, np.int64)])
    holder = np.repeat(np.arange(len(order)), [len(sets[i]) for i in order])
    by_shingle = np.lexsort((holder, flat))
    flat, holder = flat[by_shingle], holder[by_shingle]
    names, first = np.unique(flat, return_index=True)
    ends = np.append(first[1:], len(flat))
    forest, links = _Forest(len(order)), []
    for query, i in enumerate(order):
        n, at = int(sizes[i]), np.searchsorted(names, sets[i])
        least = least_shared(n)  # sets before the query are no larger
        if len(at) < least:
            continue
        at = at[np.argsort(ends[at] - first[at], kind="stable")]
        short, long = at[:len(at) - least + 1], at[len(at) - least + 1:]
        merged = np.concatenate([holder[first[k]:ends[k]] for k in short])
        found, count = np.unique(merged[merged < query], return_counts=True)
        fits = sizes[order[found]] * 100 >= n * PERCENT
        found, count = found[fits], count[fits]
        if len(found) and len(long):
            apart = np.array([forest.root(f) != forest.root(query) for f in found])
            found, count = found[apart], count[apart]
            left = len(long)
            for k in long:
                if not len(found):
                    break
                members = holder[first[k]:ends[k]]
                place = np.minimum(np.searchsorted(members, found), len(members) - 1)
                count = count + (members[place] == found)
                left -= 1
                possible = (count + left) * (100 + PERCENT) >= PERCENT * (sizes[order[found]] + n)
                found, count = found[possible], count[possible]
        for f, shared in zip(found.tolist(), count.tolist()):
            union = n + int(sizes[order[f]]) - shared
            if shared * 100 >= union * PERCENT and forest.root(f) != forest.root(query):
                forest.join(f, query)
                links.append((int(i), int(order[f])))
    return links


def search_clusters(keys: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between sets of a cluster, found in blocks of BLOCK_DOCS documents."""
    spare = F.size("shared") - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1
    first = keys.select("id", F.explode(F.slice("shared", F.lit(1), spare)).alias("shingle"))
    centre = first.groupBy("shingle").agg(F.min("id").alias("b")).hint("rebalance")
    clusters = components(first.join(centre, "shingle").select(F.col("id").alias("a"), "b"))
    sizes = clusters.groupBy("component").count().hint("rebalance")
    placed = (keys.join(clusters, F.col("id") == F.col("node")).join(sizes, "component")
              .withColumn("blocks", F.ceil(F.col("count") / BLOCK_DOCS).cast("int"))
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("component", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"), "id", "n", "shared"))

    def search(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        sets = [np.asarray(s.values) for s in table.column("shared").combine_chunks()]
        links = divide_skip(sets, table.column("n").to_numpy())
        at = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": ids[at[:, 0]], "b": ids[at[:, 1]]})

    return placed.groupBy("component", "low", "high").applyInArrow(search, "a long, b long")


def similarity_components(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable by links, the row's own included. Texts
    without words, null ones included, have no shingles and link with nothing. Ids must be
    whole numbers; rows that repeat an id are returned as often. Words are compared with A-Z in
    lower case, and shingles by a 64-bit hash.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    docs = docs.select(id_col, text_col).filter(F.col(id_col).isNotNull())
    sets = stored(shingle_sets(docs, id_col, text_col, whole=False), "first-shingles")
    same = ["n", "s1", "s2"]
    classes = stored(sets.filter("n > 0").groupBy(*same).agg(
        F.min_by(F.struct("id", "shingles"), "id").alias("of")).select(*same, "of.*"), "classes")
    active = stored(with_partners(classes).withColumnRenamed("id", "__active"), "active")
    whole = shingle_sets(docs.join(active, F.col(id_col) == F.col("__active"), "left_semi"),
                         id_col, text_col, whole=True)
    keys = stored(cluster_keys(whole.dropDuplicates(["id"])), "cluster-keys")
    linked = components(search_clusters(keys))
    named = (classes.select(*same, "id").join(linked, F.col("id") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "id").alias("component_id"))
             .hint("rebalance"))
    rows = sets.select(F.col("id").alias("row_id"), *same)
    return (rows.filter("n > 0").join(named, same)
            .select(F.col("row_id").alias("id"), F.col("n").alias("n_shingles"), "component_id")
            .union(rows.filter("n = 0").select("row_id", "n", "row_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and component of near duplicates of every document."""
    return similarity_components(documents(spark, root)).withColumnRenamed("id", "doc_id")
