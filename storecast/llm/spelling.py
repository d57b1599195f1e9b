"""Spelling variants in a corpus: words one edit apart, and the common form each belongs to.

The vocabulary is counted over all texts. Every word's edits are then generated, but nearly all
of them are no words: they are tested against Bloom filters of the vocabulary, one per word
length, and only what passes is shuffled and joined with the vocabulary, which removes false
positives. A filter is blocked: all bits of a word lie in one 64-bit block, so that a test reads
memory once. Filters together hold FILTER_WORDS words at most (3 bytes each); a larger vocabulary
is tested part by part.

Only deletions, and replacements by a smaller letter, are generated. An insertion is a deletion
seen from the longer word, so each pair is found once and then counted both ways.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.texts import documents, map_batches, stored, utf8_values

MIN_LENGTH = 7
MIN_COUNT = 2
FORM_FACTOR = 10       # a form is at least so many times as common as its variant
FILTER_WORDS = 20_000_000
BITS_PER_WORD = 24
LENGTHS = 64           # longer words share the last filter
CHUNK = 1 << 20        # letters of the words whose edits are generated at a time
MAP_BITS = 1 << 15     # bits of one bitmap of Spark's bitmap functions
ALPHABET = [*range(ord("a"), ord("z") + 1), *range(ord("À"), ord("ÿ") + 1)]
RUN = re.compile(f"[a-zÀ-ÿ]{{{MIN_LENGTH},}}")

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))
_LETTER = np.random.default_rng(42).integers(0, 1 << 64, 256, dtype=np.uint64)


def word_counts(docs: DataFrame, id_col: str, text_col: str, damage_one_in: int) -> DataFrame:
    """Words with their number of occurrences ``n``, which is at least MIN_COUNT.

    ``damage_one_in`` (0: never) deletes a letter from about one in so many of the distinct
    words of a document, chosen by checksum, so that a corpus has variants with a known origin.
    """
    def make():
        def step(batch: pa.RecordBatch):
            counts: Counter = Counter()
            for key, text in zip(batch.column(id_col).to_pylist(),
                                 utf8_values(batch.column(text_col))):
                runs = Counter(RUN.findall(text.lower().decode("utf-8")))
                if damage_one_in:
                    start = zlib.crc32(f"{key}:".encode())
                    for run in list(runs):
                        check = zlib.crc32(run.encode(), start)
                        if check % damage_one_in == 0:
                            at, n = check % len(run), runs.pop(run)
                            counts[run[:at] + run[at + 1:]] += n
                counts.update(runs)
            words = [w for w in counts if len(w) >= MIN_LENGTH]
            return {"word": words, "n": [counts[w] for w in words]}
        return step

    return (map_batches(docs.select(id_col, text_col), "word string, n long", make)
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= MIN_COUNT))


def letter_tables(words: list[str]):
    """Per length: positions in ``words``, a letter matrix, its hashes and the letters' factors."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        powers = np.full(size, _FACTOR, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        rows = max(1, CHUNK // int(size))
        for part in np.split(at, range(rows, len(at), rows)):
            letters = np.frombuffer("".join(words[i] for i in part).encode("latin-1"),
                                    np.uint8).reshape(len(part), size)
            yield part, letters, _LETTER[letters] * powers, powers


def filter_bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of every hash and the four bits that it sets there."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(29)
    block = ((mixed >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    one, bits = np.uint64(1), np.zeros(len(mixed), np.uint64)
    for k in range(4):
        bits |= one << ((mixed >> np.uint64(6 * k)) & np.uint64(63))
    return block.astype(np.int64), bits


def _shard(size: int) -> int:
    return min(size, LENGTHS - 1)


class Filters:
    """One blocked Bloom filter per word length, side by side in one array."""

    def __init__(self, words_by_length: dict[int, int]):
        sizes = np.zeros(LENGTHS, np.int64)
        for length, n in words_by_length.items():
            sizes[_shard(length)] += n
        self.blocks = -(-sizes * BITS_PER_WORD // 64)
        self.first = np.cumsum(self.blocks) - self.blocks
        self.table = np.zeros(int(self.blocks.sum()), np.uint64)

    def places(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        block, bits = filter_bits(hashes, int(self.blocks[_shard(length)]))
        return block + self.first[_shard(length)], bits

    def may_hold(self, hashes: np.ndarray, length: int) -> np.ndarray:
        if not self.blocks[_shard(length)]:
            return np.zeros(len(hashes), bool)
        block, bits = self.places(hashes, length)
        return self.table[block] & bits == bits


def build_filters(words: DataFrame) -> Filters:
    """Filters of all ``words``: bits are set by Spark, the driver only gets whole bitmaps."""
    lengths = words.groupBy(F.least(F.length("word"), F.lit(LENGTHS - 1)).alias("k")).count()
    empty = Filters({row.k: row["count"] for row in lengths.collect()})

    def make():
        def step(batch: pa.RecordBatch):
            found = [np.zeros(0, np.int64)]
            for _, letters, hashes, _ in letter_tables(batch.column("word").to_pylist()):
                block, bits = empty.places(hashes.sum(axis=1, dtype=np.uint64), letters.shape[1])
                row, bit = np.nonzero(np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1,
                                                    bitorder="little"))
                found.append(block[row] * 64 + bit)
            return {"bit": np.concatenate(found)}
        return step

    maps = (map_batches(words.select("word"), "bit long", make)
            .groupBy(F.floor(F.col("bit") / MAP_BITS).alias("part"))
            .agg(F.bitmap_construct_agg(F.col("bit") % MAP_BITS).alias("bits")))
    table = np.zeros(-(-len(empty.table) * 64 // MAP_BITS) * MAP_BITS // 8, np.uint8)
    for row in maps.toLocalIterator():
        table[row.part * MAP_BITS // 8:(row.part + 1) * MAP_BITS // 8] = np.frombuffer(
            row.bits, np.uint8)
    empty.table = table.view(np.uint64)[:len(empty.table)]
    return empty


def likely_neighbours(words: list[str], filters: Filters) -> tuple[list[int], list[str]]:
    """Positions of words and those of their edits that the filters may hold."""
    at, edits = [], []
    for part, letters, hashes, powers in letter_tables(words):
        size = letters.shape[1]
        whole = hashes.sum(axis=1, dtype=np.uint64)
        # Without letter i, the letters after it move one place to the front.
        before = np.cumsum(hashes, axis=1, dtype=np.uint64)
        shorter = before - hashes + (whole[:, None] - before) * _INVERSE
        first_of_run = np.ones(letters.shape, bool)  # the others give the same word
        first_of_run[:, 1:] = letters[:, 1:] != letters[:, :-1]
        row, column = np.nonzero(first_of_run)
        held = filters.may_hold(shorter[row, column], size - 1)
        for r, c in zip(row[held].tolist(), column[held].tolist()):
            word = words[part[r]]
            at.append(int(part[r]))
            edits.append(word[:c] + word[c + 1:])
        for letter in ALPHABET:
            row, column = np.nonzero(letters > letter)
            changed = whole[row] - hashes[row, column] + _LETTER[letter] * powers[column]
            held = filters.may_hold(changed, size)
            for r, c in zip(row[held].tolist(), column[held].tolist()):
                word = words[part[r]]
                at.append(int(part[r]))
                edits.append(word[:c] + chr(letter) + word[c + 1:])
    return at, edits


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` of every two words one edit apart, both ways."""
    parts = max(1, -(-words.count() // FILTER_WORDS))
    spread, found = words.repartition("word"), None
    for part in range(parts):
        own = words.filter(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        filters = words.sparkSession.sparkContext.broadcast(build_filters(own))

        def make(filters=filters):
            def step(batch: pa.RecordBatch):
                at, edits = likely_neighbours(batch.column("word").to_pylist(), filters.value)
                at = pa.array(at, pa.int64())
                return {"word": batch.column("word").take(at), "n": batch.column("n").take(at),
                        "near": edits}
            return step

        likely = map_batches(spread, "word string, n long, near string", make)
        pairs = likely.join(own.select(F.col("word").alias("near"), F.col("n").alias("near_n")),
                            "near").select("word", "n", "near", "near_n")
        found = pairs if found is None else found.union(pairs)
    found = stored(found, "near-words")
    return found.union(found.select("near", "near_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for every word with a form.

    Every round doubles the steps taken, and each step leads to a word FORM_FACTOR times as
    common, so a few rounds reach the end of any chain.
    """
    ends = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if ends.join(onward, "root", "left_semi").isEmpty():
            return ends
        ends = stored(ends.join(onward, "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root")), "roots")


def spelling_forms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   damage_one_in: int = 0) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of the corpus vocabulary.

    Words are runs of Latin letters with A-Z in lower case, MIN_LENGTH letters or longer, that
    occur MIN_COUNT times. A word's form is its most common near word (of equals the first in
    code-point order) if that is FORM_FACTOR times as common; ``root`` follows forms to the end.
    Null and empty texts have no words, rows that repeat an id count like any other, and an
    empty table gives an empty result.
    """
    words = stored(word_counts(docs, id_col, text_col, damage_one_in), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    fits = -F.col("best.minus_n") >= FORM_FACTOR * F.col("n")
    known = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.minus_n")).alias("form_n")), "forms")
    return (known.join(roots(known.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                    "form_n"))


def document_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of all documents, with a letter deleted from one word in 31."""
    return spelling_forms(documents(spark, root), damage_one_in=31)
