"""Byte-level BPE encoding and decoding with contiguous rank arrays.

A text is cut into words by the tokenizer's pattern, and every distinct word is merged once
per task. A short word holds its part boundaries and the merge rank of each adjacent pair in
two small arrays: the lowest rank is found by a plain scan, its boundary is deleted and the
two neighbouring ranks are looked up anew. Scans over a few dozen numbers beat any heap; only
words beyond ``SCAN_BYTES`` keep their ranks in a heap, where repeated scans would grow with
the square of the length.

Token ids are packed as little-endian unsigned 32-bit integers, the form in which token files
for training are written.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import struct
from functools import cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.texts import documents, map_batches

#: The tokenizer's word pattern: contractions, letters, numbers, other signs, white space.
#: L, N and S stand for the ranges of letters, numbers and white space.
WORDS = "'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^SLN]+|[S]+(?![^S])|[S]+"
SCAN_BYTES = 256
CACHED_WORDS = 200_000
AT_ONCE = 2 << 20  # bytes of texts that are Python objects at a time
NO_RANK = 1 << 60
ID_BITS = 32  # a merge is its rank and, in the low bits, the id of the merged token


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 signs stand for themselves, the other bytes for the letters from U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def word_pattern() -> re.Pattern:
    """WORDS with its character ranges written out, for which ``re`` is the faster matcher."""
    letters = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    ranges = {name: "".join(f"\\U{m.start():08x}-\\U{m.end() - 1:08x}"
                            for m in regex.finditer(kind, letters))
              for name, kind in (("L", r"\p{L}+"), ("N", r"\p{N}+"), ("S", r"\s+"))}
    return re.compile(re.sub("[LNS]", lambda m: ranges[m[0]], WORDS))


class _Tokens(dict):
    """Packed token ids by word, worked out when first asked for and held within bounds."""

    def __init__(self, merge):
        self.merge = merge

    def __missing__(self, word: str) -> bytes:
        ids = self.merge(word.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= SCAN_BYTES:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed


class Bpe:
    """Vocabulary, merge ranks and special tokens of one byte-level BPE file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first = [0] * 256
        for letter, b in letters.items():
            self.first[b] = ids[letter]
        self.merges = {(ids[a], ids[b]): rank << ID_BITS | ids[a + b]
                       for rank, (a, b) in enumerate(spec["model"]["merges"])}
        self.words = word_pattern()
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.known = _Tokens(self.merge)

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        return self._scan(word) if len(word) <= SCAN_BYTES else self._heap(word)

    def _scan(self, word: bytes) -> list[int]:
        merge_of = self.merges.get
        parts = [self.first[b] for b in word]  # the token that starts at each boundary
        ranks = list(map(merge_of, zip(parts, parts[1:]), repeat(NO_RANK)))
        while ranks and (lowest := min(ranks)) < NO_RANK:
            i = ranks.index(lowest)
            parts[i] = lowest & ((1 << ID_BITS) - 1)
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = merge_of((parts[i], parts[i + 1]), NO_RANK)
            if i:
                ranks[i - 1] = merge_of((parts[i - 1], parts[i]), NO_RANK)
        return parts

    def _heap(self, word: bytes) -> list[int]:
        merge_of = self.merges.get
        parts: list[int | None] = [self.first[b] for b in word]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap = [(r, i, parts[i], parts[i + 1]) for i in range(len(parts) - 1)
                if (r := merge_of((parts[i], parts[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            merge, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j >= len(parts) or parts[j] != right:
                continue
            parts[i], parts[j] = merge & ((1 << ID_BITS) - 1), None
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a < 0 or b >= len(parts):
                    continue
                if (r := merge_of((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (r, a, parts[a], parts[b]))
        return [p for p in parts if p is not None]

    def encode(self, text: str) -> bytes:
        """Packed token ids of a text; special tokens in it become their own ids."""
        out, start, tokens_of = [], 0, self.known.__getitem__
        for found in self.specials.finditer(text):
            out += map(tokens_of, self.words.findall(text, start, found.start()))
            out.append(struct.pack("<I", self.special[found[0]]))
            start = found.end()
        out += map(tokens_of, self.words.findall(text[start:] if start else text))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def tokenizer_definition(spark: SparkSession, path: str) -> str:
    """The tokenizer file's JSON, read once where the job starts and sent to its tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, text_col: str = "text",
                 hash_col: str | None = None) -> DataFrame:
    """``docs`` with the texts replaced by ``tokens``, their packed token ids.

    ``hash_col`` adds a column with the SHA-256 of the text that the tokens decode to. Null and
    empty texts give no tokens. Columns named like the added ones are replaced.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    added = {"tokens": "binary"} | ({hash_col: "string"} if hash_col else {})
    others = [f for f in docs.schema.fields if f.name not in (text_col, *added)]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in (
        *((f.name, f.dataType.simpleString()) for f in others), *added.items()))

    def make():
        bpe = Bpe(shared.value)

        def step(batch: pa.RecordBatch):
            tokens = [bpe.encode(t) if t else b"" for t in batch.column(text_col).to_pylist()]
            made = {"tokens": tokens}
            if hash_col:
                made[hash_col] = [hashlib.sha256(bpe.decode(t).encode()).hexdigest() for t in tokens]
            return {f.name: batch.column(f.name) for f in others} | made
        return step

    return map_batches(docs.select(*[F.col(f"`{f.name}`") for f in others], text_col),
                       schema, make, AT_ONCE)


def decode_tokens(definition_of, tokens: str):
    """Column of the texts that packed token ids stand for."""
    held: list[Bpe] = []

    def decode(packed):
        if not held:
            held.append(Bpe(definition_of.value))
        return pa.array([None if p is None else held[0].decode(p) for p in packed.to_pylist()],
                        type=pa.string())

    return F.arrow_udf(decode, "string")(tokens)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and hashes of every document's token ids and of the text decoded from them.

    ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    definition = tokenizer_definition(spark, path)
    encoded = encode_texts(documents(spark, root).select("doc_id", "text"), definition)
    decoded = decode_tokens(spark.sparkContext.broadcast(definition), "tokens")
    return encoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(decoded.cast("binary"), 256).alias("decoded_sha256"))
