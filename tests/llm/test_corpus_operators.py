"""Corpus operators against brute force, over small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest

from storecast.llm import (bpe, decontamination, exact_dedup, language_model, ngram_join, quality,
                           repeated_bytes, sharding, toxicity, warc)

SCHEMA = "doc_id long, text string, lang string, kept string, n long"
RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS, n))


LONG = prose(3000)
BASE = prose(60)
TEXTS = [None, "", " \n\t", "one", "ONE", "one two", BASE, BASE.upper(), BASE + " more", LONG, LONG,
         "É é", "é É", "x" * 700, "x" * 700 + "y", prose(90) + " " + BASE, prose(80), prose(50)]


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty, long and repeated texts, with columns named like those the operators add."""
    return spark.createDataFrame([(i, t, None, "clash", i) for i, t in enumerate(TEXTS)],
                                 SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    groups: dict[bytes, list[int]] = {}
    for i, t in enumerate(TEXTS):
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept)
           for r in exact_dedup.mark_copies(docs).collect()}
    assert got == want
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(i for i, w in want.items() if w[2])
    assert exact_dedup.mark_copies(empty).count() == 0


def test_near_duplicates(docs, empty):
    sets = {}
    for i, t in enumerate(TEXTS):
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.id: (r.n_shingles, r.component_id)
           for r in ngram_join.similarity_components(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert ngram_join.similarity_components(empty).count() == 0


def test_search_matches_brute_force():
    pool = RNG.integers(0, 10_000, 60)
    sets = [np.unique(RNG.choice(pool, 50)) for _ in range(60)]
    sizes = np.array([len(s) for s in sets])
    def groups(links):
        root = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root
    want = [(a, b) for a in range(60) for b in range(a)
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert groups(ngram_join.divide_skip(sets, sizes)) == groups(want)


def test_repeated_bytes(docs, empty):
    texts = [(t or "").encode() for t in TEXTS]
    size = repeated_bytes.LENGTH
    seen: dict[bytes, int] = {}
    for t in texts:
        for k in range(len(t) - size + 1):
            seen[t[k:k + size]] = seen.get(t[k:k + size], 0) + 1
    got = {r.id: r for r in repeated_bytes.repeated_spans(docs).collect()}
    for i, t in enumerate(texts):
        gone = np.zeros(len(t), dtype=bool)
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                gone[k:k + size] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
        assert sum(s.end - s.first for s in got[i].spans) == gone.sum()
    assert repeated_bytes.repeated_spans(empty).count() == 0


def test_shards_are_exact_and_gapless(spark, docs, empty):
    rows = sharding.shuffle_into_shards(docs.union(docs), 5, cell_rows=3).collect()
    slots: dict[int, list[int]] = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == 2 * len(TEXTS)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(s, [])) for s in range(5)]
    assert max(sizes) - min(sizes) <= 1
    assert sharding.shuffle_into_shards(empty, 5).count() == 0


def test_shards_hold_whole_documents(spark, docs, scratch):
    """The texts themselves move to their shards; size and checksum are those of the moved text."""
    docs.write.parquet(f"{scratch}/documents.parquet")
    moved = {r.doc_id: r for r in sharding.sharded_documents(spark, scratch).collect()}
    assert [moved[i].text for i in range(len(TEXTS))] == TEXTS
    for r in sharding.document_shards(spark, scratch).collect():
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert (r.shard, r.slot) == (moved[r.doc_id].shard, moved[r.doc_id].slot)


def test_bpe_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known, own = Tokenizer.from_file(path), bpe.Bpe(open(path, encoding="utf-8").read())
    odd = ["<|endoftext|> a<|endoftext|>", "it's  \n\n 12³ ½ 　x", "🙂🙂 é", "z" * 5000]
    for text in [t for t in TEXTS if t] + odd:
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == known.encode(text, add_special_tokens=False).ids
        assert own.decode(own.encode(text)) == text
    tokens = {r.doc_id: r.tokens for r in bpe.encode_texts(
        docs, bpe.tokenizer_definition(spark, path)).collect()}
    assert tokens[0] == b"" and own.decode(bytes(tokens[6])) == BASE


def test_language_model_is_normalised_and_beats_its_base(spark):
    a, b = WORDS[:30], WORDS[30:60]  # two made-up languages
    rows = [(i, " ".join(RNG.choice(a if i % 2 else b, 40))) for i in range(4000)]
    rows += [(4000, None), (4001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    counts = language_model.count_words(docs, "text", 4).cache()
    vocabulary = language_model.gather_vocabulary(counts, 50, 4)
    shared = spark.sparkContext.broadcast(vocabulary)
    model = language_model.train(docs, "text", shared)
    before = np.array([[3, 2, 1]])
    units = len(model.bias)
    total = np.exp(model.log_probabilities(np.repeat(before, units, 0), np.arange(units))).sum()
    assert total == pytest.approx(1, abs=1e-4)
    scores = language_model.score_texts(docs, counts, shared, model).toPandas()
    assert scores["score"].sum() > scores["base_score"].sum()
    assert set(scores[scores["doc_id"] >= 4000]["n_tokens"]) == {1}


def test_language_model_shares_add_up_for_any_size_of_score():
    """Large scores neither overflow nor vanish; contexts of several texts don't mix."""
    for size in (1, 500):
        context = np.array([[size], [-size]], np.float32).repeat(3, axis=0)
        vectors, bias = np.array([[1], [0.5], [-1]], np.float32), np.zeros(3, np.float32)
        shares = np.exp(language_model._log_shares(context, vectors, bias, np.arange(6) % 3))
        np.testing.assert_allclose(shares.reshape(2, 3).sum(axis=1), 1, rtol=1e-5)
    before, target = language_model._streams(np.array([7, 8, 9]), np.array([2, 0, 1]), 2)
    assert target.tolist() == [7, 8, 0, 0, 9, 0]
    assert before.tolist() == [[0, 0], [7, 0], [8, 7], [0, 0], [0, 0], [9, 0]]


def test_language_model_grows_with_the_vocabulary():
    sizes = [language_model.model_size(n) for n in (0, 1000, 400_000, 40_000_000)]
    assert sizes[0] == sizes[1] and sizes[1] < sizes[2] < sizes[3]
    assert all(small[1] < large[1] for small, large in zip(sizes[1:], sizes[2:]))
    for word in (w.encode() for w in WORDS):
        fine = language_model.word_class(word, language_model.FINEST)
        assert all(fine % n == language_model.word_class(word, n) for _, n in sizes)


def test_classifiers_learn_planted_signs(spark, empty):
    rows = [(i, prose(30) + (" zzinsult" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    rows += [(400, None, None), (401, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), "toxic")
    scores = toxicity.score_texts(docs, model).toPandas().set_index("doc_id")["score"]
    assert all((scores[i] > 0.5) == (i % 4 == 0) for i in range(400)) and 0 <= scores[400] <= 1

    rows = [(i, prose(30) if i % 3 else prose(30).upper() + "!!", int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    table = quality.with_statistics(docs, ("doc_id", "quality")).cache()
    score = quality.train(table, "quality").score()
    found = table.select("quality", score.alias("s")).toPandas()
    assert ((found["s"] >= 0.5) == (found["quality"] == 1)).all()


def test_leaks_with_other_numbers_and_names(spark, docs, empty):
    ask = "If {a} buys {n} kg of rice and gives {n} kg to {b} then how much rice does {a} keep at home"
    item = ask.format(a="Anna", b="Ben", n=5)
    texts = [("intro words " + item, True), (item.replace("Anna", "Carla").replace("5", "17"), True),
             (item.replace("5", "9", 1), False), (prose(40), False), (None, False), ("", False)]
    rows = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")],
                                      "item_id long, text string")
    leaks = {r.id: r.verbatim for r in decontamination.find_leaks(rows, benchmark).collect()}
    assert leaks == {0: True, 1: False}
    assert decontamination.find_leaks(empty, benchmark).count() == 0


def leaks_of(spark, items: list[str], texts: list[str]) -> set[tuple[int, int]]:
    """Positions of the texts and of the items that they leak."""
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.id, r.item) for r in decontamination.find_leaks(rows, benchmark).collect()}


def test_leak_whose_new_numbers_are_equal(spark):
    ask = "if a child has {} apples and {} pears in a bag how many fruits are there in the bag"
    assert leaks_of(spark, [ask.format(3, 5)], [ask.format(4, 4)]) == {(0, 0)}


def test_leak_that_goes_on_differently(spark):
    quote = "The train leaves the old station at noon and arrives at the harbour before dark"
    item = quote + " The driver then counts all of the tickets that were sold on board"
    texts = [quote + " Anna waited there for a long time with two of her very best friends",
             quote + " as he said. Anna driver then counts some of the cats"]
    assert leaks_of(spark, [item], texts) == {(0, 0), (1, 0)}


def test_leaks_of_short_items_and_of_items_full_of_numbers(spark):
    items = ["what is 3 plus 4", "add 1 2 3 4 5 6 7 8 9 now", "one of 12 34 56 78 90 is the even prime"]
    texts = [f"some say {item} and so on" for item in items] + ["what is 3 plus 5", "is 3 plus 4"]
    assert leaks_of(spark, items, texts) == {(0, 0), (1, 1), (2, 2)}


def test_leaks_in_any_letter_case(spark):
    item = "Anna and Ben walk along the Große Straße with Carla until they meet David at the old mill"
    texts = [item.upper(), item.lower(), item.swapcase(), prose(30).upper()]
    assert leaks_of(spark, [item], texts) == {(0, 0), (1, 0), (2, 0)}


def test_transactions_are_assembled_from_scattered_records(spark):
    rows = [("r1", "response", [], b"a"), ("q1", "request", ["r1"], b""), ("m1", "metadata", ["q1"], b""),
            ("r2", "revisit", ["q2"], b""), ("q2", "request", [], b""), ("q3", "request", ["gone"], b"")]
    records = spark.createDataFrame(
        [(i, k, c, None, None, None, len(p), bytearray(p)) for i, k, c, p in rows], warc.RECORD_SCHEMA)
    got = {r.record_id: (r.record_type, r.request and r.request.record_id,
                         [m.record_id for m in r.metadata or []])
           for r in warc.assemble_transactions(records).collect()}
    assert got == {"r1": ("response", "q1", ["m1"]), "r2": ("revisit", "q2", []),
                   "q3": (None, "q3", [])}
