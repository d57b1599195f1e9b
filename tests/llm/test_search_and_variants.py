"""Lexical search, spelling variants and SimHash groups against brute force."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

from storecast.llm import lexical_search, simhash, spelling

LETTERS = "abcdeé"


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Invented texts with shared words, copies, one-letter variants and odd rows."""
    pick = random.Random(seed)
    words = ["".join(pick.choices(LETTERS, k=pick.randint(2, 9))) for _ in range(60)]
    words += [w[:3] + pick.choice(LETTERS) + w[4:] for w in words[:30]]
    rows = [(i, " ".join(pick.choices(words, range(len(words), 0, -1), k=pick.randint(1, 60))))
            for i in range(150)]
    for i in range(150, 190):  # near copies
        text = rows[i - 150][1].split()
        text[pick.randrange(len(text))] = pick.choice(words)
        rows.append((i, " ".join(text)))
    return rows + [(200, None), (201, ""), (202, " \t\n"), (203, "ÀÉ-ABC×def÷ a b 12x"),
                   (204, rows[3][1].upper()), (205, "word " * 30_000), (206, "x" * 20_000)]


def table(spark, rows, columns="doc_id long, text string"):
    """Rows with extra columns named like the operators' own."""
    df = spark.createDataFrame(rows, columns)
    return df.selectExpr("*", *[f"'extra' AS {c}" for c in (
        "id", "n", "word", "score", "bits", "label", "y", "term", "near", "block")])


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 40)  # several blocks and slices
    monkeypatch.setattr(lexical_search, "SLICE_ITEMS", 8)
    docs = made_up_texts()
    items = [(i, docs[i * 3][1]) for i in range(20)] + [(30, None), (31, "unseen"), (32, "")]
    got = lexical_search.best_documents(table(spark, docs), table(
        spark, items, "item_id long, text string")).collect()

    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {i: Counter(term.findall(lower(t))) for i, t in docs}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, length = len(counts), sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    expected = []
    for item, text in items:
        scores = []
        for doc, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(term.findall(lower(text))) if t in c)
            scores.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in
                     enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("filter_words", [20_000_000, 40])
def test_spelling_forms_equal_brute_force(spark, monkeypatch, filter_words):
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    docs = made_up_texts() + [(300 + i, "abcdefgh " * 60 + "abcdefg abcdefgé") for i in range(2)]
    docs += [(400, "abcdefg " * 5 + "abcdeffg abcdeffg"), (401, "y" * 3000 + " " + "y" * 3001),
             (402, "y" * 3000 + " " + "y" * 3001)]
    got = {r.word: tuple(r)[1:] for r in
           spelling.spelling_forms(table(spark, docs), damage_one_in=31).collect()}

    counts = Counter()
    for doc, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = lower(run)
            check = zlib.crc32(f"{doc}:{run}".encode())
            if check % 31 == 0:
                run = run[:check % len(run)] + run[check % len(run) + 1:]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    forms, n_near = {}, {}
    for word, n in counts.items():
        around = [w for w in counts if abs(len(w) - len(word)) < 2 and near(w, word)]
        n_near[word] = len(around)
        best = min(around, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    assert any(forms.values())
    assert got == {w: (forms[w], root(w), n, n_near[w], counts.get(forms[w]))
                   for w, n in counts.items()}


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(marks: dict[int, int], distance: int = 4) -> dict[int, int]:
    """Smallest id reachable over fingerprints at most ``distance`` bits apart."""
    group = {i: i for i in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            low = min(group[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= distance)
            if low < group[a]:
                group[a], changed = low, True
    return group


def test_simhash_groups_equal_brute_force(spark):
    docs = made_up_texts()
    got = {r.id: (r.fingerprint, r.component_id)
           for r in simhash.fingerprint_components(table(spark, docs)).collect()}
    marks = {i: fingerprint(t) for i, t in docs}
    groups = grouped(marks)
    assert len(set(groups.values())) < len(set(marks.values()))
    assert got == {i: (f"{marks[i]:016x}", groups[i]) for i in marks}


@pytest.mark.parametrize("held", [1000, 2])
def test_near_fingerprints_miss_no_link(spark, monkeypatch, held):
    """Clusters of fingerprints, also with chains that grow until they hold all bits."""
    monkeypatch.setattr(simhash, "HELD", held)
    pick = random.Random(3)
    marks = set()
    for _ in range(12):
        centre = pick.getrandbits(64)
        for _ in range(8):
            flips = sum(1 << b for b in pick.sample(range(64), pick.randint(0, 6)))
            marks.add(centre ^ flips)
        marks |= {centre ^ (1 << b) for b in range(60, 64)}
    signed = {m - (1 << 64) if m >> 63 else m: m for m in marks}
    links = simhash.near_fingerprints(
        spark.createDataFrame([(s,) for s in signed], "bits long")).collect()
    linked = defaultdict(set)
    for a, b in links:
        assert (signed[a] ^ signed[b]).bit_count() <= 4
        linked[a].add(b)
        linked[b].add(a)
    groups = grouped({s: m for s, m in signed.items()})
    for mark in signed:
        seen, queue = {mark}, [mark]
        while queue:
            fresh = linked[queue.pop()] - seen
            seen |= fresh
            queue += fresh
        assert min(seen) == groups[mark]


@pytest.mark.parametrize("texts", [[], [(1, None), (2, None)]])
def test_empty_tables_and_null_texts(spark, texts):
    docs = table(spark, texts)
    items = table(spark, [(1, "a b")], "item_id long, text string")
    assert lexical_search.best_documents(docs, items).collect() == []
    assert lexical_search.best_documents(items.withColumnRenamed("item_id", "doc_id"),
                                         docs.withColumnRenamed("doc_id", "item_id")).isEmpty()
    assert spelling.spelling_forms(docs).collect() == []
    assert sorted(map(tuple, simhash.fingerprint_components(docs).collect())) == [
        (i, "0" * 16, 1) for i, _ in texts]


def test_fingerprint_tables_stay_off_the_driver(spark):
    """Tables as large as the corpus are never broadcast, however small the planner takes them for."""
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, None)],
                                 "doc_id long, text string")
    found = simhash.fingerprint_components(docs)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r.id: r.component_id for r in found.collect()} == {1: 1, 2: 1, 3: 3}
