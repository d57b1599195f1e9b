"""Benchmark leaks in a corpus, found through question templates.

A leaked question often comes back with other numbers, names or units. Texts are therefore
turned into templates in which those are typed placeholders, and windows of template words are
hash-joined with the benchmark's. A window that matches lines a document up with an item, and the
words that match there are counted. The values in the slots then decide: the same value must
always have been replaced by the same other value, as a question with new parameters does;
otherwise only the phrasing is alike.

Everything is column expressions, so the whole search runs inside the query plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.texts import documents

WINDOW = 8          # words of a window
LEAST_WORDS = 13    # words in line that count as a leak; a shorter item must match whole
LEAST_PLAIN = 4     # words of a window that are no placeholders
BROADCAST_ROWS = 1_000_000  # benchmark windows (about 40 bytes each) that are sent to all tasks
NAME, NUMBER, UNIT = "@", "#", "%"
#: Units of measure and currencies that may follow a number.
UNITS = ("mm|cm|m|km|in|ft|mi|miles?|met(?:er|re)s?|mg|g|kg|lbs?|oz|ml|l|lit(?:er|re)s?|"
         "s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|kmh|mph|"
         "usd|eur|gbp|dollars?|euros?|pounds?|cents?|percent")


def _clean(text: Column) -> Column:
    """Words and single blanks only; signs are dropped, so they never count as words."""
    letters = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}\s]+", "")
    return F.trim(F.regexp_replace(letters, r"\s+", " "))


def _fold(text: Column) -> Column:
    """Lower case, the same for every letter case of a text (ß becomes SS in capitals)."""
    return F.replace(F.lower(text), F.lit("ß"), F.lit("ss"))


def _marked(clean: Column) -> Column:
    """The same number of words with placeholders for numbers and units."""
    numbers = F.regexp_replace(clean, r"(?<![^ ])[^ \p{N}]*+\p{N}[^ ]*+", NUMBER)
    return F.regexp_replace(numbers, rf"(?i)(?<={NUMBER} )(?:{UNITS})(?= |$)", UNIT)


def _named(marked: Column) -> Column:
    """The same number of words with placeholders for names too."""
    return F.regexp_replace(marked, r"(?<![^ ])\p{Lu}[^ ]*+", NAME)


def _words(text: Column) -> Column:
    return F.split(_fold(text), " ")


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once, however often ``then`` refers to it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _paired(hashes: Column, step: int) -> Column:
    """Hashes of every element with the one ``step`` places on."""
    left = F.size(hashes) - step
    return F.zip_with(F.slice(hashes, F.lit(1), left), F.slice(hashes, F.lit(1 + step), left),
                      lambda a, b: F.xxhash64(a, b))


def _windows(words: Column, length: int = WINDOW) -> Column:
    """Hashes of all windows of ``length`` words, in order; null where there are fewer words."""
    def widened(hashes: Column, reach: int) -> Column:
        if reach == length:
            return hashes
        step = min(reach, length - reach)
        return _let(_paired(hashes, step), lambda h: widened(h, reach + step))

    return _let(F.transform(words, lambda w: F.xxhash64(w)),
                lambda h: F.when(F.size(h) >= length, widened(h, 1)))


def text_windows(texts: DataFrame, text_col: str, id_col: str, exact: list[int]) -> DataFrame:
    """``id``, ``at`` (from 0) and ``window`` for every template window of every text.

    Templates are taken with names as placeholders and with names as words, since letter case
    tells names and a copy may have lost it. Verbatim windows of each length in ``exact`` are
    added.
    """
    windows = _let(_clean(F.col(text_col)), lambda clean: _let(_marked(clean), lambda marked: F.array(
        _windows(_words(_named(marked))), _windows(_words(marked)),
        *[_windows(_words(clean), n) for n in exact])))
    return (texts.select(F.col(id_col).alias("id"), F.explode(windows).alias("windows"))
            .select("id", F.posexplode("windows").alias("at", "window")))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item``, ``item_at``, ``window`` and ``exact``, the length of a verbatim window or 0.

    Windows with few plain words are too common as templates, so they are looked for verbatim,
    and so is the whole of an item under WINDOW words.
    """
    clean = _clean(F.col("text"))
    items = benchmark.select(
        F.col("item_id").alias("item"), _words(clean).alias("said"),
        _words(_marked(clean)).alias("marked"), _words(_named(_marked(clean))).alias("named"),
    ).filter(clean != "")
    verbatim = F.coalesce(*[_windows(F.col("said"), n) for n in range(WINDOW, 0, -1)])
    windows = F.arrays_zip(verbatim.alias("said"),
                           F.coalesce(_windows(F.col("marked")), F.array()).alias("marked"),
                           F.coalesce(_windows(F.col("named")), F.array()).alias("named"))
    telling = lambda words: F.col(f"w.{words}").isNotNull() & (F.size(F.filter(
        F.slice(words, F.col("item_at") + 1, WINDOW),
        lambda w: ~w.isin(NAME, NUMBER, UNIT))) >= LEAST_PLAIN)
    seed = lambda words, exact: F.struct(F.col(f"w.{words}").alias("window"), exact.alias("exact"))
    seeds = F.array(F.when(telling("named"), seed("named", F.lit(0))),
                    F.when(telling("marked"), seed("marked", F.lit(0)))
                    .otherwise(seed("said", F.least(F.size("said"), F.lit(WINDOW)))))
    return (items.select("*", F.posexplode(windows).alias("item_at", "w"))
            .select("item", "item_at", F.inline(F.array_distinct(F.array_compact(seeds)))))


def _aligned(asked: Column, asked_kind: Column, found: Column, found_kind: Column,
             shift: Column) -> Column:
    """The words that an item and a document have at the same place, with their kinds."""
    start = F.greatest(F.lit(0), -shift)
    count = F.least(F.size(asked) - start, F.size(found) - shift - start)
    return F.arrays_zip(F.slice(asked, start + 1, count).alias("a"),
                        F.slice(asked_kind, start + 1, count).alias("ak"),
                        F.slice(found, start + shift + 1, count).alias("f"),
                        F.slice(found_kind, start + shift + 1, count).alias("fk"))


def _same(word: Column) -> Column:
    return word["a"] == word["f"]


def _is_slot(word: Column) -> Column:
    return word["ak"].isin(NAME, NUMBER, UNIT)


def _runs(words: Column, least: Column, least_same: Column) -> Column:
    """Stretches of at least ``least`` aligned words that match, ``least_same`` unchanged."""
    fits = lambda w: _same(w) | ((w["ak"] == w["fk"]) & _is_slot(w))
    breaks = F.concat(F.array(F.lit(0)), F.filter(
        F.sequence(F.lit(1), F.size(words)), lambda i: ~fits(F.element_at(words, i))),
        F.array(F.size(words) + 1))
    runs = _let(breaks, lambda b: F.zip_with(
        F.slice(b, F.lit(1), F.size(b) - 1), F.slice(b, F.lit(2), F.size(b) - 1),
        lambda before, after: F.slice(words, before + 1, after - before - 1)))
    return F.filter(runs, lambda r: (F.size(r) >= least) & (F.size(F.filter(r, _same)) >= least_same))


def _without_changed_ends(run: Column) -> Column:
    """The run from its first to its last unchanged word.

    Where a quote ends, any name that follows matches a name of the item by chance.
    """
    places = F.filter(F.sequence(F.lit(1), F.size(run)), lambda i: _same(F.element_at(run, i)))
    return _let(places, lambda p: F.slice(
        run, F.element_at(p, 1), F.element_at(p, -1) - F.element_at(p, 1) + 1))


def _consistent(words: Column) -> Column:
    """Whether every slot value of the item has one value in the document."""
    slots = F.filter(words, _is_slot)
    return _let(slots, lambda s: F.size(F.array_distinct(F.transform(
        s, lambda w: F.struct(w["a"], w["f"])))) == F.size(F.array_distinct(F.transform(
            s, lambda w: w["a"]))))


def _leaks(words: Column, item_words: Column) -> Column:
    """``matched_words`` and ``verbatim`` of every reading of the aligned words that is a leak.

    All matching stretches are read as one text, and each by itself, as a document may quote an
    item and then go on in its own way.
    """
    runs = _runs(words, F.least(F.lit(WINDOW), item_words), F.least(F.lit(LEAST_PLAIN), item_words))
    readings = _let(runs, lambda whole: _let(
        F.transform(whole, _without_changed_ends), lambda cut: F.concat(
            F.array(F.flatten(whole), F.flatten(cut)), whole, cut)))
    leaks = F.filter(readings, lambda r: (
        F.size(r) >= F.least(F.lit(LEAST_WORDS), item_words)) & _consistent(r))
    return F.transform(leaks, lambda r: F.struct(F.size(r).alias("matched_words"),
                                                 F.forall(r, _same).alias("verbatim")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """``id``, ``item``, ``matched_words`` and ``verbatim`` of every leaked item.

    A document leaks an item when at least LEAST_WORDS words in line, or the whole of a shorter
    item, match as templates and the slots among them are consistent, in any letter case;
    ``verbatim`` says that no slot was changed. Items under WINDOW words are too short to tell a changed copy from chance and
    only match verbatim. Null and empty texts and empty tables match nothing; repeated rows are
    reported once.
    """
    known = benchmark_windows(benchmark)
    lengths = {r["exact"]: r["count"] for r in known.groupBy("exact").count().collect()}
    if sum(lengths.values()) <= BROADCAST_ROWS:
        known = F.broadcast(known)
    lined_up = (text_windows(docs, text_col, id_col, sorted(lengths.keys() - {0}))
                .join(known, "window")
                .select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    values = lambda text: _words(_clean(text))
    kinds = lambda text: _words(_named(_marked(_clean(text))))
    items = benchmark.select(F.col("item_id").alias("__item"), values(F.col("text")).alias("asked"),
                             kinds(F.col("text")).alias("asked_kind")).distinct()
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    both = (lined_up.join(items, F.col("item") == F.col("__item"))
            .join(rows, F.col("id") == F.col("__id")))
    words = _let(values(F.col("__text")), lambda found: _let(
        kinds(F.col("__text")), lambda found_kind: _aligned(
            F.col("asked"), F.col("asked_kind"), found, found_kind, F.col("shift"))))
    leaks = _let(words, lambda w: _leaks(w, F.size("asked")))
    return (both.select("id", "item", F.inline(leaks))
            .groupBy("id", "item").agg(F.max("matched_words").alias("matched_words"),
                                       F.bool_or("verbatim").alias("verbatim")))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    leaks = find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return leaks.groupBy(F.col("id").alias("doc_id")).agg(
        F.count("*").alias("items"),
        F.array_sort(F.collect_list(F.struct("item", "matched_words", "verbatim"))).alias("leaks"))
