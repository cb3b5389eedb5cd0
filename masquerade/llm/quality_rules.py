"""Quality rules: word and repetition counts, and how far a text departs from its language.

A document's characters by class, and its uses of the language's most common
words, are compared with those of all documents of the language by the
Jensen-Shannon distance. Short texts are not judged by it, as their
frequencies say little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masquerade.llm.store import stored

#: So many words that most documents of a language hold are counted in each text.
COMMON_WORDS = 10
#: Character classes, each taken from what the earlier ones leave; the rest are symbols.
CLASSES = ("[a-z]+", "[A-Z]+", r"\P{ASCII}+", "[0-9]+", r"""[.,;:!?'"()-]+""")
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"

FEWEST_WORDS = 50
MOST_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
#: Distances (0 to 1) beyond which a text fails, and the least sizes to judge.
MOST_CLASS_DISTANCE = 0.30
MOST_WORD_DISTANCE = 0.26
FEWEST_CHARS_JUDGED = 300
FEWEST_WORDS_JUDGED = 100


def _bound(value: Column, use) -> Column:
    """use(value), with value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words within windows of `window` words that occur twice or more in words."""

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _bound(ordered, lambda s: _bound(F.array_sort(F.transform(F.filter(s, lambda x, k: twin(s, x, k)), lambda x: x["i"])), total))

    def twin(s: Column, x: Column, k: Column) -> Column:
        before, after = F.get(s, k - 1)["h"], F.get(s, k + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    def total(starts: Column) -> Column:
        steps = F.transform(starts, lambda a, k: F.least(F.coalesce(F.get(starts, k + 1) - a, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    starts = F.sequence(F.lit(0), F.size(words) - window)
    hashes = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(window))))
    some = _bound(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > window, some).otherwise(0)


def common_words(docs: DataFrame, count: int = COMMON_WORDS) -> DataFrame:
    """(lang, common) for each language of docs: the words that most of its documents hold, whatever their case."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    held = docs.where("lang is not null").select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))  # ranked before the shuffle
    held = held.withColumn("rank", rank).where(F.col("rank") <= count)
    return held.groupBy("lang").agg(F.array_sort(F.collect_list("word")).alias("common"))


def measures(docs: DataFrame) -> DataFrame:
    """Counts of every row of docs (doc_id, text, lang); a null text counts as empty."""
    common = F.broadcast(stored(common_words(docs)))  # one row for each language
    docs = docs.select("doc_id", "text", "lang").join(common, "lang", "left")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    rest, lengths = F.regexp_replace(text, SPACE, ""), []
    for pattern in (*CLASSES, None):
        lengths.append(F.length(rest))
        symbols, rest = rest, F.regexp_replace(rest, pattern, "") if pattern else rest
    rows = docs.select("doc_id", "lang", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
        F.array(*lengths).alias("left"), F.regexp_count(symbols, F.lit(SYMBOL)).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"), "common")
    used = _bound(
        F.filter(F.transform("words", F.lower), lambda w: F.array_contains(F.col("common"), w)),
        lambda hits: F.concat(F.transform("common", lambda c: F.size(F.filter(hits, lambda w: w == c))), F.array(F.size("words") - F.size(hits))),
    )
    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.get("left", F.lit(0)).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long"),
        F.col("n_dup_lines").cast("long"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform("left", lambda n, i: n - F.coalesce(F.get("left", i + 1), F.lit(0))).alias("classes"),
        F.when(F.col("common").isNotNull(), used).alias("common_words"),
    )


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two lists of counts; null if one is null or all zero."""

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def toward(x: Column, m: Column) -> Column:
        return F.when((x > 0) & (m > 0), x * F.log2(x / m)).otherwise(0.0)

    def shares(x: Column) -> Column:
        return _bound(total(x), lambda n: F.transform(x, lambda v: F.try_divide(v, n)))

    parts = F.zip_with(shares(counts), shares(reference), lambda p, q: (toward(p, (p + q) / 2) + toward(q, (p + q) / 2)) / 2)
    return F.when((total(counts) > 0) & (total(reference) > 0), F.sqrt(F.greatest(total(parts), F.lit(0.0))))


def judged(docs: DataFrame) -> DataFrame:
    """The measures of every row with base_failed, class_distance, word_distance and kept.

    References are the sums over all rows of a language. Rows without one
    form a group of their own, which is not judged by words.
    """
    rows = stored(measures(docs)).withColumn("_lang", F.coalesce("lang", F.lit("")))

    def sums(name: str, size: int) -> Column:
        return F.array(*[F.coalesce(F.sum(F.get(name, F.lit(i))), F.lit(0)) for i in range(size)])

    references = rows.groupBy("_lang").agg(
        sums("classes", len(CLASSES) + 1).alias("_classes"), sums("common_words", COMMON_WORDS + 1).alias("_common")
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    far = ((F.col("word_chars") >= FEWEST_CHARS_JUDGED) & (F.col("class_distance") > MOST_CLASS_DISTANCE)) | (
        (F.col("n_words") >= FEWEST_WORDS_JUDGED) & (F.col("word_distance") > MOST_WORD_DISTANCE)
    )
    return (
        rows.join(references, "_lang")
        .withColumn("base_failed", failed)
        .withColumn("class_distance", js_distance(F.col("classes"), F.col("_classes")))
        .withColumn("word_distance", js_distance(F.col("common_words"), F.col("_common")))
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False)))
        .drop("_lang", "_classes", "_common")
    )
