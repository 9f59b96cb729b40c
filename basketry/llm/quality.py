"""Quality rules: basic counts, and how far a text diverges from its language.

Every document's histogram of character classes and of common words is compared
with that of all documents in its language by the Jensen-Shannon distance. Short
texts are not compared, since their histograms say little. The common words are
those of all languages, so that a text in another one stands out by its own words.
"""

from __future__ import annotations

import string
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import let
from basketry.llm.cluster import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
PUNCTUATION = ".,;:!?'\"()-"
WINDOW = 8
# Frequent function words, by language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by", "on"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "par"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "del", "se", "las", "por", "un", "para", "con", "no"],
}
KNOWN_WORDS = sorted({w for words in COMMON_WORDS.values() for w in words})


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of 8 words that occurs twice or more in the text."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(ordered: Column) -> Column:
        same = lambda one, other: F.coalesce(one["hash"] == other["hash"], F.lit(False))
        twice = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
        places = F.array_sort(F.transform(twice, lambda x: x["at"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda s, at: F.struct(
            at.alias("last"), (s["n"] + F.least(F.lit(WINDOW), at - s["last"])).alias("n")), lambda s: s["n"])

    def count(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, covered))

    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(let(windows, count))


def divergence(found: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of non-negative counts."""
    share = lambda counts: let(F.aggregate(counts, F.lit(0.0), lambda a, b: a + b),
                               lambda total: F.transform(counts, lambda x: F.try_divide(x, total)))
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(share(found), share(reference), lambda p, q: part(p, q) + part(q, p))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def measure(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts of each text: the basic ones, ``classes`` of characters and ``common`` words of all languages.

    ``common`` is NULL for a language without a list of common words.
    """
    classes = {string.digits: "0", string.ascii_uppercase: "A", PUNCTUATION: ".", SYMBOLS: "#", SPACES: " "}
    several = "".join(classes), "".join(sign * len(group) for group, sign in classes.items())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"))
    rows = rows.select("doc_id", "lang", "text", F.translate("text", *several).alias("signs"),
                       F.filter(F.split("text", "[ \\t-\\r]+"), lambda w: w != "").alias("words"))
    of = lambda sign: F.length("signs") - F.length(F.replace("signs", F.lit(sign)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    listed = F.when(F.col("lang").isin(list(COMMON_WORDS)), F.array(*map(F.lit, KNOWN_WORDS)))
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length("signs").alias("n_chars"),
        *(of(sign).cast("long").alias(name) for sign, name in
          ((" ", "n_spaces"), ("#", "n_symbols"), ("0", "n_digits"), ("A", "n_capitals"), (".", "n_marks"))),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform(F.filter("words", lambda w: F.lower(w).isin(KNOWN_WORDS)), F.lower).alias("_known"), listed.alias("_listed"))
    letters = F.col("n_chars") - F.col("n_spaces") - F.col("n_symbols") - F.col("n_digits") - F.col("n_capitals") - F.col("n_marks")
    common = F.transform("_listed", lambda w: (F.size("_known") - F.size(F.array_remove("_known", w))).cast("double"))
    rest = lambda counts: F.col("n_words") - F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return rows.select(
        "doc_id", "lang", "n_words", (F.col("n_chars") - F.col("n_spaces")).alias("word_chars"), "n_symbols", "n_dup_lines",
        "n_repeat_words", F.array(*(c.cast("double") for c in (letters, F.col("n_spaces"), F.col("n_symbols"), F.col("n_digits"),
                                                               F.col("n_capitals"), F.col("n_marks")))).alias("classes"),
        let(common, lambda counts: F.concat(counts, F.array(rest(counts)))).alias("common"))


def judge(docs: DataFrame, *, min_words: int = 20, max_repeated: int = 30, compared_from: int = 50,
          max_class_distance: float = 0.25, max_word_loss: float = 0.5) -> DataFrame:
    """One row per document with its counts, distances and verdict ``kept``.

    A text fails the basic rules with fewer than ``min_words`` words or more than
    ``max_repeated`` percent of them in repeated windows. One with ``compared_from``
    words or more also fails if its characters are farther from its language than
    ``max_class_distance``, or if its common words are on the far side of
    ``max_word_loss`` on the way from the language's usual text (0) to one without any
    common word (1). That way is measured in squared distances, less what
    chance adds to them in a text of this length. References are the summed histograms of all documents of a
    language; a NULL language counts as one. Languages without a list of common
    words are compared by character classes only. NULL texts count as empty.
    """
    found = stored(measure(docs), "measures")
    total = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(k))) for k in range(n)))
    bare = F.array(*(F.lit(0.0) for _ in KNOWN_WORDS), F.lit(1.0))
    reference = (found.groupBy("lang").agg(total("classes", 6).alias("all_classes"), total("common", len(KNOWN_WORDS) + 1).alias("all_common"))
                 .withColumn("bare_distance", divergence(bare, F.col("all_common"))))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    far = lambda one, every: F.when(F.col("n_words") >= compared_from, divergence(F.col(one), F.col(every)))
    # The mean squared distance of a sample of n from its own histogram is (bins - 1) / (8 n ln 2).
    chance = F.coalesce(*(F.when(F.col("lang") == name, F.lit(len(words) / (8 * log(2)))) for name, words in COMMON_WORDS.items()))
    word_limit = F.sqrt(max_word_loss * F.col("bare_distance") ** 2 + chance / F.greatest(F.lit(1), F.col("n_words")))
    fits = lambda name, limit: F.coalesce(F.col(name) <= limit, F.lit(True))
    return (found.join(reference, "lang")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
                    far("classes", "all_classes").alias("class_distance"), far("common", "all_common").alias("word_distance"),
                    word_limit.alias("word_limit"))
            .withColumn("kept", ~F.col("base_failed") & fits("class_distance", max_class_distance)
                        & fits("word_distance", F.col("word_limit")))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                    "class_distance", "word_distance"))
