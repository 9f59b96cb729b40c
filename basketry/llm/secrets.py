"""Secrets in texts: fixed formats, and values that are costly to guess.

A value that follows a word such as ``pwd`` is a secret if guessing it takes
long. The cost is that of the cheapest way to split the value into common words,
dates, repeated characters, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.cluster import ship_package

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Words that announce a credential, whose value is judged by the cost of guessing it. The name of an authorization scheme
# may stand before the value. Such a name is no value itself, and neither is another announcing word.
ANNOUNCE = (r"(?:password|passwd|secret|token|api_?key|(?<![A-Za-z])(?:pwd|pass|passphrase|passcode|credentials?|auth|authorization|"
            r"private_?key|access_?key))")
SCHEME = "(?:Bearer|Basic|Token|ApiKey|Negotiate)"
CONTEXT = re.compile(rf"""{ANNOUNCE}["']?\x20*[:=]\x20*["']?(?:{SCHEME}\x20+["']?)?+"""
                     rf"""(?!(?:{ANNOUNCE}|{SCHEME}|Digest)[:=]?(?![^\s"'<>]))([^\s"'<>]{{6,}})""", re.A | re.I)
# Common parts of passwords, commonest first. The words of the corpus itself come on top.
COMMON = ("password", "admin", "welcome", "letmein", "dragon", "master", "monkey", "login", "princess", "sunshine",
          "football", "baseball", "iloveyou", "shadow", "superman", "michael", "secret", "changeme", "default", "guest",
          "hello", "user", "test", "root", "example", "summer", "winter", "spring", "autumn", "love", "money", "none",
          "null", "true", "false", "pass", "word", "demo", "temp", "qwerty")
RANKS = {word: rank for rank, word in enumerate(COMMON, 1)}
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in zip(row + row[::-1], (row + row[::-1])[1:]) if a != b}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?")
COST_LIMIT = 8.0  # ten to this many guesses
WORD_LENGTHS = range(4, 17)


def corpus_ranks(docs: DataFrame, *, text: str = "text", most: int = 50_000) -> dict[str, int]:
    """The ``most`` words that most texts have, with their rank, and the common parts of passwords with theirs.

    Later words would cost nearly as much as their letters. A word must be in two texts, so that
    a secret does not vouch for itself. All texts are counted.
    """
    fits = lambda w: F.length(w).between(WORD_LENGTHS[0], WORD_LENGTHS[-1])
    words = F.array_distinct(F.filter(F.split(F.lower(text), "[^\\p{L}]+"), fits))
    found = (docs.select(F.explode(words).alias("word")).groupBy("word").count().where("count > 1")
             .orderBy(F.desc("count"), "word").limit(most).collect())
    ranks = {r["word"]: rank for rank, r in enumerate(found, 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in RANKS.items()}


def guess_cost(value: str, ranks: dict[str, int] = RANKS) -> float:
    """Power of ten of the guesses that the cheapest split of ``value`` takes."""
    low = value.lower()
    best = [0.0] + [float("inf")] * len(value)
    walk = same = 1  # lengths of the keyboard walk and of the repeats that end here
    dates = {m.end(): (at, 5.0 if len(m[0]) > 4 else 2.0) for at in range(len(value)) if (m := DATE.match(value, at))}
    for end in range(1, len(value) + 1):
        last = value[end - 1]
        one = 1.0 if last.isdigit() else log10(26) if last.isalpha() else log10(33)
        choices = [best[end - 1] + one]
        if end > 1:
            walk = walk + 1 if low[end - 2:end] in NEXT_KEYS else 1
            same = same + 1 if value[end - 2] == last else 1
        if walk >= 3:
            choices.append(best[end - walk] + log10(40 * walk))
        if same >= 3:
            choices.append(best[end - same] + one + log10(same))
        if end in dates:
            choices.append(best[dates[end][0]] + dates[end][1])
        for size in range(WORD_LENGTHS[0], min(end, WORD_LENGTHS[-1]) + 1):
            if rank := ranks.get(low[end - size:end]):
                choices.append(best[end - size] + log10(rank) + 0.3 * (value[end - size:end] != low[end - size:end]))
        best[end] = min(choices)
    return best[-1]


def find_secrets(text: str, cost_limit: float = COST_LIMIT,
                 ranks: dict[str, int] = RANKS) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """``(start, end, kind)`` of the fixed formats, and of values that are costly to guess and that no fixed span covers whole."""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    fixed = [(start, end, kind) for start, _, end, kind in sorted(found)]
    guessed = []
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        needed = start + len(m[1].rstrip(",;.)]}"))  # what closes a phrase need not be covered
        if guess_cost(m[1], ranks) >= cost_limit and not any(a <= start and needed <= b for a, b, _ in fixed):
            guessed.append((start, end, "guess"))
    return fixed, guessed


def _scan(batches: Iterator[pa.RecordBatch], cost_limit: float, ranks: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [find_secrets(text or "", cost_limit, ranks) for text in batch.column(1).to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        yield pa.record_batch(
            [batch.column(0), *(pa.array([[dict(zip(("start", "end", "kind"), s)) for s in r[k]] for r in rows], kind)
                                for k in (0, 1))], names=["doc_id", "fixed", "guessed"])


def scan_secrets(docs: DataFrame, *, cost_limit: float = COST_LIMIT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fixed, guessed)``: the spans of secrets in each text.

    Spans are counted in code points, with the end exclusive. NULL and empty texts
    have none; every row gives a row. Values are priced by the words of ``docs``, so that plain words are no secrets.
    """
    ship_package(docs.sparkSession)
    ranks = corpus_ranks(docs, text=text)
    span = "array<struct<start: long, end: long, kind: string>>"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _scan(batches, cost_limit, ranks)

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(scan, f"doc_id long, fixed {span}, guessed {span}"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts of the fixed formats, a digest of their spans, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("fixed", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("fixed", "guessed"))
    return scan_secrets(docs).select("doc_id", count("assign"), count("access"), count("hex"),
                                     F.sha2(written(F.col("fixed")), 256).alias("base_sha256"), written(every).alias("spans"))
