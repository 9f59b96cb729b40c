"""Toxic documents and their offending sentences, learned from document labels.

Multiple-instance learning: labels exist for documents only, so each sentence
gets a probability, a document is toxic if any of its sentences is (noisy-or), and
the sentence model is fitted such that the documents' probabilities match their
labels. Features are words and word beginnings, which also cover inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.cluster import keep_between_tasks, ship_package, stored

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
BEGINNINGS = (4, 5, 6)
KEPT_WORDS = 300_000


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: tuple[Counter, Counter] = Counter(), Counter()
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORD.findall((text or "").lower()))
            counts[toxic].update({f for w in words for f in features(w)})
    for toxic, found in enumerate(counts):
        names = list(found)
        for at in range(0, len(names), 50_000):
            part = names[at:at + 50_000]
            seen = np.array([found[f] for f in part], np.int64)
            yield pd.DataFrame({"feature": part, "toxic": seen * toxic, "clean": seen * (1 - toxic)})


def _sentence_features(batches: Iterator[pd.DataFrame], number: dict[str, int]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, toxic in zip(batch["doc"], batch["text"], batch["toxic"]):
            found = [sorted({number[f] for w in WORD.findall(s) for f in features(w) if f in number})
                     for s in SENTENCE.findall((text or "").lower())]
            rows += [(doc, toxic, f) for f in found if f] or [(doc, toxic, [])]
        yield pd.DataFrame(rows, columns=["doc", "toxic", "features"])


def fit_sentences(bags: pd.DataFrame, size: int, rounds: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> np.ndarray:
    """Weights of ``size`` features and, last, the constant; noisy-or likelihood by gradient steps.

    ``bags`` has a row for each sentence: ``doc``, the document's label ``toxic``
    and the numbers of the sentence's ``features``. Sentences without features
    count as clean.
    """
    labels = bags.groupby("doc", sort=True)["toxic"].first().to_numpy(float)
    bags = bags.assign(bag=np.unique(bags["doc"], return_inverse=True)[1])
    bags = bags[bags["features"].map(len) > 0]
    if not len(bags):
        return np.zeros(size + 1)
    sizes = bags["features"].map(len).to_numpy()
    column, row, bag = np.concatenate(bags["features"].to_numpy()), np.repeat(np.arange(len(bags)), sizes), bags["bag"].to_numpy()
    weights, mean, square = np.r_[np.ones(size), -2.0], np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.bincount(row, weights[column], len(sizes)) - weights[-1]))
        clean = np.exp(np.bincount(bag, np.log1p(-np.clip(p, 0, 1 - 1e-9)), len(labels)))[bag]
        slope = np.where(labels[bag] > 0, -p * clean / np.maximum(1 - clean, 1e-9), p)
        gradient = np.r_[np.bincount(column, slope[row], size), slope.sum()] / len(labels)
        gradient[:-1] += penalty * weights[:-1] / max(1, size) ** 0.5
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def learn(docs: DataFrame, labels: DataFrame, *, max_documents: int = 10_000,
          min_evidence: float = 12.0) -> tuple[dict[str, float], float]:
    """Weights of features and the constant of the sentence model.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; others are ignored). At most
    about ``max_documents`` labelled documents are used, chosen by a hash of their id.
    ``min_evidence`` is the least likelihood ratio (G) of a feature that leans to toxic
    documents. Without toxic examples the model calls nothing toxic.
    """
    ship_package(docs.sparkSession)
    labels = labels.select(F.col("doc_id").alias("doc"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    share = min(1.0, max_documents / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < int(share * 1_000_000))
    # max_documents bounds the labels that are broadcast and all that follows.
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("doc"))
                    .select("doc", "text", "toxic"), "labelled")
    n = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not n.get(1) or not n.get(0):
        return {}, 0.0
    counts = (sample.mapInPandas(_count_features, "feature string, toxic long, clean long").groupBy("feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    base = n[1] / (n[0] + n[1])
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / ((F.col("toxic") + F.col("clean")) * share))).otherwise(0.0)
    evidence = 2 * (part(F.col("toxic"), base) + part(F.col("clean"), 1 - base))
    leaning = (F.col("toxic") >= 3) & (F.col("toxic") / (F.col("toxic") + F.col("clean")) > 2 * base)
    names = [r[0] for r in counts.where(leaning).select("feature", evidence.alias("g")).where(F.col("g") >= min_evidence)
             .orderBy(F.desc("g"), "feature").collect()]  # words of at most max_documents texts
    number = {name: k for k, name in enumerate(names)}

    def bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _sentence_features(batches, number)

    weights = fit_sentences(sample.mapInPandas(bags, "doc long, toxic int, features array<int>").toPandas(), len(names))
    return {name: float(w) for name, w in zip(names, weights)}, float(weights[-1])


class WordWeights(dict):
    """The summed weights of a word's features, kept for words seen before."""

    def __init__(self, model: tuple[tuple[str, float], ...]):
        super().__init__()
        self.model = dict(model)

    def __missing__(self, word: str) -> float:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = found = sum(self.model.get(f, 0.0) for f in features(word))
        return found


@lru_cache(maxsize=1)
def word_weights(model: tuple[tuple[str, float], ...]) -> WordWeights:
    return WordWeights(model)


def score_text(text: str, weights: WordWeights, constant: float) -> tuple[float, int | None, int | None]:
    """Probability that any sentence is toxic, and where the likeliest sentence stands."""
    low = text.lower()
    if not any(map(weights.__getitem__, WORD.findall(low))):
        return 0.0, None, None
    clean, worst = 1.0, (0.0, None, None)
    for m in SENTENCE.finditer(text):
        found = [w for w in map(weights.__getitem__, WORD.findall(m[0].lower())) if w]
        if found:
            p = 1 / (1 + np.exp(-min(30.0, max(-30.0, sum(found) + constant))))
            clean *= 1 - p
            worst = max(worst, (p, m.start(), m.end()), key=lambda x: x[0])
    return float(1 - clean), worst[1], worst[2]


def score_documents(docs: DataFrame, model: tuple[dict[str, float], float], *, text: str = "text") -> DataFrame:
    """``(doc_id, score, sentence_start, sentence_end)``: every whole text's probability of being toxic.

    The sentence columns tell where the likeliest offending sentence stands (code
    points, end exclusive) and are NULL where no sentence has any evidence; such
    texts, the empty and NULL ones among them, score 0.
    """
    ship_package(docs.sparkSession)
    frozen, constant = tuple(model[0].items()), model[1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = word_weights(frozen)
        keep_between_tasks(weights)
        for batch in batches:
            rows = [score_text(t or "", weights, constant) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.float64(), pa.int64(), pa.int64())))], names=["doc_id", "score", "sentence_start", "sentence_end"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(score, "doc_id long, score double, sentence_start long, sentence_end long"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by the CRC-32 of the id as text, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxicity_report(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """Score every document by a model of the labels outside the held-out third."""
    scored = score_documents(docs, learn(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"), "sentence_start", "sentence_end")


def drop_toxic(docs: DataFrame, labels: DataFrame, *, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    gone = (toxicity_report(docs, labels, threshold=threshold).where("predicted = 1")
            .select(F.col("doc_id").alias("_gone")).distinct())
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
