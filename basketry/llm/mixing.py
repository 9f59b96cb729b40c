"""Mixing documents so that domains reach target weights.

Documents need not belong to one domain. A naive Bayes classifier, fitted on a
labelled table, gives each document a probability for every domain. Least squares
then finds how often to use each document, such that the expected tokens of every
domain match the targets; the solver takes projected gradient steps.
"""

from __future__ import annotations

import warnings
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import let
from basketry.llm.cluster import stored


def _words(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), "[^\\p{L}]+")


def learn_domains(labelled: DataFrame, *, domain: str, text: str = "text", doc_id: str = "doc_id", max_documents: int = 10_000,
                  words_per_domain: int = 32) -> tuple[list[str], dict[str, list[float]], list[float]]:
    """Domains, the log-odds of telling words for each, and each domain's constant.

    About ``max_documents`` labelled rows are used, chosen by a hash of their id;
    rows without a label are not. The words are the ``words_per_domain`` whose share
    of documents differs most between a domain and the rest.
    """
    rows = labelled.where(F.col(domain).isNotNull())
    share = min(1.0, max_documents / max(1, rows.count()))
    sample = stored(rows.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(share * 1_000_000))
                    .select(F.col(domain).cast("string").alias("domain"), F.array_distinct(_words(text)).alias("words")), "labelled")
    sizes = {r["domain"]: r["count"] for r in sample.groupBy("domain").count().orderBy("domain").collect()}
    names, total = list(sizes), sum(sizes.values())
    if not names:
        return [], {}, []
    counts = (sample.select("domain", F.explode("words").alias("word")).where("word != ''").groupBy("word")
              .agg(*(F.count_if(F.col("domain") == d).alias(f"n{k}") for k, d in enumerate(names)), F.count("*").alias("all")))
    telling: dict[str, list[float]] = {}
    for k, d in enumerate(names):
        lean = F.col(f"n{k}") / sizes[d] - (F.col("all") - F.col(f"n{k}")) / max(1, total - sizes[d])
        for r in counts.orderBy(lean.desc(), "word").limit(words_per_domain).collect():
            telling[r["word"]] = [(r[f"n{j}"] + 0.5) / (sizes[e] + 1) for j, e in enumerate(names)]
    constants = [log(sizes[d] / total) + sum(log(1 - p[k]) for p in telling.values()) for k, d in enumerate(names)]
    return names, {w: [log(x / (1 - x)) for x in p] for w, p in telling.items()}, constants


def with_memberships(docs: DataFrame, model: tuple[list[str], dict[str, list[float]], list[float]], *, text: str = "text") -> DataFrame:
    """Add ``_domains``, each domain's probability to three decimals, and ``_tokens``, the number of words."""
    names, telling, constants = model
    vocabulary = F.array(*map(F.lit, telling)) if telling else F.expr("CAST(array() AS array<string>)")
    weights = F.create_map(*(x for w, odds in telling.items() for x in (F.lit(w), F.array(*map(F.lit, odds))))) if telling else None
    start = F.array(*map(F.lit, constants)).cast("array<double>")
    present = F.array_intersect(_words(text), vocabulary)
    scores = start if weights is None else F.aggregate(
        present, start, lambda sums, w: F.zip_with(sums, F.element_at(weights, w), lambda a, b: a + b))
    soft = let(scores, lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))
    shares = let(soft, lambda s: let(F.aggregate(s, F.lit(0.0), lambda a, b: a + b),
                                     lambda total: F.transform(s, lambda x: F.round(x / total, 3))))
    return docs.withColumns({"_domains": shares, "_tokens": F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("\\S+")).cast("double")})


def fit_rates(memberships: DataFrame, names: list[str], targets: dict[str, float], *, min_rate: float = 0.0,
              total_tokens: float | None = None, tolerance: float = 1e-3, max_steps: int = 50) -> list[list[float]]:
    """The steps that lead from one use of every document to the fitted rates.

    The error of each domain is relative to the tokens it has, which makes steps of
    length one stable. Documents with equal memberships get equal rates, so the
    solver works on one row for each distinct membership. Domains without a target
    or without tokens are left as they are. If ``max_steps`` do not bring every domain
    within ``tolerance`` of its target, a warning tells how far off they are.
    """
    if not names:
        return []
    groups = stored(memberships.groupBy("_domains").agg(F.sum("_tokens").alias("_tokens")), "memberships")
    dims = range(len(names))
    expected = lambda rate: [F.sum(rate * F.col("_tokens") * F.get("_domains", F.lit(k))).alias(f"d{k}") for k in dims]
    have = [float(x or 0) for x in groups.agg(*expected(F.lit(1.0))).first()]
    wanted = {k: targets[d] for k, d in enumerate(names) if targets.get(d) and have[k] > 0}
    if not wanted:
        return []
    weight = sum(wanted.values())
    if total_tokens is None:  # enough for every domain to use its documents min_rate times
        total_tokens = max(sum(have[k] for k in wanted), max(min_rate * have[k] * weight / w for k, w in wanted.items()))
    goal = {k: total_tokens * w / weight for k, w in wanted.items()}
    steps: list[list[float]] = []
    now = have
    gap = lambda: max(abs(now[k] - goal[k]) / goal[k] for k in goal)
    while len(steps) < max_steps and gap() > tolerance:
        steps.append([(now[k] - goal[k]) / have[k] if k in goal else 0.0 for k in dims])
        now = [float(x or 0) for x in groups.agg(*expected(rate_after(steps, min_rate))).first()]
    if gap() > tolerance:
        warnings.warn(f"after {len(steps)} steps a domain is still {gap():.1%} off its target", stacklevel=2)
    return steps


def rate_after(steps: list[list[float]], min_rate: float) -> Column:
    """The rate of a row with ``_domains`` after gradient steps, each projected to the allowed rates."""
    if not steps:
        return F.lit(1.0)
    moves = F.array(*(F.array(*map(F.lit, s)) for s in steps))
    dot = lambda move: F.aggregate(F.zip_with("_domains", move, lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    return F.aggregate(moves, F.lit(1.0), lambda rate, move: F.greatest(F.lit(float(min_rate)), rate - dot(move)))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, domain: str, min_rate: float = 0.0,
                 total_tokens: float | None = None, seed: int = 0) -> DataFrame:
    """``(doc_id, tokens, domains, rate, copies)`` for every document.

    ``domains`` maps each domain to the document's probability; ``rate`` is how
    often to use it on average, and ``copies`` how often it is used here: the whole
    part of the rate, and once more with the probability of the rest, by a hash of
    id and ``seed``. A NULL or empty text has the domains' general shares. With no
    labelled rows every rate is 1.
    """
    model = learn_domains(labelled, domain=domain)
    rows = stored(with_memberships(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model).drop("text"), "domains")
    rate = rate_after(fit_rates(rows, model[0], targets, min_rate=min_rate, total_tokens=total_tokens), min_rate)
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    names = F.array(*map(F.lit, model[0])) if model[0] else F.expr("CAST(array() AS array<string>)")
    return (rows.select("doc_id", F.col("_tokens").cast("long").alias("tokens"), F.map_from_arrays(names, F.col("_domains")).alias("domains"),
                        rate.alias("rate"))
            .withColumn("copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], *, domain: str, min_rate: float = 0.0) -> DataFrame:
    """The rows of ``docs``, each as often as its ``copies`` say, with all their columns."""
    copies = (mixing_rates(docs, labelled, targets, domain=domain, min_rate=min_rate).where("copies != 1")
              .groupBy(F.col("doc_id").alias("_doc")).agg(F.max("copies").alias("_copies")))
    uses = F.coalesce(F.col("_copies"), F.lit(1))
    return (docs.join(copies, docs["doc_id"] == copies["_doc"], "left").where(uses > 0)
            .withColumn("_use", F.explode(F.sequence(F.lit(1), uses))).select(*(docs[c] for c in docs.columns)))
