"""Working with mining results: condensed forms, rules, top-k and summaries.

Inputs are **itemsets** ``(itemset, freq)`` as the miners return them, closed
under subsets (every subset of a listed itemset is listed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.itemsets import drop_one_subsets, proper_splits
from basketry.functions.thresholds import support_count
from basketry.operators.levelwise import Limits, compressed, count_itemsets
from basketry.session import materialize, small_side


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets without a listed proper superset.

    Because the input is closed under subsets, a listed superset exists exactly
    when a listed superset with one more item exists.
    """
    covered = (itemsets.where(F.size("itemset") >= 2)
               .select(F.explode(drop_one_subsets("itemset")).alias("itemset")).distinct())
    return itemsets.join(covered, "itemset", "left_anti").select("itemset", "freq")


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Itemsets without a listed proper superset of the same count.

    If ``X`` had a superset ``Y`` with ``f(X) = f(Y)``, every itemset between
    them has that count too, so checking supersets with one more item suffices.
    """
    covered = (itemsets.where(F.size("itemset") >= 2)
               .select(F.explode(drop_one_subsets("itemset")).alias("itemset"), "freq").distinct())
    return itemsets.join(covered, ["itemset", "freq"], "left_anti").select("itemset", "freq")


def association_rules(itemsets: DataFrame, num_baskets: int, *, min_confidence: float) -> DataFrame:
    """Rules ``X -> Y`` from every itemset ``Z`` of two or more items and every
    non-empty proper subset ``X``, ``Y = Z - X``, kept when ``f(Z)/f(X)`` reaches
    ``min_confidence``. Returns ``(antecedent, consequent, freq, confidence, lift)``
    with ``lift = confidence / (f(Y) / N)``.
    """
    sets = materialize(itemsets.select("itemset", "freq"))
    splits = (sets.where(F.size("itemset") >= 2)
              .select("freq", F.explode(proper_splits("itemset")).alias("s"))
              .select(F.col("s.lhs").alias("antecedent"), F.col("s.rhs").alias("consequent"), "freq"))
    lhs = sets.select(F.col("itemset").alias("antecedent"), F.col("freq").alias("f_x"))
    rhs = sets.select(F.col("itemset").alias("consequent"), F.col("freq").alias("f_y"))
    rules = (splits.join(small_side(lhs), "antecedent").join(small_side(rhs), "consequent")
             .withColumn("confidence", F.col("freq") / F.col("f_x"))
             .where(F.col("confidence") >= F.lit(float(min_confidence))))
    return rules.select("antecedent", "consequent", "freq", "confidence",
                        (F.col("confidence") / (F.col("f_y") / F.lit(float(num_baskets)))).alias("lift"))


def itemset_size_summary(itemsets: DataFrame) -> DataFrame:
    """Per itemset length ``k``: how many itemsets and their count range."""
    return (itemsets.groupBy(F.size("itemset").cast("int").alias("k"))
            .agg(F.count(F.lit(1)).alias("itemsets"), F.max("freq").alias("max_freq"),
                 F.min("freq").alias("min_freq")))


def top_k_itemsets(baskets: DataFrame, *, k: int = 20, min_size: int = 2, items: str = "items",
                   start_support: float = 0.01) -> DataFrame:
    """The ``k`` itemsets of at least ``min_size`` items held by the most baskets.

    Ties are broken by itemset ascending (item by item, a prefix first). Longer
    itemsets are mined once, with the count of the ``k``-th commonest itemset of
    exactly ``min_size`` items as threshold: no itemset below it can be among the
    top ``k``. That count is looked for from ``start_support`` of the baskets
    downwards, among itemsets of that size only.
    Returns ``(rank, itemset, freq)``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    weighted, n = compressed(baskets, items)
    threshold = support_count(max(n, 1), start_support)
    while True:
        shortest = (count_itemsets(None, Limits(threshold), max_len=min_size, weighted=weighted)
                    .where(F.size("itemset") == min_size))
        commonest = [r["freq"] for r in shortest.select("freq").orderBy(F.desc("freq")).limit(k).collect()]
        if len(commonest) == k:
            threshold = commonest[-1]
        if len(commonest) == k or threshold <= 1:
            break
        threshold = max(1, threshold // 2)
    found = count_itemsets(None, Limits(threshold), weighted=weighted).where(F.size("itemset") >= min_size)
    top = found.orderBy(F.desc("freq"), F.asc("itemset")).limit(k)
    order = Window.orderBy(F.desc("freq"), F.asc("itemset"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "itemset", "freq")

