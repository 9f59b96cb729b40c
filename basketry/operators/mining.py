"""End-to-end miners. All return **itemsets**: ``(itemset, freq)``.

``itemset`` is always sorted and duplicate-free, ``freq`` the exact number of
baskets holding every item. On the same input and threshold :func:`fp_growth`,
:func:`apriori` and :func:`son` give identical rows; :func:`sampled_mining`
gives a subset with the same counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal, localcontext

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.itemsets import item_set
from basketry.functions.thresholds import check_max_len, resolve_min_count
from basketry.operators.candidates import (
    SHORT_ITEMSETS, _bounds_from_sizes, _empty_itemsets, basket_count, chunked_baskets, merge_candidates,
    partition_candidates, sample_candidates, sample_threshold,
)
from basketry.operators.containment import count_holding
from basketry.operators.levelwise import Limits, compress, compressed, count_itemsets, decode, group_sizes
from basketry.operators.patterns import frequent_patterns
from basketry.operators.short_itemsets import count_short_itemsets
from basketry.session import is_stored, materialize, small_side, stored

METHODS = ("levelwise", "mllib")


def _within_band(baskets: DataFrame, minc: int, upper: float, items: str) -> DataFrame:
    """Baskets with only the items held by ``minc`` or more and fewer than ``upper`` of them."""
    # The ids are given before the items are exploded, and stored, so that a basket keeps its id.
    rows = materialize(baskets.select(F.monotonically_increasing_id().alias("_basket"), item_set(items).alias("items"))
                       .select("_basket", F.explode("items").alias("item")))
    kept = rows.groupBy("item").count().where((F.col("count") >= minc) & (F.col("count") < upper)).select("item")
    return rows.join(kept, "item").groupBy("_basket").agg(F.collect_list("item").alias(items))


def fp_growth(baskets: DataFrame, *, min_support: float | None = None, min_count: int | None = None,
              max_len: int | None = None, max_support: float | None = None, items: str = "items",
              method: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """All frequent itemsets with exact counts.

    Exactly one of ``min_support`` (a share of baskets, ``min_count = max(1,
    ceil(N * s))``) and ``min_count`` is given. ``max_support`` keeps only
    single items held by fewer than ``N * max_support`` baskets; ``max_len``
    caps the itemset size. ``method="mllib"`` runs Spark's parallel FP-Growth
    (``pyspark.ml.fpm.FPGrowth``), ``"levelwise"`` counts level by level; the default
    is the first, and the second where a cap of three items or fewer ends the search early.
    """
    check_max_len(max_len)
    method = method or ("levelwise" if max_len is not None and max_len <= SHORT_ITEMSETS else "mllib")
    if method not in METHODS:
        raise ValueError(f"method must be one of {METHODS}")
    if method == "mllib":
        if not is_stored(baskets):
            baskets = materialize(baskets.select(items))
        n = basket_count(baskets, items)
        minc = resolve_min_count(n, min_support, min_count)
        if minc > n:
            return _empty_itemsets(baskets, items)
        if max_support is not None:
            baskets = materialize(_within_band(baskets, minc, n * float(max_support), items))
        found = frequent_patterns(baskets, minc, items=items, num_partitions=num_partitions)
        return found if max_len is None else found.where(F.size("itemset") <= max_len)
    weighted, n = compressed(baskets, items)
    minc = resolve_min_count(n, min_support, min_count)
    if minc > n:
        return _empty_itemsets(baskets, items)
    upper = None if max_support is None else n * float(max_support)
    return count_itemsets(None, Limits(minc, upper), max_len=max_len, weighted=weighted)


def apriori(baskets: DataFrame, *, min_support: float | None = None, min_count: int | None = None,
            steps: int = 0, items: str = "items") -> DataFrame:
    """Level-by-level mining until a level is empty or ``steps`` levels are done.

    ``steps = 0`` means no limit. Candidates of three or more items are kept
    only when all their subsets are frequent.
    """
    if steps < 0:
        raise ValueError("steps must be 0 (no limit) or positive")
    weighted, n = compressed(baskets, items)
    minc = resolve_min_count(n, min_support, min_count)
    if minc > n:
        return _empty_itemsets(baskets, items)
    return count_itemsets(None, Limits(minc), max_len=steps or None, prune=True, weighted=weighted)


def small_itemsets(baskets: DataFrame, *, min_support: float | None = None,
                   min_count: int | None = None, items: str = "items") -> DataFrame:
    """Frequent items, pairs and triples; a triple is counted only when its three pairs are frequent."""
    weighted, n = compressed(baskets, items)
    minc = resolve_min_count(n, min_support, min_count)
    if minc > n:
        return _empty_itemsets(baskets, items)
    return count_short_itemsets(weighted, minc)


def son(baskets: DataFrame, *, num_chunks: int, min_support: float | None = None,
        min_count: int | None = None, chunk=None, key: str = "basket_id",
        items: str = "items", max_len: int | None = None) -> DataFrame:
    """Exact two-pass mining: every chunk is mined on its own, then counts are completed.

    An itemset frequent in every chunk already has its exact count, the sum of the
    chunks' counts. Any other one is counted only in the chunks where it was not
    frequent, and only if it could still reach the threshold there.
    """
    base = baskets if is_stored(baskets) else materialize(baskets.select(key, items))
    n = basket_count(base, items)
    minc = resolve_min_count(n, min_support, min_count)
    if minc > n:
        return _empty_itemsets(baskets, items)
    return _mine_chunks(chunked_baskets(base, num_chunks, chunk=chunk, key=key, items=items), minc, num_chunks, items=items, max_len=max_len)


def _mine_chunks(baskets: DataFrame, minc: int, num_chunks: int, *, items: str, max_len: int | None = None, unknown: int = 0) -> DataFrame:
    """Itemsets of chunked baskets, with counts that leave out at most ``unknown`` baskets.

    All that ``minc`` baskets hold are listed, and none that fewer than ``minc - unknown`` hold.
    """
    chunked, codes = _frequent_codes(baskets, minc, items)
    local = partition_candidates(chunked, num_chunks=num_chunks, min_count=minc, chunk=F.col("chunk_id"), key="_basket",
                                 max_len=max_len, num_items=codes.count())
    chunks = [r[0] for r in chunked.select("chunk_id").distinct().collect()]
    most = -(-minc // num_chunks) - 1  # what a chunk can hold of an itemset that it did not report
    everywhere = F.array(*map(F.lit, chunks)).cast(f"array<{dict(chunked.dtypes)['chunk_id']}>")
    sums = materialize(local.groupBy("itemset").agg(F.sum("local_freq").alias("known"), F.collect_set("chunk_id").alias("seen"))
                       .withColumn("missing", F.array_except(everywhere, "seen"))
                       .where(F.col("known") + most * F.size("missing") >= minc))
    unsure = sums.where(most * F.size("missing") > unknown)
    rest = count_holding(chunked, unsure.select("itemset", F.explode("missing").alias("chunk_id")), group_cols=["chunk_id"])
    found = (sums.select("itemset", F.col("known").alias("freq")).unionByName(rest.select("itemset", "freq"))
             .groupBy("itemset").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= minc - unknown))
    return decode(found, codes, (), codes.count())


def _frequent_codes(chunked: DataFrame, minc: int, items: str) -> tuple[DataFrame, DataFrame]:
    """``(chunk_id, _basket, items)`` with the codes of the items that ``minc`` baskets hold, and ``(item, code)``."""
    # The ids are given before the items are exploded, so that a basket keeps its id.
    rows = (chunked.select("chunk_id", F.monotonically_increasing_id().alias("_basket"), item_set(items).alias("items"))
            .select("chunk_id", "_basket", F.explode("items").alias("item")))
    # At most (items of all baskets / minc) items are frequent, which bounds the numbering window.
    codes, n_codes = stored(rows.groupBy("item").count().where(F.col("count") >= minc)
                            .select("item", (F.row_number().over(Window.orderBy("item")) - 1).alias("code")))
    coded = (rows.join(small_side(codes, n_codes), "item").groupBy("chunk_id", "_basket").agg(F.collect_list("code").alias("items")))
    return materialize(coded), codes


def approx_itemsets(baskets: DataFrame, *, min_support: float, eps: float, num_chunks: int = 64, least: int = 25,
                    key: str = "basket_id", items: str = "items") -> DataFrame:
    """Frequent itemsets with counts of bounded error: ``(itemset, est_freq)``.

    ``est_freq`` is at most ``eps * N`` below the true count ``f`` and never above
    it. Every itemset with ``f >= min_support * N`` is listed, and none with ``f <
    (min_support - eps) * N``. Chunks are mined on their own and their counts added up. An itemset is
    counted in the chunks that did not report it only if they could hold more than ``eps * N`` baskets
    with it, however uneven the chunks are.

    There are fewer chunks where an itemset would be reported for less than ``least`` baskets, since almost
    every set of items is that frequent somewhere. Counts are exact where the error allowed is less than that.
    """
    if not 0 < eps < min_support:
        raise ValueError("eps must be positive and below min_support")
    base = baskets if is_stored(baskets) else materialize(baskets.select(key, items))
    n = basket_count(base, items)
    minc = resolve_min_count(n, min_support, None)
    chunks = min(num_chunks, minc // least)
    if eps * n < least:
        return fp_growth(base, min_support=min_support, items=items).withColumnRenamed("freq", "est_freq")
    return (_mine_chunks(chunked_baskets(base, chunks, key=key, items=items), minc, chunks, items=items, unknown=int(eps * n))
            .withColumnRenamed("freq", "est_freq"))


def weighted_itemsets(baskets: DataFrame, *, min_share: Decimal, weight: str = "weight", items: str = "items") -> DataFrame:
    """Itemsets whose baskets hold at least ``min_share`` of all weight: ``(itemset, cases, total, share)``.

    ``weight`` is a decimal column; weights add up exactly to ``total``, and ``cases`` is the number of
    baskets. Only the search follows the weight: an itemset's subsets weigh at least as much as it does.
    """
    digits = baskets.schema[weight].dataType.scale
    n, heavy = baskets.agg(F.count("*"), F.sum(weight)).first()
    if not n or not heavy:
        return _empty_itemsets(baskets, items).select("itemset", F.col("freq").alias("cases"), F.lit(None).cast("double").alias("total"),
                                                      F.lit(None).cast("double").alias("share"))
    # One whole number carries both sums: the weight in units of the last digit, times a number above n, plus 1 for the basket.
    unit, room = 10 ** digits, 10 ** len(str(n))
    with localcontext(prec=76):
        least = math.ceil(heavy * unit * min_share) * room
        kind = "bigint" if heavy * unit * room + n < 2 ** 63 else "decimal(38,0)"
    both = F.col(weight).cast(f"decimal(38,{digits})") * F.lit(unit)
    weighted = materialize(baskets.select(item_set(items).alias("items"), (both.cast(kind) * F.lit(room) + 1).cast(kind).alias("w"))
                           .groupBy("items").agg(F.sum("w").cast(kind).alias("w")))
    found = count_itemsets(None, Limits(least if kind == "bigint" else Decimal(least)), weighted=weighted)
    total = F.floor(F.col("freq") / room) if kind != "bigint" else F.expr(f"freq div {room}")
    return (found.select("itemset", (F.col("freq") % room).cast("long").alias("cases"), (total.cast("double") / unit).alias("total"))
            .withColumn("share", F.col("total") / F.lit(float(heavy))))


def sampled_mining(baskets: DataFrame, *, p: float, n_p: int, min_support: float, relax: float,
                   seed: int, key: str = "basket_id", items: str = "items",
                   max_len: int | None = None) -> DataFrame:
    """Repeated-sampling mining: seeded samples mined at a relaxed threshold,
    merged candidates verified by one exact count over all baskets.

    It may miss itemsets but never reports one below ``max(1, ceil(N * s))``,
    and its counts are exact.
    """
    base = materialize(baskets.select(key, items))
    n = basket_count(base, items)
    minc = resolve_min_count(n, min_support, None)
    if minc > n:
        return _empty_itemsets(base, items)
    found = sample_candidates(base, p=p, n_p=n_p, seed=seed, min_support=min_support, relax=relax,
                              key=key, items=items, max_len=max_len)
    cands = materialize(merge_candidates(found, max_len=max_len))
    return count_holding(base, cands, items=items).where(F.col("freq") >= minc)


def grouped_itemsets(baskets: DataFrame, group_cols: Sequence[str], *, min_support: float,
                     max_len: int | None = None, max_support: float | None = None,
                     min_baskets: int | None = None, items: str = "items") -> DataFrame:
    """Mine every group of baskets on its own: ``(group..., itemset, freq, support)``.

    Each group has its own ``N_g`` and threshold ``max(1, ceil(N_g * s))``;
    groups with fewer than ``min_baskets`` baskets are skipped. All groups are
    mined by the same distributed jobs.
    """
    g = list(group_cols)
    weighted = materialize(compress(baskets, g, items))
    bounds = materialize(_bounds_from_sizes(group_sizes(weighted, g), g, [min_support],
                                            max_support=max_support, min_baskets=min_baskets))
    limits = Limits(table=bounds.select(*g, "min_count", "upper"))
    kept = materialize(weighted.join(small_side(bounds.select(*g)), g, "left_semi"))
    found = count_itemsets(None, limits, group_cols=g, max_len=max_len, weighted=kept)
    return (found.join(bounds.select(*g, "n"), g)
            .select(*g, "itemset", "freq", (F.col("freq") / F.col("n")).alias("support")))


def mining_threshold(baskets: DataFrame, min_support: float, items: str = "items") -> tuple[int, int]:
    """``(N, min_count)`` for a support share."""
    n = basket_count(baskets, items)
    return n, resolve_min_count(n, min_support, None)


__all__ = ["fp_growth", "apriori", "small_itemsets", "son", "sampled_mining", "grouped_itemsets",
           "mining_threshold", "sample_threshold"]
