"""Mining building blocks: frequent items, pruning, candidates, sampling.

All of them take **baskets**, a DataFrame with a key column (``basket_id`` by
default) and an array column of items (``items``). Items repeated within a
basket count once here; a NULL basket does not count towards the number of
baskets ``N`` while an empty one does.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import drop_one_pairs, item_set
from basketry.functions.sampling import in_sample
from basketry.functions.thresholds import resolve_min_count, support_count, support_count_col
from basketry.operators.bit_columns import few_item_patterns
from basketry.operators.levelwise import (
    Limits, candidates_from, compress, compressed, count_itemsets, group_sizes, item_counts,
)
from basketry.operators.patterns import frequent_patterns
from basketry.operators.ranking import global_position
from basketry.session import cut_lineage, materialize, release, small_side

# Itemsets of up to this many items are counted level by level; a search for longer ones is FP-Growth's.
SHORT_ITEMSETS = 3


def basket_count(baskets: DataFrame, items: str = "items") -> int:
    """``N``: the number of baskets, empty ones included, NULL ones not."""
    return baskets.where(F.col(items).isNotNull()).count()


def _empty_itemsets(baskets: DataFrame, items: str, *extra: str) -> DataFrame:
    cols = [F.col(items).alias("itemset"), F.lit(0).cast("long").alias("freq")]
    return baskets.select(*[F.col(c) for c in extra], *cols).where(F.lit(False))


def ranked_items(counts: DataFrame, base: int = 0) -> DataFrame:
    """Add ``rank``: position by ``freq`` descending then ``item`` ascending."""
    ranked = global_position(counts, F.desc("freq"), F.asc("item"), name="rank")
    return ranked.withColumn("rank", F.col("rank") + F.lit(base))


def frequent_items(baskets: DataFrame, *, min_support: float | None = None,
                   min_count: int | None = None, max_support: float | None = None,
                   items: str = "items") -> DataFrame:
    """Items held by at least ``min_count`` baskets, with their 0-based rank.

    With ``max_support`` only items held by fewer than ``N * max_support``
    baskets are kept (a support band; the bound is exclusive).
    Returns ``(item, freq, rank)``.
    """
    weighted, n = compressed(baskets, items)
    minc = resolve_min_count(n, min_support, min_count)
    upper = None if max_support is None else n * float(max_support)
    kept = materialize(Limits(minc, upper).keep(item_counts(weighted), (), singles=True))
    release(weighted)
    return ranked_items(kept)


def support_band_items(baskets: DataFrame, *, min_support: float, max_support: float,
                       items: str = "items") -> DataFrame:
    """Items with ``min_count <= freq < N * max_support``, ranked from 0."""
    return frequent_items(baskets, min_support=min_support, max_support=max_support, items=items)


def prune_baskets(baskets: DataFrame, ranked: DataFrame, *, key: str = "basket_id",
                  items: str = "items") -> DataFrame:
    """Keep only the ranked items of each basket, commonest first.

    ``ranked`` is ``(item, rank)`` as given by :func:`frequent_items`. Baskets
    left without items stay, with an empty array.
    """
    ranks = materialize(ranked.select("item", "rank"))
    exploded = baskets.select(key, F.explode_outer(item_set(items)).alias("item"))
    joined = exploded.join(small_side(ranks), "item", "left")
    return (joined.groupBy(key)
            .agg(F.sort_array(F.collect_list(
                F.when(F.col("rank").isNotNull(), F.struct("rank", "item")))).alias("_r"))
            .select(key, F.transform("_r", lambda x: x["item"]).alias("items")))


def extend_candidates(itemsets: DataFrame) -> DataFrame:
    """Every distinct union of two ``k``-itemsets that holds exactly ``k + 1`` items.

    Two itemsets qualify when they share ``k - 1`` items. No subset pruning is
    done. Input and output have one column ``itemset``.
    """
    sets = itemsets.select(item_set("itemset").alias("itemset")).distinct()
    parts = sets.select(F.explode(drop_one_pairs("itemset")).alias("p")).select("p.rest", "p.dropped")
    a = parts.select("rest", F.col("dropped").alias("x"))
    b = parts.select("rest", F.col("dropped").alias("y"))
    return (a.join(b, "rest").where(F.col("x") < F.col("y"))
            .select(F.sort_array(F.concat("rest", F.array("x", "y"))).alias("itemset"))
            .distinct())


def count_support(baskets: DataFrame, candidates: DataFrame, *, min_support: float | None = None,
                  min_count: int | None = None, items: str = "items",
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact number of baskets holding each candidate, keeping those at the threshold.

    Candidates are ``(group..., itemset)``; equal ones count once. The count
    walks candidate prefixes level by level with equi-joins, so no basket is
    ever compared with a candidate it cannot hold.
    """
    g = list(group_cols)
    if not g:
        weighted, n = compressed(baskets, items)
        minc = resolve_min_count(n, min_support, min_count)
        if minc > n:
            return _empty_itemsets(baskets, items)
        limits = Limits(minc)
    else:
        weighted = materialize(compress(baskets, g, items))
        if min_support is not None:
            limits = Limits(table=_bounds_from_sizes(group_sizes(weighted, g), g, [min_support]))
        else:
            limits = Limits(int(min_count))
    return count_itemsets(None, limits, group_cols=g, allowed=candidates, prune=False, weighted=weighted)


def merge_candidates(*frames: DataFrame, max_len: int | None = None) -> DataFrame:
    """Union candidate itemsets, drop those over ``max_len`` items, remove duplicates."""
    out = None
    for df in frames:
        part = df.select(item_set("itemset").alias("itemset"))
        out = part if out is None else out.unionByName(part)
    out = out.where(F.size("itemset") > 0)
    if max_len is not None:
        out = out.where(F.size("itemset") <= max_len)
    return out.distinct()


def sample_baskets(baskets: DataFrame, *, p: float, n_p: int, seed: int,
                   key: str = "basket_id") -> DataFrame:
    """``n_p`` independent seeded Bernoulli samples, adding ``sample_id``.

    Samples may overlap. Membership depends on the seed, the sample and the
    basket key only.
    """
    if n_p < 1:
        raise ValueError("n_p must be at least 1")
    cols = [c for c in baskets.columns]
    return (baskets.select(F.explode(F.sequence(F.lit(0), F.lit(n_p - 1))).alias("sample_id"), *cols)
            .where(in_sample(seed, F.col("sample_id"), F.col(key), p)))


def _group_bounds(baskets: DataFrame, group_cols: Sequence[str], factors: Sequence[float], *,
                  items: str = "items", max_support: float | None = None,
                  min_baskets: int | None = None) -> DataFrame:
    """Per-group thresholds ``(group..., n, min_count, upper)``."""
    g = list(group_cols)
    sizes = baskets.where(F.col(items).isNotNull()).groupBy(*g).agg(F.count(F.lit(1)).alias("n"))
    return _bounds_from_sizes(sizes, g, factors, max_support=max_support, min_baskets=min_baskets)


def _bounds_from_sizes(sizes: DataFrame, group_cols: Sequence[str], factors: Sequence[float], *,
                       max_support: float | None = None, min_baskets: int | None = None) -> DataFrame:
    """Thresholds from group sizes ``(group..., n)``."""
    g = list(group_cols)
    if min_baskets is not None:
        sizes = sizes.where(F.col("n") >= min_baskets)
    upper = (F.col("n").cast("double") * F.lit(float(max_support))) if max_support is not None \
        else F.lit(None).cast("double")
    return sizes.select(*g, "n", support_count_col("n", *factors).alias("min_count"), upper.alias("upper"))


def chunk_of(key: str, num_chunks: int, dtype: str) -> F.Column:
    """Default chunk of a basket: its integer key modulo P, or a hash of any other key."""
    if dtype in ("bigint", "int", "smallint", "tinyint"):
        return F.pmod(F.col(key), F.lit(num_chunks)).cast("int")
    return F.pmod(F.xxhash64(F.col(key)), F.lit(num_chunks)).cast("int")


def chunked_baskets(baskets: DataFrame, num_chunks: int, *, chunk=None, key: str = "basket_id", items: str = "items") -> DataFrame:
    """Baskets ``(chunk_id, key, items)`` with the chunk that each belongs to."""
    if num_chunks < 1:
        raise ValueError("num_chunks must be at least 1")
    if chunk is None:
        chunk = chunk_of(key, num_chunks, dict(baskets.dtypes)[key])
    return baskets.select(chunk.alias("chunk_id"), key, items)


def partition_candidates(baskets: DataFrame, *, num_chunks: int, min_support: float | None = None,
                         min_count: int | None = None, chunk=None, key: str = "basket_id",
                         items: str = "items", max_len: int | None = None, num_items: int | None = None) -> DataFrame:
    """First pass of SON: every chunk mined at ``ceil(min_count / P)``.

    Returns ``(chunk_id, itemset, local_freq)``. Any itemset held by
    ``min_count`` baskets overall reaches the local threshold in some chunk, so
    the union of the chunk results is a complete candidate list. All chunks are
    mined in one run of FP-Growth over items that carry their chunk. ``num_items`` tells
    that items are whole numbers from 0 and below it; if they are few, they are counted on bits instead.
    """
    chunked = chunked_baskets(baskets, num_chunks, chunk=chunk, key=key, items=items)
    minc = resolve_min_count(basket_count(baskets, items) if min_count is None else 0, min_support, min_count)
    found = _grouped_patterns(chunked, -(-minc // num_chunks), "chunk_id", items, max_len, num_items)
    return found.select("chunk_id", "itemset", F.col("freq").alias("local_freq"))


def _grouped_patterns(baskets: DataFrame, min_count: int, group: str, items: str, max_len: int | None,
                      num_items: int | None = None) -> DataFrame:
    """Frequent itemsets of each group, by the method that suits ``max_len``."""
    if max_len is not None and max_len <= SHORT_ITEMSETS:
        return count_itemsets(baskets, Limits(min_count), group_cols=[group], items=items, max_len=max_len)
    found = few_item_patterns(baskets, min_count, group=group, num_items=num_items, items=items) if num_items else None
    if found is None:
        found = frequent_patterns(baskets, min_count, items=items, group=group)
    return found if max_len is None else found.where(F.size("itemset") <= max_len)


def sample_threshold(n: int, s: float, r: float, p: float) -> int:
    """``max(1, ceil(N * s * r * p))``, multiplied in that order."""
    if not 0 < r <= 1:
        raise ValueError("relaxation r must be in (0, 1]")
    return max(1, math.ceil(((float(n) * s) * r) * p))


def sample_candidates(baskets: DataFrame, *, p: float, n_p: int, seed: int, min_support: float,
                      relax: float, key: str = "basket_id", items: str = "items",
                      max_len: int | None = None) -> DataFrame:
    """Mine each sample at the relaxed count ``max(1, ceil(N*s*r*p))``.

    Returns ``(sample_id, itemset, sample_freq)``; ``N`` is the number of all
    baskets, not of the sample.
    """
    n = basket_count(baskets, items)
    t = sample_threshold(n, min_support, relax, p)
    sampled = sample_baskets(baskets.select(key, items), p=p, n_p=n_p, seed=seed, key=key)
    found = _grouped_patterns(sampled, t, "sample_id", items, max_len)
    return found.select("sample_id", "itemset", F.col("freq").alias("sample_freq"))


def sample_negative_border(baskets: DataFrame, *, p: float, n_p: int, seed: int, min_support: float,
                           relax: float, key: str = "basket_id", items: str = "items") -> DataFrame:
    """Per sample, the minimal itemsets below the relaxed threshold.

    An itemset is on the border when fewer than ``t`` of the sample's baskets
    hold it while every proper non-empty subset is held by at least ``t``.
    Single items count when they occur in the sample. Returns
    ``(sample_id, itemset, sample_freq)``, with 0 for itemsets no basket holds.
    """
    n = basket_count(baskets, items)
    t = sample_threshold(n, min_support, relax, p)
    g = ["sample_id"]
    sampled = materialize(sample_baskets(baskets.select(key, items), p=p, n_p=n_p, seed=seed, key=key))
    weighted = materialize(compress(sampled, g, items))
    frequent = materialize(count_itemsets(None, Limits(t), group_cols=g, weighted=weighted))
    singles = (item_counts(weighted, g).where(F.col("freq") < t)
               .select(*g, F.array("item").alias("itemset"), F.col("freq").alias("sample_freq")))
    longest = frequent.agg(F.max(F.size("itemset"))).first()[0] or 0
    border = None
    for k in range(2, longest + 2):
        lower = frequent.where(F.size("itemset") == k - 1).select(*g, "itemset")
        cands = candidates_from(lower, k, g)
        missing = cands.join(frequent.select(*g, "itemset"), g + ["itemset"], "left_anti")
        border = missing if border is None else border.unionByName(missing)
    if border is None:
        release(weighted)
        return singles
    border = cut_lineage(border)[0]
    counted = count_itemsets(None, Limits(1), group_cols=g, allowed=border, prune=False,
                             weighted=weighted)
    multi = (border.join(counted, g + ["itemset"], "left")
             .select(*g, "itemset", F.coalesce(F.col("freq"), F.lit(0).cast("long")).alias("sample_freq")))
    return singles.unionByName(multi)


__all__ = [
    "basket_count", "frequent_items", "support_band_items", "prune_baskets", "extend_candidates",
    "count_support", "merge_candidates", "sample_baskets", "partition_candidates",
    "sample_candidates", "sample_negative_border", "sample_threshold", "support_count",
]
