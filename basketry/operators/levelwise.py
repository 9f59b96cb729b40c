"""Distributed level-wise itemset counting.

This is the counting engine behind the exact miners. It works in three steps,
all of them DataFrame jobs:

1. **Compress.** Baskets become sorted sets and identical sets are merged into
   one row with a weight ``w`` (a partial aggregation, so a basket repeated
   millions of times costs one row per map task).
2. **Prune.** Items that cannot be frequent are removed and the compressed
   baskets are merged again, so later levels only see useful items.
3. **Grow.** Each level keeps, per frequent prefix and compressed basket, the
   *tail* of items after the prefix's last item. Level ``k + 1`` explodes the
   tails, counts the extended itemsets with a partially aggregated ``groupBy``
   and keeps the frequent ones with a semi-join. Only counts cross the
   network; the projected baskets stay where they are.

Every step can be *grouped*: with ``group_cols`` each group (a chunk, a sample,
a store, a week) is mined independently in the same jobs, each with its own
threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.itemsets import drop_one_subsets, item_set
from basketry.functions.thresholds import check_max_len
from basketry.session import BROADCAST_MAX_ROWS, cut_lineage, materialize, release, small_side, stored


class Limits:
    """Frequency bounds for itemsets, either one for all groups or one per group.

    ``min_count``: an itemset is kept when its count is at least this.
    ``upper``: single items are kept only when their count is below this (a
    double, exclusive); it does not apply to larger itemsets.
    ``table``: per-group bounds, a DataFrame with the group columns and the
    columns ``min_count`` (long) and ``upper`` (double, NULL for none).
    """

    def __init__(self, min_count: int | None = None, upper: float | None = None,
                 table: DataFrame | None = None):
        if (min_count is None) == (table is None):
            raise ValueError("give either one min_count or a per-group table")
        self.min_count = min_count
        self.upper = upper
        self.table = materialize(table) if table is not None else None

    def keep(self, counts: DataFrame, group_cols: Sequence[str], *, singles: bool = False,
             freq: str = "freq") -> DataFrame:
        if self.table is None:
            cond = F.col(freq) >= F.lit(self.min_count)
            if singles and self.upper is not None:
                cond = cond & (F.col(freq).cast("double") < F.lit(float(self.upper)))
            return counts.where(cond)
        bounds = self.table.select(*group_cols, F.col("min_count").alias("_min"),
                                   F.col("upper").cast("double").alias("_upper"))
        cond = F.col(freq) >= F.col("_min")
        if singles:
            cond = cond & (F.col("_upper").isNull() | (F.col(freq).cast("double") < F.col("_upper")))
        return counts.join(small_side(bounds), list(group_cols)).where(cond).drop("_min", "_upper")

    def release(self) -> None:
        release(self.table)


def compress(baskets: DataFrame, group_cols: Sequence[str] = (), items: str = "items") -> DataFrame:
    """Distinct item sets with their multiplicity ``w``: ``(group..., items, w)``.

    Empty baskets stay (as one row with an empty array) because they count
    towards the number of baskets; NULL baskets are dropped.
    """
    g = list(group_cols)
    return (baskets.where(F.col(items).isNotNull())
            .select(*g, item_set(items).alias("items"))
            .groupBy(*g, "items").agg(F.count(F.lit(1)).alias("w")))


def compressed(baskets: DataFrame, items: str = "items") -> tuple[DataFrame, int]:
    """Persisted :func:`compress` of all baskets, with their number ``N``.

    One job fills the stored blocks and sums the weights.
    """
    weighted = compress(baskets, (), items).persist()
    return weighted, basket_total(weighted)


def basket_total(weighted: DataFrame) -> int:
    """``N`` of compressed baskets."""
    return weighted.agg(F.sum("w")).first()[0] or 0


def group_sizes(weighted: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """``N`` of each group of compressed baskets: ``(group..., n)``."""
    return weighted.groupBy(*group_cols).agg(F.sum("w").alias("n"))


def item_counts(weighted: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Baskets holding each item: ``(group..., item, freq)``."""
    g = list(group_cols)
    return (weighted.select(*g, F.explode("items").alias("item"), "w")
            .groupBy(*g, "item").agg(F.sum("w").alias("freq")))


def prune_to(weighted: DataFrame, codes: DataFrame, group_cols: Sequence[str] = (),
             rows: int | None = None) -> DataFrame:
    """Keep only items listed in ``codes`` ``(group..., item, code)``, replace them by
    their integer codes, and merge baskets that became equal."""
    g = list(group_cols)
    pruned = (weighted.select(*g, "items", "w", F.explode("items").alias("item"))
              .join(small_side(codes.select(*g, "item", "code"), rows), g + ["item"])
              .groupBy(*g, "items", "w")
              .agg(F.sort_array(F.collect_list("code")).alias("kept")))
    return (pruned.groupBy(*g, F.col("kept").alias("items"))
            .agg(F.sum("w").alias("w")))


def item_codes(singles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Integer codes for the items of ``singles`` ``(group..., itemset=[item], ...)``.

    Codes follow the item order, so code order and item order agree. (Coding
    by descending frequency, as FP-Growth orders items, was measured to be
    much slower on dense chunked data.) There are at most (item occurrences /
    min_count) frequent items, so the numbering window is bounded.
    """
    g = list(group_cols)
    items = singles.select(F.element_at("itemset", 1).alias("item")).distinct()
    numbered = items.select("item", (F.row_number().over(Window.orderBy("item")) - 1).cast("int").alias("code"))
    return singles.select(*g, F.element_at("itemset", 1).alias("item")).join(numbered, "item")


def decode(coded: DataFrame, codes: DataFrame, group_cols: Sequence[str], n_codes: int) -> DataFrame:
    """Map code arrays back to item arrays, sorted by item."""
    g = list(group_cols)
    table = codes.select(F.col("code").alias("_c"), F.col("item").alias("_item")).distinct()
    exploded = coded.select(*g, F.col("itemset").alias("_code"), "freq", F.explode("itemset").alias("_c"))
    return (exploded.join(small_side(table, n_codes), "_c")
            .groupBy(*g, "_code", "freq")
            .agg(F.sort_array(F.collect_list("_item")).alias("itemset"))
            .select(*g, "itemset", "freq"))


def _first_level(weighted: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Projected rows ``(group..., itemset=[x], tail, w)`` for every item ``x``."""
    g = list(group_cols)
    return (weighted.select(*g, "w", "items", F.posexplode("items").alias("pos", "x"))
            .select(*g, F.array("x").alias("itemset"),
                    F.slice("items", F.col("pos") + 2, F.size("items") - F.col("pos") - 1).alias("tail"),
                    "w")
            .where(F.size("tail") > 0))


def _extend(projected: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Grow every prefix by each item of its tail, keeping the rest as new tail."""
    g = list(group_cols)
    return (projected.select(*g, "itemset", "tail", "w", F.posexplode("tail").alias("p", "j"))
            .select(*g, F.concat("itemset", F.array("j")).alias("itemset"),
                    F.slice("tail", F.col("p") + 2, F.size("tail") - F.col("p") - 1).alias("tail"),
                    "w"))


# A round of the search emits at most this many rows (prefix + items of its
# tail) in one job. Once a full enumeration of the remaining tails fits, the
# rest is counted in a single job; no tail longer than ENUMERATE_MAX_TAIL is
# enumerated in full (2^20 rows from one row). MAX_DEPTH bounds how many items
# one round may add.
ENUMERATE_MAX_ROWS = 10_000_000
ENUMERATE_MAX_TAIL = 20
MAX_DEPTH = 4
# A round adds more than one item only while its emitted rows stay below this.
ROUND_MAX_ROWS = 3_000_000


class Projection:
    """Persisted projected rows with the sizes that decide the next round."""

    def __init__(self, df: DataFrame, group_cols: Sequence[str]):
        # Equal (prefix, tail) rows from different baskets are merged, as a
        # prefix tree would share them; the partial aggregation keeps hot rows cheap.
        g = list(group_cols)
        self.df = df.groupBy(*g, "itemset", "tail").agg(F.sum("w").alias("w")).persist()
        t = F.size("tail").cast("double")
        # Rows a round adding up to d items would emit: sum over rows of C(t, 1..d).
        terms = [t, t * (t - 1) / 2, t * (t - 1) * (t - 2) / 6, t * (t - 1) * (t - 2) * (t - 3) / 24]
        row = self.df.agg(F.count(F.lit(1)), F.sum(F.pow(F.lit(2.0), F.size("tail"))),
                          F.max(F.size("tail")), *[F.sum(x) for x in terms]).first()
        self.rows = int(row[0])
        self.full = float(row[1] or 0.0)
        self.longest = int(row[2] or 0)
        cum, self.by_depth = 0.0, []
        for v in row[3:]:
            cum += float(v or 0.0)
            self.by_depth.append(cum)

    def depth(self, remaining: int | None) -> int:
        """Items one round may add: the most that stay within the row budget."""
        cap = MAX_DEPTH if remaining is None else max(1, min(MAX_DEPTH, remaining))
        d = 1
        while d < cap and self.by_depth[d] <= ROUND_MAX_ROWS:
            d += 1
        return d

    def fits_fully(self) -> bool:
        return self.full <= ENUMERATE_MAX_ROWS and self.longest <= ENUMERATE_MAX_TAIL


def _enumerate_rest(projected: DataFrame, group_cols: Sequence[str], max_len: int | None) -> DataFrame:
    """Every prefix extended by every non-empty subset of its tail, with weight.

    Subsets are chosen by the bits of a mask; itemsets stay sorted because the
    tail holds only items after the prefix, in order.
    """
    g = list(group_cols)
    masks = F.expr("sequence(1L, shiftleft(1L, size(tail)) - 1L)")
    chosen = F.expr("filter(tail, (x, i) -> (shiftright(m, i) & 1L) = 1L)")
    rows = (projected.select(*g, "itemset", "tail", "w", F.explode(masks).alias("m"))
            .select(*g, F.concat("itemset", chosen).alias("itemset"), "w"))
    if max_len is not None:
        rows = rows.where(F.size("itemset") <= max_len)
    return rows


def candidates_from(frequent: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Apriori candidates of ``k`` items from the frequent ``(k-1)``-itemsets.

    Two frequent itemsets sharing their first ``k - 2`` items are joined, and a
    candidate is kept only when all of its ``k - 1``-subsets are frequent.
    """
    g = list(group_cols)
    frequent = frequent.where(F.size("itemset") == k - 1)
    side = frequent.select(*g, F.slice("itemset", 1, k - 2).alias("prefix"),
                           F.element_at("itemset", -1).alias("last"))
    a = side.alias("a")
    b = side.select(*g, "prefix", F.col("last").alias("other"))
    joined = a.join(b, g + ["prefix"]).where(F.col("last") < F.col("other"))
    cands = joined.select(*g, F.concat("prefix", F.array("last", "other")).alias("itemset"))
    if k <= 2:
        return cands
    subsets = cands.select(*g, "itemset", F.explode(drop_one_subsets("itemset")).alias("sub"))
    known = frequent.select(*g, F.col("itemset").alias("sub"))
    return (subsets.join(small_side(known), g + ["sub"], "left_semi")
            .groupBy(*g, "itemset").count()
            .where(F.col("count") == k)
            .select(*g, "itemset"))


def count_itemsets(baskets: DataFrame | None, limits: Limits, *, group_cols: Sequence[str] = (),
                   items: str = "items", max_len: int | None = None,
                   allowed: DataFrame | None = None, prune: bool = True,
                   weighted: DataFrame | None = None) -> DataFrame:
    """All itemsets whose count passes ``limits``: ``(group..., itemset, freq)``.

    ``allowed`` restricts the search to the given itemsets ``(group...,
    itemset)``: only their prefixes are grown and only they are returned (this
    is the exact support count of a candidate list). ``prune`` applies the
    Apriori subset check before counting a level of three or more items when
    that level is counted on its own. ``weighted`` may pass baskets already
    compressed by :func:`compress`.

    The result is written to the checkpoint folder before it is returned, so
    later plans start from it and the intermediate blocks can be dropped.
    """
    check_max_len(max_len)
    g = list(group_cols)
    temps: list[DataFrame] = []
    if weighted is None:
        weighted = materialize(compress(baskets, g, items))
        temps.append(weighted)
    result = _count(weighted, limits, g, max_len, allowed, prune, temps)
    result, _ = cut_lineage(result)
    release(*temps)
    return result


def _count(weighted: DataFrame, limits: Limits, g: list[str], max_len: int | None,
           allowed: DataFrame | None, prune: bool, temps: list[DataFrame]) -> DataFrame:
    cands = None
    if allowed is not None:
        cands, n_cands = stored(allowed.select(*g, item_set("itemset").alias("itemset"))
                                .where(F.size("itemset") > 0).distinct())
        temps.append(cands)
        if n_cands == 0:
            return _finish([], None, g, weighted)
        longest = cands.agg(F.max(F.size("itemset"))).first()[0]
        max_len = longest if max_len is None else min(max_len, longest)

    singles = limits.keep(item_counts(weighted, g), g, singles=True)
    if cands is not None:
        used = cands.select(*g, F.explode("itemset").alias("item")).distinct()
        singles = singles.join(small_side(used), g + ["item"], "left_semi")
    singles_level, n_level = stored(singles.select(*g, F.array("item").alias("itemset"), "freq"))
    temps.append(singles_level)
    first = singles_level
    if cands is not None:
        ones = cands.where(F.size("itemset") == 1)
        first = singles_level.join(small_side(ones), g + ["itemset"], "left_semi")
    if max_len == 1 or n_level == 0:
        return first

    if max_len == 2 and cands is None and len(g) < 2:
        few = _few_items(singles_level)
        if few is not None:
            return first.unionByName(limits.keep(_count_pairs(weighted, few, g), g))
    n_singles = n_level
    codes = item_codes(singles_level, g)
    prefixes = None
    if cands is not None:
        prefixes, _ = stored(_coded_prefixes(cands, codes, g, n_level))
        temps.append(prefixes)
    proj = Projection(_first_level(prune_to(weighted, codes, g, rows=n_level), g), g)
    temps.append(proj.df)
    levels: list[DataFrame] = []
    level, k = singles_level, 1
    while proj.rows > 0 and (max_len is None or k < max_len):
        remaining = None if max_len is None else max_len - k
        if proj.fits_fully():
            rest = _enumerate_rest(proj.df, g, max_len)
            if prefixes is not None:
                rest = rest.join(small_side(prefixes.select(*g, "itemset")), g + ["itemset"], "left_semi")
            levels.append(limits.keep(rest.groupBy(*g, "itemset").agg(F.sum("w").alias("freq")), g))
            break
        depth = proj.depth(remaining)
        grown, step = [], proj.df
        for j in range(1, depth + 1):
            step = _extend(step, g)
            if prefixes is not None:
                step = step.join(small_side(prefixes.select(*g, "itemset")), g + ["itemset"], "left_semi")
            elif prune and depth == 1 and k + 1 >= 3:
                # |C_k| <= |L_{k-1}|^2 / 2 bounds the broadcast without counting it.
                nexts = candidates_from(level, k + 1, g)
                side = F.broadcast(nexts) if n_level * n_level // 2 <= BROADCAST_MAX_ROWS else nexts
                step = step.join(side, g + ["itemset"], "left_semi")
            grown.append(step)
        union = grown[0]
        for more in grown[1:]:
            union = union.unionByName(more)
        counts = union.groupBy(*g, "itemset").agg(F.sum("w").alias("freq"))
        level, n_level = cut_lineage(limits.keep(counts, g))
        if n_level == 0:
            break
        levels.append(level)
        k += depth
        if max_len is not None and k >= max_len:
            break
        deepest = level.where(F.size("itemset") == k).select(*g, "itemset")
        nxt = Projection(grown[-1].where(F.size("tail") > 0)
                         .join(small_side(deepest, n_level), g + ["itemset"], "left_semi"), g)
        release(proj.df)
        proj = nxt
        temps.append(proj.df)
    if not levels:
        return first
    coded = _finish(levels, prefixes, g, weighted)
    return first.unionByName(decode(coded, codes, g, n_singles))


# Pairs of up to this many items are counted in a table of all of them; a task holds as many tables as this.
TABLE_MAX_ITEMS = 400
TABLES_IN_TASK = 128


def _few_items(singles: DataFrame) -> pa.Array | None:
    """The distinct items of ``singles``, if they are few texts or numbers, with whole counts that doubles can hold."""
    if dict(singles.dtypes)["itemset"] not in ("array<string>", "array<int>", "array<bigint>"):
        return None
    items = singles.select(F.element_at("itemset", 1).alias("item")).distinct().limit(TABLE_MAX_ITEMS + 1).toArrow()["item"].combine_chunks()
    whole = dict(singles.dtypes)["freq"] == "bigint" and singles.agg(F.max("freq")).first()[0] < 2 ** 53
    return items.sort() if whole and len(items) <= TABLE_MAX_ITEMS else None


def _count_pairs(weighted: DataFrame, items: pa.Array, g: list[str]) -> DataFrame:
    """``(group..., itemset, freq)`` of all pairs of ``items`` that occur, added up in each task before they are shuffled."""
    n = len(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict = {}

        def filled() -> Iterator[pa.RecordBatch]:
            for key, table in tables.items():
                a, b = np.nonzero(np.triu(table, 1))
                groups = [pa.array([key], kind).take(pa.array(np.zeros(len(a), int))) for kind in kinds]
                yield pa.record_batch([*groups, pa.array(a.astype("int32")), pa.array(b.astype("int32")), pa.array(table[a, b].astype("int64"))],
                                      [*g, "a", "b", "freq"])
            tables.clear()

        for batch in batches:
            kinds = [batch[c].type for c in g]
            code = pc.fill_null(pc.index_in(batch["items"].flatten(), value_set=items), -1).to_numpy()
            row = np.repeat(np.arange(len(batch)), pc.fill_null(pc.list_value_length(batch["items"]), 0).to_numpy())
            held = np.zeros((len(batch), n), "float64")
            held[row[code >= 0], code[code >= 0]] = 1
            weight = batch["w"].to_numpy()
            keys = batch[g[0]].dictionary_encode("encode") if g else None
            which = keys.indices.to_numpy() if g else np.zeros(len(batch), int)
            for at in np.unique(which):
                rows = which == at
                key = keys.dictionary[int(at)].as_py() if g else None
                if key not in tables and len(tables) == TABLES_IN_TASK:
                    yield from filled()
                tables[key] = tables.get(key, 0) + held[rows].T @ (held[rows] * weight[rows, None])
        if tables:
            yield from filled()

    kinds = dict(weighted.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in g), "a int, b int, freq long"])
    grouped = weighted.dropna(subset=g) if g else weighted
    found = grouped.select(*g, "items", "w").mapInArrow(count, schema).groupBy(*g, "a", "b").agg(F.sum("freq").alias("freq"))
    names = weighted.sparkSession.createDataFrame(pa.table({"code": pa.array(range(n), pa.int32()), "item": items}))
    for side in "ab":
        found = found.join(F.broadcast(names.select(F.col("code").alias(side), F.col("item").alias(f"item_{side}"))), side)
    return found.select(*g, F.sort_array(F.array("item_a", "item_b")).alias("itemset"), "freq")


def _coded_prefixes(cands: DataFrame, codes: DataFrame, g: list[str], n_codes: int) -> DataFrame:
    """Prefixes ``(group..., itemset, k, full)`` of the candidates written in codes.

    Candidates holding an item without a code cannot reach the threshold and
    are dropped; prefixes follow code order, the order itemsets grow in.
    """
    exploded = cands.select(*g, F.col("itemset").alias("_cand"), F.explode("itemset").alias("item"))
    coded = (exploded.join(small_side(codes.select(*g, "item", "code"), n_codes), g + ["item"])
             .groupBy(*g, "_cand")
             .agg(F.sort_array(F.collect_list("code")).alias("_codes"))
             .where(F.size("_codes") == F.size("_cand")))
    return (coded.select(*g, "_codes", F.explode(F.sequence(F.lit(1), F.size("_codes"))).alias("k"))
            .select(*g, F.slice("_codes", 1, F.col("k")).alias("itemset"), "k",
                    (F.col("k") == F.size("_codes")).alias("full"))
            .groupBy(*g, "itemset", "k").agg(F.max("full").alias("full")))


def _finish(levels: list[DataFrame], prefixes: DataFrame | None, g: list[str],
            weighted: DataFrame, item_type: str | None = "items") -> DataFrame:
    if not levels:
        if item_type is None:
            return None
        out = weighted.select(*g, F.col("items").alias("itemset"), F.col("w").alias("freq")).where(F.lit(False))
    else:
        out = levels[0]
        for lv in levels[1:]:
            out = out.unionByName(lv)
    if prefixes is not None:
        full = prefixes.where("full").select(*g, "itemset")
        out = out.join(small_side(full), g + ["itemset"], "left_semi")
    return out
