"""The retail receipt feed: product baskets per receipt and what is bought together.

A receipt line counts when its product is known (``product_id`` not NULL) and
it was sold (``quantity > 0``): returns, voids and re-sent copies of a line
add nothing to a basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.thresholds import resolve_min_count
from basketry.operators import candidates as C
from basketry.operators import condense, mining, profile, sketches
from basketry.operators.containment import count_holding
from basketry.operators.levelwise import compressed
from basketry.session import materialize, small_side
from basketry.sources import sinks
from basketry.sources.tables import read_table

SAMPLING = dict(p=0.2, n_p=3, seed=42, min_support=0.05, relax=0.8)


def counting_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))


def baskets_from_lines(lines: DataFrame) -> DataFrame:
    """One basket per receipt with a counting line: its distinct products, ascending."""
    return (counting_lines(lines)
            .groupBy(F.col("receipt_id").alias("basket_id"))
            .agg(F.sort_array(F.collect_set("product_id")).alias("items")))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(baskets_from_lines(_lines(spark, tables_dir)))


def receipt_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One product basket per receipt."""
    return baskets_from_lines(_lines(spark, tables_dir))


def item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets holding each product, ranked from 1 commonest first."""
    return profile.item_frequencies(_baskets(spark, tables_dir), as_sets=True, base=1)


def basket_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of receipt baskets and the spread of their lengths."""
    return profile.basket_length_stats(_baskets(spark, tables_dir), as_sets=True)


def frequent_items(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Products in at least 1% of receipts, ranked from 0."""
    return C.frequent_items(_baskets(spark, tables_dir), min_support=min_support)


def support_band_items(spark: SparkSession, tables_dir: str, *, min_support: float = 0.005,
                       max_support: float = 0.5) -> DataFrame:
    """Products between 0.5% (inclusive) and 50% (exclusive) of receipts, ranked from 0."""
    return C.support_band_items(_baskets(spark, tables_dir), min_support=min_support, max_support=max_support)


def prune_baskets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Every receipt basket with only its frequent products, commonest first."""
    baskets = _baskets(spark, tables_dir)
    ranked = C.frequent_items(baskets, min_support=min_support)
    return C.prune_baskets(baskets, ranked)


def _frequent_pairs(baskets: DataFrame, min_support: float) -> DataFrame:
    found = mining.fp_growth(baskets, min_support=min_support, max_len=2)
    return found.where(F.size("itemset") == 2).select("itemset")


def extend_candidates(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Candidate triples: unions of two frequent receipt pairs sharing an item."""
    return C.extend_candidates(_frequent_pairs(_baskets(spark, tables_dir), min_support))


def count_support(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Exact support of the candidate triples, keeping those in 1% of receipts."""
    baskets = _baskets(spark, tables_dir)
    cands = materialize(C.extend_candidates(_frequent_pairs(baskets, min_support)))
    return C.count_support(baskets, cands, min_support=min_support)


def partition_candidates(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01,
                         num_chunks: int = 4) -> DataFrame:
    """Itemsets frequent within a chunk (``receipt_id mod 4``) at the proportional threshold."""
    return C.partition_candidates(_baskets(spark, tables_dir), num_chunks=num_chunks, min_support=min_support)


def merge_candidates(spark: SparkSession, tables_dir: str, *, max_len: int = 3) -> DataFrame:
    """Distinct chunk candidates of at most three products."""
    return C.merge_candidates(partition_candidates(spark, tables_dir), max_len=max_len)


def sample_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three seeded 20% samples of the receipt baskets."""
    return C.sample_baskets(_baskets(spark, tables_dir), p=SAMPLING["p"], n_p=SAMPLING["n_p"],
                            seed=SAMPLING["seed"])


def sample_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets of each sample at the relaxed threshold."""
    return C.sample_candidates(_baskets(spark, tables_dir), **SAMPLING)


def sample_negative_border(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, the minimal itemsets just below the relaxed threshold."""
    return C.sample_negative_border(_baskets(spark, tables_dir), **SAMPLING)


def sampled_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated-sampling mining of receipts at 5%."""
    return mining.sampled_mining(_baskets(spark, tables_dir), **SAMPLING)


def border_check(baskets: DataFrame, *, p: float, n_p: int, seed: int, min_support: float,
                 relax: float) -> DataFrame:
    """Per sample: border size, border itemsets frequent over all baskets, and
    whether the sample proves the sampled result complete."""
    border = materialize(C.sample_negative_border(baskets, p=p, n_p=n_p, seed=seed,
                                                  min_support=min_support, relax=relax))
    weighted, n = compressed(baskets)
    minc = resolve_min_count(n, min_support, None)
    found = C.count_support(baskets, border.select("itemset").distinct(), min_count=minc)
    flagged = border.join(found.select("itemset", F.lit(1).alias("hit")), "itemset", "left")
    per_sample = (flagged.groupBy("sample_id")
                  .agg(F.count(F.lit(1)).alias("border"),
                       F.count("hit").alias("border_frequent")))
    samples = baskets.sparkSession.range(n_p).select(F.col("id").cast("int").alias("sample_id"))
    return (samples.join(per_sample, "sample_id", "left")
            .select("sample_id", F.coalesce("border", F.lit(0)).cast("long").alias("border"),
                    F.coalesce("border_frequent", F.lit(0)).cast("long").alias("border_frequent"))
            .withColumn("complete", F.col("border_frequent") == 0))


def sampled_mining_border_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any sample's negative border proves the sampled result complete."""
    return border_check(_baskets(spark, tables_dir), **SAMPLING)


def sampled_mining_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per itemset length: exact itemsets at 5%, how many sampling found, and false reports."""
    baskets = _baskets(spark, tables_dir)
    exact = materialize(mining.fp_growth(baskets, min_support=SAMPLING["min_support"]))
    sampled = materialize(mining.sampled_mining(baskets, **SAMPLING))
    e = exact.select("itemset", F.lit(1).alias("e"))
    s = sampled.select("itemset", F.lit(1).alias("s"))
    both = e.join(s, "itemset", "full").withColumn("k", F.size("itemset").cast("int"))
    per_k = both.groupBy("k").agg(F.count("e").alias("exact"),
                                 F.sum(F.when(F.col("e").isNotNull() & F.col("s").isNotNull(), 1)
                                       .otherwise(0)).cast("long").alias("found"),
                                 F.sum(F.when(F.col("e").isNull(), 1).otherwise(0)).cast("long")
                                 .alias("false_reports"))
    return (per_k.where(F.col("exact") > 0)
            .select("k", "exact", "found", (F.col("found") / F.col("exact")).alias("recall"), "false_reports"))


def sampled_mining_until_complete(spark: SparkSession, tables_dir: str, *, max_rounds: int = 10) -> DataFrame:
    """Sampled mining with seeds 42, 43, ... until a sample's border proves completeness."""
    baskets = _baskets(spark, tables_dir)
    params = dict(SAMPLING)
    result = None
    for rnd in range(max_rounds):
        params["seed"] = SAMPLING["seed"] + rnd
        check = border_check(baskets, **params)
        complete = check.where("complete").limit(1).count() > 0
        result = (mining.sampled_mining(baskets, **params)
                  .withColumn("round", F.lit(rnd).cast("int"))
                  .withColumn("complete", F.lit(complete)))
        if complete:
            break
    return result


def small_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Frequent products, pairs and triples of receipts."""
    return mining.small_itemsets(_baskets(spark, tables_dir), min_support=min_support)


def itemsets(baskets: DataFrame, min_support: float = 0.01) -> DataFrame:
    return mining.fp_growth(baskets, min_support=min_support)


def receipt_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Products bought together in at least 1% of receipts."""
    return itemsets(_baskets(spark, tables_dir), min_support)


def approx_frequent_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01,
                             eps: float = 0.001) -> DataFrame:
    """Frequent receipt itemsets with counts at most ``eps * N`` too low, from chunks mined on their own."""
    return mining.approx_itemsets(_baskets(spark, tables_dir), min_support=min_support, eps=eps)


def department_baskets(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """One basket per receipt: the catalog departments of its counting lines."""
    depts = materialize(catalog.select("product_id", F.col("department").alias("item")))
    return (counting_lines(lines).select("receipt_id", "product_id")
            .join(small_side(depts), "product_id")
            .groupBy(F.col("receipt_id").alias("basket_id"))
            .agg(F.sort_array(F.collect_set("item")).alias("items")))


def department_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.1) -> DataFrame:
    """Store departments shopped together in at least 10% of receipts."""
    baskets = department_baskets(_lines(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))
    return mining.fp_growth(baskets, min_support=min_support)


def label_itemsets(found: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """Add catalog labels (NULL for unknown ids, same order as the ids) and support."""
    labels = materialize(catalog.select(F.col("product_id").alias("item"), "label"))
    exploded = found.select("itemset", "freq", F.posexplode("itemset").alias("pos", "item"))
    joined = exploded.join(small_side(labels), "item", "left")
    return (joined.groupBy("itemset", "freq")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "label"))).alias("_l"))
            .select("itemset", F.transform("_l", lambda x: x["label"]).alias("labels"), "freq",
                    (F.col("freq") / F.lit(float(n))).alias("support")))


def labeled_receipt_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """Frequent receipt itemsets with product labels and support, for people to read."""
    baskets = _baskets(spark, tables_dir)
    n = C.basket_count(baskets)
    return label_itemsets(itemsets(baskets, min_support), read_table(spark, tables_dir, "product_catalog"), n)


def write_item_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``item,count`` lines in rank order, the content of the frequency file."""
    return sinks.item_frequency_lines(item_frequencies(spark, tables_dir))


def write_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt itemsets as text lines in the list, tuple and tabbed styles."""
    return sinks.itemset_lines(receipt_itemsets(spark, tables_dir))


def itemset_size_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt itemsets by length: how many and their count range."""
    return condense.itemset_size_summary(receipt_itemsets(spark, tables_dir))


def association_rules(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01,
                      min_confidence: float = 0.3) -> DataFrame:
    """Rules between receipt product sets with confidence and lift."""
    baskets = _baskets(spark, tables_dir)
    n = C.basket_count(baskets)
    found = materialize(itemsets(baskets, min_support))
    return condense.association_rules(found, n, min_confidence=min_confidence)


def maximal_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent receipt itemsets without a frequent superset."""
    return condense.maximal_itemsets(materialize(receipt_itemsets(spark, tables_dir)))


def closed_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent receipt itemsets without a superset of the same count."""
    return condense.closed_itemsets(materialize(receipt_itemsets(spark, tables_dir)))


def top_k_itemsets(spark: SparkSession, tables_dir: str, *, k: int = 20) -> DataFrame:
    """The twenty product combinations (two or more items) in the most receipts."""
    return condense.top_k_itemsets(_baskets(spark, tables_dir), k=k, min_size=2)


def store_itemsets(spark: SparkSession, tables_dir: str, *, min_baskets: int = 20,
                   min_support: float = 0.05, max_len: int = 2) -> DataFrame:
    """Per store with enough receipts: products and pairs in at least 5% of its receipts."""
    lines = _lines(spark, tables_dir)
    stores = lines.groupBy(F.col("receipt_id").alias("basket_id")).agg(F.min("store_id").alias("store_id"))
    baskets = baskets_from_lines(lines).join(stores, "basket_id")
    return mining.grouped_itemsets(baskets, ["store_id"], min_support=min_support, max_len=max_len,
                                   min_baskets=min_baskets)


def store_itemsets_by_channel(spark: SparkSession, tables_dir: str, *, min_support: float = 0.05,
                              max_len: int = 2) -> DataFrame:
    """Per sales channel: products and pairs in at least 5% of its receipts.

    A receipt belongs to every channel that one of its lines names.
    """
    lines = _lines(spark, tables_dir)
    named = lines.where(F.col("channel").isNotNull()).select(F.col("receipt_id").alias("basket_id"), "channel").distinct()
    return mining.grouped_itemsets(baskets_from_lines(lines).join(named, "basket_id"), ["channel"],
                                   min_support=min_support, max_len=max_len)


def _baskets_by_start(lines: DataFrame, period) -> DataFrame:
    """Receipt baskets tagged with ``period`` of the receipt's earliest line time."""
    starts = lines.groupBy(F.col("receipt_id").alias("basket_id")).agg(F.min("ts").alias("start"))
    return baskets_from_lines(lines).join(starts.select("basket_id", period(F.col("start")).alias("period")),
                                          "basket_id")


def windowed_pair_counts(spark: SparkSession, tables_dir: str, *, min_support: float = 0.02) -> DataFrame:
    """Per week (from Monday), product pairs in at least 2% of that week's receipts."""
    baskets = _baskets_by_start(_lines(spark, tables_dir), lambda ts: F.to_date(F.date_trunc("week", ts)))
    found = mining.grouped_itemsets(baskets.withColumnRenamed("period", "week_start"), ["week_start"],
                                    min_support=min_support, max_len=2)
    return found.where(F.size("itemset") == 2).select("week_start", "itemset", "freq")


def _quarter_in(year: int):
    def quarter(ts):
        return F.when(F.year(ts) == year, F.quarter(ts))
    return quarter


def quarterly_baskets(lines: DataFrame, year: int) -> DataFrame:
    """Receipt baskets of one year with the ``quarter`` they began in."""
    return (_baskets_by_start(lines, _quarter_in(year)).where(F.col("period").isNotNull())
            .withColumnRenamed("period", "quarter"))


def itemset_support_drift(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01,
                          year: int = 2014) -> DataFrame:
    """Support of each itemset frequent in some quarter, for all four quarters."""
    baskets = materialize(quarterly_baskets(_lines(spark, tables_dir), year))
    tracked = materialize(mining.grouped_itemsets(baskets, ["quarter"], min_support=min_support)
                          .select("itemset").distinct())
    quarters = F.explode(F.array(*[F.lit(q) for q in (1, 2, 3, 4)])).alias("quarter")
    grid = tracked.select("itemset", quarters)
    counts = count_holding(baskets, grid, group_cols=["quarter"])
    sizes = materialize(baskets.groupBy("quarter").agg(F.count(F.lit(1)).alias("n")))
    return (grid.join(counts, ["quarter", "itemset"], "left").join(small_side(sizes), "quarter", "left")
            .select("itemset", F.col("quarter").cast("int").alias("quarter"),
                    F.coalesce("freq", F.lit(0)).cast("long").alias("freq"),
                    F.when(F.coalesce("n", F.lit(0)) > 0, F.coalesce("freq", F.lit(0)) / F.col("n"))
                    .otherwise(F.lit(0.0)).alias("support")))


QUALITY_KINDS = ("null_product", "unknown_product", "return", "void", "repeat", "late")


def line_quality(lines: DataFrame, catalog: DataFrame, *, late_hours: int = 24) -> DataFrame:
    """Problem lines of the receipt feed by kind: ``(kind, lines, receipts)``."""
    known = materialize(catalog.select("product_id").distinct())
    tagged = lines.join(small_side(known.withColumn("_known", F.lit(True))), "product_id", "left")
    late = F.col("loaded_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
    flags = F.array(
        F.when(F.col("product_id").isNull(), F.lit("null_product")),
        F.when(F.col("product_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("quantity") < 0, F.lit("return")),
        F.when(F.col("quantity") == 0, F.lit("void")),
        F.when(late, F.lit("late")))
    simple = (tagged.select("receipt_id", F.explode(F.filter(flags, lambda k: k.isNotNull())).alias("kind"))
              .withColumn("n", F.lit(1).cast("long")))
    # Dealt by key first: hardly any line repeats, so counting before the shuffle would hold a whole input split in memory.
    repeats = (lines.repartition(*lines.columns).groupBy(*lines.columns).count().where(F.col("count") > 1)
               .select("receipt_id", F.lit("repeat").alias("kind"), (F.col("count") - 1).alias("n")))
    per_kind = (simple.unionByName(repeats).groupBy("kind")
                .agg(F.sum("n").alias("lines"), F.countDistinct("receipt_id").alias("receipts")))
    kinds = lines.sparkSession.createDataFrame([(k,) for k in QUALITY_KINDS], "kind string")
    return (kinds.join(per_kind, "kind", "left")
            .select("kind", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                    F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts")))


def receipt_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the feed's problem lines by kind, to watch its health."""
    return line_quality(_lines(spark, tables_dir), read_table(spark, tables_dir, "product_catalog"))


def approx_basket_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of receipt basket length."""
    return sketches.approx_length_quantiles(_baskets(spark, tables_dir), [0.5, 0.9, 0.99])

