"""What itemsets and rules say for prices and promotions: what bundles earn, which
products to recommend to a card, and which rules hold all year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.containment import holding_baskets
from basketry.plans import receipts
from basketry.session import materialize, small_side
from basketry.sources.tables import read_table


def earning_baskets(lines: DataFrame) -> DataFrame:
    """``(basket_id, items, sold)``: a receipt's products, and what each of them earned there.

    ``sold`` holds structs ``(product_id, amount)``. Re-sent copies of a line count once;
    returns and voids do not count.
    """
    # Dealt out by receipt once; the three groupings below need no shuffle of their own.
    own = (receipts.counting_lines(lines).select("receipt_id", "line_no", "product_id", "quantity", "unit_price")
           .repartition("receipt_id").dropDuplicates(["receipt_id", "line_no"]))
    return (own.groupBy("receipt_id", "product_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("amount"))
            .groupBy(F.col("receipt_id").alias("basket_id"))
            .agg(F.sort_array(F.collect_list(F.struct("product_id", "amount"))).alias("sold"))
            .select("basket_id", F.col("sold.product_id").alias("items"), "sold"))


def itemset_revenue(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Add to ``(itemset, freq)`` what the itemset's products earned in the baskets that hold all of them."""
    own = F.filter("sold", lambda s: F.array_contains("itemset", s["product_id"]))
    earned = F.aggregate(own, F.lit(0.0), lambda total, s: total + s["amount"])
    total = baskets.select(F.explode("sold.amount").alias("amount")).agg(F.sum("amount")).first()[0]
    share = F.col("revenue") / F.lit(total) if total else F.lit(None).cast("double")
    return (holding_baskets(baskets, itemsets).groupBy("itemset", "freq").agg(F.sum(earned).alias("revenue"))
            .withColumn("revenue_share", share))


def bundle_revenue(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """What each product combination in at least 1% of receipts brings in, and its share of all revenue."""
    baskets = materialize(earning_baskets(read_table(spark, tables_dir, "receipt_lines")))
    found = receipts.itemsets(baskets, min_support)
    return itemset_revenue(baskets, found.where(F.size("itemset") >= 2))


def recommend(owned: DataFrame, rules: DataFrame, *, key: str) -> DataFrame:
    """``(key, product_id, confidence, rank)``: what rules predict from the products a key owns and it lacks.

    ``owned`` is ``(key, items)``, ``rules`` has ``antecedent``, ``consequent`` and
    ``confidence``; only rules for a single product recommend it. Of several rules for a
    product the most confident counts. Rank 1 is the best recommendation, ties go to the smaller id.
    """
    single = (rules.where(F.size("consequent") == 1)
              .select("antecedent", F.element_at("consequent", 1).alias("product_id"), "confidence"))
    predicted = (holding_baskets(owned.select(key, "items"), single, itemset="antecedent")
                 .where(~F.array_contains("items", F.col("product_id")))
                 .groupBy(key, "product_id").agg(F.max("confidence").alias("confidence")))
    best_first = Window.partitionBy(key).orderBy(F.desc("confidence"), "product_id")
    return predicted.withColumn("rank", F.row_number().over(best_first))


def card_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each loyalty card has not bought yet and the rules between products predict, best first."""
    rules = materialize(receipts.association_rules(spark, tables_dir))
    cards = (receipts.counting_lines(read_table(spark, tables_dir, "receipt_lines")).where(F.col("loyalty_card").isNotNull())
             .groupBy("loyalty_card").agg(F.collect_set("product_id").alias("items")))
    labels = materialize(read_table(spark, tables_dir, "product_catalog").select("product_id", "label"))
    return (recommend(materialize(cards), rules, key="loyalty_card").join(small_side(labels), "product_id", "left")
            .select("loyalty_card", "product_id", "label", "confidence", "rank"))


def stable_rules(baskets: DataFrame, rules: DataFrame, periods: list, *, period: str, min_confidence: float) -> DataFrame:
    """Rules that reach ``min_confidence`` in every one of ``periods``, with their lowest and highest confidence."""
    rules = materialize(rules.select("antecedent", "consequent", F.array_sort(F.concat("antecedent", "consequent")).alias("both")))
    sets = rules.select(F.explode(F.array("antecedent", "both")).alias("itemset")).distinct()
    counts = materialize(holding_baskets(baskets.where(F.col(period).isin(periods)).select(period, "items"), sets)
                         .groupBy(period, "itemset").count())
    held = counts.select(F.col("itemset").alias("both"), period, F.col("count").alias("f_both"))
    given = counts.select(F.col("itemset").alias("antecedent"), period, F.col("count").alias("f_given"))
    return (rules.join(held, "both").join(given, ["antecedent", period])
            .groupBy("antecedent", "consequent")
            .agg(F.min(F.col("f_both") / F.col("f_given")).alias("min_confidence"),
                 F.max(F.col("f_both") / F.col("f_given")).alias("max_confidence"), F.count("*").alias("_periods"))
            .where((F.col("_periods") == len(periods)) & (F.col("min_confidence") >= F.lit(float(min_confidence))))
            .drop("_periods"))


def rule_stability(spark: SparkSession, tables_dir: str, *, min_confidence: float = 0.3, year: int = 2014) -> DataFrame:
    """Rules between products whose confidence reaches 30% in all four quarters."""
    rules = receipts.association_rules(spark, tables_dir, min_confidence=min_confidence)
    quarterly = materialize(receipts.quarterly_baskets(read_table(spark, tables_dir, "receipt_lines"), year))
    return stable_rules(quarterly, rules, [1, 2, 3, 4], period="quarter", min_confidence=min_confidence)
