"""Which baskets hold which itemsets, without comparing every basket with every itemset.

Each itemset waits at its rarest item. Only baskets with that item meet it, and
are then checked for its other items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import item_set
from basketry.session import materialize, small_side, stored


def holding_baskets(baskets: DataFrame, itemsets: DataFrame, *, itemset: str = "itemset", items: str = "items",
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """One row for each basket and itemset that it holds, with the columns of both.

    With ``group_cols`` baskets are compared with itemsets of their own group only.
    Empty and NULL itemsets match nothing. Baskets are shuffled only if the itemsets are
    too many to broadcast.
    """
    g = list(group_cols)
    sets = materialize(itemsets.withColumn("_set", item_set(itemset)).where(F.size("_set") > 0))
    parts = sets.select("_set", F.explode("_set").alias("_item")).distinct()
    rarity = (baskets.select(F.explode(F.array_distinct(items)).alias("_item"))
              .join(parts.select("_item"), "_item", "left_semi").groupBy("_item").count())
    # An itemset with an item that no basket has finds fewer counts than it has items.
    rarest = (parts.join(rarity, "_item")
              .groupBy("_set").agg(F.min(F.struct("count", "_item")).alias("_least"), F.count("*").alias("_known"))
              .where(F.col("_known") == F.size("_set")).select("_set", F.col("_least._item").alias("_item")))
    waiting, n = stored(sets.join(rarest, "_set"))
    return (baskets.withColumn("_item", F.explode(F.array_distinct(items)))
            .join(small_side(waiting, n), [*g, "_item"])
            .where(F.size(F.array_except("_set", items)) == 0)
            .drop("_item", "_set"))


def count_holding(baskets: DataFrame, itemsets: DataFrame, *, items: str = "items", group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., itemset, freq)``: the number of baskets that hold each of the distinct ``itemsets``, where there is one."""
    keys = [*group_cols, "itemset"]
    return (holding_baskets(baskets.select(*group_cols, items), itemsets.select(*keys), items=items, group_cols=group_cols)
            .groupBy(*keys).agg(F.count("*").alias("freq")))
