"""Spark's parallel FP-Growth by absolute counts, for one set of baskets or for many at once."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import item_set
from basketry.session import is_stored, materialize, release


def frequent_patterns(baskets: DataFrame, min_count: int, *, items: str = "items", group: str | None = None,
                      num_partitions: int | None = None) -> DataFrame:
    """Itemsets held by at least ``min_count`` baskets: ``(itemset, freq)``, stored.

    With ``group`` the baskets of each value of that column are mined on their own, all in
    one run: every item carries its group, so itemsets never mix groups. The result
    then starts with the group column.
    """
    held = item_set(items)
    if group is not None:
        held = F.transform(held, lambda x: F.struct(F.col(group).alias("group"), x.alias("item")))
    data = baskets.where(F.col(items).isNotNull()).select(held.alias("items"))
    own = not is_stored(baskets)
    if own:  # the algorithm reads them three times
        data = materialize(data)
    n = data.count()
    # FPGrowth keeps counts >= ceil(minSupport * rows); half a basket below the
    # wanted count makes that ceiling land exactly on it.
    fpg = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / max(n, 1)), minConfidence=1.0)
    if num_partitions:
        fpg = fpg.setNumPartitions(num_partitions)
    found = fpg.fit(data).freqItemsets.where(F.col("freq") >= min_count)
    if group is None:
        found = found.select(F.sort_array("items").alias("itemset"), "freq")
    else:
        found = found.select(F.col("items")[0]["group"].alias(group),
                             F.sort_array(F.transform("items", lambda x: x["item"])).alias("itemset"), "freq")
    found = materialize(found)
    if own:
        release(data)
    return found
