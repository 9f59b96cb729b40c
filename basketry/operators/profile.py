"""Profiling baskets: item frequencies and the spread of lengths and frequencies.

Profiling counts an item repeated within a basket each time it occurs (unlike
mining, which treats baskets as sets). Medians are exact: of an even number of
values the floor of the mean of the two middle ones. Standard deviation and
variance are the sample ones and NULL for a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import item_set
from basketry.operators.candidates import ranked_items
from basketry.session import materialize


def item_occurrences(baskets: DataFrame, *, items: str = "items", as_sets: bool = False) -> DataFrame:
    """``(item, freq)``: occurrences of each item over all baskets.

    With ``as_sets`` a repeated item counts once per basket, so ``freq`` is the
    number of baskets holding it.
    """
    col = item_set(items) if as_sets else F.filter(F.col(items), lambda x: x.isNotNull())
    return (baskets.select(F.explode(col).alias("item"))
            .groupBy("item").agg(F.count(F.lit(1)).alias("freq")))


def item_frequencies(baskets: DataFrame, *, items: str = "items", as_sets: bool = False,
                     base: int = 1) -> DataFrame:
    """``(item, freq, rank)`` with ``rank`` from ``base`` by freq descending, then item."""
    return ranked_items(materialize(item_occurrences(baskets, items=items, as_sets=as_sets)), base=base)


def spread(col: Column | str, stem: str) -> list[Column]:
    """Mean, exact floor-median, sample standard deviation and variance of a
    column, named ``avg_<stem>``, ``median_<stem>``, ``stddev_<stem>``, ``var_<stem>``."""
    c = F.col(col) if isinstance(col, str) else col
    return [
        F.avg(c).cast("double").alias(f"avg_{stem}"),
        F.floor(F.median(c)).cast("long").alias(f"median_{stem}"),
        F.stddev_samp(c).cast("double").alias(f"stddev_{stem}"),
        F.var_samp(c).cast("double").alias(f"var_{stem}"),
    ]


def basket_length_stats(baskets: DataFrame, *, items: str = "items", as_sets: bool = False,
                        stem: str = "length") -> DataFrame:
    """One row: ``num_baskets`` and the spread of basket lengths."""
    arr = item_set(items) if as_sets else F.filter(F.col(items), lambda x: x.isNotNull())
    lengths = baskets.where(F.col(items).isNotNull()).select(F.size(arr).alias("length"))
    return lengths.agg(F.count(F.lit(1)).alias("num_baskets"), *spread("length", stem))


def item_frequency_stats(baskets: DataFrame, *, items: str = "items", as_sets: bool = True,
                         stem: str = "frequency", count_name: str = "num_items") -> DataFrame:
    """One row: the number of distinct items and the spread of their frequencies."""
    freqs = item_occurrences(baskets, items=items, as_sets=as_sets)
    return freqs.agg(F.count(F.lit(1)).alias(count_name), *spread("freq", stem))


def dataset_profile(baskets: DataFrame, dataset: str, *, items: str = "items") -> DataFrame:
    """One report row: basket count and length spread, distinct items and
    frequency spread, repeats within a basket counted each time."""
    data = materialize(baskets.select(items))
    lengths = basket_length_stats(data, items=items, stem="basket_length") \
        .withColumn("dataset", F.lit(dataset))
    freqs = item_frequency_stats(data, items=items, as_sets=False, stem="item_frequency") \
        .withColumn("dataset", F.lit(dataset))
    return lengths.join(freqs, "dataset").select(
        "dataset", "num_baskets", "avg_basket_length", "median_basket_length", "stddev_basket_length",
        "var_basket_length", "num_items", "avg_item_frequency", "median_item_frequency",
        "stddev_item_frequency", "var_item_frequency")
