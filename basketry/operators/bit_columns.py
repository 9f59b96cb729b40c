"""Frequent itemsets of a few items, counted on bits.

For every item, a column of bits tells which baskets hold it. As many baskets hold an
itemset as there are bits that the columns of its items share. Each level of longer itemsets
is one pass over these columns, which take a bit for each basket and item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize, release

# More items, or more itemsets than this, are left to FP-Growth.
MAX_ITEMS = 64
MAX_ITEMSETS = 20_000


def _bit_columns(baskets: DataFrame, group: str, num_items: int, items: str) -> DataFrame:
    """``(group, bits)``: for a part of a group's baskets, the columns of all items one after another."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.list_value_length(batch[items]), 0).to_numpy(zero_copy_only=False)
            held = np.zeros((num_items, len(batch)), bool)
            held[batch[items].flatten().to_numpy(), np.repeat(np.arange(len(batch)), sizes)] = True
            keys = batch[group].dictionary_encode("encode")
            which = keys.indices.to_numpy()
            bits = [np.packbits(held[:, which == at], axis=1).tobytes() for at in range(len(keys.dictionary))]
            yield pa.record_batch([keys.dictionary, pa.array(bits, pa.binary())], [group, "bits"])

    return baskets.select(group, items).mapInArrow(pack, f"`{group}` {dict(baskets.dtypes)[group]}, bits binary")


def _count(columns: DataFrame, group: str, num_items: int, itemsets: list[tuple[int, ...]]) -> DataFrame:
    """``(group, at, freq)``: how many baskets of each group hold the itemset at each place of the list."""
    wanted = np.array(itemsets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            kind = batch[group].type
            for key, bits in zip(batch[group].to_pylist(), batch["bits"].to_pylist()):
                column = np.frombuffer(bits, "uint8").reshape(num_items, -1)
                shared = column[wanted[:, 0]]
                for item in wanted.T[1:]:
                    shared &= column[item]
                totals[key] = totals.get(key, 0) + np.bitwise_count(shared).sum(axis=1, dtype="int64")
        for key, freq in totals.items():
            yield pa.record_batch([pa.array([key] * len(freq), kind), pa.array(np.arange(len(freq), dtype="int32")), pa.array(freq)],
                                  [group, "at", "freq"])

    return (columns.mapInArrow(count, f"`{group}` {dict(columns.dtypes)[group]}, at int, freq long")
            .groupBy(group, "at").agg(F.sum("freq").alias("freq")))


def _longer(frequent: set[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Itemsets of one more item, all of whose subsets are frequent."""
    lasts = defaultdict(list)
    for found in sorted(frequent):
        lasts[found[:-1]].append(found[-1])
    joined = (start + pair for start, ends in lasts.items() for pair in combinations(ends, 2))
    return [s for s in joined if all(s[:i] + s[i + 1:] in frequent for i in range(len(s) - 2))]


def few_item_patterns(baskets: DataFrame, min_count: int, *, group: str, num_items: int, items: str = "items") -> DataFrame | None:
    """Itemsets held by at least ``min_count`` baskets of a group: ``(group, itemset, freq)``.

    Items are whole numbers from 0 and below ``num_items``. None if there are too many items or itemsets for this method.
    """
    if not 0 < num_items <= MAX_ITEMS:
        return None
    columns = materialize(_bit_columns(baskets, group, num_items, items))
    rows: list[tuple] = []
    level: list[tuple[int, ...]] = [(item,) for item in range(num_items)]
    while level and len(rows) + len(level) <= MAX_ITEMSETS:
        kept = _count(columns, group, num_items, level).where(F.col("freq") >= min_count).collect()
        rows += [(row[group], list(level[row["at"]]), row["freq"]) for row in kept]
        level = _longer({level[row["at"]] for row in kept})
    release(columns)
    if level:
        return None
    groups, itemsets, freqs = zip(*rows) if rows else ((), (), ())
    kinds = dict(baskets.dtypes)
    found = pa.table({group: pa.array(groups), "itemset": pa.array(itemsets, pa.list_(pa.int64())), "freq": pa.array(freqs, pa.int64())})
    return (baskets.sparkSession.createDataFrame(found)
            .select(F.col(group).cast(kinds[group]).alias(group), F.col("itemset").cast(kinds[items]).alias("itemset"), "freq"))
