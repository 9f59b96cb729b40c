"""Approximate counts with bounded error, for inputs too large to count exactly.

* Heavy items use mergeable Misra-Gries summaries: every partition keeps at
  most ``ceil(1/eps)`` counters, each undercounting by at most ``eps`` times the
  partition's occurrences, so the summed summaries undercount by at most
  ``eps * M`` overall, whatever the order and partitioning.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna sketch).
* Distinct counts use Spark's ``approx_count_distinct`` (HyperLogLog++).
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.itemsets import item_set
from basketry.session import materialize

# Task functions of this module travel with the job, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _misra_gries(batches, counters: int):
    summary = pd.Series(dtype="int64")
    total = 0
    for pdf in batches:
        values = pdf["item"].dropna()
        total += len(values)
        if len(values) == 0:
            continue
        summary = summary.add(values.value_counts(), fill_value=0)
        if len(summary) > counters:
            cut = summary.nlargest(counters + 1).iloc[-1]
            summary = summary[summary > cut] - cut
    out = pd.DataFrame({"item": summary.index.astype("int64"), "cnt": summary.to_numpy().astype("int64")})
    out["total"] = 0
    yield pd.concat([out, pd.DataFrame({"item": [None], "cnt": [0], "total": [total]})],
                    ignore_index=True).astype({"item": "Int64", "cnt": "int64", "total": "int64"})


def heavy_items(occurrences: DataFrame, *, phi: float, eps: float, item: str = "item") -> DataFrame:
    """Items occurring at least ``phi * M`` times, with estimates within ``eps * M``.

    ``occurrences`` has one row per occurrence of an integer item. Every item
    with ``c >= phi*M`` is returned, none with ``c < (phi-eps)*M``, and
    ``c - eps*M <= est_freq <= c``. Returns ``(item, est_freq)``.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    counters = math.ceil(1.0 / eps)
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("cnt", T.LongType()),
                           T.StructField("total", T.LongType())])
    parts = occurrences.select(F.col(item).cast("long").alias("item")) \
        .mapInPandas(lambda it: _misra_gries(it, counters), schema)
    merged = materialize(parts.groupBy("item").agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total")))
    m = merged.where(F.col("item").isNull()).select("total").first()
    total = int(m[0]) if m and m[0] is not None else 0
    floor = (phi - eps) * total
    return (merged.where(F.col("item").isNotNull() & (F.col("cnt").cast("double") >= F.lit(floor))
                         & (F.col("cnt") > 0))
            .select("item", F.col("cnt").alias("est_freq")))


def approx_length_quantiles(baskets: DataFrame, levels: list[float], *, items: str = "items",
                            accuracy: int = 10_000) -> DataFrame:
    """``(q, length)``: approximate quantiles of basket length (rank error about 1/accuracy)."""
    qs = F.array(*[F.lit(float(q)) for q in levels])
    est = baskets.where(F.col(items).isNotNull()).agg(
        F.percentile_approx(F.size(item_set(items)), qs, accuracy).alias("v"))
    return (est.select(F.arrays_zip(qs.alias("q"), F.col("v").alias("length")).alias("z"))
            .select(F.explode("z").alias("z"))
            .select(F.col("z.q").cast("double").alias("q"), F.col("z.length").cast("long").alias("length")))


def approx_distinct(baskets: DataFrame, source: str, *, items: str = "items", rsd: float = 0.01) -> DataFrame:
    """``(source, est_distinct)``: HyperLogLog estimate of distinct items."""
    return (baskets.select(F.explode(F.col(items)).alias("item"))
            .agg(F.approx_count_distinct("item", rsd).alias("est_distinct"))
            .select(F.lit(source).alias("source"), F.col("est_distinct").cast("long")))
