"""What the operators on embedding vectors share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.cluster import ship_package, stored

LARGEST = 2.0 ** 22  # Times 256, entries below it are 32-bit integers.


def usable(vector: Column | str, *, largest: float = float("inf")) -> Column:
    """Whether a vector is there and all its entries are finite and below ``largest`` in magnitude."""
    v = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(largest)), F.lit(False))), F.lit(False))


def common_length(vectors: DataFrame, vector: str) -> int | None:
    """The length that most vectors have, the larger one if two are equally common."""
    found = vectors.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found["length"] if found else None


def whole_numbers(vector: str, scale: int) -> Column:
    """Every entry times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _fold(batches: Iterable[pa.RecordBatch], merge: Callable) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.to_pylist():
            total = row if total is None else merge(total, row)
    if total is not None:
        yield pa.RecordBatch.from_pylist([total], schema=batch.schema)


def fold(parts: DataFrame, merge: Callable[[dict, dict], dict], *, fan_in: int = 16) -> dict | None:
    """Merge all rows of ``parts`` into one, in rounds of tasks that each take about ``fan_in`` rows.

    Meant for partial results, one from each partition. No task and not the driver ever holds them all.
    """
    ship_package(parts.sparkSession)
    parts = stored(parts, "partial-results")
    left = parts.count()
    while left > 1:
        left = -(-left // fan_in)
        parts = stored(parts.repartition(left).mapInArrow(partial(_fold, merge=merge), parts.schema), "partial-results")
        if left == 1:
            break
        left = parts.count()
    row = parts.first()
    return row.asDict() if row else None
