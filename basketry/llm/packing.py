"""Packing documents into sequences of bounded length: vector best fit.

Every sequence has three capacities: tokens, documents, and attention cost (the
sum of the squared lengths). Pieces go, longest first, to the open sequence
that they fit best under all three. Pieces of one length are interchangeable, so
the search runs over how many pieces there are of each length (at most one
number per token of capacity) and places whole runs of them at once: its cost
does not depend on the number of documents, and it sees the corpus as a whole.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.cluster import ship_package, stored
from basketry.llm.token_ids import TEXTS_AT_ONCE, encoder

# Pieces of one length are numbered in groups of about this size, so that a frequent length spreads over many tasks.
NUMBERED_TOGETHER = 20_000


def best_fit(counts: dict[int, int], capacities: tuple[int, int, int], weights: tuple[float, float, float],
             score: str = "norm") -> pd.DataFrame:
    """Place ``counts[length]`` pieces of each length.

    Returns runs of places ``(length, rank, n, sequence, per_sequence, offset)``:
    the ``n`` pieces of that length from ``rank`` on go to the sequences from
    ``sequence`` on, ``per_sequence`` to each, the first of them at ``offset``.
    ``score`` selects the sequence that leaves the smallest weighted norm of what
    remains (``norm``), or whose free capacities point most in the direction of
    the piece's demands (``dot``). Ties go to the sequence opened first.
    """
    limit, weight = np.array(capacities, float), np.array(weights, float)
    free = np.empty((0, 3))  # of each run of like sequences: free capacities, first sequence, how many
    first, many = np.empty(0, np.int64), np.empty(0, np.int64)
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        demand = np.array([length, 1, length * length], float)
        if (demand > limit).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacities")
        while left:
            fits = np.flatnonzero((free >= demand).all(axis=1))
            if len(fits):
                rest = free[fits] / limit
                if score == "dot":
                    value = -(rest * demand / limit * weight).sum(axis=1) / np.sqrt((rest**2 * weight).sum(axis=1))
                else:
                    value = ((rest - demand / limit) ** 2 * weight).sum(axis=1)
                at = fits[np.argmin(value)]
            else:
                per = int((limit // demand).min())
                free, at = np.vstack([free, limit]), len(free)
                first, many = np.append(first, opened), np.append(many, -(-left // per))
                opened += int(many[at])
            per = int(min((free[at] // demand).min(), left))
            used = int(min(many[at], left // per))
            runs.append((length, rank, used * per, int(first[at]), per, int(limit[0] - free[at][0])))
            if used < many[at]:  # the others stay as they are
                free = np.vstack([free, free[at]])
                first, many = np.append(first, first[at] + used), np.append(many, many[at] - used)
            many[at] = used
            free[at] = free[at] - per * demand
            rank, left = rank + used * per, left - used * per
        open_ones = free[:, 0] >= 1
        free, first, many = free[open_ones], first[open_ones], many[open_ones]
    return pd.DataFrame(runs, columns=["length", "rank", "n", "sequence", "per_sequence", "offset"])


def _places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]], before: np.ndarray,
            runs: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Places of pieces given by length, group and number there; ``before`` counts those of the length in earlier groups."""
    table = {k: v.to_numpy() for k, v in runs.sort_values(["length", "rank"]).items()}
    span = int(before.max(initial=0) + runs["n"].max()) + 1 if len(runs) else 1
    keys = table["length"] * span + table["rank"]
    for length, group, number in batches:
        rank = before[group] + number - 1
        run = np.searchsorted(keys, length * span + rank, "right") - 1
        at = rank - table["rank"][run]
        per = table["per_sequence"][run]
        yield pd.DataFrame({"sequence_id": table["sequence"][run] + at // per,
                            "offset": table["offset"][run] + at % per * length})


def pack(pieces: DataFrame, *, order: tuple[str, ...], max_tokens: int = 1024, max_documents: int | None = None,
         max_attention: int | None = None, weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
         score: str = "norm") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``max_tokens``.

    ``order`` names columns that tell the pieces apart; equal rows get places of
    their own. Without ``max_documents`` and ``max_attention`` the number of
    tokens is the only bound. Offsets in a sequence run from 0 without gaps. An
    empty table gives an empty table. Columns named ``sequence_id`` or ``offset``
    are replaced; others are kept.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    kept = stored(pieces.withColumn("_hash", F.xxhash64(*order)), "pieces")
    sizes = np.zeros(max_tokens + 1, np.int64)
    found = kept.groupBy("length").count().toPandas()  # at most one row per token of capacity
    sizes[found["length"].to_numpy(int)] = found["count"]
    groups = np.maximum(1, -(-sizes // NUMBERED_TOGETHER))
    first = np.cumsum(groups) - groups
    of_length = lambda values: F.get(F.lit(values.tolist()), F.col("length").cast("int"))
    kept = kept.withColumn("_group", of_length(first) + F.pmod("_hash", of_length(groups)))
    # One row for each NUMBERED_TOGETHER pieces, and only of lengths that have more.
    split = kept.where(of_length(groups) > 1).groupBy("_group").count().toPandas()
    counts = np.zeros(groups.sum(), np.int64)
    counts[split["_group"].to_numpy(int)] = split["count"]
    before = np.cumsum(counts) - counts
    before -= np.repeat(before[first], groups)
    totals = {int(n): int(sizes[n]) for n in np.flatnonzero(sizes)}
    runs = best_fit(totals, (max_tokens, max_documents or max_tokens, max_attention or max_tokens**2), weights, score)

    def places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        yield from _places(batches, before, runs)

    lookup = F.pandas_udf(places, "sequence_id long, offset long")
    number = F.row_number().over(Window.partitionBy("_group").orderBy(*order))
    return (kept.withColumn("_number", number)
            .withColumn("_place", lookup("length", "_group", "_number"))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def _cut(batches: Iterator[pa.RecordBatch], definition: str, end_id: int, max_tokens: int) -> Iterator[pa.RecordBatch]:
    tool = encoder(definition, "<u4")
    for whole in batches:
        for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
            batch = whole.slice(at, TEXTS_AT_ONCE)
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), tool.encode(batch.column(1), end_id).to_pylist()):
                n = len(ids) // 4
                cuts = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
                rows += [(doc, k, a, b - a, ids[4 * a:4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"])


def token_pieces(docs: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int = 1024,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids with ``end_id``, cut where too long.

    A document of up to ``max_tokens`` ids is one piece. Of a longer one, the
    first piece has what is over and all others are full. A NULL text counts as
    empty: one piece of the end id. ``ids`` are little-endian unsigned 32-bit numbers.
    """
    ship_package(docs.sparkSession)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_cut, definition=definition, end_id=end_id, max_tokens=max_tokens),
                        "doc_id long, piece int, start long, length long, ids binary"))


def packing_plan(docs: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int = 1024) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids in place of the ids."""
    pieces = token_pieces(docs, tokenizer_file, end_id=end_id, max_tokens=max_tokens)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                order=("doc_id", "piece", "ids_crc32"), max_tokens=max_tokens)


def packed_sequences(docs: DataFrame, tokenizer_file: str, *, end_id: int, max_tokens: int = 1024) -> DataFrame:
    """The packed pieces with their ids, to be read sequence by sequence."""
    pieces = token_pieces(docs, tokenizer_file, end_id=end_id, max_tokens=max_tokens)
    return pack(pieces, order=("doc_id", "piece", "ids"), max_tokens=max_tokens)
