"""Approximate nearest neighbours through learned partitions.

A graph links each vector of a sample to its nearest ones and is cut into parts of equal size with
few links between them. A small neural network learns to tell from a vector in which parts its neighbours
are. It gives every row of the table its part, and sends each query to the most probable ones, as many as
are needed to find the wanted share of the sample's own neighbours. There all rows are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.cluster import ship_package, stored
from basketry.llm.vectors import common_length, matrix, usable


def nearest_in_sample(queries: np.ndarray, sample: np.ndarray, k: int, block: int = 512) -> np.ndarray:
    """Places of each query's ``k`` largest inner products in the sample, which may hold the query itself at the same place."""
    found = []
    for at in range(0, len(queries), block):
        near = queries[at:at + block] @ sample.T
        if queries is sample:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        found.append(np.argpartition(-near, k - 1, 1)[:, :k])
    return np.concatenate(found)


def cut_graph(links: np.ndarray, parts: int, rng: np.random.Generator, *, rounds: int = 30, slack: float = 0.05) -> np.ndarray:
    """The part of each node, for parts of nearly equal size with few of the ``links`` between them.

    ``links[k]`` are the neighbours of node ``k``. Starts from random parts of equal size; in each round nodes move to
    the part where most of their neighbours are, those that gain most first, as far as there is room.
    """
    n = len(links)
    part = rng.permutation(np.arange(n) % parts)
    room = int(np.ceil(n / parts * (1 + slack)))
    source = np.concatenate([np.repeat(np.arange(n), links.shape[1]), links.ravel()])
    target = np.concatenate([links.ravel(), np.repeat(np.arange(n), links.shape[1])])
    for _ in range(rounds):
        votes = np.bincount(source * parts + part[target], minlength=n * parts).reshape(n, parts)
        sizes = np.bincount(part, minlength=parts)
        best = votes.argmax(1)
        gain = votes[np.arange(n), best] - votes[np.arange(n), part]
        moved = 0
        for k in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if rng.random() < 0.7 and sizes[best[k]] < room:
                sizes[part[k]] -= 1
                sizes[best[k]] += 1
                part[k] = best[k]
                moved += 1
        if not moved:
            break
    return part


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that tells in which parts a vector's neighbours probably are."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Logarithms of the parts' probabilities, but for a constant in each row."""
        return np.maximum(x @ self.hidden + self.hidden_bias, 0) @ self.out + self.out_bias

    def part(self, x: np.ndarray) -> np.ndarray:
        """The part that a vector itself is kept in."""
        return self.scores(x).argmax(1)

    def parts_to_search(self, x: np.ndarray, probes: int) -> np.ndarray:
        return np.argsort(-self.scores(x), 1, kind="stable")[:, :probes]


def learn_router(x: np.ndarray, wanted: np.ndarray, rng: np.random.Generator, *, width: int = 128, epochs: int = 30, batch: int = 256,
                 rate: float = 3e-3, decay: float = 1e-4) -> Router:
    """Fit the network to the share of each part (``wanted``) in a vector's neighbours, by Adam."""
    size = np.sqrt((x * x).sum(1).mean())  # learned from vectors of length 1 on average
    x = x / size
    weights = [rng.normal(0, np.sqrt(2 / x.shape[1]), (x.shape[1], width)), np.zeros(width), np.zeros((width, wanted.shape[1])), np.zeros(wanted.shape[1])]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // batch)):
            inner = x[rows] @ weights[0] + weights[1]
            active = np.maximum(inner, 0)
            raised = active @ weights[2] + weights[3]
            raised = np.exp(raised - raised.max(1, keepdims=True))
            error = (raised / raised.sum(1, keepdims=True) - wanted[rows]) / len(rows)
            back = (error @ weights[2].T) * (inner > 0)
            step += 1
            for w, a, b, g in zip(weights, first, second, (x[rows].T @ back, back.sum(0), active.T @ error, error.sum(0)), strict=True):
                a += 0.1 * (g + decay * w - a)
                b += 0.001 * (g * g - b)
                w -= rate * (1 - epoch / epochs) * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return Router(weights[0] / size, *weights[1:])


def fit_router(sample: np.ndarray, *, parts: int = 32, links: int = 10, target: float = 0.95, seed: int = 0) -> tuple[Router, int]:
    """A router for the vectors of ``sample``, and to how many parts it must send a query.

    An eighth of the sample is kept from learning. The parts to search are as many as it takes for those vectors to
    find ``target`` of their 20 nearest in the sample.
    """
    rng = np.random.default_rng(seed)
    sample = sample[rng.permutation(len(sample))]
    tests = len(sample) // 8
    known = sample[tests:]
    parts = max(1, min(parts, len(known) // 16))
    if parts == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1
    near = nearest_in_sample(known, known, links)
    part = cut_graph(near, parts, rng)
    wanted = np.zeros((len(known), parts))
    np.add.at(wanted, (np.arange(len(known))[:, None], part[near]), 1 / links)
    router = learn_router(known, wanted, rng)
    held = router.part(known)[nearest_in_sample(sample[:tests], known, min(20, len(known)))]
    turn = np.argsort(router.parts_to_search(sample[:tests], parts), 1)  # when each part is searched
    found = np.bincount(np.take_along_axis(turn, held, 1).ravel(), minlength=parts).cumsum() / held.size
    return router, int(np.argmax(found >= target)) + 1


def _route(batches: Iterator[pa.RecordBatch], router: Router, probes: int | None) -> Iterator[pa.RecordBatch]:
    """Add the part that each row is kept in, or with ``probes`` the parts to search for it."""
    for batch in batches:
        x = matrix(batch.column(1), len(router.hidden)).astype(float)
        parts = pa.array(router.part(x), pa.int32()) if probes is None else pa.array(list(router.parts_to_search(x, probes)), pa.list_(pa.int32()))
        yield pa.record_batch([*batch.columns, parts], names=["id", "v", "part"])


def _compare(queries: pa.Table, rows: pa.Table, k: int, block: int = 256) -> pa.Table:
    """Each query's ``k`` nearest of ``rows``."""
    found = []
    if len(rows) and len(queries):
        width = len(rows["v"][0])
        ids, x = rows["id"].to_numpy(), matrix(rows["v"].combine_chunks(), width).astype(float)
        asked, q = queries["id"].to_numpy(), matrix(queries["v"].combine_chunks(), width).astype(float)
        prints = queries["print"].to_numpy()
        for at in range(0, len(q), block):
            part = slice(at, at + block)
            near = q[part] @ x.T
            slack = 1e-12 * width * np.abs(near).max()  # a product of matrices may round equal vectors differently
            near[asked[part, None] == ids] = -np.inf
            last = -np.partition(-near, min(k, len(ids)) - 1, 1)[:, min(k, len(ids)) - 1]
            query, row = np.nonzero((near >= last[:, None] - slack) & (near > -np.inf))
            score = (q[part][query] * x[row]).sum(1)
            order = np.lexsort((ids[row], -score, query))
            query, row, score = query[order], row[order], score[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            found.append((asked[part][query[kept]], prints[part][query[kept]], ids[row[kept]], score[kept]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
    return pa.table(dict(zip(("query_id", "print", "vec_id", "score"), columns, strict=True)))


def _blocks(sizes: dict[int, int], most: int) -> dict[int, int]:
    return {part: -(-n // most) for part, n in sizes.items()}


def nearest_neighbours(vectors: DataFrame, is_query, *, k: int = 20, parts: int = 32, fit_rows: int = 8192, target: float = 0.95,
                       block_rows: int = 16384, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows found with the largest inner products, for every row where ``is_query``.

    Ranks count from 1, and of equal scores the smaller id comes first. A query does not find rows with its own id.
    Partitions are learned from ``fit_rows`` rows, drawn by a hash; all rows are indexed and all of a searched part are
    compared. ``target`` is the share of true neighbours wanted; it decides how many of the ``parts`` are searched. Rows
    without an id take no part, nor do vectors that are NULL, zero, of another length than most, or have entries that are NULL
    or not finite. Without two usable rows the result is empty.

    Parts are compared in blocks of at most about ``block_rows`` rows, so no task holds a large part whole.
    """
    spark = vectors.sparkSession
    columns = "query_id long, print long, vec_id long, score double"
    rows = vectors.where(F.col(vec_id).isNotNull() & usable(vector, largest=1e150) & F.exists(vector, lambda x: x != 0))
    width = common_length(rows, vector)
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    ship_package(spark)
    rows = rows.where(F.size(vector) == width).select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("asks"))
    sample = rows.select("v").orderBy(F.xxhash64("id"), "id").limit(fit_rows).toArrow()
    router, probes = fit_router(matrix(sample["v"].combine_chunks(), width).astype(float), parts=parts, target=target)

    kind = rows.schema["v"].dataType.simpleString()
    # Of equal vectors only those with the k + 1 smallest ids can be among anyone's nearest. Spark sorts out the others before the shuffle.
    first = Window.partitionBy("v").orderBy("id")
    index = (rows.select("id", "v").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).select("id", "v")
             .mapInArrow(partial(_route, router=router, probes=None), f"id long, v {kind}, part int"))
    asked = (rows.where("asks").select("id", "v").distinct()
             .mapInArrow(partial(_route, router=router, probes=probes), f"id long, v {kind}, part array<int>")
             .select("id", "v", F.xxhash64("v").alias("print"), F.explode("part").alias("part")))
    index, asked = stored(index, "indexed-vectors"), stored(asked, "routed-queries")

    def dealt(df: DataFrame, own: str, other: str, many: dict, others: dict) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        count = lambda blocks: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair]), F.col("part")), F.lit(0))
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.greatest(count(many), F.lit(1))).cast("int"))
                .withColumn(other, F.explode(F.when(count(others) > 0, F.sequence(F.lit(0), count(others) - 1)))))

    in_index, in_asked = ({r["part"]: r["count"] for r in df.groupBy("part").count().collect()} for df in (index, asked))
    if not in_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    row_blocks, query_blocks = _blocks(in_index, block_rows), _blocks(in_asked, block_rows)
    keys = ["part", "row_block", "query_block"]
    found = (dealt(asked, "query_block", "row_block", query_blocks, row_blocks).groupBy(*keys)
             .cogroup(dealt(index, "row_block", "query_block", row_blocks, query_blocks).groupBy(*keys))
             .applyInArrow(partial(_compare, k=k), columns))
    best = Window.partitionBy("query_id", "print").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
