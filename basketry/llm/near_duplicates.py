"""Documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with equal shingles are joined first, so copies cost nothing further on.
2. MinHash bands put similar texts into common buckets. In a bucket, texts are
   compared with a few leaders, a few MinHash values at a time; a pair is dropped as
   soon as the posterior probability that it reaches the similarity it needs falls
   below a tolerance. What is left ties texts into loose groups.
3. Inside the loose groups every pair is verified on the whole shingle sets, in
   blocks, so that large groups spread over many tasks and no pair becomes a row.

A text within 0.1 of a leader leads no group itself. Jaccard distance obeys the triangle
inequality, so what is linked to such a text is near its leader too, and the bound for
leaders is wider by as much: leaders lose no link that a direct comparison would keep.
A pair at exactly 0.8 misses all 32 bands of 5 values with a probability of 3 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.cluster import keep_between_tasks, ship_package, stored
from basketry.llm.components import components

WORDS = 5
BANDS, ROWS = 32, 5
VALUES = BANDS * ROWS
AT_ONCE = 16  # MinHash values compared before pairs are judged again
NEAR_LEADER = 0.9  # estimated similarity from which a text follows a leader; at least 0.8 in truth
BLOCK = 256  # texts of a loose group that are verified together
KEPT_WORDS = 250_000
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, VALUES, dtype=np.uint32)
PLACES = _random.integers(0, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
MIXERS = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


WORD_HASHES = WordHashes()


def shingles(text: str) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles, in lower case; a shorter text is one shingle."""
    words = text.lower().split()
    hashes = np.fromiter(map(WORD_HASHES.__getitem__, words), np.uint64, len(words))
    if 0 < len(words) < WORDS:
        hashes = np.r_[hashes, np.zeros(WORDS - len(words), np.uint64)]
    n = len(hashes) - WORDS + 1
    if n < 1:
        return np.empty(0, np.uint64)
    mixed = sum((hashes[k:k + n] * PLACES[k] for k in range(1, WORDS)), hashes[:n] * PLACES[0])
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def minhashes(hashes: np.ndarray) -> np.ndarray:
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (FACTORS[:, None] * short[None, at:at + 2048] + SHIFTS[:, None]).min(axis=1))
    return least


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keep_between_tasks(WORD_HASHES)
    for batch in batches:
        prints, bytes_, keys = [], [], []
        for text in batch.column(1).to_pylist():
            found = shingles(text or "")
            if not len(found):
                prints.append(None), bytes_.append(None), keys.append(None)
                continue
            least = minhashes(found)
            bands = (least.reshape(BANDS, ROWS).astype(np.uint64) * MIXERS).sum(axis=1, dtype=np.uint64)
            prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            bytes_.append(least.astype(np.uint8).tobytes())
            keys.append((bands ^ (bands >> np.uint64(31))).view(np.int64))
        yield pa.record_batch([batch.column(0), pa.array(prints, pa.binary()), pa.array(bytes_, pa.binary()),
                               pa.array(keys, pa.list_(pa.int64()))], names=["doc_id", "print", "values", "bands"])


@lru_cache(maxsize=8)
def least_matches(similarity: float, tolerance: float) -> np.ndarray:
    """For each number of values compared, the matches below which a pair is dropped.

    The prior of the similarity is uniform; single bytes also match by chance once in 256.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    match = np.log(grid + (1 - grid) / 256), np.log((1 - grid) * 255 / 256)
    least = np.zeros(VALUES + 1, int)
    for n in range(1, VALUES + 1):
        m = np.arange(n + 1)[:, None]
        weight = m * match[0] + (n - m) * match[1]
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        least[n] = np.argmax(weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1) >= tolerance)
    return least


def surviving(one: np.ndarray, others: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``others`` that may be similar enough to ``one`` (a row, or one for each), and their matches."""
    left, matches = np.arange(len(others)), np.zeros(len(others), int)
    for at in range(0, VALUES, AT_ONCE):
        part = slice(at, at + AT_ONCE)
        matches = matches + (others[left, part] == (one[part] if one.ndim == 1 else one[left, part])).sum(axis=1)
        keep = matches >= least[at + AT_ONCE]
        left, matches = left[keep], matches[keep]
    return left, matches


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of rows with equal ``keys``, from sorted batches, and where groups begin.

    A ``rep`` that repeats in its group is left out.
    """
    held: list[pa.RecordBatch] = []

    def changes(table: pa.Table, names: list[str]) -> np.ndarray:
        new = np.zeros(table.num_rows, bool)
        new[:1] = True
        for name in names:
            column = table.column(name).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return new

    def starts(table: pa.Table) -> np.ndarray:
        return np.flatnonzero(changes(table, keys))

    def distinct(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        new = changes(table, [*keys, "rep"])
        table = table if new.all() else table.filter(pa.array(new))
        return table, starts(table)

    for batch in batches:
        if not batch.num_rows:
            continue
        same = held and all(held[-1].column(k)[-1] == batch.column(k)[-1] for k in keys)
        held.append(batch)
        if same:
            continue
        table = pa.Table.from_batches(held)
        last = int(starts(table)[-1])
        if last:
            yield distinct(table.slice(0, last))
        held = table.slice(last).combine_chunks().to_batches()
    if held:
        yield distinct(pa.Table.from_batches(held))


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    join = lambda x: pa.array(np.concatenate(x) if x else np.empty(0, np.int64), pa.int64())
    return pa.record_batch([join(a), join(b)], names=["a", "b"])


def _tie_buckets(batches: Iterator[pa.RecordBatch], similarity: float, tolerance: float) -> Iterator[pa.RecordBatch]:
    direct, wide = least_matches(similarity, tolerance), least_matches(2 * similarity - 1, tolerance)
    for table, starts in _whole_groups(batches, ["band"]):
        ids = table.column("rep").to_numpy()
        values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint8).reshape(-1, VALUES)
        sizes = np.diff(np.r_[starts, len(ids)])
        first = starts[sizes == 2]
        left, _ = surviving(values[first], values[first + 1], direct)
        a, b = [ids[first[left] + 1]], [ids[first[left]]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            own, group = ids[start:start + size], values[start:start + size]
            leads, tied = np.ones(size, bool), np.arange(size)
            for k in range(size):
                if leads[k] and tied.any():  # once all are tied together, more comparisons change nothing
                    left, matches = surviving(group[k], group, wide)
                    leads[left[matches >= NEAR_LEADER * VALUES]] = False
                    joined = np.unique(tied[left])
                    tied[np.isin(tied, joined)] = joined[0]
            a.append(own[tied != np.arange(size)]), b.append(own[tied[tied != np.arange(size)]])
        yield _edges(a, b)


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many shingles each two of the sets share."""
    sizes = [len(s) for s in sets]
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), np.float64), 1 << 14
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (low, low + width))
        part = np.zeros((len(sets), width), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        common += part @ part.T
    common[np.diag_indices(len(sets))] = sizes
    return common


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    keep_between_tasks(WORD_HASHES)
    for table, starts in _whole_groups(batches, ["loose", "low", "high"]):
        ids, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
        crossing = pc.not_equal(table.column("low"), table.column("high")).to_numpy()
        block, links, root = table.column("block").to_numpy(), np.zeros(len(ids), np.int64), ids.copy()
        for a, b in zip(starts, np.r_[starts[1:], len(ids)]):
            common = common_shingles([shingles(t) for t in table.column("text").slice(a, b - a).to_pylist()])
            size = np.diag(common)
            linked = common >= similarity * (size[:, None] + size - common) - 1e-9
            np.fill_diagonal(linked, False)
            if crossing[a]:
                linked &= block[a:b, None] != block[a:b]
            links[a:b] = linked @ copies[a:b]
            own = ids[a:b]
            while True:  # the least id among the linked, until none changes
                least = np.minimum(own, np.where(linked, own, np.iinfo(np.int64).max).min(axis=1))
                if (least == own).all():
                    break
                own = least
            root[a:b] = own
        yield pa.record_batch([pa.array(ids), pa.array(links), pa.array(root)], names=["rep", "links", "root"])


def near_duplicates(docs: DataFrame, *, similarity: float = 0.8, tolerance: float = 1e-6, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every document.

    Documents linked directly or through others form a class, named by its least
    id; ``n_links`` is the number of other documents with the ``similarity``. Words
    are what white space parts, in lower case. Texts of one to four words are linked
    only to equal ones. NULL and empty texts are linked to nothing, nor are rows without
    an id, whose class is NULL. Rows that repeat an id and its text count as copies; if
    texts differ under one id, one of them is compared and all share its class.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = rows.withColumn("text", F.when(F.col("doc_id").isNotNull(), F.col("text")))
    sketches = stored(named.mapInArrow(_sketch, "doc_id long, print binary, values binary, bands array<long>"), "sketches")
    texts = stored(sketches.where("print IS NOT NULL").groupBy("print").agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")),
                   "texts")

    # Most bands have one text; the values go only where there is something to compare.
    firsts = sketches.join(texts.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select(F.col("doc_id").alias("rep"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1").select("band")
    buckets = (banded.join(shared, "band").join(firsts.select(F.col("doc_id").alias("rep"), "values"), "rep")
               .repartition(parts, "band").sortWithinPartitions("band", "rep"))

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _tie_buckets(batches, similarity, tolerance)

    loose = stored(components(buckets.mapInArrow(tie, "a long, b long")), "groups")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    groups = (loose.join(loose.groupBy("root").agg(F.count("*").alias("size")), "root")
              .select(F.col("node").alias("rep"), F.col("root").alias("loose"), blocks.alias("blocks"),
                      F.pmod(F.xxhash64("node"), blocks).cast("int").alias("block"))
              .join(texts.select("rep", "copies"), "rep"))
    pairs = (groups.join(rows, F.col("rep") == F.col("doc_id"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("loose", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "rep", "block",
                     "copies", "text")
             .repartition(parts, "loose", "low", "high").sortWithinPartitions("loose", "low", "high", "rep"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _verify(batches, similarity)

    verified = stored(pairs.mapInArrow(verify, "rep long, links long, root long"), "links")
    classes = components(verified.select(F.col("rep").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "rep")
    links = verified.groupBy("rep").agg(F.sum("links").alias("links"))
    known = stored(texts.join(classes, "rep", "left").join(links, "rep", "left")
                   .select("print", F.coalesce("root", "rep").alias("class_id"),
                           (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return (sketches.select("doc_id", "print").join(known, "print", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def drop_near_duplicates(docs: DataFrame, *, similarity: float = 0.8) -> DataFrame:
    """One document of each class, that with the least id, with all its columns."""
    gone = near_duplicates(docs, similarity=similarity).where("doc_id != class_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")
