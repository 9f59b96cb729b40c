"""Binary token files: frequency-ranked ids in a byte-aligned variable-length code.

Ids are replaced by their rank in the corpus, commonest first, so that common
ids take one byte. Each document is stored as its control bytes (two bits for
the length of each number, four numbers to a byte) followed by its data bytes.
A file ends with an index of its documents::

    document blocks | doc_id int64[n] | has_id uint8[n] | n_tokens int64[n] | bytes int64[n] | n int64

Tasks write files under names of their own, and the manifest, committed by
Spark, lists those of the tasks that succeeded: a lost executor leaves an unlisted
file behind, never a wrong one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.cluster import shared_folder, ship_package, stored
from basketry.llm.token_ids import encode_documents

LENGTHS = 1 + ((np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8)) & 3)
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
INDEX = (("doc_id", "<i8"), ("has_id", "u1"), ("n_tokens", "<i8"), ("bytes", "<i8"))
ROWS_AT_ONCE = 256


def compress(numbers: np.ndarray) -> bytes:
    """Control bytes, then data bytes, of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4", copy=False)
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    codes[:len(numbers)] = extra
    controls = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return controls.tobytes() + numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decompress(block: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers of a block: lengths and masks come from lookup tables."""
    raw = np.frombuffer(block + b"\0\0\0", np.uint8)
    n_controls = -(-count // 4)
    lengths = LENGTHS[raw[:n_controls]].ravel()[:count]
    data = raw[n_controls:]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    words = np.lib.stride_tricks.sliding_window_view(data, 4)[starts].copy() if count else np.empty((0, 4), np.uint8)
    return words.view("<u4").ravel() & MASKS[lengths]


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))


def _count_ids(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), dtype))
            if len(found) > len(total):
                found, total = total, found.astype(np.int64)
            total[:len(found)] += found
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["id", "n"])


def _write_file(batches: Iterator[pa.RecordBatch], folder: str, ranks: np.ndarray, dtype: str) -> Iterator[pa.RecordBatch]:
    store, root = _store(folder)
    name = f"tokens-{uuid.uuid4().hex}.bin"
    index: dict[str, list] = {k: [] for k, _ in INDEX}
    with store.open_output_stream(f"{root}/{name}", compression=None) as out:
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                numbers = np.frombuffer(ids.as_buffer(), dtype)
                block = compress(ranks[numbers])
                out.write(block)
                for key, value in zip(index, (doc_id or 0, doc_id is not None, len(numbers), len(block))):
                    index[key].append(value)
        for key, kind in INDEX:
            out.write(np.array(index[key], kind).tobytes())
        out.write(np.array([len(index["bytes"])], "<i8").tobytes())
    yield pa.record_batch([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([name]),
                           pa.array([len(index["bytes"])], pa.int64()), pa.array([sum(index["n_tokens"])], pa.int64())],
                          names=["part", "file", "n_docs", "n_tokens"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write ``docs`` as token files in ascending id order; returns the manifest.

    NULL texts are written as the end id alone. Rows without an id come first;
    rows with equal ids follow one another in the order of their token ids.
    An empty table gives files without documents. ``folder`` must be one that
    all executors can write to.
    """
    spark = docs.sparkSession
    dtype = "<u2" if end_id < 1 << 16 and _vocabulary_size(tokenizer_file) <= 1 << 16 else "<u4"
    encoded = stored(encode_documents(docs, tokenizer_file, end_id=end_id, dtype=dtype, doc_id=doc_id, text=text), "ids")
    # One row per id of the vocabulary, whatever the size of the corpus.
    counts = (encoded.select("ids").mapInArrow(partial(_count_ids, dtype=dtype), "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas().sort_values(["n", "id"], ascending=[False, True]))
    by_rank = counts["id"].to_numpy(np.int64)
    ranks = np.zeros(by_rank.max(initial=0) + 1, "<u4")
    ranks[by_rank] = np.arange(len(by_rank))
    _store(folder)[0].create_dir(_store(folder)[1], recursive=True)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (encoded.select("doc_id", "ids").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "ids")
     .mapInArrow(partial(_write_file, folder=folder, ranks=ranks, dtype=dtype),
                 "part long, file string, n_docs long, n_tokens long")
     .write.parquet(f"{folder}/manifest"))
    spark.createDataFrame(counts.assign(rank=range(len(counts)))[["rank", "id", "n"]],
                          "rank long, id long, n long").coalesce(1).write.parquet(f"{folder}/codebook")
    return spark.read.parquet(f"{folder}/manifest")


def _vocabulary_size(tokenizer_file: str) -> int:
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_file).get_vocab_size()


def read_index(source, size: int) -> dict[str, np.ndarray]:
    """The index at the end of an open token file of ``size`` bytes."""
    source.seek(size - 8)
    n = int(np.frombuffer(source.read(8), "<i8")[0])
    source.seek(size - 8 - n * sum(np.dtype(kind).itemsize for _, kind in INDEX))
    return {key: np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind) for key, kind in INDEX}


def _read_files(batches: Iterator[pa.RecordBatch], folder: str, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    store, root = _store(folder)
    for batch in batches:
        for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            path = f"{root}/{name}"
            with store.open_input_file(path) as source:
                index = read_index(source, source.size())
                source.seek(0)
                starts = start + np.cumsum(index["n_tokens"]) - index["n_tokens"]
                for at in range(0, len(starts), ROWS_AT_ONCE):
                    rows = slice(at, at + ROWS_AT_ONCE)
                    counts = index["n_tokens"][rows]
                    texts = [ids[decompress(source.read(int(size)), int(n))].tobytes()
                             for size, n in zip(index["bytes"][rows], counts)]
                    yield pa.record_batch(
                        [pa.array(index["doc_id"][rows], pa.int64(), mask=index["has_id"][rows] == 0),
                         pa.array(starts[rows], pa.int64()), pa.array(counts, pa.int64()), pa.array(texts, pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files of ``folder``.

    ``start`` counts the ids of all documents before it; ``ids`` holds the
    tokenizer's ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(spark)
    codebook = spark.read.parquet(f"{folder}/codebook").orderBy("rank").toPandas()
    # The manifest has one row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (spark.read.parquet(f"{folder}/manifest")
             .select("file", "part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "part").select("file", "start"))
    return files.mapInArrow(partial(_read_files, folder=folder, ids=codebook["id"].to_numpy("<u4")),
                            "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str, *, end_id: int) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and digest what they hold.

    Returns ``(doc_id, start, n_tokens, ids_crc32)``, read back from the files.
    """
    folder = shared_folder(docs.sparkSession, "tokens")
    write_token_files(docs, folder, tokenizer_file, end_id=end_id)
    return (read_token_files(docs.sparkSession, folder)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
