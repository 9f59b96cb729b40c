"""Streaming jobs over basket text files and the receipt feed.

Sources are folders of Parquet files read with ``readStream``; each file is
taken exactly once (the file source records what it has read in the
checkpoint). Outputs are Parquet tables partitioned by ``batch_id``: a batch
that is replayed after a failure overwrites its own partition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketry.functions.itemsets import item_set
from basketry.sources.basket_text import parse_baskets, quarantine


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


STATE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {STATE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
                 STATE + "rocksdb.boundedMemoryUsage": "true"}


def _start(stream: DataFrame, sink, checkpoint: str, *, once: bool, mode: str = "append") -> StreamingQuery:
    """Start a query that keeps its state on disk, unless the session names a state store.

    The default store holds the state of all receipts in the executors' memory.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    conf = stream.sparkSession.conf
    if "HDFSBacked" not in conf.get(STATE + "providerClass", "HDFSBacked"):
        return writer.start()
    before = {key: conf.get(key, None) for key in STATE_ON_DISK}
    try:
        for key, value in STATE_ON_DISK.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_table_dir(spark: SparkSession, root: str) -> DataFrame:
    """An output table written by these jobs, without its ``batch_id`` column."""
    return spark.read.parquet(root).drop("batch_id")


# ------------------------------------------------------------ basket files

def basket_file_stream(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str,
                       checkpoint: str, *, once: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Parse basket text files as they arrive into ``baskets/`` and ``quarantine/``.

    The source files hold lines ``(line_id, file_name, line)``.
    """
    baskets_dir = os.path.join(output_dir, "baskets")
    bad_dir = os.path.join(output_dir, "quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parse_baskets(batch).write.mode("overwrite").parquet(_batch_path(baskets_dir, batch_id))
        quarantine(batch).write.mode("overwrite").parquet(_batch_path(bad_dir, batch_id))
        batch.unpersist()

    return _start(_source(spark, source_dir, schema, max_files), sink, checkpoint, once=once)


# ------------------------------------------------------------ receipt feed

def _counting(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))


def item_frequency_stream(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str,
                          checkpoint: str, *, once: bool = True, max_files: int | None = 1) -> StreamingQuery:
    """Keep the distinct counting lines of the feed in ``lines/``.

    Re-sent copies of a line (same ``receipt_id`` and ``line_no``) are dropped
    by Spark's streaming deduplication, whose state lives in the checkpoint.
    """
    lines_dir = os.path.join(output_dir, "lines")
    unique = (_counting(_source(spark, source_dir, schema, max_files))
              .select("receipt_id", "line_no", "product_id")
              .dropDuplicates(["receipt_id", "line_no"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(lines_dir, batch_id))

    return _start(unique, sink, checkpoint, once=once)


def item_frequencies_from(spark: SparkSession, output_dir: str) -> DataFrame:
    """Running product counts: counting lines and distinct receipts per product."""
    lines = read_table_dir(spark, os.path.join(output_dir, "lines"))
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                           F.countDistinct("receipt_id").alias("receipts"))


def receipt_basket_stream(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str,
                          checkpoint: str, *, late_hours: int | None = 48, once: bool = True,
                          max_files: int | None = 1) -> list[StreamingQuery]:
    """Maintain receipt baskets from the feed and set late lines aside.

    A line is late when it was loaded more than ``late_hours`` after it was
    scanned; with ``None`` no line is late. Late lines go to ``late/`` (a file sink, exactly once). The other
    counting lines update each receipt's basket in Spark's streaming state
    (``collect_set`` per receipt, update mode); every batch writes the updated
    baskets to ``updates/``, and the current table is the newest row per
    receipt (see :func:`baskets_from`).
    """
    source = _source(spark, source_dir, schema, max_files)
    queries = []
    if late_hours is not None:
        late = F.col("loaded_at") > F.col("ts") + F.expr(f"INTERVAL {int(late_hours)} HOURS")
        writer = (source.where(late).writeStream.format("parquet")
                  .option("path", os.path.join(output_dir, "late"))
                  .option("checkpointLocation", os.path.join(checkpoint, "late")))
        queries.append((writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start())
        source = source.where(~late)
    baskets = (_counting(source)
               .groupBy(F.col("receipt_id").alias("basket_id"))
               .agg(F.collect_set("product_id").alias("items")))
    updates_dir = os.path.join(output_dir, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.select("basket_id", item_set("items").alias("items"), F.lit(batch_id).alias("version"))
         .write.mode("overwrite").parquet(_batch_path(updates_dir, batch_id)))

    return [*queries, _start(baskets, sink, os.path.join(checkpoint, "baskets"), once=once, mode="update")]


# A task sorts about so many updates to find each receipt's newest one. Spark deals rows out to up to
# 200 tasks without keeping them in memory.
UPDATES_PER_TASK = 100_000
MOST_TASKS = 200


def baskets_from(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current basket of every receipt: its newest update."""
    updates = read_table_dir(spark, os.path.join(output_dir, "updates"))
    # Dealt out before they are sorted, so that the memory of a task does not follow the size of the table.
    tasks = min(-(-max(updates.count(), 1) // UPDATES_PER_TASK), MOST_TASKS)
    return (updates.repartition(tasks, "basket_id")
            .groupBy("basket_id")
            .agg(F.max_by("items", "version").alias("items")))


def late_lines_from(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(output_dir, "late"))


def await_all(queries) -> None:
    """Wait for ``availableNow`` queries to finish, raising any failure."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
