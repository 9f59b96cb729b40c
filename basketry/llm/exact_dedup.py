"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest, so looking up a new batch
shuffles the batch's digests and never the index. Texts count as equal when
they are identical after lower-casing the letters A to Z.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.cluster import stored


def text_digest(text: Column | str) -> Column:
    """SHA-256 in lowercase hex of the text with A to Z lower-cased; NULL counts as empty."""
    plain = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.sha2(F.translate(plain, string.ascii_uppercase, string.ascii_lowercase), 256)


def open_index(spark: SparkSession, table: str, *, path: str | None = None, buckets: int | None = None) -> str:
    """Create the index ``table`` unless it exists; returns its name.

    With ``path`` the table's files live there and can be opened again by a later
    session, with the same number of ``buckets``.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (text_sha256 STRING, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (text_sha256) SORTED BY (text_sha256) INTO {n} BUCKETS{location}")
    return table


def add_documents(docs: DataFrame, index: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Deduplicate ``docs`` among themselves and against ``index``, and add the new texts to it.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document
    that stays for this text), ``group_size`` (rows of this batch with the text),
    ``kept`` and ``text_sha256``. A text that the index knows goes, and ``keep_id``
    names the document that brought it. That document itself stays whenever it comes again, so a batch
    may be added again after a stop. Of equal new texts the largest id stays.
    Rows that repeat both id and text are one document and share its fate, as do
    rows without an id when no equal text has one. An empty table adds nothing.
    """
    spark = docs.sparkSession
    digests = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_digest(text).alias("text_sha256")),
                     "digests")
    groups = digests.groupBy("text_sha256").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
    known = spark.table(index)
    new = stored(groups.join(known.hint("merge"), "text_sha256", "left_anti"), "new-digests")
    seen = groups.join(known.hint("merge"), "text_sha256").select("text_sha256", "keep_id", "group_size")
    # Stored before the index grows, and joined as plain files, so that Spark can split the rows of a frequent text.
    fates = stored(seen.unionByName(new.select("text_sha256", F.col("newest").alias("keep_id"), "group_size")), "fates")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()["data_type"])
    (new.select("text_sha256", F.col("newest").alias("keep_id")).repartition(buckets, "text_sha256")
     .sortWithinPartitions("text_sha256").write.insertInto(index))
    return (digests.join(fates, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def mark_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate one table by itself, through an index of its own."""
    return add_documents(docs, open_index(docs.sparkSession, f"digests_{uuid.uuid4().hex}"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns. A row goes by its id and its text: others with the id stay."""
    gone = (mark_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("_gone"), F.col("text_sha256").alias("_sha")).distinct())
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone"]) & (text_digest(docs["text"]) == gone["_sha"]), "left_anti")
