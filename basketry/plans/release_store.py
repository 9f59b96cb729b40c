"""Prepared baskets on disk, kept up to date as releases arrive in any order.

Under the output folder, ``labels/`` holds every case's labels and ``dictionary/``
the label ids, each as numbered versions. A version counts once Spark has
committed it, so a stopped run leaves the last whole version in force and can simply
be run again. The basket text, both look-up files and the manifest are written
from the newest versions.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import prepare
from basketry.operators.ranking import global_position
from basketry.session import materialize
from basketry.sources import sinks


def versions(spark: SparkSession, root: str) -> list[int]:
    """The committed versions under ``root``, oldest first."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    path = hadoop.Path(root)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    found = [s.getPath() for s in files.listStatus(path) if s.getPath().getName().startswith("version=")]
    return sorted(int(p.getName().split("=")[1]) for p in found if files.exists(hadoop.Path(p, "_SUCCESS")))


def newest(spark: SparkSession, root: str) -> DataFrame | None:
    found = versions(spark, root)
    return spark.read.parquet(os.path.join(root, f"version={found[-1]}")) if found else None


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Commit ``df`` as the version after the newest one, and read it back."""
    spark = df.sparkSession
    number = max(versions(spark, root), default=0) + 1
    df.write.mode("overwrite").parquet(os.path.join(root, f"version={number}"))
    return newest(spark, root)


def extend_dictionary(dictionary: DataFrame | None, labels: DataFrame, release: int) -> DataFrame:
    """Append labels not yet in ``dictionary`` after its largest id, in code-point order.

    Existing ids never change; a release seen before adds nothing.
    """
    new = labels.select("item").distinct()
    offset = 0
    if dictionary is not None:
        new = new.join(dictionary.select("item"), "item", "left_anti")
        top = dictionary.agg(F.max("item_id")).first()[0]
        offset = 0 if top is None else top + 1
    added = global_position(new, F.asc("item"), name="_p").select(
        (F.col("_p") + F.lit(offset)).alias("item_id"), "item", F.lit(release).alias("first_release"))
    return added if dictionary is None else dictionary.select("item_id", "item", "first_release").unionByName(added)


def merge_release(stored: DataFrame | None, labels: DataFrame) -> DataFrame:
    """Merge labels ``(release_year, basket_id, item)`` into stored baskets.

    Stored rows are ``(basket_id, items, release_list)``; set unions make a
    repeated release change nothing.
    """
    fresh = labels.groupBy("basket_id").agg(F.sort_array(F.collect_set("item")).alias("items"),
                                            F.sort_array(F.collect_set("release_year")).alias("release_list"))
    if stored is None:
        return fresh
    fresh = fresh.select("basket_id", F.col("items").alias("new_items"), F.col("release_list").alias("new_releases"))
    union = lambda old, new: F.sort_array(F.when(F.col(old).isNull(), F.col(new)).when(F.col(new).isNull(), F.col(old))
                                          .otherwise(F.array_union(old, new))).alias(old)
    return stored.join(fresh, "basket_id", "full").select("basket_id", union("items", "new_items"),
                                                          union("release_list", "new_releases"))


def add_to_baskets(spark: SparkSession, root: str, labels: DataFrame, release: int) -> DataFrame:
    """The baskets stored under ``root`` with ``release`` merged in; one that is in already changes nothing."""
    stored = newest(spark, root)
    if stored is not None and not stored.where(F.array_contains("release_list", release)).isEmpty():
        return stored
    return write_next(merge_release(stored, labels.where(F.col("release_year") == release)), root)


def _write_outputs(baskets: DataFrame, dictionary: DataFrame, output_dir: str) -> DataFrame:
    coded = materialize(prepare.encode_baskets(baskets.select("basket_id", F.explode("items").alias("item")), dictionary))
    sinks.write_baskets(coded, os.path.join(output_dir, "baskets"))
    sinks.write_lines(sinks.dictionary_lines(dictionary), os.path.join(output_dir, "lookup"))
    sinks.write_lines(sinks.reverse_dictionary_lines(dictionary), os.path.join(output_dir, "reverse_lookup"))
    return coded


def _write_manifest(tables: Mapping[str, DataFrame], ignore: Mapping[str, Sequence[str]], output_dir: str,
                    files: Mapping[str, Sequence[int]] | None = None) -> None:
    """One folder for each release; those of other releases stay."""
    (prepare.ingest_manifest(tables, ignore, files=files).withColumn("release", F.col("release_year")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("release").parquet(os.path.join(output_dir, "manifest")))


def prepare_releases(tables: Mapping[str, DataFrame], ignore: Mapping[str, Sequence[str]], output_dir: str, *,
                     key: str, files: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """Prepare all releases in ``tables`` anew: ids from 0 in code-point order. Returns the coded baskets.

    ``files`` names the releases read for each table, for the manifest to list those without rows.
    """
    spark = next(iter(tables.values())).sparkSession
    labels = materialize(prepare.itemize_tables(tables, ignore, key=key, origin_items=True).select("release_year", "basket_id", "item").distinct())
    last = labels.agg(F.max("release_year")).first()[0]
    baskets = write_next(merge_release(None, labels), os.path.join(output_dir, "labels"))
    dictionary = write_next(extend_dictionary(None, labels, last), os.path.join(output_dir, "dictionary"))
    coded = _write_outputs(baskets, dictionary, output_dir)
    _write_manifest(tables, ignore, output_dir, files)
    labels.unpersist()
    return coded


def add_release(tables: Mapping[str, DataFrame], ignore: Mapping[str, Sequence[str]], output_dir: str, release: int, *,
                key: str) -> DataFrame:
    """Add one release to what is prepared under ``output_dir``. Returns the coded baskets.

    Existing ids stay and new labels get the next ones. Releases may come in any
    order; adding one again, or running again after a stop, changes nothing.
    """
    spark = next(iter(tables.values())).sparkSession
    own = {name: df.where(F.col("release_year") == release) for name, df in tables.items()}
    labels = materialize(prepare.itemize_tables(own, ignore, key=key, origin_items=True).select("release_year", "basket_id", "item").distinct())
    baskets = add_to_baskets(spark, os.path.join(output_dir, "labels"), labels, release)
    root = os.path.join(output_dir, "dictionary")
    known = newest(spark, root)
    if known is None or not labels.join(known, "item", "left_anti").isEmpty():
        known = write_next(extend_dictionary(known, labels, release), root)
    coded = _write_outputs(baskets, known, output_dir)
    _write_manifest(own, ignore, output_dir)
    labels.unpersist()
    return coded
