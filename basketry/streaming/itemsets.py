"""Frequent itemsets of basket text files, kept up to date as files arrive.

Stored are the counts of all frequent itemsets and of their negative border: the itemsets that are not
frequent although all their subsets are. New baskets are counted for these alone. Only when an
itemset of the border becomes frequent are there supersets never counted before, and only those are counted
in the baskets of earlier files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from basketry.functions.itemsets import drop_one_subsets, item_set
from basketry.functions.thresholds import support_count
from basketry.operators.containment import count_holding
from basketry.operators.mining import fp_growth
from basketry.session import cut_lineage, materialize, release, stored
from basketry.sources.basket_text import parse_baskets, quarantine
from basketry.streaming.jobs import _batch_path, _start, read_table_dir

# With a lower count than this, almost every set of items that two baskets share is frequent. Such few
# baskets are stored, and mined when the result is read.
LEAST_COUNT = 5
ITEMSETS_IN_TASK = 100_000


def text_line_stream(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    """Lines ``(line_id, file_name, line)`` of text files; only a line feed ends a line."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(source_dir).select(F.lit(None).cast("long").alias("line_id"), F.col("_metadata.file_name").alias("file_name"),
                                          F.col("value").alias("line"))


def _all_candidates(frequent: DataFrame) -> DataFrame:
    """Itemsets of two or more items whose subsets with one item less are all frequent, of every length at once."""
    ends = frequent.select(F.slice("itemset", 1, F.size("itemset") - 1).alias("prefix"), F.element_at("itemset", -1).alias("last"))
    joined = (ends.join(ends.select("prefix", F.col("last").alias("other")), "prefix").where(F.col("last") < F.col("other"))
              .select(F.concat("prefix", F.array("last", "other")).alias("itemset")))
    subsets = joined.select("itemset", F.explode(drop_one_subsets("itemset")).alias("sub"))
    return (subsets.join(frequent.select(F.col("itemset").alias("sub")), "sub", "left_semi").groupBy("itemset").count()
            .where(F.col("count") == F.size("itemset")).select("itemset"))


def _together(itemsets: DataFrame) -> DataFrame:
    """Stored itemsets in as few partitions as their number asks for.

    Each task reports to the driver, however few rows it has, and a union has the partitions of all its parts.
    """
    found, n = stored(itemsets)
    kept = cut_lineage(found.coalesce(1 + n // ITEMSETS_IN_TASK))[0]
    release(found)
    return kept


def with_border(tracked: DataFrame, baskets: DataFrame, min_count: int) -> DataFrame:
    """Complete counted itemsets, so that all frequent ones and their negative border are there.

    ``tracked`` ``(itemset, freq)`` has every single item. Itemsets that are in neither go. ``baskets`` are read
    only if something has to be counted.
    """
    while True:
        frequent = materialize(tracked.where(F.col("freq") >= min_count).select("itemset"))
        wanted = _together(_all_candidates(frequent))
        new = materialize(wanted.join(tracked, "itemset", "left_anti"))
        grown = False
        if not new.isEmpty():
            counted = _together(new.join(count_holding(baskets, new), "itemset", "left")
                                .select("itemset", F.coalesce("freq", F.lit(0)).cast("long").alias("freq")))
            grown = not counted.where(F.col("freq") >= min_count).isEmpty()
            tracked = tracked.unionByName(counted)
        if not grown:  # then there are no further candidates
            singles = tracked.where(F.size("itemset") == 1)
            return _together(singles.unionByName(tracked.join(wanted, "itemset", "left_semi")))
        tracked = _together(tracked)
        release(frequent, wanted, new)


def _newest_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the last batch before ``batch_id`` stored, if any did."""
    try:
        tables = spark.read.parquet(root).where(F.col("batch_id") < batch_id)
    except AnalysisException:  # nothing is stored yet
        return None
    last = tables.agg(F.max("batch_id")).first()[0]
    return None if last is None else tables.where(F.col("batch_id") == last).drop("batch_id")


def itemset_stream(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str, *, min_support: float = 0.01,
                   once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Keep the frequent itemsets of all basket text files that have arrived in ``source_dir``.

    Under ``output_dir``, every batch adds its partition to ``baskets/`` and ``quarantine/`` (lines that give no
    basket, with file name and reason), and stores the counted itemsets anew in ``itemsets/``. A batch that is run again after a
    stop starts from the same earlier state. Read the result with :func:`itemsets_from`.
    """
    at = lambda name: os.path.join(output_dir, name)

    def sink(lines: DataFrame, batch_id: int) -> None:
        lines = lines.persist()
        parse_baskets(lines).select(item_set("items").alias("items")).write.mode("overwrite").parquet(_batch_path(at("baskets"), batch_id))
        quarantine(lines).drop("line_id").write.mode("overwrite").parquet(_batch_path(at("quarantine"), batch_id))
        lines.unpersist()
        every = spark.read.parquet(at("baskets")).where(F.col("batch_id") <= batch_id)
        least = support_count(every.count(), min_support)
        if least < LEAST_COUNT:
            return
        old = _newest_before(spark, at("itemsets"), batch_id)
        if old is None:
            tracked = fp_growth(every, min_count=least)
            rare = _item_counts(every).join(tracked, "itemset", "left_anti")
            tracked = tracked.unionByName(rare)
        else:
            new = every.where(F.col("batch_id") == batch_id)
            longer = count_holding(new, old.where(F.size("itemset") > 1))
            tracked = (old.unionByName(_item_counts(new)).unionByName(longer)
                       .groupBy("itemset").agg(F.sum("freq").alias("freq")))
        tracked = with_border(_together(tracked), every, least)
        tracked.write.mode("overwrite").parquet(_batch_path(at("itemsets"), batch_id))
        tracked.unpersist()

    return _start(text_line_stream(spark, source_dir, max_files), sink, checkpoint, once=once)


def _item_counts(baskets: DataFrame) -> DataFrame:
    return (baskets.select(F.explode("items").alias("item")).groupBy(F.array("item").alias("itemset"))
            .agg(F.count("*").alias("freq")))


def itemsets_from(spark: SparkSession, output_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """The itemsets in at least ``min_support`` of all baskets that have arrived: ``(itemset, freq)``.

    ``min_support`` must not be lower than the stream's.
    """
    baskets = read_table_dir(spark, os.path.join(output_dir, "baskets"))
    least = support_count(baskets.count(), min_support)
    stored = _newest_before(spark, os.path.join(output_dir, "itemsets"), 2 ** 62)
    if stored is None:
        return fp_growth(baskets, min_count=least)
    return stored.where(F.col("freq") >= least)
