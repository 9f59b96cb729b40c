"""Jobs over basket text files: profile, count and mine them, and write text results.

Each job has an entry point ``run_<job>(spark, input_path, output_path, ...)``
that reads basket text (a folder of text files, or a Parquet table of lines
``(line_id, file_name, line)``), computes the result, writes it as text and
returns it; and a query function of the same name without ``run_`` that
computes the result from the ``basket_lines`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import mining, profile, sketches
from basketry.session import materialize
from basketry.sources import sinks
from basketry.sources.basket_text import (
    parse_baskets, parse_word_baskets, quarantine, read_baskets as read_basket_text, read_word_baskets,
)
from basketry.sources.tables import read_table

SAMPLING = dict(p=0.2, n_p=3, seed=42, min_support=0.05, relax=0.8)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_lines")


def _baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(parse_baskets(_lines(spark, tables_dir)))


def _input(spark: SparkSession, path: str) -> DataFrame:
    return materialize(read_basket_text(spark, path))


def read_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baskets parsed from the basket text lines (malformed lines set aside)."""
    return parse_baskets(_lines(spark, tables_dir))


def basket_text_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket text lines that give no basket, with the reason."""
    return quarantine(_lines(spark, tables_dir))


def write_quarantine(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the quarantined lines of basket text as Parquet, for repair."""
    from basketry.sources.basket_text import read_lines
    bad = quarantine(read_lines(spark, input_path))
    bad.write.mode("overwrite").parquet(output_path)
    return bad


# ------------------------------------------------------------ profiling

def dataset_profile(spark: SparkSession, tables_dir: str, *, dataset: str = "basket_lines") -> DataFrame:
    """One profile row of the basket file."""
    return profile.dataset_profile(_baskets(spark, tables_dir), dataset)


def run_dataset_profile(spark: SparkSession, input_path: str, output_path: str, dataset: str) -> DataFrame:
    """Profile a basket file and write the one-row report as CSV with a header."""
    report = profile.dataset_profile(_input(spark, input_path), dataset)
    report.coalesce(1).write.mode("overwrite").option("header", True).csv(output_path)
    return report


def item_frequency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each item (repeats counted), ranked from 1."""
    return profile.item_frequencies(_baskets(spark, tables_dir), as_sets=False, base=1)


def run_item_frequency_report(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write ``item,count`` lines, commonest first, without a header."""
    freqs = materialize(profile.item_frequencies(_input(spark, input_path), as_sets=False, base=1))
    sinks.write_lines(sinks.item_frequency_lines(freqs), output_path)
    return freqs


def approx_item_frequencies(spark: SparkSession, tables_dir: str, *, phi: float = 0.01,
                            eps: float = 0.001) -> DataFrame:
    """Heavy items of the basket file with occurrence estimates within ``eps * M``."""
    occurrences = _baskets(spark, tables_dir).select(F.explode("items").alias("item"))
    return sketches.heavy_items(occurrences, phi=phi, eps=eps)


# --------------------------------------------------------------- mining

def fp_growth_job(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """All frequent itemsets of the basket file at 1%."""
    return mining.fp_growth(_baskets(spark, tables_dir), min_support=min_support)


def run_fp_growth_job(spark: SparkSession, input_path: str, output_path: str, min_support: float) -> DataFrame:
    """Mine a basket file; write ``([a, b], freq)`` lines."""
    found = materialize(mining.fp_growth(_input(spark, input_path), min_support=min_support))
    sinks.write_itemsets(found, output_path, "list")
    return found


def word_itemsets_job(spark: SparkSession, tables_dir: str, *, min_support: float = 0.01) -> DataFrame:
    """All frequent itemsets of the basket file at 1%, with each token taken as a word."""
    return mining.fp_growth(parse_word_baskets(_lines(spark, tables_dir)), min_support=min_support)


def run_word_itemsets_job(spark: SparkSession, input_path: str, output_path: str, min_support: float | None = None,
                          partitions: int | None = None, *, min_count: int | None = None) -> DataFrame:
    """Mine a file of baskets of words or codes; write ``([a, b], freq)`` lines."""
    found = materialize(mining.fp_growth(read_word_baskets(spark, input_path, partitions), min_support=min_support,
                                         min_count=min_count))
    sinks.write_itemsets(found, output_path, "list")
    return found


def fp_growth_band_job(spark: SparkSession, tables_dir: str, *, min_support: float = 0.005,
                       upper: float = 0.3, max_len: int = 3) -> DataFrame:
    """Itemsets of band items (0.5% to 30% of baskets), at most three items."""
    return mining.fp_growth(_baskets(spark, tables_dir), min_support=min_support, max_support=upper,
                            max_len=max_len)


def run_fp_growth_band_job(spark: SparkSession, input_path: str, output_path: str, min_support: float,
                           upper: float, max_len: int) -> DataFrame:
    """Band-limited mining of a basket file; write ``([a, b], freq)`` lines."""
    found = materialize(mining.fp_growth(_input(spark, input_path), min_support=min_support,
                                         max_support=upper, max_len=max_len))
    sinks.write_itemsets(found, output_path, "list")
    return found


def apriori(spark: SparkSession, tables_dir: str, *, min_support: float = 0.02, steps: int = 3) -> DataFrame:
    """Level-by-level mining of the basket file, three levels."""
    return mining.apriori(_baskets(spark, tables_dir), min_support=min_support, steps=steps)


def son_job(spark: SparkSession, tables_dir: str, *, min_support: float = 0.03, num_chunks: int = 8) -> DataFrame:
    """Exact SON mining of the basket file over eight chunks."""
    return mining.son(_baskets(spark, tables_dir), num_chunks=num_chunks, min_support=min_support)


def run_son_job(spark: SparkSession, input_path: str, output_path: str, min_support: float,
                num_chunks: int = 8) -> DataFrame:
    """SON mining of a basket file; write ``a, b<TAB>(freq)`` lines."""
    found = materialize(mining.son(_input(spark, input_path), num_chunks=num_chunks, min_support=min_support))
    sinks.write_itemsets(found, output_path, "tabbed")
    return found


def sampled_mining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated-sampling mining of the basket file."""
    return mining.sampled_mining(_baskets(spark, tables_dir), **SAMPLING)


def run_sampled_mining_job(spark: SparkSession, input_path: str, output_path: str, p: float, n_p: int,
                           min_support: float, relax: float, seed: int = 42) -> DataFrame:
    """Sampled mining of a basket file; write ``((a, b), freq)`` lines."""
    found = materialize(mining.sampled_mining(_input(spark, input_path), p=p, n_p=n_p,
                                              min_support=min_support, relax=relax, seed=seed))
    sinks.write_itemsets(found, output_path, "tuple")
    return found


def small_itemsets_job(spark: SparkSession, tables_dir: str, *, min_count: int = 100) -> DataFrame:
    """Frequent items, pairs and triples of the basket file at 100 baskets."""
    return mining.small_itemsets(_baskets(spark, tables_dir), min_count=min_count)


def run_small_itemsets_job(spark: SparkSession, input_path: str, output_path: str, min_count: int) -> DataFrame:
    """Items, pairs and triples of a basket file; write ``((a, b), freq)`` lines."""
    found = mining.small_itemsets(_input(spark, input_path), min_count=min_count)  # too many to store besides the lines
    sinks.write_itemsets(found, output_path, "tuple")
    return found


def approx_distinct_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct items of the basket file and of the receipt baskets."""
    from basketry.plans.receipts import baskets_from_lines
    text = sketches.approx_distinct(parse_baskets(_lines(spark, tables_dir)), "basket_lines")
    receipts = sketches.approx_distinct(baskets_from_lines(read_table(spark, tables_dir, "receipt_lines")),
                                        "receipt_lines")
    return text.unionByName(receipts)

