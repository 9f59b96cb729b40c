"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)``, where ``tables`` is the folder of the
other tables, and works on all that the stage before kept. ``run`` writes every
stage's result as Parquet to the shared folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.llm import exact_dedup, mixing, near_duplicates, packing, toxicity
from basketry.llm.cluster import stored
from basketry.llm.queries import LANGUAGE_TARGETS, tokenizer_file
from basketry.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without a sentence that the labels' model finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of equal texts, the one with the largest id."""
    return exact_dedup.drop_copies(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document at least once, and those of rarer languages as often as the target shares need."""
    return mixing.mix(docs, docs, LANGUAGE_TARGETS, domain="lang", min_rate=1.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids, with their places in sequences of 1024 tokens."""
    return packing.packed_sequences(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("remove_toxic", remove_toxic),
    ("remove_copies", remove_copies),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mix_languages", mix_languages),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
