"""The operators applied to the ``documents`` and ``labels`` tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import (clustering, exact_dedup, licenses, mixing, near_duplicates, neighbour_search, packing, personal_data, quality,
                          secrets, token_files, toxicity, whitening)
from basketry.sources.tables import read_table

# Shares of the training tokens by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def tokenizer_file(name: str) -> str:
    """A file in the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document, for the languages to reach their target shares."""
    docs = read_table(spark, tables, "documents")
    return mixing.mixing_rates(docs, docs, LANGUAGE_TARGETS, domain="lang")


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """What binary token files hold of each document: where it starts, its length and a checksum."""
    return token_files.token_digests(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's probability of being toxic, and its likeliest offending sentence."""
    return toxicity.toxicity_report(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """For each document, which of the equal ones stays."""
    return exact_dedup.mark_copies(read_table(spark, tables, "documents"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of each document's pieces in sequences of 1024 tokens."""
    return packing.packing_plan(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def personal_data_places(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds personal data, or words that give it away."""
    return personal_data.personal_data_report(read_table(spark, tables, "documents"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document names."""
    return licenses.scan_licenses(read_table(spark, tables, "documents"))


def secret_places(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds keys, tokens or passwords."""
    return secrets.secret_report(read_table(spark, tables, "documents"))


def near_duplicate_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's class of near duplicates, and how many documents it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality counts, and whether it is fit for training."""
    return quality.judge(read_table(spark, tables, "documents"))


def whitened_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The embedding vectors along their four strongest directions, free of correlation and with variance 1."""
    return whitening.whitening_report(read_table(spark, tables, "embeddings"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Each embedding vector's cluster of 16, and how tight the clusters are."""
    return clustering.clustering_report(read_table(spark, tables, "embeddings"))


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For one in twenty embedding vectors, the 20 most similar ones of all."""
    return neighbour_search.nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
