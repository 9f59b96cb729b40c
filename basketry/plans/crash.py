"""Crash-record releases: eight tables keyed by a case number, one release a year.

Every kept, non-empty cell becomes a ``column:value`` label; a case's labels
over all tables and releases form its basket. The jobs here prepare coded
baskets and look-up files, mine them, and keep them up to date release by
release.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from basketry.functions.thresholds import support_count
from basketry.operators import mining, prepare, profile
from basketry.operators.candidates import basket_count
from basketry.operators.harmonize import align_releases
from basketry.operators.levelwise import Limits, count_itemsets
from basketry.session import materialize, small_side
from basketry.plans import release_store
from basketry.plans.release_store import extend_dictionary
from basketry.sources import sinks
from basketry.sources.release_csv import read_release_tables, release_files
from basketry.sources.tables import read_table

log = logging.getLogger(__name__)

CRASH_TABLES = ("crash_accident", "crash_vehicle", "crash_person", "crash_nonmotorist",
                "crash_distract", "crash_impair", "crash_violation", "crash_vision")
VEHICLE_TABLES = ("crash_vehicle", "crash_person", "crash_distract", "crash_impair",
                  "crash_violation", "crash_vision")
KEY = "case_num"


def read_crash_tables(spark: SparkSession, tables_dir: str, names=CRASH_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}


def read_ignore(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    return prepare.ignore_lists(read_table(spark, tables_dir, "ignore_columns"))


def crash_items(spark: SparkSession, tables_dir: str, names=CRASH_TABLES) -> DataFrame:
    """Long labels ``(table_name, release_year, basket_id, item)`` of all crash tables."""
    return prepare.itemize_tables(read_crash_tables(spark, tables_dir, names), read_ignore(spark, tables_dir),
                                  key=KEY, origin_items=True)


def label_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(prepare.assemble_baskets(crash_items(spark, tables_dir)))


def warn_unknown_ignored(tables: dict[str, DataFrame], ignore: dict[str, list[str]]) -> list[tuple[str, str]]:
    found = [(name, col) for name, df in tables.items() for col in prepare.unknown_ignored(df, ignore.get(name, []))]
    for name, col in found:
        log.warning("ignore list names %s.%s, which is not a column", name, col)
    return found


# ---------------------------------------------------------------- queries

def drop_ignored_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``crash_vehicle`` without its ignored columns (the case key stays)."""
    ignore = read_ignore(spark, tables_dir)
    return prepare.drop_ignored_columns(read_table(spark, tables_dir, "crash_vehicle"),
                                        ignore.get("crash_vehicle", []), key=KEY)


def itemize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept, non-empty crash cell as a ``column:value`` item with its origin."""
    return crash_items(spark, tables_dir)


def assemble_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label basket per case over all tables and releases."""
    return prepare.assemble_baskets(crash_items(spark, tables_dir))


def _dictionary(items: DataFrame) -> DataFrame:
    return materialize(prepare.build_dictionary(items.select("item")))


def build_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense label ids from 0 in code-point order."""
    return prepare.build_dictionary(crash_items(spark, tables_dir).select("item"))


def _coded(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    items = materialize(crash_items(spark, tables_dir).select("basket_id", "item"))
    dictionary = _dictionary(items)
    return materialize(prepare.encode_baskets(items, dictionary)), dictionary


def encode_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crash baskets with label ids in place of labels."""
    return _coded(spark, tables_dir)[0]


def decode_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.5) -> DataFrame:
    """Itemsets mined on coded baskets, mapped back to labels."""
    coded, dictionary = _coded(spark, tables_dir)
    return prepare.decode_itemsets(mining.fp_growth(coded, min_support=min_support), dictionary)


def write_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basket text lines of the coded crash baskets."""
    return sinks.basket_text_lines(encode_baskets(spark, tables_dir))


def write_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the look-up file."""
    return sinks.dictionary_lines(_dictionary(crash_items(spark, tables_dir)))


def write_reverse_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the reverse look-up file."""
    return sinks.reverse_dictionary_lines(_dictionary(crash_items(spark, tables_dir)))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and release, ignored columns and unknown ignore entries."""
    return prepare.ingest_manifest(read_crash_tables(spark, tables_dir), read_ignore(spark, tables_dir))


def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer-coded crash baskets (see :func:`prepare_dataset_job` for the files)."""
    return encode_baskets(spark, tables_dir)


def prepare_dataset_job(spark: SparkSession, tables_dir: str, output_dir: str, *, through: int | None = None) -> DataFrame:
    """Prepare coded baskets and write ``baskets/``, ``lookup/``, ``reverse_lookup/``
    (text) and ``manifest/`` (Parquet) under ``output_dir``, from the releases up to ``through``.

    Later releases are added with :func:`incremental_prepare_job`. A rerun after a
    stop replaces partial outputs. Returns the coded baskets.
    """
    tables = read_crash_tables(spark, tables_dir)
    if through is not None:
        tables = {name: df.where(F.col("release_year") <= through) for name, df in tables.items()}
    ignore = read_ignore(spark, tables_dir)
    warn_unknown_ignored(tables, ignore)
    return release_store.prepare_releases(tables, ignore, output_dir, key=KEY)


def prepare_csv_job(spark: SparkSession, input_dir: str, releases: Iterable[int], names: Iterable[str], ignore_dir: str,
                    output_dir: str, *, key: str = KEY) -> DataFrame:
    """Prepare coded baskets from CSV files ``<input_dir>/<release>/<table>.csv``, as :func:`prepare_dataset_job` does.

    ``ignore_dir`` has a text file for each table (``<table>`` or ``<table>.txt``), with
    one ignored column a line; tables without one have no ignored columns.
    """
    names, releases = list(names), list(releases)
    tables = {name: df.withColumn(key, F.col(key).cast("long"))
              for name, df in read_release_tables(spark, input_dir, names, releases).items()}
    ignore = {name: ["release_year", *read_ignore_file(spark, ignore_dir, name)] for name in tables}
    warn_unknown_ignored(tables, ignore)
    return release_store.prepare_releases(tables, ignore, output_dir, key=key,
                                          files=release_files(spark, input_dir, names, releases))


def read_ignore_file(spark: SparkSession, ignore_dir: str, table: str) -> list[str]:
    for name in (table, f"{table}.txt"):
        try:
            return [r["value"].strip() for r in spark.read.text(os.path.join(ignore_dir, name)).collect() if r["value"].strip()]
        except AnalysisException:
            continue
    return []


def item_frequency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct labels and the spread of their basket counts."""
    return profile.item_frequency_stats(label_baskets(spark, tables_dir), as_sets=True)


def fp_growth(spark: SparkSession, tables_dir: str, *, min_support: float | None = 0.6,
              min_count: int | None = None) -> DataFrame:
    """All frequent label itemsets of the crash baskets."""
    if min_count is not None:
        min_support = None
    return mining.fp_growth(label_baskets(spark, tables_dir), min_support=min_support, min_count=min_count)


def fp_growth_constrained(spark: SparkSession, tables_dir: str, *, min_support: float = 0.3,
                          max_support: float = 0.8, max_len: int = 4) -> DataFrame:
    """Label itemsets from a support band of labels, up to ``max_len`` labels."""
    return mining.fp_growth(label_baskets(spark, tables_dir), min_support=min_support,
                            max_support=max_support, max_len=max_len)


def son(spark: SparkSession, tables_dir: str, *, min_support: float = 0.5, num_chunks: int = 5) -> DataFrame:
    """Exact two-pass SON mining of the label baskets over ``case_num mod 5`` chunks."""
    return mining.son(label_baskets(spark, tables_dir), num_chunks=num_chunks, min_support=min_support)


def crash_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.2,
                   max_support: float = 0.8, max_len: int = 3) -> DataFrame:
    """Band- and length-limited crash itemsets with labels and support."""
    coded, dictionary = _coded(spark, tables_dir)
    return _labelled(coded, dictionary, min_support, max_support, max_len)


def _labelled(coded: DataFrame, dictionary: DataFrame, min_support: float, max_support: float,
              max_len: int) -> DataFrame:
    n = basket_count(coded)
    found = mining.fp_growth(coded, min_support=min_support, max_support=max_support, max_len=max_len)
    return prepare.decode_itemsets(found, dictionary).withColumn("support", F.col("freq") / F.lit(float(n)))


def crash_itemsets_job(spark: SparkSession, tables_dir: str, output_dir: str, *, min_support: float = 0.2,
                       max_support: float = 0.8, max_len: int = 3) -> DataFrame:
    """Prepare (as :func:`prepare_dataset_job`), mine, and write ``itemsets/`` (Parquet)."""
    coded = prepare_dataset_job(spark, tables_dir, os.path.join(output_dir, "prepared"))
    dictionary = materialize(spark.read.text(os.path.join(output_dir, "prepared", "lookup"))
                             .where(F.col("value") != "Look-up:")
                             .select(F.split("value", "\t", 2).alias("p"))
                             .select(F.col("p")[0].cast("long").alias("item_id"), F.col("p")[1].alias("item")))
    result = _labelled(coded, dictionary, min_support, max_support, max_len)
    result.write.mode("overwrite").parquet(os.path.join(output_dir, "itemsets"))
    return result


def crash_itemsets_by_year(spark: SparkSession, tables_dir: str, *, min_support: float = 0.5,
                           max_len: int = 2) -> DataFrame:
    """Per release year, the frequent label itemsets of that release's cases."""
    items = crash_items(spark, tables_dir)
    baskets = (items.groupBy("release_year", "basket_id")
               .agg(F.sort_array(F.collect_set("item")).alias("items")))
    return mining.grouped_itemsets(baskets, ["release_year"], min_support=min_support, max_len=max_len)


def vehicle_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.3,
                     max_support: float = 0.9, max_len: int = 3) -> DataFrame:
    """Label itemsets of vehicle baskets (vehicle, occupants, distraction, impairment,
    violation and vision codes of one vehicle), within a support band."""
    tables = read_crash_tables(spark, tables_dir, VEHICLE_TABLES)
    ignore = read_ignore(spark, tables_dir)
    out = None
    for name, df in tables.items():
        keyed = df.withColumn("_vehicle", F.struct(F.col(KEY), F.col("veh_no")))
        part = prepare.itemize(keyed.drop(KEY), name, list(ignore.get(name, [])) + [KEY], key="_vehicle", origin_items=True)
        out = part if out is None else out.unionByName(part)
    baskets = prepare.assemble_baskets(out)
    return mining.fp_growth(baskets, min_support=min_support, max_support=max_support, max_len=max_len)


def severity_rules(spark: SparkSession, tables_dir: str, *, min_support: float = 0.05,
                   min_confidence: float = 0.3, target_prefix: str = "max_severity:") -> DataFrame:
    """Rules ``X -> y`` from one or two condition labels to a maximum-severity label."""
    baskets = label_baskets(spark, tables_dir)
    n = basket_count(baskets)
    minc = support_count(n, min_support)

    def is_target(x):
        return x.startswith(target_prefix)

    # Hardly any two cases have the same labels, so equal baskets are not looked for.
    split = materialize(baskets.select(F.filter("items", is_target).alias("targets"),
                                       F.filter("items", lambda x: ~is_target(x)).alias("rest"), F.lit(1).cast("long").alias("w")))
    per_target = split.select(F.explode("targets").alias("target"), F.col("rest").alias("items"), "w")
    joint = count_itemsets(None, Limits(minc), group_cols=["target"], max_len=2, weighted=per_target)
    conditions = count_itemsets(None, Limits(minc), max_len=2, weighted=split.select(F.col("rest").alias("items"), "w"))
    targets = count_itemsets(split.select(F.col("targets").alias("items")), Limits(1), max_len=1) \
        .select(F.element_at("itemset", 1).alias("target"), F.col("freq").alias("f_y"))
    rules = (joint.join(small_side(materialize(conditions.withColumnRenamed("freq", "f_x"))), "itemset")
             .join(small_side(materialize(targets)), "target")
             .withColumn("confidence", F.col("freq") / F.col("f_x"))
             .where(F.col("confidence") >= F.lit(float(min_confidence))))
    return rules.select(F.col("itemset").alias("antecedent"), F.col("target").alias("consequent"), "freq",
                        "confidence", (F.col("confidence") / (F.col("f_y") / F.lit(float(n)))).alias("lift"))


def case_weights(accidents: DataFrame) -> DataFrame:
    """``(basket_id, weight)``: each case's survey weight in its latest release.

    Weights are decimals above 0 with all their digits; a case whose latest weight is anything else has none.
    """
    latest = (accidents.groupBy(F.col(KEY).alias("basket_id"))
              .agg(F.trim(F.max(F.struct("release_year", "weight"))["weight"]).alias("weight"))
              .where(F.col("weight").rlike("^[0-9]+([.][0-9]+)?$")))
    latest = materialize(latest)
    digits = latest.agg(F.max(F.length(F.regexp_extract("weight", "[.]([0-9]+)$", 1)))).first()[0] or 0
    return latest.select("basket_id", F.col("weight").cast(f"decimal(28,{min(digits, 18)})").alias("weight")).where(F.col("weight") > 0)


def crash_national_estimates(spark: SparkSession, tables_dir: str, *, min_share: str = "0.5") -> DataFrame:
    """Combinations of conditions in at least half of all crashes nationwide, estimated from the sampled cases' weights."""
    weights = case_weights(read_table(spark, tables_dir, "crash_accident"))
    baskets = materialize(assemble_baskets(spark, tables_dir).join(weights, "basket_id"))
    return mining.weighted_itemsets(baskets, min_share=Decimal(min_share)).withColumnRenamed("total", "est_crashes")


def crash_release_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases filed late (first release after the crash year) or filed again later."""
    acc = read_table(spark, tables_dir, "crash_accident")
    per_case = (acc.select(KEY, "release_year").distinct()
                .groupBy(KEY).agg(F.sort_array(F.collect_list("release_year")).alias("releases")))
    crash_year = F.floor(F.col(KEY) / F.lit(10 ** 12)).cast("int")
    return (per_case.select(F.col(KEY).alias("case_num"), crash_year.alias("crash_year"),
                            F.col("releases").cast("array<int>").alias("releases"))
            .where((F.size("releases") > 1) | (F.element_at("releases", 1) != F.col("crash_year")))
            .withColumn("kind", F.when(F.element_at("releases", 1) > F.col("crash_year"), "late")
                        .otherwise("reissued")))


ROW_KEYS = {"veh_no": "int", "per_no": "int"}


def harmonize_release_schemas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of all crash tables in one schema and one coding, ready to make baskets of.

    ``cells`` maps each of the table's columns to its code, written as in the newest
    release, or to NULL where the cell is empty or the release lacks the column.
    """
    out = None
    for name, df in read_crash_tables(spark, tables_dir).items():
        own = [c for c in df.columns if c not in (KEY, "release_year", *ROW_KEYS)]
        aligned = align_releases(df)
        part = aligned.select(F.lit(name).alias("table_name"), "release_year", KEY,
                              *[(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ROW_KEYS.items()],
                              F.create_map(*[x for c in own for x in (F.lit(c), F.col(c))]).alias("cells"))
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------- release upserts

def _release_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(crash_items(spark, tables_dir).select("release_year", "basket_id", "item").distinct())


def dictionary_upsert(spark: SparkSession, tables_dir: str, *, start_through: int = 2012,
                      later=(2013, 2014)) -> DataFrame:
    """Label dictionary grown release by release with stable ids."""
    labels = _release_labels(spark, tables_dir)
    dictionary = materialize(extend_dictionary(None, labels.where(F.col("release_year") <= start_through),
                                               start_through))
    for release in later:
        dictionary = materialize(extend_dictionary(dictionary, labels.where(F.col("release_year") == release),
                                                   release))
    return dictionary


def basket_upsert(spark: SparkSession, tables_dir: str, *, releases=(2010, 2011, 2012, 2013, 2014)) -> DataFrame:
    """Label baskets merged release by release, with the first release and release count."""
    labels = _release_labels(spark, tables_dir)
    stored = None
    for release in releases:
        stored = materialize(release_store.merge_release(stored, labels.where(F.col("release_year") == release)))
    return stored.select("basket_id", "items", F.element_at("release_list", 1).alias("first_release"),
                         F.size("release_list").cast("int").alias("releases"))


def basket_upsert_job(spark: SparkSession, tables_dir: str, store_dir: str, release: int) -> DataFrame:
    """Apply one release to the basket table stored under ``store_dir``, in any order.

    Applying a release that is already stored changes nothing, and a stopped run
    is simply run again.
    """
    return release_store.add_to_baskets(spark, store_dir, _release_labels(spark, tables_dir), release)


def incremental_prepare(spark: SparkSession, tables_dir: str, *, prepared_through: int = 2013,
                        new_release: int = 2014) -> DataFrame:
    """Coded baskets after adding a new release to baskets prepared earlier, with
    existing ids kept and new labels appended."""
    labels = _release_labels(spark, tables_dir)
    old = labels.where(F.col("release_year") <= prepared_through)
    dictionary = materialize(extend_dictionary(None, old, prepared_through))
    dictionary = materialize(extend_dictionary(dictionary, labels.where(F.col("release_year") == new_release),
                                               new_release))
    every = labels.where(F.col("release_year") <= new_release).select("basket_id", "item")
    return prepare.encode_baskets(every, dictionary)


def incremental_prepare_job(spark: SparkSession, tables_dir: str, output_dir: str, release: int) -> DataFrame:
    """Add ``release`` to what :func:`prepare_dataset_job` or earlier runs prepared under ``output_dir``."""
    return release_store.add_release(read_crash_tables(spark, tables_dir), read_ignore(spark, tables_dir), output_dir,
                                     release, key=KEY)
