"""From relational tables to coded baskets.

Tables share one key column (the basket key). Every kept, non-empty cell of a
row becomes the label ``column:value`` (value exactly as stored); all labels of
a key, over all tables and releases, form its basket. Labels get dense integer
ids from 0 in code-point order, so ids are the same on every run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ranking import global_position
from basketry.session import materialize, small_side


def ignore_lists(ignore: DataFrame) -> dict[str, list[str]]:
    """Per table, the distinct column names listed as never to become items.

    The list is configuration (one row per table column at most), so it is
    read to the driver.
    """
    out: dict[str, list[str]] = {}
    for row in ignore.select("table_name", "column_name").distinct().collect():
        out.setdefault(row["table_name"], []).append(row["column_name"])
    return {t: sorted(cols) for t, cols in out.items()}


def unknown_ignored(table: DataFrame, ignored: Sequence[str]) -> list[str]:
    """Ignore entries that name no column of the table."""
    cols = set(table.columns)
    return sorted(c for c in set(ignored) if c not in cols)


def drop_ignored_columns(table: DataFrame, ignored: Sequence[str], *, key: str = "case_num") -> DataFrame:
    """Remove the ignored columns, keeping the key even when it is listed."""
    return table.drop(*[c for c in set(ignored) if c != key and c in table.columns])


def itemize(table: DataFrame, table_name: str, ignored: Sequence[str], *, key: str = "case_num",
            origin: str = "release_year", origin_items: bool = False) -> DataFrame:
    """One row per kept, non-empty cell: ``(table_name, release_year, basket_id, item)``.

    Every column except the key and the ignored ones is a value column; values
    are cast to text unchanged and NULL or empty cells give nothing. The origin
    column gives items only with ``origin_items``, for tables that have it as a
    column of their own.
    """
    skip = set(ignored) | {key} | (set() if origin_items else {origin})
    value_cols = [c for c in table.columns if c not in skip]
    origin_col = F.col(origin).cast("int") if origin in table.columns else F.lit(None).cast("int")
    if not value_cols:
        return table.select(F.lit(table_name).alias("table_name"), origin_col.alias("release_year"),
                            F.col(key).alias("basket_id"), F.lit(None).cast("string").alias("item")) \
            .where(F.lit(False))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                      for c in value_cols])
    return (table.select(F.lit(table_name).alias("table_name"), origin_col.alias("release_year"),
                         F.col(key).alias("basket_id"), F.explode(cells).alias("cell"))
            .where(F.col("cell.value").isNotNull() & (F.col("cell.value") != ""))
            .select("table_name", "release_year", "basket_id",
                    F.concat(F.col("cell.column"), F.lit(":"), F.col("cell.value")).alias("item")))


def itemize_tables(tables: Mapping[str, DataFrame], ignore: Mapping[str, Sequence[str]], *,
                   key: str = "case_num", origin: str = "release_year", origin_items: bool = False) -> DataFrame:
    """:func:`itemize` over several tables, as one long DataFrame."""
    out = None
    for name, df in tables.items():
        part = itemize(df, name, ignore.get(name, []), key=key, origin=origin, origin_items=origin_items)
        out = part if out is None else out.unionByName(part)
    return out


def assemble_baskets(items: DataFrame, *, key: str = "basket_id") -> DataFrame:
    """One basket per key: its distinct labels ascending. Never multiplies rows:
    repeats collapse in a partial aggregation before the shuffle."""
    return items.groupBy(key).agg(F.sort_array(F.collect_set("item")).alias("items"))


def build_dictionary(labels: DataFrame, *, item: str = "item") -> DataFrame:
    """``(item_id, item)``: distinct labels numbered from 0 in code-point order."""
    distinct = labels.select(F.col(item).alias("item")).where(F.col("item").isNotNull()).distinct()
    return global_position(distinct, F.asc("item"), name="item_id").select("item_id", "item")


def encode_baskets(items: DataFrame, dictionary: DataFrame, *, key: str = "basket_id") -> DataFrame:
    """``(basket_id, items)`` with label ids ascending, from long ``(basket_id, item)``
    rows or from baskets with an ``items`` array of labels."""
    if "items" in items.columns and "item" not in items.columns:
        items = items.select(key, F.explode("items").alias("item"))
    ids = materialize(dictionary.select("item", "item_id"))
    return (items.select(key, "item").join(small_side(ids), "item")
            .groupBy(key).agg(F.sort_array(F.collect_set("item_id")).alias("items")))


def decode_itemsets(itemsets: DataFrame, dictionary: DataFrame, *, group_cols: Sequence[str] = ()) -> DataFrame:
    """Map coded itemsets ``(group..., itemset ids, freq)`` back to sorted labels."""
    g = list(group_cols)
    ids = materialize(dictionary.select("item_id", "item"))
    exploded = itemsets.select(*g, F.col("itemset").alias("_code"), "freq",
                               F.explode("itemset").alias("item_id"))
    return (exploded.join(small_side(ids), "item_id")
            .groupBy(*g, "_code", "freq").agg(F.sort_array(F.collect_list("item")).alias("itemset"))
            .select(*g, "itemset", "freq"))


def ingest_manifest(tables: Mapping[str, DataFrame], ignore: Mapping[str, Sequence[str]], *,
                    origin: str = "release_year", loaded_at: dt.datetime | None = None,
                    files: Mapping[str, Sequence[int]] | None = None) -> DataFrame:
    """Per table and release: rows read, ignored columns, ignore entries naming no
    column, and the run time (one value for the whole run).

    ``files`` names the releases whose files were read, so that one without rows is listed too, with 0.
    """
    when = loaded_at or dt.datetime.now().replace(microsecond=0)
    out = None
    for name, df in tables.items():
        listed = sorted(set(ignore.get(name, [])))
        unknown = unknown_ignored(df, listed)
        rows = df.groupBy(F.col(origin).cast("int").alias("release_year")).agg(F.count(F.lit(1)).alias("rows"))
        if files is not None:
            empty = df.sparkSession.createDataFrame([(int(r), 0) for r in files.get(name, [])], "release_year int, rows long")
            rows = rows.unionByName(empty).groupBy("release_year").agg(F.sum("rows").alias("rows"))
        part = (rows
                .select(F.lit(name).alias("table_name"), "release_year", "rows",
                        F.array(*[F.lit(c) for c in listed]).cast("array<string>").alias("ignored_columns"),
                        F.array(*[F.lit(c) for c in unknown]).cast("array<string>").alias("unknown_columns"),
                        F.lit(when).cast("timestamp").alias("loaded_at")))
        out = part if out is None else out.unionByName(part)
    return out
