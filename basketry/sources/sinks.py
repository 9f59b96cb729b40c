"""Text outputs: basket files, look-up files, frequency files and itemset files.

Each writer has two parts: a function that builds the lines as a DataFrame
``(line_no, line)`` (or keyed rows), and :func:`write_lines`, which writes
them in order. Spark writes one part file per partition; the files of a folder
read in name order give the lines in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.itemsets import ITEMSET_STYLES, format_itemset
from basketry.operators.ranking import global_position


def write_lines(lines: DataFrame, path: str, *, order: str = "line_no") -> None:
    """Write the ``line`` column as text, sorted by ``order``, replacing ``path``.

    The write goes through Spark's output committer, so a rerun after a stop
    replaces partial output rather than adding to it.
    """
    lines.orderBy(order).select("line").write.mode("overwrite").text(path)


def basket_text_lines(baskets: DataFrame, *, key: str = "basket_id", items: str = "items") -> DataFrame:
    """``(basket_id, line)``: the items ascending, joined by single spaces.

    Baskets without items give no line. Items whose text holds white space
    would not read back as the same items, so they are refused with an error.
    """
    text = F.transform(F.sort_array(F.col(items)), lambda x: x.cast("string"))
    rows = baskets.select(key, text.alias("_t")).where(F.size("_t") > 0)
    bad = rows.where(F.exists("_t", lambda t: t.rlike("\\s") | (t == ""))).limit(1).count()
    if bad:
        raise ValueError("an item's text contains white space; basket text cannot hold it")
    return rows.select(key, F.array_join("_t", " ").alias("line"))


def write_baskets(baskets: DataFrame, path: str, *, key: str = "basket_id", items: str = "items") -> DataFrame:
    """Write one text line per basket (ordered by key); return the lines written."""
    lines = basket_text_lines(baskets, key=key, items=items)
    write_lines(lines, path, order=key)
    return lines


def dictionary_lines(dictionary: DataFrame) -> DataFrame:
    """Look-up file lines: ``Look-up:`` then ``id<TAB>label`` in id order."""
    pos = global_position(dictionary.select("item_id", "item"), F.asc("item_id"), name="_p")
    body = pos.select((F.col("_p") + 2).alias("line_no"),
                      F.concat(F.col("item_id").cast("string"), F.lit("\t"), F.col("item")).alias("line"))
    head = dictionary.sparkSession.createDataFrame([(1, "Look-up:")], "line_no long, line string")
    return head.unionByName(body)


def reverse_dictionary_lines(dictionary: DataFrame) -> DataFrame:
    """Reverse look-up lines: ``Reverse look-up table:`` then ``label<TAB>id`` in label order."""
    pos = global_position(dictionary.select("item_id", "item"), F.asc("item"), name="_p")
    body = pos.select((F.col("_p") + 2).alias("line_no"),
                      F.concat(F.col("item"), F.lit("\t"), F.col("item_id").cast("string")).alias("line"))
    head = dictionary.sparkSession.createDataFrame([(1, "Reverse look-up table:")], "line_no long, line string")
    return head.unionByName(body)


def item_frequency_lines(frequencies: DataFrame) -> DataFrame:
    """``item,freq`` lines in rank order (``rank`` from 1), no header."""
    return frequencies.select(F.col("rank").cast("long").alias("line_no"),
                              F.concat_ws(",", F.col("item").cast("string"),
                                          F.col("freq").cast("string")).alias("line"))


def itemset_lines(itemsets: DataFrame, styles=ITEMSET_STYLES) -> DataFrame:
    """``(itemset, style, line)`` for each itemset in each chosen style."""
    out = None
    for style in styles:
        part = itemsets.select("itemset", F.lit(style).alias("style"),
                               format_itemset("itemset", "freq", style).alias("line"))
        out = part if out is None else out.unionByName(part)
    return out


def write_itemsets(itemsets: DataFrame, path: str, style: str) -> DataFrame:
    """Write one line per itemset in ``style``, ordered by itemset."""
    lines = itemsets.select("itemset", format_itemset("itemset", "freq", style).alias("line"))
    write_lines(lines, path, order="itemset")
    return lines
