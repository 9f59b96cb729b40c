"""Baskets of orders: which part brands, and which order and line attributes,
go together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.mining import fp_growth
from basketry.sources.tables import read_table


def brand_baskets(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """One basket per order: the brands of the parts on its lines.

    Lines whose part is unknown or has no brand add nothing; orders without
    such lines have no basket.
    """
    lines = lineitem.select(F.col("l_orderkey").alias("basket_id"), F.col("l_partkey"))
    brands = part.select(F.col("p_partkey").alias("l_partkey"), F.col("p_brand").alias("item")) \
        .where(F.col("item").isNotNull())
    return (lines.join(brands, "l_partkey")
            .groupBy("basket_id").agg(F.sort_array(F.collect_set("item")).alias("items")))


def attribute_baskets(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """One basket per order key found in either table: ``column:value`` labels of
    the order's status and priority and of its lines' return flag and line status."""
    def labelled(df: DataFrame, key: str, col: str) -> DataFrame:
        return df.select(F.col(key).alias("basket_id"),
                         F.concat(F.lit(col + ":"), F.col(col)).alias("item"))

    cells = (labelled(orders, "o_orderkey", "o_orderstatus")
             .unionByName(labelled(orders, "o_orderkey", "o_orderpriority"))
             .unionByName(labelled(lineitem, "l_orderkey", "l_returnflag"))
             .unionByName(labelled(lineitem, "l_orderkey", "l_linestatus")))
    return cells.groupBy("basket_id").agg(F.sort_array(F.collect_set("item")).alias("items"))


def brand_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.005) -> DataFrame:
    """Brands bought together in at least ``min_support`` of the orders with line items."""
    baskets = brand_baskets(read_table(spark, tables_dir, "lineitem"), read_table(spark, tables_dir, "part"))
    return fp_growth(baskets, min_support=min_support)


def order_attribute_itemsets(spark: SparkSession, tables_dir: str, *, min_support: float = 0.1) -> DataFrame:
    """Order and line attributes that occur together in at least ``min_support`` of orders."""
    baskets = attribute_baskets(read_table(spark, tables_dir, "orders"), read_table(spark, tables_dir, "lineitem"))
    return fp_growth(baskets, min_support=min_support)
