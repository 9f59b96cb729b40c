"""Yearly release CSV files: ``<root>/<release>/<table>.csv``, each with its own header.

Every file is read on its own, so columns are bound by their header names:
one ``read.csv`` over files whose column order differs would bind by
position and silently swap columns. All cells stay text (``01`` is not ``1``,
spaces are kept) and an empty cell is missing.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def read_release_file(spark: SparkSession, path: str) -> DataFrame | None:
    """One release file as all-text columns by its header; ``None`` if it is absent.

    Cells may hold line breaks, so a task reads a whole file; files are read side by side.
    """
    try:
        return (spark.read.option("header", True).option("escape", '"').option("inferSchema", False).option("multiLine", True)
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    except AnalysisException:
        return None


def release_files(spark: SparkSession, root: str, tables: Iterable[str], releases: Iterable[int]) -> dict[str, list[int]]:
    """Per table, the releases that have a file, also one without rows."""
    years = list(releases)
    return {table: [year for year in years if read_release_file(spark, os.path.join(root, str(year), f"{table}.csv")) is not None]
            for table in tables}


def read_release_tables(spark: SparkSession, root: str, tables: Iterable[str],
                        releases: Iterable[int]) -> dict[str, DataFrame]:
    """Per table, the union of its release files by column name, with ``release_year``.

    A column missing from a release is NULL in that release's rows.
    """
    out: dict[str, DataFrame] = {}
    for table in tables:
        merged = None
        for release in releases:
            df = read_release_file(spark, os.path.join(root, str(release), f"{table}.csv"))
            if df is None:
                continue
            df = df.withColumn("release_year", F.lit(int(release)))
            merged = df if merged is None else merged.unionByName(df, allowMissingColumns=True)
        if merged is not None:
            out[table] = merged
    return out


def release_file_profile(spark: SparkSession, root: str, tables: Iterable[str],
                         releases: Iterable[int]) -> DataFrame:
    """What each release file held: per table, release and header column, the data
    rows, the non-empty cells and the distinct non-empty cell texts.

    Returns ``(table_name, release_year, column_name, rows, filled, distinct_values)``.
    """
    parts = []
    for table in tables:
        for release in releases:
            df = read_release_file(spark, os.path.join(root, str(release), f"{table}.csv"))
            if df is None:
                continue
            header = spark.createDataFrame([(c,) for c in df.columns], "column_name string")
            rows = df.count()
            cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value"))
                              for c in df.columns])
            stats = (df.select(F.explode(cells).alias("c"))
                     .where(F.col("c.value").isNotNull() & (F.col("c.value") != ""))
                     .groupBy(F.col("c.column_name").alias("column_name"))
                     .agg(F.count(F.lit(1)).alias("filled"), F.countDistinct("c.value").alias("distinct_values")))
            part = (header.join(stats, "column_name", "left")
                    .select(F.lit(table).alias("table_name"), F.lit(int(release)).alias("release_year"),
                            "column_name", F.lit(rows).cast("long").alias("rows"),
                            F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
                            F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")))
            parts.append(part)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
