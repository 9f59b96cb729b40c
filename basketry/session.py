"""Session-level helpers: materializing intermediate results and sizing joins."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a side may hold for an explicit broadcast hint. Above
# this the join is left to the planner, which shuffles both sides (and AQE may
# still switch to a broadcast at run time from the measured size).
BROADCAST_MAX_ROWS = 500_000


def materialize(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Persist ``df`` and compute it once, so later jobs read the stored blocks.

    Lost blocks are recomputed from lineage, so an executor loss costs time,
    not correctness.
    """
    df = df.persist(level)
    df.count()
    return df


def stored(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> tuple[DataFrame, int]:
    """Persist and compute ``df`` once; return it with its row count."""
    df = df.persist(level)
    return df, df.count()


def is_stored(df: DataFrame) -> bool:
    """Whether ``df`` itself is persisted."""
    level = df.storageLevel
    return level.useMemory or level.useDisk


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def cut_lineage(df: DataFrame) -> tuple[DataFrame, int]:
    """Write ``df`` to the reliable checkpoint folder; return the stored copy and its row count.

    Used in loops whose plans would otherwise grow with every round (a plan
    that embeds earlier cached plans twice per round grows exponentially). The
    rows are persisted first so the checkpoint write does not recompute them.
    Without a configured checkpoint folder the data is only persisted.
    """
    spark = df.sparkSession
    kept, n = stored(df)
    folder = checkpoint_dir(spark)
    if not folder:
        return kept, n
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    cut = kept.checkpoint(eager=True)
    kept.unpersist(blocking=False)
    return cut, n


def small_side(df: DataFrame, rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Return ``df`` with a broadcast hint when its row count is proven small.

    ``rows`` is the known row count; without it ``df`` is counted (it should be
    materialized so that this is cheap). Beyond the bound the DataFrame is
    returned as it is and the join shuffles.
    """
    n = df.count() if rows is None else rows
    if n <= max_rows:
        return F.broadcast(df)
    return df


def release(*frames: DataFrame | None) -> None:
    """Drop stored blocks of intermediate results that are no longer needed."""
    for df in frames:
        if df is not None:
            df.unpersist(blocking=False)
