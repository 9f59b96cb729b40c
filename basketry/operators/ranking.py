"""Global positions in a sort order without funnelling rows through one task.

A window without ``partitionBy`` would number rows in a single task. Here the
rows are range-partitioned on the sort key, sorted within each partition and
numbered locally; the partition sizes (one row per partition) then give each
partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import materialize


def global_position(df: DataFrame, *order: Column | str, name: str = "pos",
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (ties would make positions depend on the
    run). The result is materialized, because the range bounds come from a
    sample and must be the same for the numbering and the partition sizes.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    tagged = materialize(
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").count()
               .select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off")))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    # One row per partition: a proven bound for the broadcast.
    return (tagged.join(F.broadcast(offsets), "_pid")
            .select(*cols, (F.col("_off") + local).cast("long").alias(name)))
