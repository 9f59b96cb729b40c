"""What the operators share about the cluster they run on."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()
_IN_USE: list[dict] = []


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of all executors.

    Task functions are then sent by name, and what they keep between tasks
    (tokenizers, word scores) survives in the worker.
    """
    package = Path(__file__).resolve().parents[1]
    app = spark.sparkContext.applicationId
    if app in _SHIPPED or not package.is_dir():
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for source in sorted(package.rglob("*.py")):
            out.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A path not used before in the folder that driver and executors share.

    That folder is the one named in ``spark.checkpoint.dir``; a session without
    any gets one in the local temporary folder, which only serves local runs.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="shared-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: what follows reads the files, also after executors are lost.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_between_tasks(*caches: dict) -> None:
    """Called by a task that uses ``caches``: they stay in the Python worker, and those of any other operator are emptied."""
    if not _IN_USE or _IN_USE[0] is not caches[0]:
        for other in _IN_USE:
            other.clear()
        _IN_USE[:] = caches
