"""Snapshots kept by streaming jobs in two alternating slots.

Batch ``b`` reads the snapshot of batch ``b - 1`` from slot ``(b - 1) % 2`` and
writes its own to slot ``b % 2``. A batch that is replayed after a failure
(it wrote but was not committed) reads the same previous slot and rewrites
its own, so results are exactly once without ever overwriting a path that is
being read. Readers take the complete slot with the greatest batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.sources.storage import resolve

BATCH = "batch_id"


def _slot(root: str, batch_id: int, part: str) -> str:
    return f"{root.rstrip('/')}/slot={batch_id % 2}/{part}"


def _complete(path: str) -> bool:
    import pyarrow.fs as pafs

    fs, base = resolve(path)
    return fs.get_file_info(base + "/_SUCCESS").type == pafs.FileType.File


def previous(spark: SparkSession, root: str, batch_id: int, part: str) -> DataFrame | None:
    """The snapshot part written by batch ``batch_id - 1``, or None for the first batch.

    A later batch without one raises an error, as going on from nothing would lose all earlier input.
    """
    if batch_id == 0:
        return None
    path = _slot(root, batch_id - 1, part)
    if not _complete(path):
        raise FileNotFoundError(f"{path} holds no complete snapshot of batch {batch_id - 1}; start again with a new checkpoint and output folder")
    return spark.read.parquet(path).drop(BATCH)


def current(spark: SparkSession, root: str, batch_id: int, part: str) -> DataFrame:
    """The snapshot part this batch has just written."""
    return spark.read.parquet(_slot(root, batch_id, part)).drop(BATCH)


def write(df: DataFrame, root: str, batch_id: int, part: str) -> None:
    """Replace this batch's slot part with ``df``, tagged with the batch id."""
    df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(_slot(root, batch_id, part))


def latest(spark: SparkSession, root: str, part: str) -> DataFrame | None:
    """The newest complete snapshot part, or None before the first batch."""
    found = []
    for slot in (0, 1):
        path = _slot(root, slot, part)
        if _complete(path):
            found.append(spark.read.parquet(path))
    if not found:
        return None
    both = found[0] if len(found) == 1 else found[0].unionByName(found[1])
    newest = both.agg(F.max(BATCH).alias("_b"))
    return both.join(newest, both[BATCH] == newest["_b"]).drop("_b", BATCH)
