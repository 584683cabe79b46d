"""List every stored object under a root: key, size, modification time.

Spark's file sources hide empty files and names starting with '_' or '.', and an inventory must show them.
Folders are listed level by level: each round spreads the folders found so far over tasks, which return
files and folders as rows. So no task lists more than the folders dealt to it, and the driver lists none.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.session import materialize
from tableprism.sources.storage import resolve

BATCH_ROWS = 50_000
_FOUND = pa.schema([("key", pa.string()), ("size", pa.int64()), ("modified_us", pa.int64()), ("is_folder", pa.bool_())])


def spread(work: DataFrame) -> DataFrame:
    """``work``, rows that each stand for much work, dealt over as many tasks as a shuffle has, or fewer where it has fewer rows."""
    tasks = int(work.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return work.repartition(max(1, min(work.count(), tasks)))


def _list_folders(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = resolve(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = fs.get_file_info(pafs.FileSelector(posixpath.join(base, folder), allow_not_found=True))
                for at in range(0, len(found), BATCH_ROWS):
                    part = [i for i in found[at : at + BATCH_ROWS] if i.type in (pafs.FileType.File, pafs.FileType.Directory)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([posixpath.relpath(i.path, base) for i in part], pa.string()), pa.array([i.size for i in part], pa.int64()),
                        pa.array([None if i.mtime_ns is None else i.mtime_ns // 1000 for i in part], pa.int64()),
                        pa.array([i.type == pafs.FileType.Directory for i in part], pa.bool_())], schema=_FOUND)
    return run


def list_objects(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``key, size, modified, storage_class`` of every file under ``root`` whose key starts with ``prefix``.

    ``key`` is the path relative to ``root`` with '/' separators. Only folders that can hold such keys are
    listed. ``storage_class`` is null, as local and HDFS storage have none. A missing folder is empty.
    """
    levels, folders = [], spark.createDataFrame([(posixpath.dirname(prefix),)], "folder string")
    while not folders.isEmpty():
        found = materialize(spread(folders).mapInArrow(_list_folders(root), "key string, size long, modified_us long, is_folder boolean"), "listing").where(
            F.col("key").startswith(prefix))
        levels.append(found.where("not is_folder"))
        folders = found.where("is_folder").select(F.col("key").alias("folder"))
    return reduce(DataFrame.unionByName, levels).select("key", "size", F.timestamp_micros("modified_us").alias("modified"),
                                                        F.lit(None).cast("string").alias("storage_class"))


def _read_objects(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = resolve(root)
        for batch in batches:
            for key in batch.column(0).to_pylist():
                with fs.open_input_stream(posixpath.join(base, key), compression=None) as stored:
                    yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([stored.read()], pa.binary())], names=["key", "content"])
    return run


def read_objects(objects: DataFrame, root: str) -> DataFrame:
    """``key, content`` of each listed object, one object at a time in each task."""
    return spread(objects.select("key")).mapInArrow(_read_objects(root), "key string, content binary")
