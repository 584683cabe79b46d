"""The raw zone: landed order files, replaced per key.

* ``write_csv_files``: CSV text with a header, one dataset per key in a folder named exactly as the
  key, field text unchanged (no trimming; quotes doubled; commas, quotes and newlines survive by
  quoting; null is an empty field). A key's earlier dataset is replaced whole.
* ``upsert_table``: the rows of each key's current upload as a Parquet table.
  Every upload's rows are stored once and never rewritten; a small list of
  the current uploads says which of them count. ``read_current`` joins the two.

A large file is written by many tasks at once (one part file each), so no
task holds a whole file.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tableprism.session import materialize
from tableprism.sources.listing import spread
from tableprism.sources.storage import resolve

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def _write_parts(folder: str, header: str):
    """Write the lines of each slot that a task holds as one part file with a header; rows come sorted by slot.

    A part is named after its task's partition, so a repeated task replaces what it wrote before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        fs, base = resolve(folder)
        part = f"part-{TaskContext.get().partitionId():05d}.csv"
        current, out = None, None
        for batch in batches:
            begun = []
            for slot, lines in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=itemgetter(0)):
                if slot != current:
                    if out is not None:
                        out.close()
                    fs.create_dir(f"{base}/slot={slot}", recursive=True)
                    current, out = slot, fs.open_output_stream(f"{base}/slot={slot}/{part}")
                    out.write(f"{header}\n".encode())
                    begun.append(slot)
                out.write("".join(f"{line}\n" for _, line in lines).encode())
            yield pa.RecordBatch.from_pydict({"slot": pa.array(begun, pa.string())})
        if out is not None:
            out.close()
    return run


def _move_datasets(root: str, staged: str, replaced: str):
    """Move each staged dataset to its key, and what lies there aside. A repeated task finds its work done and goes on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileType

        fs, base = resolve(root)

        def move(source: str, target: str) -> None:
            if fs.get_file_info(source).type != FileType.NotFound:
                fs.create_dir(posixpath.dirname(target), recursive=True)
                fs.move(source, target)

        for batch in batches:
            for key, slot in zip(*(c.to_pylist() for c in batch.columns)):
                source, target = f"{base}/{staged}/slot={slot}", f"{base}/{key}"
                if fs.get_file_info(source).type != FileType.NotFound:
                    move(target, f"{base}/{replaced}/{key}")
                    move(source, target)
            yield batch
    return run


def write_csv_files(rows: DataFrame, root: str, columns: Sequence[str], key: str = "file_key") -> None:
    """Write ``columns`` of ``rows`` as CSV, one dataset per ``key`` in the folder ``root``/<key>.

    When ``row_no`` is present, rows are range-partitioned on ``(key, row_no)``
    so part files follow row order and a large file spreads over many tasks.
    All parts are written to a hidden folder first and then moved to their keys, so a reader never sees a
    mixture of old and new parts. Earlier datasets are not deleted but moved to ``root``/_replaced-<run>. The
    storage must be able to move folders. No key may lie below another one.
    """
    spark, run = rows.sparkSession, uuid.uuid4().hex[:12]
    staged = f"_staged-{run}"
    order = ["row_no"] if "row_no" in rows.columns else []
    line = F.to_csv(F.struct(*columns), CSV_WRITE_OPTIONS)
    data = rows.select(F.sha1(F.col(key).cast("binary")).alias("slot"), line.alias("line"), *order)
    if order:
        data = data.repartitionByRange("slot", *order)
    data = data.sortWithinPartitions("slot", *order).drop(*order)
    header = spark.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in columns]), CSV_WRITE_OPTIONS)).first()[0]
    # Spark's writer would open and commit each of many small files by way of the driver; here the tasks do it all
    fs, base = resolve(root)
    fs.create_dir(f"{base}/{staged}", recursive=True)
    data.mapInArrow(_write_parts(f"{root.rstrip('/')}/{staged}", header), "slot string").count()
    keys = materialize(rows.select(key, F.sha1(F.col(key).cast("binary")).alias("slot")).distinct(), "keys")
    spread(keys).mapInArrow(_move_datasets(root, staged, f"_replaced-{run}"), keys.schema).count()
    fs.delete_dir(f"{base}/{staged}")


def _current_list(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and rows (key, version, load) of the newest list of current versions; ``(-1, None)`` without one.

    Every list has a row of nulls besides, so that an empty one counts as the newest too.
    """
    try:
        lists = spark.read.parquet(f"{path}/current")
    except AnalysisException:
        return -1, None
    newest = lists.agg(F.max("list")).first()[0]
    return newest, lists.where(F.col("list") == newest).drop("list")


def upsert_table(spark: SparkSession, rows: DataFrame, current: DataFrame, path: str,
                 key: str = "file_key", version: str = "upload_id") -> DataFrame:
    """Make the table at ``path`` hold exactly ``rows`` of each key's current version; returns what was added.

    ``current`` holds one ``(key, version)`` row per key. Only the rows of current versions that are
    not stored yet are written, to a folder of their own (``rows/load=...``), sorted by key and row
    order. Then a new list of current versions is written, which makes them visible at once: a run
    that fails before leaves the table as it was. A key whose current version has no rows is not in the
    list, so its earlier rows no longer count. The result has one ``(key, version, load)`` row per added version.
    """
    number, known = _current_list(spark, path)
    cur = current.select(key, version)
    added = cur.join(rows.select(version).distinct(), version, "left_semi").select(key, version)
    if known is not None:
        added = added.join(known, [key, version], "left_anti")
    load = f"run-{uuid.uuid4().hex}"
    added = materialize(added.withColumn("load", F.lit(load)), "added")
    if known is None or not added.isEmpty():
        order = [key, "row_no"] if "row_no" in rows.columns else [key]
        fresh = rows.join(added.select(version), version, "left_semi").select(*rows.columns)
        fresh.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/rows/load={load}")
    listed = added if known is None else added.unionByName(known.join(cur, [key, version], "left_semi"))
    mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in listed.schema])
    listed.unionByName(mark).write.mode("append").parquet(f"{path}/current/list={number + 1}")
    return added


def read_current(spark: SparkSession, path: str, version: str = "upload_id") -> DataFrame:
    """The rows of the current versions in a table written by ``upsert_table``."""
    _, listed = _current_list(spark, path)
    return spark.read.parquet(f"{path}/rows").join(listed.select(version, "load"), [version, "load"], "left_semi").drop("load")
