"""Parquet tables of the profiling service.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reads are lazy; Catalyst prunes the columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

UPLOADS = "uploads"
ORDER_RECORDS = "order_records"
CSV_BODIES = "csv_bodies"
LOG_EVENTS = "log_events"
RUN_LOG = "run_log"
ACTIVITY_FEED = "activity_feed"
OBJECT_LISTING = "object_listing"
REPORT_FILES = "report_files"

# The data columns of an order file, in file order.
ORDER_COLUMNS = ("order_id", "product", "category", "quantity", "price", "city", "order_date", "note")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The table as a streaming source: new files in its folder are new rows.

    A table stored as a single Parquet file is matched by an exact glob, since
    a streaming file source lists a folder or a pattern.
    """
    import pyarrow.fs as pafs

    from tableprism.sources.storage import resolve

    path = table_path(root, name)
    fs, base = resolve(path)
    if fs.get_file_info(base).type == pafs.FileType.File:
        head, tail = path.rsplit("/", 1)
        path = f"{head}/[{tail[0]}]{tail[1:]}"
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
