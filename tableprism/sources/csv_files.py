"""Stored CSV files as bodies: each file is read whole into one row, then parsed like any body.

A CSV object's header and width are its own, so every file under a root
becomes a row ``(file_key, body)`` with its path relative to the root, and
``sources.csv_text`` parses it. Files are read in parallel, one task per
file; one file is one row, as the object it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_texts(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """``upload_id, file_key, body`` for every file under ``root`` (any depth) matching ``glob``.

    ``upload_id`` is a stable hash of the key, standing in for an upload id.
    """
    texts = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
             .text(root, wholetext=True))
    base = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?" + _escape_for_regex(_path_part(root)) + "/", "")
    return texts.select(F.xxhash64(base).alias("upload_id"), base.alias("file_key"), F.col("value").alias("body"))


def _path_part(root: str) -> str:
    r = root.rstrip("/")
    return r.split(":", 1)[1].lstrip("/") if r.startswith("file:") else r.lstrip("/")


def _escape_for_regex(s: str) -> str:
    import re
    return re.escape(s)
