"""Which upload of a file is current, and the rows it holds.

A file key may be uploaded many times. Its *current* upload has the greatest
``uploaded_at``; ties go to the greater ``upload_id``. Rows of replaced
uploads are ignored and rows delivered twice (same ``upload_id, row_no``)
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableprism.functions.text import report_key

UPLOAD_FIELDS = ("upload_id", "uploaded_at", "size_bytes", "compute_mode", "content_type")


def current_uploads(uploads: DataFrame) -> DataFrame:
    """One row per distinct ``file_key`` with its current upload.

    Output: ``file_key, upload_id, uploaded_at, size_bytes, compute_mode,
    content_type, n_uploads, first_uploaded_at``. ``max_by`` over a
    (time, id) struct is an ordinary aggregate with a partial step, so a key
    re-uploaded millions of times costs one row per task before the shuffle.
    """
    newest = F.max_by(F.struct(*[F.col(c) for c in UPLOAD_FIELDS]), F.struct("uploaded_at", "upload_id"))
    agg = uploads.groupBy("file_key").agg(newest.alias("_cur"), F.count(F.lit(1)).alias("n_uploads"),
                                          F.min("uploaded_at").alias("first_uploaded_at"))
    return agg.select("file_key", *[F.col(f"_cur.{c}").alias(c) for c in UPLOAD_FIELDS],
                      "n_uploads", "first_uploaded_at")


def current_rows(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """The rows of every key's current upload, each ``(upload_id, row_no)`` once.

    The semi-join keeps record columns only; adaptive execution broadcasts the
    id list when its measured size is small and otherwise splits a skewed
    upload across tasks. Deduplication shuffles on ``(upload_id, row_no)``,
    which spreads even the largest upload evenly.
    """
    ids = current_uploads(uploads).select("upload_id")
    return records.join(ids, "upload_id", "left_semi").dropDuplicates(["upload_id", "row_no"])


def report_keys(uploads: DataFrame) -> DataFrame:
    """Each distinct file key with its report key, kept and flattened."""
    keys = uploads.select("file_key").distinct()
    return keys.select("file_key", report_key(F.col("file_key")).alias("report_key"),
                       report_key(F.col("file_key"), flatten=True).alias("flat_report_key"))


def report_key_collisions(uploads: DataFrame) -> DataFrame:
    """Flattened report keys claimed by two or more distinct file keys.

    Output: ``flat_report_key, n_files, file_keys`` (sorted, each once). Keys
    are made distinct first, so each list holds distinct file keys only and
    its length is the number of files that collide.
    """
    keys = uploads.select("file_key").distinct().withColumn(
        "flat_report_key", report_key(F.col("file_key"), flatten=True))
    grouped = keys.groupBy("flat_report_key").agg(
        F.count(F.lit(1)).alias("n_files"), F.array_sort(F.collect_list("file_key")).alias("file_keys"))
    return grouped.where(F.col("n_files") > 1)


def daily_activity(uploads: DataFrame) -> DataFrame:
    """``day, compute_mode, uploads, bytes, distinct_keys`` per UTC day and compute mode (nulls kept).

    The day comes from the instant itself, so it is the UTC day whatever the
    session time zone is.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("uploaded_at") / 86400).cast("int"))
    return uploads.groupBy(day.alias("day"), "compute_mode").agg(
        F.count(F.lit(1)).alias("uploads"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_distinct("file_key").alias("distinct_keys"))
