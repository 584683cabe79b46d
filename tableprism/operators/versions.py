"""Follow files through their uploads: which runs read them, and what each new version changed.

The uploads of a key follow each other by ``uploaded_at``, then ``upload_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.operators import stats as S
from tableprism.operators.ordered import latest_before, numbered
from tableprism.operators.uploads import current_uploads
from tableprism.session import materialize

DRIFT_MEASURES = {"mean": "mean", "std": "std", "25%": "p25", "50%": "p50", "75%": "p75"}


def upload_turnaround(uploads: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per upload that was not profiled locally, with the runs that read it and the wait for its report.

    ``runs`` are those of ``operators.runs.profiling_runs``. Each reads the newest upload of its file at its
    start: an as-of join, made by ordering uploads and runs of a key together. Output: ``upload_id, file_key,
    uploaded_at, runs, failed_runs, reported_at, wait_seconds, replaced_at, status``, where the status is
    reported, replaced (before any report) or waiting.
    """
    landed = uploads.select("file_key", F.col("uploaded_at").alias("at"), "upload_id", F.lit(None).cast("timestamp").alias("stored_at"),
                            F.lit(None).cast("string").alias("outcome"), F.lit(0).alias("is_run"))
    read = runs.where("file_key is not null").select("file_key", F.col("started_at").alias("at"), F.lit(None).cast("bigint").alias("upload_id"),
                                                     "stored_at", "outcome", F.lit(1).alias("is_run"))
    together = latest_before(landed.unionByName(read), ["file_key"], [F.col("at"), F.col("is_run"), F.col("upload_id")], "upload_id", "read_id")
    by_upload = together.where("is_run = 1 and read_id is not null").groupBy(F.col("read_id").alias("upload_id")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("outcome") == "failed").alias("failed_runs"),
        F.min(F.when(F.col("outcome") == "stored", F.col("stored_at"))).alias("reported_at"))
    newest_first = [F.col("uploaded_at").desc(), F.col("upload_id").desc()]
    followed = latest_before(uploads.select("upload_id", "file_key", "uploaded_at", "compute_mode"), ["file_key"], newest_first, "uploaded_at", "replaced_at")
    remote = followed.where(~F.col("compute_mode").eqNullSafe("local")).join(by_upload, "upload_id", "left")
    status = F.when(F.col("reported_at").isNotNull(), F.lit("reported")).when(F.col("replaced_at").isNotNull(), F.lit("replaced")).otherwise(F.lit("waiting"))
    wait = (F.unix_micros("reported_at") - F.unix_micros("uploaded_at")) / F.lit(1e6)
    return remote.select("upload_id", "file_key", "uploaded_at", F.coalesce("runs", F.lit(0)).alias("runs"), F.coalesce("failed_runs", F.lit(0)).alias("failed_runs"),
                         "reported_at", wait.alias("wait_seconds"), "replaced_at", status.alias("status"))


def _versions(uploads: DataFrame, content: DataFrame) -> DataFrame:
    """``upload_id, previous_upload_id, file_key`` of each upload that replaced one, among those that ``content`` has rows of."""
    held = uploads.join(content.select("upload_id").distinct(), "upload_id", "left_semi").select("upload_id", "file_key", "uploaded_at")
    return latest_before(held, ["file_key"], [F.col("uploaded_at"), F.col("upload_id")], "upload_id", "previous_upload_id").where(
        "previous_upload_id is not null").select("upload_id", "previous_upload_id", "file_key")


def row_changes(uploads: DataFrame, rows: DataFrame, row_id: str, columns: Sequence[str]) -> DataFrame:
    """What each upload added, removed and changed against the version it replaced.

    ``rows`` hold ``upload_id``, ``row_no``, ``row_id`` and ``columns``; repeated deliveries count once and uploads
    without rows are passed over. Rows match by ``row_id`` and, where it repeats, in order of ``row_no``; rows
    without it match nothing. Output: ``upload_id, previous_upload_id, file_key, change, row_no, <row_id>,
    changed_columns``; equal rows give none, and two missing or two NaN values are equal.
    """
    pairs = _versions(uploads, rows)
    compared = pairs.select("upload_id").union(pairs.select("previous_upload_id")).distinct()
    once = rows.select("upload_id", "row_no", row_id, *columns).join(compared, "upload_id", "left_semi").dropDuplicates(["upload_id", "row_no"])
    placed = numbered(once, ["upload_id", row_id], [F.col("row_no")], "occurrence")
    content = F.struct("row_no", *columns)
    new = placed.join(pairs.select("upload_id"), "upload_id", "left_semi").select("upload_id", row_id, "occurrence", content.alias("new"))
    old = placed.join(pairs.select(F.col("previous_upload_id").alias("upload_id"), F.col("upload_id").alias("next_id")), "upload_id").select(
        F.col("next_id").alias("upload_id"), row_id, "occurrence", content.alias("old"))
    both = new.join(old, ["upload_id", row_id, "occurrence"], "full")
    differing = F.filter(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).when(F.size(differing) > 0, F.lit("changed"))
    told = both.select("upload_id", change.alias("change"), F.coalesce("new.row_no", "old.row_no").alias("row_no"), row_id,
                       F.when(change == "changed", differing).alias("changed_columns")).where("change is not null")
    return told.join(pairs, "upload_id").select("upload_id", "previous_upload_id", "file_key", "change", "row_no", row_id, "changed_columns")


def profile_drift(uploads: DataFrame, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], k: int = 5) -> DataFrame:
    """How the profile of each '.csv' file changed from the upload before to the current one.

    Only files whose current upload has rows and replaced one with rows appear. Output: ``file_key, column_name, measure,
    value, previous_upload_id, current_upload_id, previous, current, change``: the statistics of ``DRIFT_MEASURES`` for
    ``numeric`` columns, and the counts of the ``k`` most frequent values of either upload for ``categorical`` ones. A
    figure that one of the profiles lacks is null. Both versions of all files are profiled in one job.
    """
    newest = current_uploads(uploads).select("upload_id")
    pairs = _versions(uploads, rows).where(F.col("file_key").endswith(".csv")).join(newest, "upload_id", "left_semi")
    ids = ["file_key", "previous_upload_id", F.col("upload_id").alias("current_upload_id")]
    sides = materialize(pairs.select(*ids, F.explode(F.array("previous_upload_id", "upload_id")).alias("profiled_id")).withColumnRenamed("profiled_id", "upload_id"), "versions")
    compared = rows.select("upload_id", "row_no", *numeric, *categorical).join(sides, "upload_id", "left_semi").dropDuplicates(["upload_id", "row_no"])
    compared = materialize(compared, "compared-rows")
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.lit("").alias("value"), F.col(c).alias("figure")) for m, c in DRIFT_MEASURES.items()])
    told = S.numeric_describe(compared, ["upload_id"], numeric).select("upload_id", "column_name", F.inline(figures))
    top = S.top_values(compared, ["upload_id"], categorical, k).select(
        "upload_id", "column_name", F.lit("top_value").alias("measure"), "value", F.col("n").cast("double").alias("figure"))
    is_current = F.col("upload_id") == F.col("current_upload_id")
    keys = ["file_key", "column_name", "measure", "value", "previous_upload_id", "current_upload_id"]
    return told.unionByName(top).join(sides, "upload_id").groupBy(*keys).agg(
        F.max(F.when(~is_current, F.col("figure"))).alias("previous"), F.max(F.when(is_current, F.col("figure"))).alias("current")).withColumn(
        "change", F.col("current") - F.col("previous"))


def schema_changes(uploads: DataFrame, columns: DataFrame) -> DataFrame:
    """Columns that each upload added, removed or gave another type, against the version it replaced.

    ``columns`` hold ``upload_id, column_name, dtype`` with each name once per upload; uploads without columns are passed
    over. Names match exactly, wherever they stand. Output: ``upload_id, previous_upload_id, file_key, column_name, change,
    old_dtype, new_dtype``.
    """
    pairs = materialize(_versions(uploads, columns), "versions")
    new = columns.join(pairs, "upload_id", "left_semi").select("upload_id", "column_name", F.col("dtype").alias("new_dtype"))
    old = columns.join(pairs.select(F.col("previous_upload_id").alias("upload_id"), F.col("upload_id").alias("next_id")), "upload_id").select(
        F.col("next_id").alias("upload_id"), "column_name", F.col("dtype").alias("old_dtype"))
    change = F.when(F.col("old_dtype").isNull(), F.lit("added")).when(F.col("new_dtype").isNull(), F.lit("removed")).otherwise(F.lit("retyped"))
    differing = new.join(old, ["upload_id", "column_name"], "full").where(~F.col("old_dtype").eqNullSafe(F.col("new_dtype")))
    return differing.join(pairs, "upload_id").select("upload_id", "previous_upload_id", "file_key", "column_name", change.alias("change"), "old_dtype", "new_dtype")
