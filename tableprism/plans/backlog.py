"""Catch up on uploads that wait for a report: profile them and save what is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.functions.text import report_key
from tableprism.operators import report as R
from tableprism.plans.csv_uploads import body_reports
from tableprism.plans.logs import upload_turnaround
from tableprism.session import materialize, scratch_path
from tableprism.sources import csv_text as T
from tableprism.sources.reports import write_reports
from tableprism.sources.tables import CSV_BODIES, ORDER_COLUMNS, ORDER_RECORDS, read_table


def profile_backlog(spark: SparkSession, tables_dir: str, bucket_root: str | None = None) -> DataFrame:
    """Profile every current '.csv' upload that no run has reported on yet, and save its report.

    Order rows are profiled where an upload has them, otherwise its CSV text is. One row per upload with its outcome:
    'stored', or 'rejected' if its text can't be read. Only reports of these uploads are written.
    """
    root = bucket_root or scratch_path(spark, "bucket")
    waiting = materialize(upload_turnaround(spark, tables_dir).where("status = 'waiting' and endswith(file_key, '.csv')").select(
        "upload_id", "file_key", "failed_runs"), "backlog")
    rows = read_table(spark, tables_dir, ORDER_RECORDS).drop("file_key").join(waiting, "upload_id").dropDuplicates(["upload_id", "row_no"])
    rows = materialize(rows.select("upload_id", "file_key", *ORDER_COLUMNS), "backlog-rows")
    bodies = read_table(spark, tables_dir, CSV_BODIES).join(waiting, "upload_id", "left_semi").join(rows, "upload_id", "left_anti")
    parsed = materialize(T.parse_bodies(bodies), "backlog-bodies")
    of_rows = R.profile_reports(rows, ["upload_id", "file_key"], "file_key", columns=ORDER_COLUMNS).drop("file_key")
    reports = of_rows.unionByName(body_reports(parsed))
    reports = materialize(reports.withColumn("result_key", report_key(F.col("file"))), "backlog-reports")
    write_reports(reports, root).count()
    shown = ["result_key", "total_rows", "total_columns", "numeric_columns", "categorical_columns"]
    outcomes = reports.select("upload_id", F.lit("stored").alias("outcome"), *shown).unionByName(
        T.quarantine(parsed).select("upload_id", F.lit("rejected").alias("outcome")), allowMissingColumns=True)
    return waiting.join(outcomes, "upload_id").select("upload_id", "file_key", "failed_runs", "outcome", *shown)
