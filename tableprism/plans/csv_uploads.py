"""Jobs over uploaded CSV text (``csv_bodies``): parse, type, profile and report every body.

All bodies are handled in one job: parsing is narrow (one body per row),
and each statistic is one grouped aggregation keyed by body and column, so
many small files and a few large ones cost the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.functions.text import null_tokens_to_null
from tableprism.functions.text import report_key as report_key_of
from tableprism.operators import csv_profile as C
from tableprism.operators import report as R
from tableprism.operators import uploads as U
from tableprism.operators import versions as V
from tableprism.operators.csv_grid import grid_pages
from tableprism.operators.dependencies import minimal_keys
from tableprism.session import materialize, scratch_path
from tableprism.sources import csv_text as T
from tableprism.sources.csv_files import read_csv_texts
from tableprism.sources.reports import write_reports
from tableprism.sources.tables import CSV_BODIES, UPLOADS, read_table

PREVIEW_ROWS = 50
FIELD_COLUMNS = ("upload_id", "file_key", "record_no", "column_pos", "column_name", "value")


def parsed_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.parse_bodies(read_table(spark, tables_dir, CSV_BODIES))


def stored_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed bodies computed once and stored, for jobs that read them several times.

    Tokenizing is the costly step; storing its arrays (about the size of the
    text) lets types, statistics and top values read them without parsing
    every body again for each use.
    """
    return materialize(parsed_bodies(spark, tables_dir), "parsed-bodies")


def _typed(parsed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(records, null-token cells, types)`` of the accepted bodies.

    The types (one row per body column) are stored once, since every
    statistic joins them.
    """
    recs = T.records(parsed)
    cells = C.with_null_tokens(T.fields(recs))
    types = materialize(C.infer_types(cells, T.columns(parsed)), "csv-types")
    return recs, cells, types


def csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every accepted body with its header name; rejected bodies are left out."""
    return T.fields(T.records(parsed_bodies(spark, tables_dir))).select(*FIELD_COLUMNS)


def csv_rejected_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bodies the reader rejects, with the reason: empty, unbalanced quote, or a too-long record."""
    return T.quarantine(parsed_bodies(spark, tables_dir))


def csv_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of ``csv_scan`` with the reader's null tokens turned into nulls."""
    return C.with_null_tokens(csv_scan(spark, tables_dir))


def csv_body_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data records and header names of every accepted body."""
    return T.shapes(parsed_bodies(spark, tables_dir))


def csv_infer_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred dtype and profiling role of every column of every accepted body."""
    _, _, types = _typed(stored_bodies(spark, tables_dir))
    return types.select("upload_id", "column_pos", "column_name", "dtype", "role")


def csv_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns that were added, removed or retyped whenever an uploaded CSV replaced an earlier version.

    Header names that are still equal after numbering are numbered on.
    """
    parsed = stored_bodies(spark, tables_dir).withColumn("names", T.unique_names(F.col("names")))
    return V.schema_changes(read_table(spark, tables_dir, UPLOADS), _typed(parsed)[2])


def csv_preview_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and distinct inferred types of every accepted body."""
    parsed = stored_bodies(spark, tables_dir)
    _, cells, types = _typed(parsed)
    return C.quality(T.shapes(parsed), cells, types)


def csv_numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe statistics of every int64 and float64 column of every accepted body."""
    _, cells, types = _typed(stored_bodies(spark, tables_dir))
    return C.numeric_stats(cells, types)


def csv_top_values(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five most frequent values of every object column of every accepted body."""
    _, cells, types = _typed(stored_bodies(spark, tables_dir))
    return C.top_values(cells, types, k)


def csv_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct value with its count for each object column of every accepted body."""
    _, cells, types = _typed(stored_bodies(spark, tables_dir))
    return C.categorical_values(cells, types).groupBy(*C.KEYS, "value").agg(F.count(F.lit(1)).alias("n"))


def csv_column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing fields per column of every accepted body with data records.

    Null tokens and padded fields of short records count as missing; any other text does not.
    """
    cells = C.with_null_tokens(T.fields(T.records(parsed_bodies(spark, tables_dir))))
    counted = cells.groupBy(*C.KEYS).agg(F.count_if(F.col("value").isNull()).alias("null_count"),
                                         F.count("value").alias("non_null_count"))
    return counted.select(*C.KEYS, "null_count", "non_null_count")


def csv_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrices of the bodies with two or more numeric columns."""
    parsed = stored_bodies(spark, tables_dir)
    return C.correlations(T.accepted(parsed), _typed(parsed)[2])


def csv_preview_head(spark: SparkSession, tables_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` data records of every accepted body, field by field, null tokens as nulls.

    Records beyond ``n`` are cut inside each body's row, before anything is exploded.
    """
    parsed = parsed_bodies(spark, tables_dir).withColumn("data", F.slice("data", 1, n))
    cells = C.with_null_tokens(T.fields(T.records(parsed)))
    return cells.select("upload_id", "record_no", "column_pos", "column_name", "value")


def csv_grid_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted body as the preview grid pages through it.

    Shows the records whose first numeric column is at least 10 and whose first categorical column contains
    '1', by the last numeric column, greatest first.
    """
    recs, _, types = _typed(stored_bodies(spark, tables_dir))
    return grid_pages(recs, types, [("numeric", 0, ">=", 10.0), ("categorical", 0, "contains", "1")], ("numeric", -1))


def csv_record_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every smallest set of columns that tells the records of an accepted body apart, for bodies of two or more records."""
    parsed = T.accepted(stored_bodies(spark, tables_dir)).where(F.size("data") > 1)
    padded = F.transform("names", lambda _, i: null_tokens_to_null(F.get(F.col("fields"), i)))
    keys = minimal_keys(T.records(parsed).select("upload_id", padded.alias("record")), "upload_id", "record")
    return keys.join(parsed.select("upload_id", "names"), "upload_id").select(
        "upload_id", F.array_join(F.col("positions").cast("array<string>"), ",").alias("positions"),
        F.transform("positions", lambda p: F.get(F.col("names"), p)).alias("column_names"), F.size("positions").alias("n_columns"))


def merged_csv_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile for all current CSV files with the same header, column by column.

    The files' records are taken as one dataset, named after its least file key: types, statistics and the most frequent
    value are decided over all of them, so it does not matter which file holds which record.
    """
    current = U.current_uploads(read_table(spark, tables_dir, UPLOADS)).select("upload_id", F.col("file_key").alias("_key"))
    bodies = read_table(spark, tables_dir, CSV_BODIES).join(current, "upload_id").withColumn("file_key", F.col("_key"))
    parsed = materialize(T.accepted(T.parse_bodies(bodies)), "parsed-bodies")
    merged = materialize(parsed.groupBy("names").agg(F.min("file_key").alias("dataset"), F.count(F.lit(1)).alias("files"),
                                                     F.sum(F.size("data")).alias("total_rows")), "datasets")
    # the dataset takes the place of the upload in the column statistics
    columns = merged.select(F.col("dataset").alias("upload_id"), F.col("dataset").alias("file_key"), "files", "total_rows",
                            F.posexplode("names").alias("column_pos", "column_name"))
    named = parsed.join(merged.select("names", "dataset"), "names").withColumn("upload_id", F.col("dataset"))
    cells = C.with_null_tokens(T.fields(T.records(named)))
    types = materialize(C.infer_types(cells, columns.drop("files")), "csv-types")
    place = ["upload_id", "column_pos"]
    top = C.top_values(cells, types, 1).select(*place, F.col("value").alias("top_value"), F.col("n").alias("top_count"))
    out = columns.drop("file_key").join(types.select(*place, "dtype", "role", "non_null"), place).join(
        C.numeric_stats(cells, types).drop("column_name"), place, "left").join(top, place, "left")
    return out.select(F.col("upload_id").alias("dataset"), "column_pos", "column_name", "files", "total_rows",
                      (F.col("total_rows") - F.col("non_null")).alias("null_cells"), "dtype", "role",
                      "count", "mean", "std", "min", "p25", "p50", "p75", "max", "top_value", "top_count")


# ---------------------------------------------------------------------------
# reports
# ---------------------------------------------------------------------------

def _role_list(types: DataFrame, role: str, name: str) -> DataFrame:
    picked = types.where(F.col("role") == role).groupBy("upload_id").agg(
        F.sort_array(F.collect_list(F.struct("column_pos", "column_name"))).alias("_l"))
    return picked.select("upload_id", F.col("_l.column_name").alias(name))


def body_reports(parsed: DataFrame, k: int = 5) -> DataFrame:
    """One profile report per accepted body, keyed by ``upload_id`` with ``file`` = its key.

    A report names each column once, so header names that are still equal after numbering are numbered on.
    """
    parsed = parsed.withColumn("names", T.unique_names(F.col("names")))
    _, cells, types = _typed(parsed)
    empty = F.array().cast("array<string>")
    shape = (T.shapes(parsed)
             .join(parsed.select("upload_id", F.col("names").alias("columns")), "upload_id")
             .join(_role_list(types, "numeric", "numeric_columns"), "upload_id", "left")
             .join(_role_list(types, "categorical", "categorical_columns"), "upload_id", "left")
             .select("upload_id", F.col("file_key").alias("file"), "total_rows", "total_columns", "columns",
                     F.coalesce("numeric_columns", empty).alias("numeric_columns"),
                     F.coalesce("categorical_columns", empty).alias("categorical_columns")))
    describe = C.numeric_stats(cells, types).withColumnRenamed("column_pos", "position")
    corr = C.correlations(T.accepted(parsed), types)
    cat_cols = types.where(F.col("role") == "categorical").select(
        "upload_id", F.col("column_pos").alias("position"), "column_name")
    top = C.top_values(cells, types, k).withColumnRenamed("column_pos", "position")
    return R.assemble_reports(shape, describe, corr, cat_cols, top, ["upload_id"])


def csv_upload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of each key's current upload whose key ends in '.csv', with ``result_key``."""
    current = U.current_uploads(read_table(spark, tables_dir, UPLOADS)).select("upload_id")
    bodies = read_table(spark, tables_dir, CSV_BODIES).join(current, "upload_id", "left_semi")
    bodies = bodies.where(F.col("file_key").endswith(".csv"))
    reps = body_reports(materialize(T.parse_bodies(bodies), "parsed-bodies"))
    return reps.withColumn("result_key", report_key_of(F.col("file")))


def profile_csv_upload(spark: SparkSession, tables_dir: str, bucket_root: str | None = None) -> DataFrame:
    """Parse, type and profile each key's current CSV upload and save its report at its result key.

    The reports are fixed in the checkpoint folder once, then written and returned.
    """
    root = bucket_root or scratch_path(spark, "bucket")
    reps = materialize(csv_upload_reports(spark, tables_dir))
    write_reports(reps, root).count()
    return reps.select("upload_id", "file", "result_key", *[c for c in R.REPORT_COLUMNS if c != "file"])


def profile_csv_files(spark: SparkSession, root: str, bucket_root: str, glob: str = "*.csv") -> DataFrame:
    """Read every CSV file under ``root``, profile each, and save its report under ``bucket_root``.

    Each file is one dataset: parsed with the reader's rules, typed, profiled
    and written as one JSON object at ``reports/<key with .csv replaced>``.
    Returns the report rows with ``result_key``; files the reader rejects are
    left out (see ``csv_text.quarantine``).
    """
    reps = body_reports(materialize(T.parse_bodies(read_csv_texts(spark, root, glob)), "parsed-files"))
    reps = materialize(reps.withColumn("result_key", report_key_of(F.col("file"))), "file-reports")
    write_reports(reps, bucket_root).count()
    return reps.select("file", "result_key", *[c for c in R.REPORT_COLUMNS if c != "file"])
