"""Order-file reports kept current as uploads and their rows arrive.

Uploads and order rows are read as streams and tagged into one stream, so one
query (one checkpoint) sees both, in any arrival order. Each micro-batch:

1. lands its uploads and rows in two tables partitioned by a hash bucket of
   ``file_key`` and by batch id (a replayed batch replaces exactly its own
   partitions);
2. re-profiles only the keys it touched: their current upload (greatest
   ``uploaded_at``, then ``upload_id``) is taken from every landed upload of
   the key, and its rows from the landed rows, reading only the touched
   buckets;
3. appends the new reports, or a tombstone when a key's current upload has
   no rows yet, to a report table partitioned by batch id, and writes each
   report's JSON object at its result key.

The current reports are the newest row per file. A late upload with an older
``uploaded_at`` does not change the current upload, so it never replaces a
newer report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructType

from tableprism.functions.text import report_key
from tableprism.operators import report as R
from tableprism.operators import uploads as U
from tableprism.session import materialize
from tableprism.sources.reports import write_reports
from tableprism.sources.storage import resolve
from tableprism.sources.tables import ORDER_COLUMNS

UPLOAD_COLUMNS = ("upload_id", "file_key", "uploaded_at", "size_bytes", "compute_mode", "content_type")
RECORD_COLUMNS = ("upload_id", "file_key", "row_no", *ORDER_COLUMNS)
BUCKETS = 64
PROFILE_TRIGGER = {"processingTime": "10 seconds"}
REPORT_OUTPUT = ("file", "result_key", *[c for c in R.REPORT_COLUMNS if c != "file"])


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64("file_key"), F.lit(BUCKETS)).cast("int").alias("key_bucket")


def tagged(uploads: DataFrame, records: DataFrame) -> DataFrame:
    """Both streams as one: ``kind`` ('upload' or 'record') and the union of their columns."""
    types = {f.name: f.dataType for f in [*uploads.schema.fields, *records.schema.fields]}
    names = list(dict.fromkeys([*UPLOAD_COLUMNS, *RECORD_COLUMNS]))

    def widen(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), *[
            (F.col(n) if n in df.columns else F.lit(None)).cast(types[n]).alias(n) for n in names])

    return widen(uploads, "upload").unionByName(widen(records, "record"))


def _land(df: DataFrame, path: str, batch_id: int, order: tuple[str, ...]) -> None:
    # range partitioning on (bucket, row order) gives each bucket few files, and
    # spreads a bucket holding a hot key over several writers
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .repartitionByRange("key_bucket", *order)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("key_bucket", "batch_id").parquet(path))


def _landed(spark: SparkSession, path: str, schema: StructType, buckets: list[int]) -> DataFrame:
    import pyarrow.fs as pafs

    fs, base = resolve(path)
    full = StructType([*schema.fields]).add("key_bucket", IntegerType()).add("batch_id", LongType())
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path).where(F.col("key_bucket").isin(buckets))


def _reports(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Reports of the touched '.csv' keys, and tombstones for those whose current upload has no rows.

    ``rows`` are the touched keys' current rows, stored once: the profile reads
    them three times and the tombstones once more.
    """
    reps = R.profile_reports(rows, ["file_key"], "file_key", columns=ORDER_COLUMNS)
    reps = reps.withColumn("result_key", report_key(F.col("file"))).select(*REPORT_OUTPUT)
    csv_keys = keys.where(F.col("file_key").endswith(".csv"))
    gone = csv_keys.join(rows.select("file_key").distinct(), "file_key", "left_anti")
    tomb = gone.select(*[(F.col("file_key") if c == "file" else F.lit(None).cast(reps.schema[c].dataType)).alias(c)
                         for c in REPORT_OUTPUT])
    return reps.withColumn("live", F.lit(True)).unionByName(tomb.withColumn("live", F.lit(False)))


def refresh(batch: DataFrame, batch_id: int, root: str, bucket_root: str) -> None:
    """One micro-batch: land the new rows, re-profile the touched keys, store and write their reports."""
    spark = batch.sparkSession
    batch = batch.persist()
    ups = batch.where(F.col("kind") == "upload").select(*UPLOAD_COLUMNS, _bucket())
    recs = batch.where(F.col("kind") == "record").select(*RECORD_COLUMNS, _bucket())
    _land(ups, f"{root}/landed/uploads", batch_id, ("upload_id",))
    _land(recs, f"{root}/landed/records", batch_id, ("upload_id", "row_no"))
    # at most BUCKETS small integers reach the driver; they prune the landed tables' partitions
    buckets = sorted(r[0] for r in batch.select(_bucket()).distinct().collect())
    keys = batch.select("file_key").distinct()
    if buckets:
        all_ups = _landed(spark, f"{root}/landed/uploads", ups.drop("key_bucket").schema, buckets)
        all_recs = _landed(spark, f"{root}/landed/records", recs.drop("key_bucket").schema, buckets)
        rows = U.current_rows(all_ups.join(keys, "file_key", "left_semi"),
                              all_recs.join(keys, "file_key", "left_semi"))
        rows = materialize(rows.where(F.col("file_key").endswith(".csv")).select("file_key", *ORDER_COLUMNS),
                           "touched-rows")
        out = materialize(_reports(rows, keys), "touched-reports")
        (out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{root}/reports"))
        write_reports(out.where("live"), bucket_root).count()
    batch.unpersist()


def start(uploads: DataFrame, records: DataFrame, root: str, bucket_root: str, checkpoint: str,
          trigger: dict | None = None) -> StreamingQuery:
    """Start profiling uploads as they arrive; state under ``root``, JSON reports under ``bucket_root``."""
    return (tagged(uploads, records).writeStream
            .foreachBatch(lambda df, bid: refresh(df, bid, root, bucket_root))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or PROFILE_TRIGGER)).start())


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """The newest report of every file that has one (tombstoned files are left out)."""
    import pyarrow.fs as pafs

    fs, base = resolve(f"{root}/reports")
    if fs.get_file_info(base).type != pafs.FileType.Directory:
        raise ValueError(f"no reports have been stored under {root}")
    stored = spark.read.parquet(f"{root}/reports")
    newest = stored.groupBy("file").agg(F.max_by(F.struct(*REPORT_OUTPUT[1:], "live"), "batch_id").alias("r"))
    return newest.where("r.live").select("file", *[F.col(f"r.{c}").alias(c) for c in REPORT_OUTPUT[1:]])
