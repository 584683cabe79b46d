"""Bucket inventory: the object listing as the storage explorer shows it.

A listing row is ``key, size, modified, storage_class``; overlapping listing
pages repeat rows, and a key identifies its content, so every figure is over
distinct keys. Sizes are converted with exact decimal arithmetic and rounded
half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.functions.text import replace_all, report_key
from tableprism.functions.timefmt import utc_minute

RAW_ZONE = "raw-data"
REPORTS_ZONE = "reports"


def distinct_objects(listing: DataFrame) -> DataFrame:
    return listing.dropDuplicates(["key"])


def kilobytes(size: Column, places: int) -> Column:
    """``size / 1024`` rounded half to even at ``places`` decimals, as a decimal."""
    return F.bround(size.cast("decimal(38,0)") / F.lit(1024), places)


def plain_decimal(d: Column) -> Column:
    """A 2-place decimal as text with the fewest digits, keeping one after the point."""
    return F.regexp_replace(d.cast("string"), r"(\.[0-9])0$", "$1")


def report_list(listing: DataFrame, zone: str = "reports/", suffix: str = ".json") -> DataFrame:
    """Saved reports: distinct keys under ``zone`` ending in ``suffix``, with display names."""
    keys = listing.select("key").where(F.col("key").startswith(zone) & F.col("key").endswith(suffix)).distinct()
    return keys.select("key", replace_all(F.col("key"), zone, "").alias("name"))


def inventory_rows(listing: DataFrame) -> DataFrame:
    """``key, size_kb, modified, storage_class`` per distinct key, formatted for display."""
    objs = distinct_objects(listing)
    return objs.select(
        "key", F.concat(plain_decimal(kilobytes(F.col("size"), 2)), F.lit(" KB")).alias("size_kb"),
        utc_minute(F.col("modified")).alias("modified"),
        F.coalesce(F.col("storage_class"), F.lit("STANDARD")).alias("storage_class"))


def _tiles(objs: DataFrame) -> dict[str, Column]:
    return {
        "objects": F.count(F.lit(1)).alias("objects"),
        "total_kb": kilobytes(F.sum("size"), 1).cast("double").alias("total_kb"),
        "raw_files": F.count_if(F.col("key").contains(RAW_ZONE)).alias("raw_files"),
        "reports": F.count_if(F.col("key").contains(REPORTS_ZONE)).alias("reports"),
    }


def inventory_totals(listing: DataFrame) -> DataFrame:
    """``objects, total_kb`` over distinct keys."""
    t = _tiles(distinct_objects(listing).select("key", "size"))
    return distinct_objects(listing).select("key", "size").agg(t["objects"], t["total_kb"])


def inventory_zone_counts(listing: DataFrame) -> DataFrame:
    """``raw_files, reports``: distinct keys containing each zone name (case-sensitive)."""
    objs = listing.select("key").distinct()
    t = _tiles(objs)
    return objs.agg(t["raw_files"], t["reports"])


def bucket_scan_summary(listing: DataFrame) -> DataFrame:
    """``objects, total_kb, raw_files, reports`` in one aggregation over distinct keys."""
    objs = distinct_objects(listing).select("key", "size")
    t = _tiles(objs)
    return objs.agg(t["objects"], t["total_kb"], t["raw_files"], t["reports"])


REPORT_OBJECT = r"^(reports/.*?\.json)(/.*)?$"


def report_freshness(current: DataFrame, listing: DataFrame) -> DataFrame:
    """Whether each current upload's saved report exists and is newer than the upload.

    ``current`` holds one row per key (``file_key, upload_id, uploaded_at``),
    keys ending in '.csv' only. Listing entries inside a report's output
    folder (``..._results.json/part-0.json``) count for the folder's key, so
    the match is an equi-join on the report key. Output: ``file_key,
    upload_id, uploaded_at, result_key, report_modified, status`` with status
    'missing', 'stale' (report older than the upload) or 'fresh'.
    """
    objects = (listing.where(F.col("key").rlike(REPORT_OBJECT))
               .groupBy(F.regexp_extract("key", REPORT_OBJECT, 1).alias("result_key"))
               .agg(F.max("modified").alias("report_modified")))
    files = current.where(F.col("file_key").endswith(".csv")).select(
        "file_key", "upload_id", "uploaded_at", report_key(F.col("file_key")).alias("result_key"))
    joined = files.join(objects, "result_key", "left")
    status = (F.when(F.col("report_modified").isNull(), F.lit("missing"))
              .when(F.col("report_modified") < F.col("uploaded_at"), F.lit("stale")).otherwise(F.lit("fresh")))
    return joined.select("file_key", "upload_id", "uploaded_at", "result_key", "report_modified", status.alias("status"))


def folder_usage(listing: DataFrame) -> DataFrame:
    """``prefix, depth, objects, total_bytes, direct_objects, last_modified`` of the bucket and every folder in it.

    A folder is any leading part of a key that ends in '/'; '' is the whole bucket. Objects are first added
    up in the folder that holds them, so only one row per folder is passed on to the folders above it.
    """
    key = F.col("key")
    holder = F.substring(key, F.lit(1), F.length(key) - F.length(F.substring_index(key, "/", -1)))
    direct = distinct_objects(listing).groupBy(holder.alias("folder")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.max("modified").alias("modified"))
    deep = F.length("folder") - F.length(F.replace("folder", F.lit("/"), F.lit("")))
    above = direct.select("*", deep.alias("own"), F.explode(F.sequence(F.lit(0), deep)).alias("depth"))
    prefix = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.concat(F.expr("substring_index(folder, '/', depth)"), F.lit("/")))
    return above.groupBy(prefix.alias("prefix"), "depth").agg(
        F.sum("n").alias("objects"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("total_bytes"),
        F.sum(F.when(F.col("depth") == F.col("own"), F.col("n")).otherwise(0)).alias("direct_objects"), F.max("modified").alias("last_modified"))
