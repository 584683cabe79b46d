"""Jobs over the bucket listing: the storage explorer's table and tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableprism.operators import inventory as I
from tableprism.sources.tables import OBJECT_LISTING, read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBJECT_LISTING)


def report_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved reports in the bucket with their display names."""
    return I.report_list(_listing(spark, tables_dir))


def inventory_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object with its size in KB, modification minute and storage class."""
    return I.inventory_rows(_listing(spark, tables_dir))


def inventory_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object count and total KB."""
    return I.inventory_totals(_listing(spark, tables_dir))


def inventory_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files and reports by key substring."""
    return I.inventory_zone_counts(_listing(spark, tables_dir))


def bucket_scan_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four explorer tiles in one pass."""
    return I.bucket_scan_summary(_listing(spark, tables_dir))


def folder_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Objects, bytes and latest change under every folder of the bucket, at every depth."""
    return I.folder_usage(_listing(spark, tables_dir))


# ---------------------------------------------------------------------------
# the same results in SQL (DuckDB dialect; session time zone UTC)
# ---------------------------------------------------------------------------

_OBJECTS = "(SELECT DISTINCT ON (key) * FROM object_listing)"

REPORT_LIST_SQL = """
SELECT key, replace(key, 'reports/', '') AS name
FROM (SELECT DISTINCT key FROM object_listing) WHERE starts_with(key, 'reports/') AND ends_with(key, '.json')
"""

INVENTORY_ROWS_SQL = f"""
SELECT key,
       regexp_replace(CAST(round_even(CAST(size AS DECIMAL(38, 0)) / 1024, 2)::DECIMAL(38, 2) AS VARCHAR),
                      '(\\.[0-9])0$', '\\1') || ' KB' AS size_kb,
       strftime(modified, '%Y-%m-%d %H:%M') AS modified, coalesce(storage_class, 'STANDARD') AS storage_class
FROM {_OBJECTS}
"""

INVENTORY_TOTALS_SQL = f"""
SELECT count(*)::BIGINT AS objects, CAST(round_even(CAST(sum(size) AS DECIMAL(38, 0)) / 1024, 1) AS DOUBLE) AS total_kb
FROM {_OBJECTS}
"""

INVENTORY_ZONE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE contains(key, 'raw-data'))::BIGINT AS raw_files,
       count(*) FILTER (WHERE contains(key, 'reports'))::BIGINT AS reports
FROM {_OBJECTS}
"""

BUCKET_SCAN_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS objects, CAST(round_even(CAST(sum(size) AS DECIMAL(38, 0)) / 1024, 1) AS DOUBLE) AS total_kb,
       count(*) FILTER (WHERE contains(key, 'raw-data'))::BIGINT AS raw_files,
       count(*) FILTER (WHERE contains(key, 'reports'))::BIGINT AS reports
FROM {_OBJECTS}
"""

FOLDER_USAGE_SQL = f"""
WITH o AS (SELECT * FROM {_OBJECTS}),
p AS (SELECT '' AS prefix UNION
      SELECT array_to_string(string_split(key, '/')[1:i], '/') || '/' FROM (
        SELECT key, unnest(range(1, len(string_split(key, '/')))) AS i FROM o))
SELECT prefix, (length(prefix) - length(replace(prefix, '/', '')))::INTEGER AS depth, count(*)::BIGINT AS objects,
       sum(size)::BIGINT AS total_bytes, (count(*) FILTER (WHERE NOT contains(key[length(prefix) + 1:], '/')))::BIGINT AS direct_objects,
       max(modified) AS last_modified
FROM p JOIN o ON starts_with(key, prefix) GROUP BY prefix
"""
