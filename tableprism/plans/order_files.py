"""Jobs over uploaded order files: current versions, per-file profiles, previews.

A file's dataset is the rows of its current upload (greatest ``uploaded_at``,
ties to the greater ``upload_id``), each ``(upload_id, row_no)`` once, with the
columns of an order file. Profiles are computed for every file in one job,
grouped by ``file_key``: only partial aggregates cross the shuffle, so a file
holding a large share of all rows costs no more than its share of tasks.

Jobs that write (reports, raw zone, the current-rows table) take an output
root; when it is omitted they use a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprism.functions.text import null_tokens_to_null
from tableprism.functions.text import report_key as report_key_of
from tableprism.operators import cleaning
from tableprism.operators import inventory as I
from tableprism.operators import preview as P
from tableprism.operators import report as R
from tableprism.operators import stats as S
from tableprism.operators import uploads as U
from tableprism.operators import versions as V
from tableprism.operators.dependencies import column_dependencies as dependencies_of
from tableprism.plans.order_table import profile_sql
from tableprism.session import materialize, scratch_path
from tableprism.sources import raw_zone
from tableprism.sources.csv_blocks import read_csv_columns
from tableprism.sources.reports import write_reports
from tableprism.sources.tables import OBJECT_LISTING, ORDER_COLUMNS, ORDER_RECORDS, UPLOADS, read_table

PREVIEW_FILE = "raw-data/orders_master.csv"
NUMERIC = ("order_id", "quantity", "price")
CATEGORICAL = ("product", "category", "city", "order_date", "note")
ROW_COLUMNS = ("upload_id", "file_key", "row_no", *ORDER_COLUMNS)


def current_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each key's current upload, redelivered copies removed."""
    return U.current_rows(read_table(spark, tables_dir, UPLOADS), read_table(spark, tables_dir, ORDER_RECORDS))


def _file_rows(spark: SparkSession, tables_dir: str, file_key: str) -> DataFrame:
    """Current rows of one file; the key filter reaches both scans."""
    uploads = read_table(spark, tables_dir, UPLOADS).where(F.col("file_key") == file_key)
    records = read_table(spark, tables_dir, ORDER_RECORDS).where(F.col("file_key") == file_key)
    return U.current_rows(uploads, records)


# ---------------------------------------------------------------------------
# keys and versions
# ---------------------------------------------------------------------------

def ingest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file key's current upload, its number of uploads and first upload time."""
    return U.current_uploads(read_table(spark, tables_dir, UPLOADS))


def upload_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads, bytes and distinct keys per UTC day and compute mode."""
    return U.daily_activity(read_table(spark, tables_dir, UPLOADS))


def report_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each '.csv' key's current upload with its saved report's time: missing, stale or fresh."""
    current = U.current_uploads(read_table(spark, tables_dir, UPLOADS))
    return I.report_freshness(current, read_table(spark, tables_dir, OBJECT_LISTING))


def report_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct file key's report key, with and without its directories."""
    return U.report_keys(read_table(spark, tables_dir, UPLOADS))


def report_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened report keys that several distinct files would overwrite."""
    return U.report_key_collisions(read_table(spark, tables_dir, UPLOADS))


# ---------------------------------------------------------------------------
# per-file profiles
# ---------------------------------------------------------------------------

def stored_current_rows(spark: SparkSession, tables_dir: str, columns=ROW_COLUMNS) -> DataFrame:
    """The current rows computed once (one deduplicating shuffle) and stored, for jobs that read them
    several times."""
    return materialize(current_rows(spark, tables_dir).select(*columns), "current-rows")


def per_file_numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe statistics of order_id, quantity and price for every current file."""
    rows = stored_current_rows(spark, tables_dir, ("file_key", *NUMERIC))
    return S.numeric_describe(rows, ["file_key"], NUMERIC).drop("position")


def per_file_top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five values of each text column for every current file."""
    rows = current_rows(spark, tables_dir)
    return S.top_values(rows, ["file_key"], CATEGORICAL).drop("position")


def per_file_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 3 x 3 correlation matrix of the numeric columns for every current file."""
    rows = current_rows(spark, tables_dir)
    return S.correlation_matrix(rows, ["file_key"], NUMERIC).select("file_key", "column_a", "column_b", "corr")


def per_file_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns (8) and missing cells of every current file."""
    rows = current_rows(spark, tables_dir)
    return S.quality_summary(rows, ["file_key"], ORDER_COLUMNS).drop("distinct_types")


def order_file_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile report rows of every current file whose key ends in '.csv', with ``result_key``."""
    rows = current_rows(spark, tables_dir).where(F.col("file_key").endswith(".csv"))
    rows = materialize(rows.select("file_key", *ORDER_COLUMNS), "current-rows")
    reps = R.profile_reports(rows, ["file_key"], "file_key", columns=ORDER_COLUMNS)
    return reps.withColumn("result_key", report_key_of(F.col("file")))


def profile_order_files(spark: SparkSession, tables_dir: str, bucket_root: str | None = None) -> DataFrame:
    """Profile every current order file and save its report at its result key.

    The reports are computed once and fixed in the checkpoint folder; the same
    rows are written and returned. Keys not ending in '.csv' are skipped.
    """
    root = bucket_root or scratch_path(spark, "bucket")
    reps = materialize(order_file_reports(spark, tables_dir))
    written = write_reports(reps, root)
    written.count()
    return reps.select("file", "result_key", *[c for c in R.REPORT_COLUMNS if c != "file"])


def report_write(spark: SparkSession, tables_dir: str, bucket_root: str | None = None) -> DataFrame:
    """Write the reports of all current order files; one row per report written."""
    root = bucket_root or scratch_path(spark, "bucket")
    reps = order_file_reports(spark, tables_dir)
    written = materialize(write_reports(reps, root))
    return written.select("result_key", "file")


# ---------------------------------------------------------------------------
# raw zone
# ---------------------------------------------------------------------------

def raw_ingest(spark: SparkSession, tables_dir: str, bucket_root: str | None = None) -> DataFrame:
    """Land each current order file as CSV in the folder named as its key; rows written per key."""
    root = bucket_root or scratch_path(spark, "bucket")
    rows = materialize(current_rows(spark, tables_dir).select("file_key", "row_no", *ORDER_COLUMNS))
    raw_zone.write_csv_files(rows, root, ORDER_COLUMNS)
    return rows.groupBy("file_key").agg(F.count(F.lit(1)).alias("rows_written"))


def stored_csv_rows(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows of all order files stored under ``root``; a file of any size is read by many tasks.

    Null tokens and empty fields become null, other text stays as it is.
    """
    found = read_csv_columns(spark, root, ORDER_COLUMNS)
    types = {"order_id": "bigint", "quantity": "bigint", "price": "double"}
    cells = [null_tokens_to_null(F.col(c)) for c in ORDER_COLUMNS]
    return found.select("file_key", "record_no", *[(v.try_cast(types[c]) if c in types else v).alias(c) for c, v in zip(ORDER_COLUMNS, cells)])


def current_order_rows(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Store the current rows as a table and return them.

    A rerun adds only the rows of uploads that are not stored yet.
    """
    path = f"{(table_root or scratch_path(spark, 'tables')).rstrip('/')}/current_order_rows"
    uploads = read_table(spark, tables_dir, UPLOADS)
    records = read_table(spark, tables_dir, ORDER_RECORDS)
    cur = U.current_uploads(uploads)
    rows = U.current_rows(uploads, records)
    rows = rows.select(*ROW_COLUMNS)
    raw_zone.upsert_table(spark, rows, cur, path)
    return raw_zone.read_current(spark, path).select(*ROW_COLUMNS)


def ingest_current_uploads(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Upsert the raw zone to each key's newest upload and report which upload is current."""
    path = f"{(table_root or scratch_path(spark, 'tables')).rstrip('/')}/current_order_rows"
    uploads = read_table(spark, tables_dir, UPLOADS)
    records = read_table(spark, tables_dir, ORDER_RECORDS)
    cur = materialize(U.current_uploads(uploads))
    raw_zone.upsert_table(spark, U.current_rows(uploads, records).select(*ROW_COLUMNS), cur, path)
    return cur


def upload_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that each re-uploaded file added, removed or changed against the version it replaced."""
    return V.row_changes(read_table(spark, tables_dir, UPLOADS), read_table(spark, tables_dir, ORDER_RECORDS), "order_id", ORDER_COLUMNS[1:])


def profile_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each re-uploaded file's statistics and top values changed from the version before."""
    return V.profile_drift(read_table(spark, tables_dir, UPLOADS), read_table(spark, tables_dir, ORDER_RECORDS), NUMERIC, CATEGORICAL)


def outlier_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current rows' numbers far outside the middle half of their file's column."""
    rows = stored_current_rows(spark, tables_dir, ("upload_id", "row_no", "file_key", *NUMERIC))
    return cleaning.outlier_cells(rows, ["upload_id", "row_no"], "file_key", NUMERIC)


def value_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text values of all current files that differ only in case or white space, and one spelling for each."""
    return cleaning.value_spellings(current_rows(spark, tables_dir), CATEGORICAL)


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each column of every current file determines each other one."""
    return dependencies_of(current_rows(spark, tables_dir), "file_key", ORDER_COLUMNS)


# ---------------------------------------------------------------------------
# previews
# ---------------------------------------------------------------------------

PREVIEW_COLUMNS = ("row_no", *ORDER_COLUMNS)
SORT_COLUMNS = ("row_no", "order_id", "product", "quantity", "price", "city")


def preview_head(spark: SparkSession, tables_dir: str, file_key: str = PREVIEW_FILE, n: int = 50) -> DataFrame:
    """The first ``n`` rows of one file in row order."""
    rows = _file_rows(spark, tables_dir, file_key)
    return P.preview_head(rows, ["row_no"], n).select("position", *PREVIEW_COLUMNS)


def preview_heads_all_files(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` rows of every current file, prepared in one job."""
    rows = current_rows(spark, tables_dir)
    first = F.row_number().over(Window.partitionBy("file_key").orderBy("row_no"))
    ranked = rows.withColumn("position", first).where(F.col("position") <= n)
    return ranked.select("file_key", "position", *PREVIEW_COLUMNS)


def preview_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of all files with quantity >= 3, city containing 'or' and a March 2025 date."""
    rows = current_rows(spark, tables_dir)
    conds = [("quantity", ">=", 3), ("city", "contains", "or"), ("order_date", "datestartswith", "2025-03")]
    return P.preview_filter(rows, conds).select(*ROW_COLUMNS)


def preview_sort(spark: SparkSession, tables_dir: str, file_key: str = PREVIEW_FILE) -> DataFrame:
    """All rows of one file ranked by price descending (NaN, then null last), ties by row_no."""
    rows = _file_rows(spark, tables_dir, file_key).select(*SORT_COLUMNS)
    return P.preview_sort(rows, "price", False, ["row_no"]).select("rank", *SORT_COLUMNS)


def preview_page(spark: SparkSession, tables_dir: str, file_key: str = PREVIEW_FILE, page: int = 2,
                 size: int = 20) -> DataFrame:
    """Page ``page`` of ``size`` rows of one file sorted by price descending."""
    rows = _file_rows(spark, tables_dir, file_key).select(*SORT_COLUMNS)
    out = P.preview_page(rows, "price", False, ["row_no"], page, size)
    return out.select(F.col("rank").cast("bigint").alias("rank"), *SORT_COLUMNS)


# ---------------------------------------------------------------------------
# the same results in SQL (DuckDB dialect, views ``uploads`` and ``order_records``)
# ---------------------------------------------------------------------------

CURRENT_ROWS_SQL = """
SELECT DISTINCT ON (r.upload_id, r.row_no) r.*
FROM order_records r
JOIN (SELECT upload_id FROM (
        SELECT upload_id, row_number() OVER (PARTITION BY file_key ORDER BY uploaded_at DESC, upload_id DESC) AS k
        FROM uploads) WHERE k = 1) c USING (upload_id)
"""

INGEST_STATE_SQL = """
SELECT file_key, upload_id, uploaded_at, size_bytes, compute_mode, content_type, n_uploads, first_uploaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY uploaded_at DESC, upload_id DESC) AS k,
             count(*) OVER (PARTITION BY file_key) AS n_uploads,
             min(uploaded_at) OVER (PARTITION BY file_key) AS first_uploaded_at
      FROM uploads) WHERE k = 1
"""

UPLOAD_ROW_CHANGES_SQL = """
WITH rows AS (SELECT *, CASE WHEN order_id IS NULL THEN -row_no ELSE row_number() OVER (PARTITION BY upload_id, order_id ORDER BY row_no) END AS k
              FROM (SELECT DISTINCT ON (upload_id, row_no) * FROM order_records)),
pairs AS (SELECT * FROM (SELECT upload_id, file_key, lag(upload_id) OVER (PARTITION BY file_key ORDER BY uploaded_at, upload_id) AS previous_upload_id
                         FROM uploads WHERE upload_id IN (SELECT upload_id FROM order_records)) WHERE previous_upload_id IS NOT NULL),
n AS (SELECT p.upload_id AS pair, r.* FROM pairs p JOIN rows r USING (upload_id)),
o AS (SELECT p.upload_id AS pair, r.* FROM pairs p JOIN rows r ON r.upload_id = p.previous_upload_id),
d AS (SELECT coalesce(n.pair, o.pair) AS upload_id,
             CASE WHEN o.pair IS NULL THEN 'added' WHEN n.pair IS NULL THEN 'removed' ELSE 'changed' END AS change,
             coalesce(n.row_no, o.row_no) AS row_no, coalesce(n.order_id, o.order_id) AS order_id,
             CASE WHEN o.pair IS NOT NULL AND n.pair IS NOT NULL THEN list_filter([
               CASE WHEN n.product IS DISTINCT FROM o.product THEN 'product' END, CASE WHEN n.category IS DISTINCT FROM o.category THEN 'category' END,
               CASE WHEN n.quantity IS DISTINCT FROM o.quantity THEN 'quantity' END, CASE WHEN n.price IS DISTINCT FROM o.price THEN 'price' END,
               CASE WHEN n.city IS DISTINCT FROM o.city THEN 'city' END, CASE WHEN n.order_date IS DISTINCT FROM o.order_date THEN 'order_date' END,
               CASE WHEN n.note IS DISTINCT FROM o.note THEN 'note' END], lambda c: c IS NOT NULL) END AS changed_columns
      FROM n FULL JOIN o ON n.pair = o.pair AND n.order_id = o.order_id AND n.k = o.k)
SELECT upload_id, previous_upload_id, file_key, change, row_no, order_id, changed_columns FROM d JOIN pairs USING (upload_id)
WHERE changed_columns IS NULL OR len(changed_columns) > 0
"""

_COMPARED = ", ".join(f"({i}, '{c}', " + (f"CASE WHEN NOT isnan({c}) THEN ({c} + 0.0)::VARCHAR END)" if c == "price" else f"{c}::VARCHAR)")
                      for i, c in enumerate(ORDER_COLUMNS))
COLUMN_DEPENDENCIES_SQL = f"""
WITH cells AS (SELECT r.file_key, r.upload_id, r.row_no, v.* FROM ({CURRENT_ROWS_SQL}) r, LATERAL (VALUES {_COMPARED}) v(i, name, value)),
n AS (SELECT a.file_key, a.name AS column_a, b.name AS column_b, a.value,
             count(*) FILTER (WHERE a.value IS NOT NULL AND b.value IS NOT NULL) AS n
      FROM cells a JOIN cells b ON a.upload_id = b.upload_id AND a.row_no = b.row_no AND a.i != b.i
      GROUP BY a.file_key, a.name, b.name, a.value, b.value),
best AS (SELECT file_key, column_a, column_b, value, max(n) AS most, sum(n) AS n FROM n GROUP BY ALL)
SELECT file_key, column_a, column_b, sum(n)::BIGINT AS n_rows, count(*) FILTER (WHERE n > 0) AS distinct_a, sum(most)::BIGINT AS kept,
       CASE WHEN sum(n) > 0 THEN sum(most) / sum(n) END AS strength
FROM best GROUP BY file_key, column_a, column_b
"""

REPORT_FRESHNESS_SQL = f"""
WITH k AS (SELECT file_key, upload_id, uploaded_at,
                  'reports/' || replace(CASE WHEN starts_with(file_key, 'raw-data/') THEN file_key[10:] ELSE file_key END,
                                        '.csv', '_results.json') AS result_key
           FROM ({INGEST_STATE_SQL}) WHERE ends_with(file_key, '.csv')),
o AS (SELECT regexp_extract(key, '^(reports/.*?\\.json)(/.*)?$', 1) AS result_key, max(modified) AS report_modified
      FROM object_listing WHERE regexp_matches(key, '^(reports/.*?\\.json)(/.*)?$') GROUP BY 1)
SELECT k.file_key, k.upload_id, k.uploaded_at, k.result_key, o.report_modified,
       CASE WHEN o.report_modified IS NULL THEN 'missing' WHEN o.report_modified < k.uploaded_at THEN 'stale'
            ELSE 'fresh' END AS status
FROM k LEFT JOIN o USING (result_key)
"""

UPLOAD_ACTIVITY_DAILY_SQL = """
SELECT (uploaded_at AT TIME ZONE 'UTC')::DATE AS day, compute_mode, count(*)::BIGINT AS uploads,
       sum(size_bytes)::BIGINT AS bytes, count(DISTINCT file_key)::BIGINT AS distinct_keys
FROM uploads GROUP BY ALL
"""

REPORT_KEY_SQL = """
SELECT file_key,
       'reports/' || replace(CASE WHEN starts_with(file_key, 'raw-data/') THEN file_key[10:] ELSE file_key END,
                             '.csv', '_results.json') AS report_key,
       'reports/' || replace(regexp_extract(file_key, '[^/]*$'), '.csv', '_results.json') AS flat_report_key
FROM (SELECT DISTINCT file_key FROM uploads)
"""

REPORT_KEY_COLLISIONS_SQL = f"""
SELECT flat_report_key, count(*)::BIGINT AS n_files, list_sort(list(file_key)) AS file_keys
FROM ({REPORT_KEY_SQL}) GROUP BY flat_report_key HAVING count(*) > 1
"""

PER_FILE_NUMERIC_STATS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
v AS (SELECT file_key, 'order_id' AS column_name, CAST(order_id AS DOUBLE) AS x FROM cur
      UNION ALL SELECT file_key, 'quantity', CAST(quantity AS DOUBLE) FROM cur
      UNION ALL SELECT file_key, 'price', CASE WHEN NOT isnan(price) THEN price END FROM cur),
f AS (SELECT file_key, column_name, count(x) AS n, avg(x) AS m,
             bool_or(isinf(x)) AS has_inf,
             CASE WHEN count(x) > 1 AND NOT coalesce(bool_or(isinf(x)), false) THEN stddev_samp(x) END AS s,
             min(x) AS lo, max(x) AS hi,
             quantile_cont(x, [0.25, 0.5, 0.75]) FILTER (WHERE x IS NOT NULL) AS q
      FROM v GROUP BY file_key, column_name)
SELECT file_key, column_name, n::BIGINT AS count, CASE WHEN isfinite(m) THEN m END AS mean,
       CASE WHEN isfinite(s) THEN s END AS std, CASE WHEN isfinite(lo) THEN lo END AS min,
       CASE WHEN isfinite(q[1]) THEN q[1] END AS p25, CASE WHEN isfinite(q[2]) THEN q[2] END AS p50,
       CASE WHEN isfinite(q[3]) THEN q[3] END AS p75, CASE WHEN isfinite(hi) THEN hi END AS max
FROM f
"""

PER_FILE_TOP_VALUES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
v AS (SELECT file_key, 'product' AS column_name, product AS value FROM cur
      UNION ALL SELECT file_key, 'category', category FROM cur
      UNION ALL SELECT file_key, 'city', city FROM cur
      UNION ALL SELECT file_key, 'order_date', order_date FROM cur
      UNION ALL SELECT file_key, 'note', note FROM cur),
c AS (SELECT file_key, column_name, value, count(*)::BIGINT AS n FROM v WHERE value IS NOT NULL
      GROUP BY ALL)
SELECT file_key, column_name, rank::INTEGER AS rank, value, n FROM (
  SELECT *, row_number() OVER (PARTITION BY file_key, column_name ORDER BY n DESC, value) AS rank FROM c)
WHERE rank <= 5
"""

PROFILE_DRIFT_SQL = f"""
WITH u AS (SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY uploaded_at DESC, upload_id DESC) AS age FROM uploads WHERE ends_with(file_key, '.csv')),
h AS (SELECT *, lead(upload_id) OVER (PARTITION BY file_key ORDER BY age) AS previous_upload_id FROM u WHERE upload_id IN (SELECT upload_id FROM order_records)),
p AS (SELECT file_key, previous_upload_id, upload_id AS current_upload_id FROM h WHERE age = 1 AND previous_upload_id IS NOT NULL),
r AS (SELECT DISTINCT ON (upload_id, row_no) * FROM order_records WHERE upload_id IN (SELECT previous_upload_id FROM p UNION ALL SELECT current_upload_id FROM p)),
v AS (SELECT upload_id, 'order_id' AS column_name, order_id::DOUBLE AS x FROM r UNION ALL SELECT upload_id, 'quantity', quantity::DOUBLE FROM r
      UNION ALL SELECT upload_id, 'price', CASE WHEN NOT isnan(price) THEN price END FROM r),
s AS (SELECT upload_id, column_name, avg(x) AS mean, CASE WHEN count(x) > 1 AND NOT coalesce(bool_or(isinf(x)), false) THEN stddev_samp(x) END AS std,
             quantile_cont(x, [0.25, 0.5, 0.75]) FILTER (WHERE x IS NOT NULL) AS q FROM v GROUP BY ALL),
c AS (SELECT upload_id, column_name, value, count(*)::DOUBLE AS n FROM (
        SELECT upload_id, unnest(['product', 'category', 'city', 'order_date', 'note']) AS column_name, unnest([product, category, city, order_date, note]) AS value FROM r)
      WHERE value IS NOT NULL GROUP BY ALL),
f AS (SELECT upload_id, column_name, unnest(['mean', 'std', '25%', '50%', '75%']) AS measure, '' AS value, unnest([mean, std, q[1], q[2], q[3]]) AS x FROM s
      UNION ALL SELECT upload_id, column_name, 'top_value', value, n FROM c QUALIFY row_number() OVER (PARTITION BY upload_id, column_name ORDER BY n DESC, value) <= 5)
SELECT file_key, column_name, measure, value, previous_upload_id, current_upload_id, max(x) FILTER (WHERE upload_id = previous_upload_id AND isfinite(x)) AS previous,
       max(x) FILTER (WHERE upload_id = current_upload_id AND isfinite(x)) AS current, current - previous AS change
FROM p JOIN f ON f.upload_id IN (previous_upload_id, current_upload_id) GROUP BY ALL
"""

OUTLIER_CELLS_SQL = f"""
WITH v AS (SELECT upload_id, row_no, unnest(['order_id', 'quantity', 'price']) AS column_name, file_key,
                  unnest([order_id::DOUBLE, quantity::DOUBLE, CASE WHEN NOT isnan(price) THEN price END]) AS value FROM ({CURRENT_ROWS_SQL})),
q AS (SELECT file_key, column_name, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75 FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT upload_id, row_no, column_name, file_key, value, p25 - 1.5 * (p75 - p25) AS lower, p75 + 1.5 * (p75 - p25) AS upper
FROM v JOIN q USING (file_key, column_name) WHERE isfinite(p25) AND isfinite(p75) AND (value < lower OR value > upper)
"""

_WHITE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{b}]+"

VALUE_SPELLINGS_SQL = f"""
WITH c AS (SELECT column_name, value, count(*) AS n, trim(regexp_replace(replace(upper(value), 'ß', 'SS'), '{_WHITE}', ' ', 'g'), ' ') AS same FROM (
             SELECT unnest(['product', 'category', 'city', 'order_date', 'note']) AS column_name, unnest([product, category, city, order_date, note]) AS value
             FROM ({CURRENT_ROWS_SQL})) WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, n, first_value(value) OVER (PARTITION BY column_name, same ORDER BY n DESC, value) AS preferred,
       (sum(n) OVER (PARTITION BY column_name, same))::BIGINT AS total
FROM c QUALIFY count(*) OVER (PARTITION BY column_name, same) > 1
"""

PER_FILE_CORRELATIONS_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL}),
cells AS (
  SELECT file_key, upload_id, row_no, u.name, u.x
  FROM cur, LATERAL (VALUES ('order_id', CAST(order_id AS DOUBLE)), ('quantity', CAST(quantity AS DOUBLE)),
                            ('price', CASE WHEN isfinite(price) THEN price END)) AS u(name, x)),
pairs AS (
  SELECT a.file_key, a.name AS column_a, b.name AS column_b, a.x AS xa, b.x AS xb
  FROM cells a JOIN cells b USING (upload_id, row_no)),
centered AS (
  SELECT file_key, column_a, column_b, xa - avg(xa) OVER w AS da, xb - avg(xb) OVER w AS db
  FROM (SELECT * FROM pairs WHERE xa IS NOT NULL AND xb IS NOT NULL)
  WINDOW w AS (PARTITION BY file_key, column_a, column_b)),
keys AS (SELECT DISTINCT file_key FROM cur),
names AS (SELECT * FROM (VALUES ('order_id'), ('quantity'), ('price')) AS t(name))
SELECT k.file_key, a.name AS column_a, b.name AS column_b,
       greatest(-1.0, least(1.0, coalesce(
         CASE WHEN s.sxx > 0 AND s.syy > 0 THEN s.sxy / sqrt(s.sxx * s.syy) END, 0.0))) AS corr
FROM keys k CROSS JOIN names a CROSS JOIN names b
LEFT JOIN (SELECT file_key, column_a, column_b, sum(da * db) AS sxy, sum(da * da) AS sxx, sum(db * db) AS syy
           FROM centered GROUP BY ALL) s
  ON s.file_key = k.file_key AND s.column_a = a.name AND s.column_b = b.name
"""

PER_FILE_QUALITY_SQL = f"""
SELECT file_key, count(*)::BIGINT AS total_rows, 8::BIGINT AS total_columns,
       (count(*) FILTER (WHERE order_id IS NULL) + count(*) FILTER (WHERE product IS NULL)
        + count(*) FILTER (WHERE category IS NULL) + count(*) FILTER (WHERE quantity IS NULL)
        + count(*) FILTER (WHERE price IS NULL OR isnan(price)) + count(*) FILTER (WHERE city IS NULL)
        + count(*) FILTER (WHERE order_date IS NULL) + count(*) FILTER (WHERE note IS NULL))::BIGINT AS null_cells
FROM ({CURRENT_ROWS_SQL}) GROUP BY file_key
"""

PREVIEW_HEAD_SQL = f"""
SELECT row_number() OVER (ORDER BY row_no)::INTEGER AS position, row_no, order_id, product, category, quantity,
       price, city, order_date, note
FROM ({CURRENT_ROWS_SQL}) WHERE file_key = '{PREVIEW_FILE}'
ORDER BY row_no LIMIT 50
"""

PREVIEW_HEADS_ALL_FILES_SQL = f"""
SELECT file_key, position::INTEGER AS position, row_no, order_id, product, category, quantity, price, city,
       order_date, note
FROM (SELECT *, row_number() OVER (PARTITION BY file_key ORDER BY row_no) AS position FROM ({CURRENT_ROWS_SQL}))
WHERE position <= 50
"""

PREVIEW_FILTER_SQL = f"""
SELECT upload_id, file_key, row_no, order_id, product, category, quantity, price, city, order_date, note
FROM ({CURRENT_ROWS_SQL})
WHERE quantity >= 3 AND contains(city, 'or') AND starts_with(order_date, '2025-03')
"""

_PRICE_ORDER = ("CASE WHEN price IS NULL THEN 2 WHEN isnan(price) THEN 1 ELSE 0 END, "
                "CASE WHEN isnan(price) THEN NULL ELSE price END DESC, row_no")

PREVIEW_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY {_PRICE_ORDER})::BIGINT AS rank, row_no, order_id, product, quantity, price, city
FROM ({CURRENT_ROWS_SQL}) WHERE file_key = '{PREVIEW_FILE}'
"""

PREVIEW_PAGE_SQL = f"""
SELECT * FROM ({PREVIEW_SORT_SQL}) WHERE rank BETWEEN 41 AND 60
"""

PROFILE_ORDER_FILES_SQL = profile_sql(
    f"(SELECT * FROM ({CURRENT_ROWS_SQL}) WHERE ends_with(file_key, '.csv'))", "file_key", "file_key",
    list(ORDER_COLUMNS),
    [("order_id", "CAST(order_id AS DOUBLE)"), ("quantity", "CAST(quantity AS DOUBLE)"),
     ("price", "CASE WHEN NOT isnan(price) THEN price END")],
    ["product", "category", "city", "order_date", "note"],
    extra=("'reports/' || replace(CASE WHEN starts_with(file_key, 'raw-data/') THEN file_key[10:] ELSE file_key END, "
           "'.csv', '_results.json') AS result_key, "))
