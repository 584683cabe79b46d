"""Profiling jobs over the ``order_records`` table taken as one dataset.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame. The SQL constants state the same results in portable SQL
(DuckDB dialect) over a view named ``order_records``; the test suite compares
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.operators import report as R
from tableprism.operators import schema as SC
from tableprism.operators import stats as S
from tableprism.sources.tables import ORDER_RECORDS, read_table


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_RECORDS)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the whole table, repeated rows included."""
    return SC.table_shape(_orders(spark, tables_dir))


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric columns, NaN as null: the input of the statistics."""
    return SC.numeric_columns(_orders(spark, tables_dir))


def categorical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The categorical columns as text: the input of the value counts."""
    return SC.categorical_columns(_orders(spark, tables_dir))


def column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each column's 1-based position, SQL type and profiling role."""
    return SC.column_types(_orders(spark, tables_dir))


def numeric_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column."""
    return S.numeric_stats(_orders(spark, tables_dir)).drop("position")


def numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, linearly interpolated quartiles of every numeric column."""
    return S.numeric_quartiles(_orders(spark, tables_dir)).select("column_name", *S.QUARTILE_NAMES)


def numeric_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max in one row per column."""
    return S.numeric_describe(_orders(spark, tables_dir)).drop("position")


def numeric_quartiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles from a mergeable sketch, rank error within 0.0001 n."""
    return S.numeric_quartiles(_orders(spark, tables_dir), exact=False).select("column_name", *S.QUARTILE_NAMES)


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns."""
    return S.correlation_matrix(_orders(spark, tables_dir)).select("column_a", "column_b", "corr")


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values (null, or NaN in a double column) per column."""
    return S.column_null_counts(_orders(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of every distinct non-null value of every string column."""
    return S.value_counts(_orders(spark, tables_dir)).select("column_name", "value", "n")


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent values of every string column."""
    return S.top_values(_orders(spark, tables_dir)).select("column_name", "rank", "value", "n")


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, missing cells and number of distinct column types."""
    return S.quality_summary(_orders(spark, tables_dir))


def profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table's profile report, named after the table."""
    return R.profile_report(_orders(spark, tables_dir), ORDER_RECORDS)


# ---------------------------------------------------------------------------
# the same results in SQL
# ---------------------------------------------------------------------------

_NUMERIC_VALUES = """
    SELECT 0 AS position, 'upload_id' AS column_name, CAST(upload_id AS DOUBLE) AS x FROM order_records
    UNION ALL SELECT 1, 'row_no', CAST(row_no AS DOUBLE) FROM order_records
    UNION ALL SELECT 2, 'order_id', CAST(order_id AS DOUBLE) FROM order_records
    UNION ALL SELECT 3, 'quantity', CAST(quantity AS DOUBLE) FROM order_records
    UNION ALL SELECT 4, 'price', CASE WHEN NOT isnan(price) THEN price END FROM order_records
"""

_STRING_VALUES = """
    SELECT 'file_key' AS column_name, file_key AS value FROM order_records
    UNION ALL SELECT 'product', product FROM order_records
    UNION ALL SELECT 'category', category FROM order_records
    UNION ALL SELECT 'city', city FROM order_records
    UNION ALL SELECT 'order_date', order_date FROM order_records
    UNION ALL SELECT 'note', note FROM order_records
"""

TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS total_rows, 11::BIGINT AS total_columns FROM order_records"

NUMERIC_STATS_SQL = f"""
WITH v AS ({_NUMERIC_VALUES}),
f AS (SELECT column_name, count(x) AS n, avg(x) AS m,
             CASE WHEN count(x) > 1 AND count(x) = count(CASE WHEN isfinite(x) THEN 1 END)
                  THEN stddev_samp(x) END AS s,
             count(x) > count(CASE WHEN isfinite(x) THEN 1 END) AS has_inf,
             min(x) AS lo, max(x) AS hi
      FROM v GROUP BY column_name)
SELECT column_name, n::BIGINT AS count,
       CASE WHEN isfinite(m) THEN m END AS mean,
       CASE WHEN NOT has_inf AND isfinite(s) THEN s END AS std,
       CASE WHEN isfinite(lo) THEN lo END AS min,
       CASE WHEN isfinite(hi) THEN hi END AS max
FROM f
"""

NUMERIC_QUARTILES_SQL = f"""
WITH v AS ({_NUMERIC_VALUES})
SELECT column_name,
       CASE WHEN isfinite(q[1]) THEN q[1] END AS p25,
       CASE WHEN isfinite(q[2]) THEN q[2] END AS p50,
       CASE WHEN isfinite(q[3]) THEN q[3] END AS p75
FROM (SELECT column_name, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM v WHERE x IS NOT NULL GROUP BY column_name)
"""

CORRELATION_MATRIX_SQL = """
WITH f AS (
  SELECT CAST(upload_id AS DOUBLE) AS upload_id, CAST(row_no AS DOUBLE) AS row_no,
         CAST(order_id AS DOUBLE) AS order_id, CAST(quantity AS DOUBLE) AS quantity,
         CASE WHEN isfinite(price) THEN price END AS price
  FROM order_records),
cells AS (
  SELECT r, u.name, u.x
  FROM (SELECT row_number() OVER () AS r, * FROM f) t,
       LATERAL (VALUES ('upload_id', t.upload_id), ('row_no', t.row_no), ('order_id', t.order_id),
                       ('quantity', t.quantity), ('price', t.price)) AS u(name, x)),
pairs AS (
  SELECT a.name AS column_a, b.name AS column_b, a.x AS xa, b.x AS xb
  FROM cells a JOIN cells b ON a.r = b.r
  WHERE a.x IS NOT NULL AND b.x IS NOT NULL),
centered AS (
  SELECT column_a, column_b, xa - avg(xa) OVER w AS da, xb - avg(xb) OVER w AS db
  FROM pairs WINDOW w AS (PARTITION BY column_a, column_b))
SELECT column_a, column_b,
       greatest(-1.0, least(1.0, coalesce(
         CASE WHEN sum(da * da) > 0 AND sum(db * db) > 0
              THEN sum(da * db) / sqrt(sum(da * da) * sum(db * db)) END, 0.0))) AS corr
FROM centered GROUP BY column_a, column_b
"""

COLUMN_NULL_COUNTS_SQL = """
SELECT position, column_name, null_count::BIGINT AS null_count, (n - null_count)::BIGINT AS non_null_count
FROM (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE upload_id IS NULL) AS c1, count(*) FILTER (WHERE file_key IS NULL) AS c2,
         count(*) FILTER (WHERE row_no IS NULL) AS c3, count(*) FILTER (WHERE order_id IS NULL) AS c4,
         count(*) FILTER (WHERE product IS NULL) AS c5, count(*) FILTER (WHERE category IS NULL) AS c6,
         count(*) FILTER (WHERE quantity IS NULL) AS c7, count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS c8,
         count(*) FILTER (WHERE city IS NULL) AS c9, count(*) FILTER (WHERE order_date IS NULL) AS c10,
         count(*) FILTER (WHERE note IS NULL) AS c11
  FROM order_records) t,
  LATERAL (VALUES (1, 'upload_id', c1), (2, 'file_key', c2), (3, 'row_no', c3), (4, 'order_id', c4),
                  (5, 'product', c5), (6, 'category', c6), (7, 'quantity', c7), (8, 'price', c8),
                  (9, 'city', c9), (10, 'order_date', c10), (11, 'note', c11)) AS u(position, column_name, null_count)
"""

VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*)::BIGINT AS n
FROM ({_STRING_VALUES}) WHERE value IS NOT NULL GROUP BY column_name, value
"""

TOP_VALUES_SQL = f"""
SELECT column_name, rank::INTEGER AS rank, value, n FROM (
  SELECT column_name, value, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value ASC) AS rank
  FROM ({VALUE_COUNTS_SQL})) WHERE rank <= 5
"""

QUALITY_SUMMARY_SQL = f"""
SELECT t.total_rows, 11::BIGINT AS total_columns, sum(null_count)::BIGINT AS null_cells, 3::BIGINT AS distinct_types
FROM ({COLUMN_NULL_COUNTS_SQL}), (SELECT count(*)::BIGINT AS total_rows FROM order_records) t
GROUP BY t.total_rows
"""


def profile_sql(source: str, file_expr: str, group: str, cols: list[str], num: list[tuple[str, str]],
                cat: list[str], extra: str = "") -> str:
    """The profile report of each group of ``source`` as SQL (DuckDB dialect).

    ``group`` is '' for the whole table; ``num`` pairs each numeric column with
    its value as a double (NaN as null); ``extra`` adds output columns after ``file``.
    """
    g = f"{group}, " if group else ""

    def join(t: str) -> str:
        return f"JOIN {t} USING ({group})" if group else f"CROSS JOIN {t}"

    vals = " UNION ALL ".join(f"SELECT {g}{i} AS pos, '{n}' AS c, {e} AS x FROM {source}" for i, (n, e) in enumerate(num))
    texts = " UNION ALL ".join(f"SELECT {g}{i} AS pos, '{n}' AS c, {n} AS v FROM {source}" for i, n in enumerate(cat))
    # shifting each column by its least finite value keeps corr() exact for large magnitudes
    fin = ", ".join(f"CASE WHEN isfinite({e}) THEN {e} END - min(CASE WHEN isfinite({e}) THEN {e} END) OVER () AS {n}"
                    for n, e in num)
    pairs = " UNION ALL ".join(
        f"SELECT {g}{i} AS pa, '{a}' AS ca, {j} AS pb, '{b}' AS cb, {a} AS xa, {b} AS xb FROM f"
        for i, (a, _) in enumerate(num) for j, (b, _) in enumerate(num))
    stat = ("MAP {'count': n::DOUBLE, 'mean': round(m, 10), 'std': round(s, 10), 'min': round(lo, 10), "
            "'25%': round(q[1], 10), '50%': round(q[2], 10), '75%': round(q[3], 10), 'max': round(hi, 10)}")

    def arr(xs) -> str:
        return "[" + ", ".join(f"'{x}'" for x in xs) + "]"

    return f"""
WITH v AS ({vals}),
d AS (SELECT {g}pos, c, count(x) AS n,
             CASE WHEN isfinite(avg(x)) THEN avg(x) END AS m,
             CASE WHEN count(x) > 1 AND count(x) = count(CASE WHEN isfinite(x) THEN 1 END) THEN stddev_samp(x) END AS s,
             CASE WHEN isfinite(min(x)) THEN min(x) END AS lo, CASE WHEN isfinite(max(x)) THEN max(x) END AS hi,
             list_transform(quantile_cont(x, [0.25, 0.5, 0.75]) FILTER (WHERE x IS NOT NULL),
                            lambda q: CASE WHEN isfinite(q) THEN q END) AS q
      FROM v GROUP BY ALL),
ns AS (SELECT {g}map_from_entries(list({{'key': c, 'value': {stat}}} ORDER BY pos)) AS numeric_summary
       FROM d GROUP BY ALL),
f AS (SELECT {g}{fin} FROM {source}),
p AS ({pairs}),
r AS (SELECT {g}pa, ca, pb, cb, greatest(-1.0, least(1.0, coalesce(CASE WHEN count(*) FILTER (WHERE xa IS NOT NULL AND xb IS NOT NULL) > 1
             AND var_pop(xa) FILTER (WHERE xb IS NOT NULL) > 0 AND var_pop(xb) FILTER (WHERE xa IS NOT NULL) > 0
             THEN corr(xa, xb) END, 0.0))) AS r
      FROM p GROUP BY ALL),
cr AS (SELECT {g}map_from_entries(list({{'key': ca, 'value': row}} ORDER BY pa)) AS correlation
       FROM (SELECT {g}pa, ca, map_from_entries(list({{'key': cb, 'value': r}} ORDER BY pb)) AS row FROM r GROUP BY ALL)
       GROUP BY ALL),
tv AS (SELECT {g}pos, c, v, count(*)::BIGINT AS n FROM ({texts}) WHERE v IS NOT NULL GROUP BY ALL),
tk AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {g}pos ORDER BY n DESC, v) AS k FROM tv) WHERE k <= 5),
cc AS (SELECT DISTINCT {g}pos, c FROM ({texts})),
cv AS (SELECT {g}pos, c, coalesce(map_from_entries(list({{'key': v, 'value': n}} ORDER BY k) FILTER (WHERE v IS NOT NULL)),
                                  MAP {{}}::MAP(VARCHAR, BIGINT)) AS vals
       FROM cc LEFT JOIN tk USING ({g}pos, c) GROUP BY ALL),
cs AS (SELECT {g}map_from_entries(list({{'key': c, 'value': vals}} ORDER BY pos)) AS categorical_summary
       FROM cv GROUP BY ALL),
sh AS (SELECT {g}count(*)::BIGINT AS total_rows FROM {source} GROUP BY ALL)
SELECT {file_expr} AS file, {extra}'success' AS status, total_rows, {len(cols)}::BIGINT AS total_columns,
       {arr(cols)} AS columns, {arr([n for n, _ in num])} AS numeric_columns, {arr(cat)} AS categorical_columns,
       numeric_summary, correlation, categorical_summary
FROM sh {join("ns")} {join("cr")} {join("cs")}
"""


PROFILE_REPORT_SQL = profile_sql(
    "order_records", "'order_records'", "",
    ["upload_id", "file_key", "row_no", "order_id", "product", "category", "quantity", "price", "city", "order_date",
     "note"],
    [("upload_id", "CAST(upload_id AS DOUBLE)"), ("row_no", "CAST(row_no AS DOUBLE)"),
     ("order_id", "CAST(order_id AS DOUBLE)"), ("quantity", "CAST(quantity AS DOUBLE)"),
     ("price", "CASE WHEN NOT isnan(price) THEN price END")],
    ["file_key", "product", "category", "city", "order_date", "note"])
