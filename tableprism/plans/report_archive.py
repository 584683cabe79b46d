"""Jobs over the archive of saved profile reports (``report_files``): typed reports and dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprism.functions.text import replace_all
from tableprism.operators import report_views as V
from tableprism.sources.listing import list_objects, read_objects
from tableprism.sources.reports import REPORT_FIELDS, parse_reports, rejected_reports
from tableprism.sources.tables import REPORT_FILES, read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_reports(read_table(spark, tables_dir, REPORT_FILES))


def report_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable report as a typed row; empty and malformed bodies are set aside."""
    return _reports(spark, tables_dir).select("key", *REPORT_FIELDS)


def report_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive's unreadable bodies with the reason ('empty' or 'malformed')."""
    return rejected_reports(read_table(spark, tables_dir, REPORT_FILES))


def report_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, features, numeric and categorical column counts of every readable report."""
    return V.report_kpis(_reports(spark, tables_dir))


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pie data: shares of the top values of each report's first two categorical summaries."""
    return V.category_shares(_reports(spark, tables_dir))


def feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar data: each numeric column's mean, rounded to two places."""
    return V.feature_means(_reports(spark, tables_dir))


def feature_stds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar data: each numeric column's standard deviation, rounded to two places."""
    return V.feature_stds(_reports(spark, tables_dir))


def correlation_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heat-map data: each report's correlation matrix in stored column order."""
    return V.correlation_grid(_reports(spark, tables_dir))


def minmax_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radar data: minimum and maximum of each numeric column of reports with 3+ numeric columns."""
    return V.minmax_ranges(_reports(spark, tables_dir))


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column name of the archive with its role, its reports, and its statistics over all of them."""
    return V.column_catalog(parse_reports(read_table(spark, tables_dir, REPORT_FILES), keep=["modified"]))


def stored_report_tiles(spark: SparkSession, root: str, prefix: str = "reports/") -> DataFrame:
    """The headline tiles of every '.json' object under ``root`` whose key starts with ``prefix``.

    Objects that are not one complete JSON object in UTF-8 are listed with ``readable`` false and no tiles.
    """
    objects = list_objects(spark, root, prefix).where(F.col("key").endswith(".json"))
    text = F.col("content").cast("string")
    bodies = read_objects(objects, root).select("key", F.when(F.is_valid_utf8(text), text).alias("body"))
    tiles = V.report_kpis(parse_reports(bodies)).withColumn("readable", F.lit(True))
    return objects.join(tiles, "key", "left").select(
        "key", replace_all(F.col("key"), "reports/", "").alias("name"), "size", F.coalesce("readable", F.lit(False)).alias("readable"),
        "total_rows", "total_columns", "n_numeric", "n_categorical")


# ---------------------------------------------------------------------------
# the same results in SQL (DuckDB dialect, view ``report_files``)
# ---------------------------------------------------------------------------

_READABLE = ("(SELECT key, body FROM (SELECT key, body FROM report_files WHERE json_valid(body)) "
             "WHERE json_type(body) = 'OBJECT')")

REPORT_KPIS_SQL = f"""
SELECT key,
       coalesce(TRY_CAST(json_extract_string(body, '$.total_rows') AS BIGINT), 0) AS total_rows,
       coalesce(TRY_CAST(json_extract_string(body, '$.total_columns') AS BIGINT), 0) AS total_columns,
       coalesce(CASE WHEN json_type(body, '$.numeric_columns') = 'ARRAY'
                     THEN json_array_length(body, '$.numeric_columns') END, 0)::BIGINT AS n_numeric,
       coalesce(CASE WHEN json_type(body, '$.categorical_columns') = 'ARRAY'
                     THEN json_array_length(body, '$.categorical_columns') END, 0)::BIGINT AS n_categorical
FROM {_READABLE}
"""


def _members(section: str, min_members: int = 1) -> str:
    """Members of one report section in stored order: ``key, position, column_name, s``."""
    return f"""
SELECT key, (idx - 1)::INTEGER AS position, column_name, (body::JSON -> '$.{section}') -> column_name AS s
FROM (SELECT key, body, unnest(json_keys(body, '$.{section}')) AS column_name,
             unnest(range(1, len(json_keys(body, '$.{section}')) + 1)) AS idx
      FROM {_READABLE} WHERE json_type(body, '$.{section}') = 'OBJECT'
        AND len(json_keys(body, '$.{section}')) >= {min_members})
"""


def _stat_sql(stat: str, digits: int | None = None) -> str:
    v = f"TRY_CAST(json_extract_string(s, '$.{stat}') AS DOUBLE)"
    if digits is not None:
        # halves are judged on the shortest decimal form of the double, as Spark's bround does
        v = (f"CASE WHEN abs({v}) < 1e15 THEN round_even(TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL(38, 12)), {digits})"
             f"::DOUBLE ELSE round_even({v}, {digits}) END")
    return f"CASE WHEN json_type(s) = 'OBJECT' AND json_exists(s, '$.{stat}') THEN {v} ELSE 0.0 END"


FEATURE_MEANS_SQL = f"SELECT key, position, column_name, {_stat_sql('mean', 2)} AS mean FROM ({_members('numeric_summary')})"

FEATURE_STDS_SQL = f"SELECT key, position, column_name, {_stat_sql('std', 2)} AS std FROM ({_members('numeric_summary')})"

MINMAX_RANGES_SQL = f"""
SELECT key, position, column_name, {_stat_sql('min')} AS min, {_stat_sql('max')} AS max
FROM ({_members('numeric_summary', 3)})
"""

CATEGORY_SHARES_SQL = f"""
WITH m AS (SELECT * FROM ({_members('categorical_summary')}) WHERE position < 2 AND json_type(s) = 'OBJECT'),
v AS (SELECT key, position AS column_pos, column_name, value,
             TRY_CAST(json_extract_string(s -> value, '$') AS BIGINT) AS n
      FROM (SELECT *, unnest(json_keys(s)) AS value FROM m))
SELECT key, column_pos, column_name, value, n,
       n::DOUBLE / sum(n) OVER (PARTITION BY key, column_pos) AS share
FROM v
"""

CORRELATION_GRID_SQL = f"""
WITH m AS ({_members('correlation')})
SELECT a.key, a.position AS row_pos, b.position AS col_pos, a.column_name AS row_column, b.column_name AS col_column,
       TRY_CAST(json_extract_string(a.s -> b.column_name, '$') AS DOUBLE) AS corr
FROM m a JOIN m b USING (key)
"""


def _listed(role: str) -> str:
    return f"""SELECT DISTINCT key, '{role}' AS role, json_extract_string(c, '$') AS column_name
FROM (SELECT key, unnest(json_extract(body, '$.{role}_columns[*]')) AS c FROM {_READABLE} WHERE json_type(body, '$.{role}_columns') = 'ARRAY')"""


COLUMN_CATALOG_SQL = f"""
WITH l AS ({_listed("numeric")} UNION ALL {_listed("categorical")}),
m AS (SELECT key, 'numeric' AS role, column_name, TRY_CAST(json_extract_string(s, '$.count') AS DOUBLE) AS n, TRY_CAST(json_extract_string(s, '$.mean') AS DOUBLE) AS mean,
             TRY_CAST(json_extract_string(s, '$.std') AS DOUBLE) AS std, TRY_CAST(json_extract_string(s, '$.min') AS DOUBLE) AS lo,
             TRY_CAST(json_extract_string(s, '$.max') AS DOUBLE) AS hi FROM ({_members('numeric_summary')})),
w AS (SELECT *, sum(n * mean) OVER g / sum(n) OVER g AS whole_mean FROM l JOIN m USING (key, role, column_name)
      WHERE n > 0 AND mean IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL AND (std IS NOT NULL OR n = 1) WINDOW g AS (PARTITION BY column_name)),
t AS (SELECT column_name, role, sum(n)::BIGINT AS n, any_value(whole_mean) AS mean,
             CASE WHEN sum(n) > 1 THEN sqrt(sum((n - 1) * coalesce(std, 0) ** 2 + n * (mean - whole_mean) ** 2) / (sum(n) - 1)) END AS std, min(lo) AS lo, max(hi) AS hi
      FROM w GROUP BY ALL)
SELECT l.column_name, l.role, count(*) AS reports, sum(coalesce(TRY_CAST(json_extract_string(body, '$.total_rows') AS BIGINT), 0))::BIGINT AS total_rows,
       arg_max(key, (modified, key)) AS latest_key, coalesce(any_value(t.n), 0) AS count, any_value(t.mean) AS mean, any_value(t.std) AS std, any_value(lo) AS min, any_value(hi) AS max
FROM l JOIN report_files USING (key) LEFT JOIN t ON t.column_name = l.column_name AND t.role = l.role
WHERE l.column_name IS NOT NULL GROUP BY ALL
"""
