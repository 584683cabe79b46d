"""Chart-ready tables derived from saved profile reports.

Each view takes typed report rows (``key`` plus the report fields, as read
by ``sources.reports.parse_reports``) and works inside each row: maps are
exploded in their stored member order, so no view of single reports shuffles. Missing fields
read as 0 and stored nulls stay null, as the dashboard tiles and charts show
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.session import materialize

CHART_DIGITS = 2


def _count(c: Column) -> Column:
    return F.coalesce(c, F.lit(0)).cast("bigint")


def report_kpis(reports: DataFrame) -> DataFrame:
    """``key, total_rows, total_columns, n_numeric, n_categorical``; missing or null is 0."""
    return reports.select("key", _count(F.col("total_rows")).alias("total_rows"),
                          _count(F.col("total_columns")).alias("total_columns"),
                          _count(F.size("numeric_columns")).alias("n_numeric"),
                          _count(F.size("categorical_columns")).alias("n_categorical"))


def category_shares(reports: DataFrame, columns: int = 2) -> DataFrame:
    """``key, column_pos, column_name, value, n, share`` for the first ``columns`` categorical summaries.

    A share is of the listed top-value total of its member, so shares sum to 1 per member.
    """
    members = reports.where(F.col("categorical_summary").isNotNull()).select(
        "key", F.posexplode(F.slice(F.map_entries("categorical_summary"), 1, columns)).alias("column_pos", "_m"))
    total = F.aggregate(F.map_values("_m.value"), F.lit(0).cast("bigint"),
                        lambda acc, x: acc + F.coalesce(x, F.lit(0)))
    vals = members.select("key", "column_pos", F.col("_m.key").alias("column_name"), total.alias("_total"),
                          F.explode("_m.value").alias("value", "n"))
    return vals.select("key", F.col("column_pos").cast("int").alias("column_pos"), "column_name", "value", "n",
                       F.try_divide(F.col("n").cast("double"), F.col("_total")).alias("share"))


def _summary_members(reports: DataFrame, min_members: int = 1) -> DataFrame:
    """``key, position, column_name, _s`` for every member of ``numeric_summary``, in stored order."""
    rows = reports.where(F.coalesce(F.size("numeric_summary"), F.lit(0)) >= min_members)
    return rows.select("key", F.posexplode("numeric_summary").alias("position", "column_name", "_s"))


def _stat(stat: str, digits: int | None = None) -> Column:
    """A stored statistic: 0 when the field is missing, null when stored as null."""
    v = F.try_element_at(F.col("_s"), F.lit(stat))
    if digits is not None:
        v = F.bround(v, digits)
    return F.when(F.coalesce(F.map_contains_key(F.col("_s"), F.lit(stat)), F.lit(False)), v).otherwise(F.lit(0.0))


def feature_means(reports: DataFrame, digits: int = CHART_DIGITS) -> DataFrame:
    """``key, position, column_name, mean``: each numeric column's mean, rounded half to even."""
    m = _summary_members(reports)
    return m.select("key", F.col("position").cast("int").alias("position"), "column_name",
                    _stat("mean", digits).alias("mean"))


def feature_stds(reports: DataFrame, digits: int = CHART_DIGITS) -> DataFrame:
    """``key, position, column_name, std``: each numeric column's deviation, rounded half to even."""
    m = _summary_members(reports)
    return m.select("key", F.col("position").cast("int").alias("position"), "column_name",
                    _stat("std", digits).alias("std"))


def minmax_ranges(reports: DataFrame, min_columns: int = 3) -> DataFrame:
    """``key, position, column_name, min, max`` for reports with ``min_columns`` or more numeric columns."""
    m = _summary_members(reports, min_columns)
    return m.select("key", F.col("position").cast("int").alias("position"), "column_name",
                    _stat("min").alias("min"), _stat("max").alias("max"))


def correlation_grid(reports: DataFrame) -> DataFrame:
    """``key, row_pos, col_pos, row_column, col_column, corr``: the dense matrix in stored column order."""
    rows = reports.where(F.coalesce(F.size("correlation"), F.lit(0)) > 0).select(
        "key", "correlation", F.map_keys("correlation").alias("_cols"))
    by_row = rows.select("key", "correlation", "_cols", F.posexplode("_cols").alias("row_pos", "row_column"))
    cells = by_row.select("key", "correlation", "row_pos", "row_column",
                          F.posexplode("_cols").alias("col_pos", "col_column"))
    inner = F.try_element_at(F.col("correlation"), F.col("row_column"))
    return cells.select("key", F.col("row_pos").cast("int").alias("row_pos"),
                        F.col("col_pos").cast("int").alias("col_pos"), "row_column", "col_column",
                        F.try_element_at(inner, F.col("col_column")).alias("corr"))


def column_catalog(reports: DataFrame) -> DataFrame:
    """One row per column name and role over all reports, with the statistics of all values behind them.

    ``reports`` also hold ``modified``. Output: ``column_name, role, reports, total_rows, latest_key, count, mean, std, min,
    max``. Counts, means and deviations of single reports add up to those of all their values together: the deviation takes in
    how far the reports' means lie apart. Incomplete summaries are left out; without any, ``count`` is 0 and the rest null.
    """
    def listed(role: str, summary: Column) -> Column:
        names = F.filter(F.array_distinct(F.coalesce(f"{role}_columns", F.array().cast("array<string>"))), lambda name: name.isNotNull())
        return F.transform(names, lambda name: F.struct(name.alias("column_name"), F.lit(role).alias("role"), F.try_element_at(summary, name).alias("s")))

    summary = F.col("numeric_summary")
    columns = F.concat(listed("numeric", summary), listed("categorical", F.lit(None).cast("map<string,map<string,double>>")))
    rows = reports.select("key", "modified", F.coalesce("total_rows", F.lit(0)).alias("total_rows"), F.inline(columns))
    n, mean, std, low, high = (F.try_element_at(F.col("s"), F.lit(x)) for x in ("count", "mean", "std", "min", "max"))
    whole = (n > 0) & mean.isNotNull() & low.isNotNull() & high.isNotNull() & (std.isNotNull() | (n == 1))
    told = F.when(whole, F.struct(n.alias("n"), mean.alias("mean"), F.coalesce(std, F.lit(0.0)).alias("std"), low.alias("min"), high.alias("max")))
    rows = materialize(rows.select("key", "modified", "total_rows", "column_name", "role", told.alias("of")), "columns")
    keys = ["column_name", "role"]
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("reports"), F.sum("total_rows").alias("total_rows"), F.max_by("key", F.struct("modified", "key")).alias("latest_key"),
        F.coalesce(F.sum("of.n"), F.lit(0)).cast("bigint").alias("count"), F.try_divide(F.sum(F.col("of.n") * F.col("of.mean")), F.sum("of.n")).alias("mean"),
        F.min("of.min").alias("min"), F.max("of.max").alias("max"))
    apart = F.col("of.mean") - F.col("mean")
    squares = rows.where("of is not null").join(totals.select(*keys, "mean"), keys).groupBy(*keys).agg(
        F.sum((F.col("of.n") - 1) * F.col("of.std") * F.col("of.std") + F.col("of.n") * apart * apart).alias("squares"))
    deviation = F.when(F.col("count") > 1, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return totals.join(squares, keys, "left").select(*keys, "reports", "total_rows", "latest_key", "count", "mean", deviation.alias("std"), "min", "max")
