"""Assemble profile reports from the long-form statistics.

A report is one row per dataset (a table, a file, an uploaded CSV body):

    file, status, total_rows, total_columns, columns, numeric_columns,
    categorical_columns, numeric_summary, correlation, categorical_summary

The statistics are computed in long form (one row per column, pair or top
value) and folded into maps only at the end, per dataset, so every fold is
bounded by the number of columns of one dataset. Sections follow the profile's
thresholds: ``numeric_summary`` needs one numeric column, ``correlation`` two;
``categorical_summary`` is always present and holds every categorical column,
empty when it has no values. An absent section is a null map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.functions.numbers import null_if_not_finite
from tableprism.operators import stats as S
from tableprism.operators.schema import categorical_fields, numeric_fields
from tableprism.session import materialize

STAT_KEYS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")
REPORT_COLUMNS = ("file", "status", "total_rows", "total_columns", "columns", "numeric_columns",
                  "categorical_columns", "numeric_summary", "correlation", "categorical_summary")
SUMMARY_DIGITS = 10


def _ordered_map(entries_col, pos: str, key: str, value: str):
    """Fold collected ``struct(pos, key, value)`` rows into a map ordered by ``pos``.

    The sort compares positions only, since values may be maps, which have no order.
    """
    by_pos = F.array_sort(entries_col, lambda a, b: F.when(a[pos] < b[pos], -1).when(a[pos] > b[pos], 1).otherwise(0))
    return F.map_from_entries(F.transform(by_pos, lambda e: F.struct(e[key].alias("key"), e[value].alias("value"))))


def summary_map(describe: DataFrame, keys: Sequence[str], digits: int = SUMMARY_DIGITS) -> DataFrame:
    """``keys..., numeric_summary`` from rows of ``keys, position, column_name, count ... max``."""
    vals = [F.col("count").cast("double"), F.col("mean"), F.col("std"), F.col("min"),
            F.col("p25"), F.col("p50"), F.col("p75"), F.col("max")]
    pairs = []
    for k, v in zip(STAT_KEYS, vals):
        pairs += [F.lit(k), F.round(v, digits)]
    stat = F.create_map(*pairs)
    return describe.groupBy(*keys).agg(_ordered_map(
        F.collect_list(F.struct(F.col("position").alias("p"), F.col("column_name").alias("k"), stat.alias("v"))),
        "p", "k", "v").alias("numeric_summary"))


def correlation_map(corr: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., correlation`` (column -> column -> r) from long pair rows."""
    inner = corr.groupBy(*keys, "pos_a", "column_a").agg(_ordered_map(
        F.collect_list(F.struct(F.col("pos_b").alias("p"), F.col("column_b").alias("k"), F.col("corr").alias("v"))),
        "p", "k", "v").alias("row"))
    return inner.groupBy(*keys).agg(_ordered_map(
        F.collect_list(F.struct(F.col("pos_a").alias("p"), F.col("column_a").alias("k"), F.col("row").alias("v"))),
        "p", "k", "v").alias("correlation"))


def category_map(columns: DataFrame, top: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., categorical_summary`` (column -> value -> count, top values by rank).

    ``columns`` lists every categorical column per dataset (``keys, position,
    column_name``), so columns without values map to an empty map.
    """
    inner = top.groupBy(*keys, "position").agg(_ordered_map(
        F.collect_list(F.struct(F.col("rank").alias("p"), F.col("value").alias("k"), F.col("n").alias("v"))),
        "p", "k", "v").alias("vals"))
    empty = F.create_map().cast("map<string,bigint>")
    per_col = columns.join(inner, [*keys, "position"], "left").select(
        *keys, "position", "column_name", F.coalesce("vals", empty).alias("vals"))
    return per_col.groupBy(*keys).agg(_ordered_map(
        F.collect_list(F.struct(F.col("position").alias("p"), F.col("column_name").alias("k"), F.col("vals").alias("v"))),
        "p", "k", "v").alias("categorical_summary"))


def assemble_reports(shape: DataFrame, describe: DataFrame, corr: DataFrame, cat_columns: DataFrame,
                     top: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join the folded sections onto ``shape`` (one row per dataset).

    ``shape`` carries ``keys..., file, total_rows, total_columns, columns,
    numeric_columns, categorical_columns``.
    """
    keys = list(keys)
    out = (shape
           .join(summary_map(describe, keys), keys, "left")
           .join(correlation_map(corr, keys), keys, "left")
           .join(category_map(cat_columns, top, keys), keys, "left"))
    n_num = F.size(F.coalesce(F.col("numeric_columns"), F.array()))
    return out.select(
        *[k for k in keys if k != "file"],
        "file", F.lit("success").alias("status"), "total_rows", "total_columns", "columns", "numeric_columns",
        "categorical_columns",
        F.when(n_num >= 1, F.col("numeric_summary")).alias("numeric_summary"),
        F.when(n_num >= 2, F.col("correlation")).alias("correlation"),
        F.coalesce("categorical_summary", F.create_map().cast("map<string,map<string,bigint>>")).alias("categorical_summary"))


def profile_reports(df: DataFrame, group_by: Sequence[str], file_col: str, columns: Sequence[str] | None = None,
                    k: int = 5) -> DataFrame:
    """One report per group of a wide DataFrame; ``file_col`` names the report's ``file``.

    ``columns`` are the dataset's columns (default: every column that is not a
    grouping key); roles come from their types. The input is read three
    times: one aggregate gives the shape, the moments of every numeric column
    and the co-moments of every pair (one row per dataset, stored once and
    shared by the sections); one unpivot feeds the exact quartiles; one feeds
    the value counts.
    """
    group_by = list(group_by)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in group_by]
    sub = df.select(*group_by, *[F.col(f"`{c}`") for c in cols if c not in group_by])
    projected = sub.select(*[F.col(f"`{c}`") for c in cols])
    names_num = [f.name for f in numeric_fields(projected)]
    names_cat = [f.name for f in categorical_fields(projected)]
    keys = group_by
    if file_col not in keys or file_col == "file":
        raise ValueError("file_col must be one of the grouping keys and not be called 'file'")
    aggs = [F.count(F.lit(1)).alias("total_rows"), *S.moment_aggs(sub, names_num)]
    rows = sub
    if len(names_num) >= 2:
        rows, shifts = S.with_shifts(sub, names_num, keys)
        aggs += S.pair_aggs(names_num, shifts)
    wide = materialize(rows.groupBy(*keys).agg(*aggs), "profile").select(
        "*", F.col(file_col).alias("_file"), F.lit(len(cols)).cast("bigint").alias("_total_columns"),
        F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("_columns"),
        F.array(*[F.lit(c) for c in names_num]).cast("array<string>").alias("_numeric_columns"),
        F.array(*[F.lit(c) for c in names_cat]).cast("array<string>").alias("_categorical_columns"))
    return _fold_wide(sub, wide, keys, names_num, names_cat, k)


def _fold_wide(sub: DataFrame, wide: DataFrame, keys: list[str], names_num: list[str], names_cat: list[str],
               k: int) -> DataFrame:
    """Finish reports whose columns are the same for every dataset.

    Every section's values end up in one row per dataset: quartiles are
    pivoted into columns by position, top values collected per dataset (at
    most ``k`` per column), and the nested maps are built in one projection.
    """
    out = wide
    if names_num:
        stat_keys = [*keys, "position", "column_name"]
        q = S.exact_quantiles(S.numeric_cells(sub, keys, names_num), stat_keys)
        pivot = q.groupBy(*keys).agg(*[
            F.max(F.when(F.col("position") == i, F.col(name))).alias(f"_{name}_{i}")
            for i in range(len(names_num)) for name in S.QUARTILE_NAMES])
        out = out.join(pivot, keys, "left")
    if names_cat:
        top = S.top_values(sub, keys, names_cat, k).groupBy(*keys).agg(
            F.collect_list(F.struct("position", "rank", "value", "n")).alias("_top"))
        out = out.join(top, keys, "left")

    def fin(c: str) -> Column:
        return F.round(null_if_not_finite(F.col(c)), SUMMARY_DIGITS)

    def stat_map(i: int) -> Column:
        vals = [F.col(f"_n{i}").cast("double"), fin(f"_m{i}"), fin(f"_s{i}"), fin(f"_lo{i}"),
                *[fin(f"_{q}_{i}") for q in S.QUARTILE_NAMES], fin(f"_hi{i}")]
        pairs = []
        for key, v in zip(STAT_KEYS, vals):
            pairs += [F.lit(key), v]
        return F.create_map(*pairs)

    def names(xs: list[str]) -> Column:
        return F.array(*[F.lit(x) for x in xs]).cast("array<string>")

    if names_num:
        summary = F.map_from_arrays(names(names_num), F.array(*[stat_map(i) for i in range(len(names_num))]))
    else:
        summary = F.lit(None).cast("map<string,map<string,double>>")
    if len(names_num) >= 2:
        rows = [F.map_from_arrays(names(names_num), F.array(*[F.col(f"_r{min(i, j)}_{max(i, j)}")
                                                               for j in range(len(names_num))]))
                for i in range(len(names_num))]
        corr = F.map_from_arrays(names(names_num), F.array(*rows))
    else:
        corr = F.lit(None).cast("map<string,map<string,double>>")

    def values_of(i: int) -> Column:
        mine = F.filter(F.coalesce(F.col("_top"), F.array()), lambda e: e["position"] == i)
        ranked = F.array_sort(mine, lambda a, b: F.when(a["rank"] < b["rank"], -1).when(a["rank"] > b["rank"], 1)
                              .otherwise(0))
        return F.map_from_entries(F.transform(ranked, lambda e: F.struct(e["value"].alias("key"),
                                                                         e["n"].alias("value"))))

    if names_cat:
        cats = F.map_from_arrays(names(names_cat), F.array(*[values_of(i) for i in range(len(names_cat))]))
    else:
        cats = F.create_map().cast("map<string,map<string,bigint>>")
    return out.select(*[c for c in keys if c != "file"], F.col("_file").alias("file"), F.lit("success").alias("status"),
                      "total_rows", F.col("_total_columns").alias("total_columns"), F.col("_columns").alias("columns"),
                      F.col("_numeric_columns").alias("numeric_columns"),
                      F.col("_categorical_columns").alias("categorical_columns"),
                      summary.alias("numeric_summary"), corr.alias("correlation"),
                      cats.alias("categorical_summary"))


def profile_report(df: DataFrame, file: str, k: int = 5) -> DataFrame:
    """The single report of a whole DataFrame taken as one dataset named ``file``."""
    key = "__dataset"
    tagged = df.withColumn(key, F.lit(file))
    rep = profile_reports(tagged, [key], key, columns=df.columns, k=k)
    return rep.select(*REPORT_COLUMNS)
