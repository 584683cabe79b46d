"""Preview-grid operations over whole tables: filter, head, sort and pages.

The grid's native filter and sort act on the rows it holds; here they act on
the whole table, so the result does not depend on which rows were loaded.
Every order ends in a unique tiebreaker so that pages are stable however the
data is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.functions.numbers import is_fractional
from tableprism.operators.ranking import global_row_number, nan_last_asc, nan_last_desc, top_rows

OPERATORS = ("=", "!=", "<", "<=", ">", ">=", "contains", "datestartswith")


def condition(df: DataFrame, column: str, op: str, value) -> Column:
    """One grid condition as a predicate. A null value fails; NaN fails every comparison."""
    c = F.col(f"`{column}`")
    if op == "contains":
        test = c.cast("string").contains(str(value))
    elif op == "datestartswith":
        test = c.cast("string").startswith(str(value))
    elif op in ("=", "!=", "<", "<=", ">", ">="):
        lit = F.lit(value)
        test = {"=": c == lit, "!=": c != lit, "<": c < lit, "<=": c <= lit, ">": c > lit, ">=": c >= lit}[op]
        if is_fractional(df.schema[column].dataType):
            test = test & ~F.isnan(c)
    else:
        raise ValueError(f"unknown operator {op!r}; expected one of {OPERATORS}")
    return F.coalesce(test, F.lit(False))


def preview_filter(df: DataFrame, conditions: Iterable[tuple[str, str, object]]) -> DataFrame:
    """Rows meeting every ``(column, operator, value)`` condition (ANDed)."""
    pred = F.lit(True)
    for column, op, value in conditions:
        pred = pred & condition(df, column, op, value)
    return df.where(pred)


def sort_keys(df: DataFrame, column: str, ascending: bool) -> list[Column]:
    """Sort keys for one grid column: floating columns put NaN after numbers; nulls last."""
    c = F.col(f"`{column}`")
    if is_fractional(df.schema[column].dataType):
        return nan_last_asc(c) if ascending else nan_last_desc(c)
    return [c.asc_nulls_last() if ascending else c.desc_nulls_last()]


def preview_head(df: DataFrame, order_by: Sequence[str], n: int = 50, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n in ``name``."""
    return top_rows(df, [F.col(c).asc() for c in order_by], n, name=name)


def preview_sort(df: DataFrame, column: str, ascending: bool, tiebreak: Sequence[str],
                 name: str = "rank") -> DataFrame:
    """Every row ranked 1..n by ``column`` then ``tiebreak`` ascending, over the whole table."""
    order = sort_keys(df, column, ascending) + [F.col(c).asc() for c in tiebreak]
    return global_row_number(df, order, name)


def preview_page(df: DataFrame, column: str, ascending: bool, tiebreak: Sequence[str], page: int,
                 size: int = 20, name: str = "rank") -> DataFrame:
    """Page ``page`` (from 0) of ``size`` rows of ``preview_sort``, with their ranks."""
    order = sort_keys(df, column, ascending) + [F.col(c).asc() for c in tiebreak]
    return top_rows(df, order, size, offset=page * size, name=name)
