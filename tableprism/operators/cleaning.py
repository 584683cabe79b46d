"""Find values that spoil a profile: outliers behind extreme statistics, and spellings that split a count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprism.functions.numbers import nan_to_null
from tableprism.functions.text import strip_unicode
from tableprism.operators import stats as S
from tableprism.session import materialize


def outlier_cells(rows: DataFrame, ids: Sequence[str], group: str, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Numbers farther than ``k`` times the middle half's width outside the middle half of their ``group``'s column.

    Output: ``ids..., column_name, group, value, lower, upper``. Infinities can be outliers, missing values cannot; columns
    whose quartiles are not finite have none. The bounds of a group travel as one row, so rows are joined once, not per column.
    """
    width = F.lit(k) * (F.col("p75") - F.col("p25"))
    found = S.numeric_quartiles(rows, [group], columns).where("p25 is not null and p75 is not null")
    bounds = found.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct(
        "column_name", F.struct((F.col("p25") - width).alias("lower"), (F.col("p75") + width).alias("upper"))))).alias("bounds"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), nan_to_null(F.col(c).cast("double")).alias("value"),
                               F.try_element_at(F.col("bounds"), F.lit(c)).alias("of")) for c in columns])
    outside = F.filter(cells, lambda c: (c["value"] < c["of"]["lower"]) | (c["value"] > c["of"]["upper"]))
    return rows.join(bounds, group).select(*ids, group, F.inline(outside)).select(*ids, "column_name", group, "value", "of.lower", "of.upper")


def value_spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values of a column that differ only in case or white space, with the spelling to unify them to.

    Output: ``column_name, value, n, preferred, total`` for values with two or more spellings. The most frequent spelling is
    preferred, then the least in code point order. Accents and composed letters tell values apart; nulls are skipped.
    """
    same = F.regexp_replace(strip_unicode(F.upper("value")), r"(?U)\s+", " ")
    counts = materialize(S.value_counts(rows, (), columns).select("column_name", "value", "n", same.alias("same")), "spellings")
    keys = ["column_name", "same"]
    split = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("total"),
                                      F.min(F.struct((-F.col("n")).alias("rarity"), "value")).alias("first")).where("spellings > 1")
    return counts.join(split, keys).select("column_name", "value", "n", F.col("first.value").alias("preferred"), "total")
