"""The preview grid over uploaded CSV files: filter, sort and page all records of every file in one job.

Files differ in their columns, so a grid column is named by role and place: ``("numeric", 0)`` is a file's
first numeric column, ``("categorical", -1)`` its last categorical one. Numbers compare as numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprism.functions.text import null_tokens_to_null
from tableprism.operators.csv_profile import INT64, numeric_value
from tableprism.operators.ordered import numbered
from tableprism.operators.preview import preview_filter, sort_keys


def _columns_of_role(types: DataFrame, role: str) -> Column:
    picked = F.sort_array(F.collect_list(F.when(F.col("role") == role, F.struct("column_pos", "dtype"))))
    return picked.alias(role)


def grid_pages(recs: DataFrame, types: DataFrame, filters: Sequence[tuple[str, int, str, object]], sort: tuple[str, int],
               ascending: bool = False, size: int = 20) -> DataFrame:
    """``upload_id, page, position, record_no, fields`` of the records that pass, from all records of each file.

    ``recs`` and ``types`` are those of ``csv_text.records`` and ``csv_profile.infer_types``. Each filter is
    ``(role, place, operator, value)`` with the operators of ``preview.condition``; a null fails, and so does every
    record of a file without the column. Nulls sort last, ties by ``record_no``. ``page`` counts from 0,
    ``position`` from 1. ``fields`` are in header order, null for null tokens and padding. A file of any size is
    ranked by many tasks.
    """
    roles = types.groupBy("upload_id").agg(_columns_of_role(types, "numeric"), _columns_of_role(types, "categorical"))
    rows = recs.join(roles, "upload_id")

    def column(role: str, place: int) -> Column:
        return F.try_element_at(F.col(role), F.lit(place + 1 if place >= 0 else place))

    def value(role: str, place: int) -> Column:
        text = null_tokens_to_null(F.get(F.col("fields"), column(role, place)["column_pos"]))
        return numeric_value(text) if role == "numeric" else text

    rows = rows.select("*", *[value(role, place).alias(f"_f{i}") for i, (role, place, _, _) in enumerate(filters)], value(*sort).alias("_s"))
    rows = preview_filter(rows, [(f"_f{i}", op, v) for i, (_, _, op, v) in enumerate(filters)])
    # whole numbers beyond 2**53 tie as doubles, so they are compared once more as integers
    whole = F.when(column(*sort)["dtype"] == INT64, F.get(F.col("fields"), column(*sort)["column_pos"]).try_cast("decimal(38,0)"))
    padded = F.transform("names", lambda _, i: null_tokens_to_null(F.get(F.col("fields"), i)))
    rows = rows.select("upload_id", "record_no", padded.alias("fields"), "_s", whole.alias("_w"))
    order = [*sort_keys(rows, "_s", ascending), *sort_keys(rows, "_w", ascending), F.col("record_no")]
    placed = numbered(rows, ["upload_id"], order, "position")
    return placed.select("upload_id", F.floor((F.col("position") - 1) / size).alias("page"), "position", "record_no", "fields")
