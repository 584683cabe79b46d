"""Column roles and projections.

A column's role comes from its type alone: any numeric type is *numeric*;
strings, dates and timestamps are *categorical* (as they would be after a CSV
export, where dates are never parsed); every other type has no role but still
counts toward the table's shape and missing cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, NumericType, StringType, StructField, TimestampNTZType, TimestampType,
)

from tableprism.functions.numbers import is_fractional, nan_to_null

NUMERIC = "numeric"
CATEGORICAL = "categorical"


def role_of(dt: DataType) -> str | None:
    if isinstance(dt, NumericType):
        return NUMERIC
    if isinstance(dt, (StringType, DateType, TimestampType, TimestampNTZType)):
        return CATEGORICAL
    return None


def numeric_fields(df: DataFrame) -> list[StructField]:
    return [f for f in df.schema.fields if role_of(f.dataType) == NUMERIC]


def categorical_fields(df: DataFrame) -> list[StructField]:
    return [f for f in df.schema.fields if role_of(f.dataType) == CATEGORICAL]


def numeric_columns(df: DataFrame) -> DataFrame:
    """Project onto the numeric columns, NaN turned into null, infinities kept."""
    return df.select([
        (nan_to_null(F.col(f"`{f.name}`")) if is_fractional(f.dataType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in numeric_fields(df)
    ])


def categorical_columns(df: DataFrame) -> DataFrame:
    """Project onto the categorical columns as text; values otherwise unchanged."""
    return df.select([F.col(f"`{f.name}`").cast("string").alias(f.name) for f in categorical_fields(df)])


def column_types(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column_name``, ``dtype``, ``role``.

    Built from the schema alone, so no data is read.
    """
    spark = df.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), role_of(f.dataType))
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, dtype string, role string")


def table_shape(df: DataFrame) -> DataFrame:
    """``total_rows`` (every row, nulls and repeats included) and ``total_columns``."""
    return df.agg(F.count(F.lit(1)).alias("total_rows")).select(
        "total_rows", F.lit(len(df.columns)).cast("bigint").alias("total_columns"))
