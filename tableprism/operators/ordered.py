"""Ordered work inside groups of any size: row numbers, and the latest value before each row.

A window partitioned by a key holds the key's rows in one task, which fails when one file or log stream
has a large share of all rows. Here the rows are range-partitioned by key and order, so that a large group
spreads over many tasks; each task works on its stretch, and what earlier stretches of the same group
contribute (one row per stretch) is added afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableprism.session import materialize


def _stretched(rows: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``rows`` with ``_stretch``: stretches of a group follow each other in ``order``."""
    return rows.repartitionByRange(*keys, *order).withColumn("_stretch", F.spark_partition_id())


def _with_carried(rows: DataFrame, carried: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join what a stretch takes over from earlier ones; null keys form a group like any other."""
    right = carried.select(F.col("_stretch").alias("_of"), *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_carried")
    same = F.col("_stretch") == F.col("_of")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    return rows.join(right, same, "left").drop("_of", *[f"_key{i}" for i in range(len(keys))])


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` within its ``keys``.

    ``order`` must leave no ties for the places to be the same in every run.
    """
    here = F.row_number().over(Window.partitionBy("_stretch", *keys).orderBy(*order))
    placed = materialize(_stretched(rows, keys, order).withColumn(name, here.cast("bigint")), "numbered")
    sizes = placed.groupBy("_stretch", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1))
    joined = _with_carried(placed, sizes.withColumn("_carried", before), keys)
    return joined.withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0))).drop("_stretch", "_carried")


def latest_before(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not null among the rows before this one in ``order`` within its ``keys``."""
    stretch = Window.partitionBy("_stretch", *keys).orderBy(*order)
    placed = _stretched(rows, keys, order).withColumn(name, F.last(value, ignorenulls=True).over(stretch.rowsBetween(Window.unboundedPreceding, -1)))
    placed = materialize(placed.withColumn("_at", F.row_number().over(stretch)), "latest")
    lasts = placed.groupBy("_stretch", *keys).agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_at"))).alias("_last"))
    before = F.last("_last", ignorenulls=True).over(Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1))
    joined = _with_carried(placed, lasts.withColumn("_carried", before), keys)
    return joined.withColumn(name, F.coalesce(name, "_carried")).drop("_stretch", "_carried", "_at")
